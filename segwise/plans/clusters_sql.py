"""Reference SQL (DuckDB dialect) for standardised scores and nearest centroids.

Moments come from exact integer sums, z-scores and distances use the same
double arithmetic as the Spark expressions, so results agree bit for bit.
"""

from __future__ import annotations

from segwise.plans.rfm_sql import EDGES_CTE, QSCORES_CTE, _metrics_cte

_MOMENTS = """mo AS (
    SELECT count(*) AS n,
           sum(r_score) AS s1r, sum(r_score * r_score) AS s2r,
           sum(f_score) AS s1f, sum(f_score * f_score) AS s2f,
           sum(m_score) AS s1m, sum(m_score * m_score) AS s2m FROM q),
st AS (
    SELECT CAST(s1r AS DOUBLE) / CAST(n AS DOUBLE) AS mr,
           sqrt(CAST(n * s2r - s1r * s1r AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE))) AS sr,
           CAST(s1f AS DOUBLE) / CAST(n AS DOUBLE) AS mf,
           sqrt(CAST(n * s2f - s1f * s1f AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE))) AS sf,
           CAST(s1m AS DOUBLE) / CAST(n AS DOUBLE) AS mm,
           sqrt(CAST(n * s2m - s1m * s1m AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE))) AS sm FROM mo),
z AS (
    SELECT q.customer_id,
           CASE WHEN sr = 0 THEN 0.0 ELSE (CAST(r_score AS DOUBLE) - mr) / sr END AS r_z,
           CASE WHEN sf = 0 THEN 0.0 ELSE (CAST(f_score AS DOUBLE) - mf) / sf END AS f_z,
           CASE WHEN sm = 0 THEN 0.0 ELSE (CAST(m_score AS DOUBLE) - mm) / sm END AS m_z
    FROM q, st)"""

STANDARDIZED_SCORES_SQL = f"""WITH {_metrics_cte()}, {EDGES_CTE}, {QSCORES_CTE}, {_MOMENTS}
SELECT customer_id, r_z, f_z, m_z FROM z"""

NEAREST_CENTROID_SQL = f"""WITH {_metrics_cte()}, {EDGES_CTE}, {QSCORES_CTE}, {_MOMENTS},
c AS (
    SELECT CAST(k AS INTEGER) AS cluster,
           CASE WHEN sr = 0 THEN 0.0 ELSE (CAST(k AS DOUBLE) - mr) / sr END AS cr,
           CASE WHEN sf = 0 THEN 0.0 ELSE (CAST(k AS DOUBLE) - mf) / sf END AS cf,
           CASE WHEN sm = 0 THEN 0.0 ELSE (CAST(k AS DOUBLE) - mm) / sm END AS cm
    FROM st, range(1, 6) t(k)),
d AS (
    SELECT z.customer_id, c.cluster,
           sqrt((z.r_z - c.cr) * (z.r_z - c.cr) + (z.f_z - c.cf) * (z.f_z - c.cf)
                + (z.m_z - c.cm) * (z.m_z - c.cm)) AS dist FROM z, c),
b AS (SELECT customer_id, min(dist) AS best FROM d GROUP BY customer_id)
SELECT d.customer_id, CAST(min(d.cluster) AS INTEGER) AS cluster, any_value(b.best) AS distance
FROM d JOIN b ON d.customer_id = b.customer_id WHERE d.dist <= b.best + 1e-9
GROUP BY d.customer_id"""
