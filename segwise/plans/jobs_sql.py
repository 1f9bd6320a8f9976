"""Reference SQL (DuckDB dialect) for the scoring job over purchase exports."""

from __future__ import annotations

from segwise.sources.csv_sql import READ_TRANSACTION_CSV_SQL

_ELAPSED = "(CAST(epoch_us(TIMESTAMP '2026-02-26 00:00:00') - epoch_us(max(purchase_date)) AS HUGEINT))"

QUANTILE_SCORING_JOB_SQL = f"""WITH x AS ({READ_TRANSACTION_CSV_SQL}),
m AS (
    SELECT customer_id,
           CAST(({_ELAPSED} - ((({_ELAPSED} % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS BIGINT)
               AS recency_days,
           CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
           coalesce(sum(order_value), 0) AS monetary
    FROM x WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(purchase_date) IS NOT NULL),
vals AS (
    SELECT 'recency_days' AS metric, CAST(recency_days AS DOUBLE) AS v FROM m
    UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM m
    UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM m),
r AS (SELECT metric, v, row_number() OVER (PARTITION BY metric ORDER BY v) - 1 AS k,
             count(*) OVER (PARTITION BY metric) AS n FROM vals),
pos AS (SELECT metric, n, j, (j * (n - 1)) // 5 AS lo, (j * (n - 1)) % 5 AS rem
        FROM (SELECT DISTINCT metric, n FROM r) d, range(1, 5) t(j)),
edges AS (
    SELECT p.metric, vlo.v + (vhi.v - vlo.v) * (CAST(p.rem AS DOUBLE) / 5.0::DOUBLE) AS edge_value
    FROM pos p JOIN r vlo ON vlo.metric = p.metric AND vlo.k = p.lo
    JOIN r vhi ON vhi.metric = p.metric AND vhi.k = p.lo + CASE WHEN p.rem > 0 THEN 1 ELSE 0 END),
q AS (
    SELECT customer_id, recency_days, frequency, monetary,
           CAST(5 - (SELECT count(*) FROM edges e WHERE e.metric = 'recency_days'
                     AND e.edge_value < CAST(m.recency_days AS DOUBLE)) AS INTEGER) AS r_score,
           CAST(1 + (SELECT count(*) FROM edges e WHERE e.metric = 'frequency'
                     AND e.edge_value < CAST(m.frequency AS DOUBLE)) AS INTEGER) AS f_score,
           CAST(1 + (SELECT count(*) FROM edges e WHERE e.metric = 'monetary'
                     AND e.edge_value < CAST(m.monetary AS DOUBLE)) AS INTEGER) AS m_score
    FROM m)
SELECT customer_id, recency_days AS recency, frequency, CAST(monetary AS DOUBLE) AS monetary,
       r_score, f_score, m_score, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) AS rf_score FROM q"""
