"""Reference SQL (DuckDB dialect) for the export-file reports and quality checks."""

from __future__ import annotations

from segwise.sources.csv_sql import SEGMENT_RECORDS_CTE


def _report(keys: str, where: str = "") -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f"""{SEGMENT_RECORDS_CTE},
k AS (SELECT * FROM recs {where}),
g AS (SELECT {sel}segment, count(*) AS customers,
             sum(CAST(monetary AS DECIMAL(38,10))) AS rev, sum(CAST(recency AS DECIMAL(38,10))) AS rec,
             sum(CAST(frequency AS DECIMAL(38,10))) AS freq
      FROM k GROUP BY {sel}segment)
SELECT {sel}segment,
       CAST(row_number() OVER ({part} ORDER BY coalesce(list_position(['Champions', 'Loyal', 'At Risk',
            'Potential', 'Lost'], segment), 6), rev DESC, segment) AS INTEGER) AS position,
       CAST(customers AS BIGINT) AS customers,
       100.0::DOUBLE * CAST(customers AS DOUBLE) / CAST(sum(customers) OVER ({part}) AS DOUBLE) AS pct_customers,
       CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN sum(rev) OVER ({part}) <> 0 THEN 100.0::DOUBLE * CAST(rev AS DOUBLE)
            / CAST(sum(rev) OVER ({part}) AS DOUBLE) END AS pct_revenue,
       CAST(rec AS DOUBLE) / CAST(customers AS DOUBLE) AS avg_recency,
       CAST(freq AS DOUBLE) / CAST(customers AS DOUBLE) AS avg_frequency,
       CAST(rev AS DOUBLE) / CAST(customers AS DOUBLE) AS avg_monetary,
       coalesce((SELECT a.action_en FROM segment_actions a WHERE a.action_set = 'report'
                 AND a.segment = g.segment), '—') AS action
FROM g"""


SEGMENT_REPORT_SQL = _report("file_id")
SEGMENT_REPORT_FILTERED_SQL = _report("file_id", "WHERE lower(segment) = lower('at risk')")
COMBINED_SEGMENT_REPORT_SQL = _report("")

REPORT_TOTALS_SQL = f"""{SEGMENT_RECORDS_CTE}
SELECT file_id, CAST(count(*) AS BIGINT) AS customers, CAST(count(DISTINCT segment) AS BIGINT) AS segments,
       CAST(round(sum(CAST(monetary AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_revenue
FROM recs GROUP BY file_id"""

SEGMENT_FILTER_SQL = f"""{SEGMENT_RECORDS_CTE}
SELECT file_id, line_no, customer_id, segment, recency, frequency, monetary FROM recs
WHERE lower(segment) = lower('champions')"""

SEGMENT_POINTS_SQL = f"""{SEGMENT_RECORDS_CTE}
SELECT file_id, line_no, segment, recency, frequency, monetary FROM recs
WHERE segment IN ('Champions', 'Loyal', 'At Risk', 'Potential', 'Lost')"""

SEGMENT_FILE_ACTIONS_SQL = f"""{SEGMENT_RECORDS_CTE}
SELECT file_id, line_no, customer_id, recs.segment, a.action_en, a.action_es
FROM recs LEFT JOIN (SELECT * FROM segment_actions WHERE action_set = 'clusters') a
  ON a.segment = recs.segment"""

TRANSACTION_QUALITY_REPORT_SQL = """WITH t AS (SELECT count(*) AS n,
    count(*) FILTER (WHERE customer_id IS NULL) AS c1,
    count(*) FILTER (WHERE order_id IS NULL) AS c2,
    count(*) FILTER (WHERE purchase_date IS NULL) AS c3,
    count(*) FILTER (WHERE order_value IS NULL) AS c4,
    count(*) FILTER (WHERE order_value < 0) AS c5,
    count(*) FILTER (WHERE order_value = 0) AS c6,
    count(*) FILTER (WHERE purchase_date >= TIMESTAMP '2026-01-01 00:00:00') AS c7,
    count(*) FILTER (WHERE purchase_date < TIMESTAMP '2000-01-01 00:00:00') AS c8,
    count(*) - count(DISTINCT line_id) AS c9,
    count(*) FILTER (WHERE ingested_at - purchase_date > INTERVAL 24 HOUR) AS c10
  FROM customer_transactions),
u AS (SELECT n, unnest([
    {'k': 'null customer_id', 'v': c1}, {'k': 'null order_id', 'v': c2},
    {'k': 'null purchase_date', 'v': c3}, {'k': 'null order_value', 'v': c4},
    {'k': 'negative order_value', 'v': c5}, {'k': 'zero order_value', 'v': c6},
    {'k': 'purchase after as-of', 'v': c7}, {'k': 'purchase before 2000', 'v': c8},
    {'k': 'repeated line', 'v': c9}, {'k': 'late arrival', 'v': c10}]) AS e FROM t)
SELECT e.k AS check_name, CAST(e.v AS BIGINT) AS failing_rows,
       CASE WHEN n > 0 THEN CAST(e.v AS DOUBLE) / CAST(n AS DOUBLE) END AS share FROM u"""
