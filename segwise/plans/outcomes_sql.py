"""Reference SQL of the jobs that follow customers over time."""

from segwise.plans.rfm_sql import _snapshot_sql

COHORT_RETENTION_SQL = """WITH t AS (
  SELECT customer_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month, order_value FROM customer_transactions
  WHERE customer_id IS NOT NULL AND purchase_date >= TIMESTAMP '2023-01-01' AND purchase_date < TIMESTAMP '2026-01-01'),
c AS (SELECT customer_id, min(month) AS cohort FROM t GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
m AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
a AS (SELECT cohort, month, count(DISTINCT customer_id) AS active, sum(CAST(order_value AS DECIMAL(38, 2))) AS revenue
      FROM t JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT s.cohort, CAST(date_diff('month', s.cohort, m.month) AS INTEGER) AS months_since, s.cohort_size,
       coalesce(a.active, 0) AS active_customers, 100.0 * coalesce(a.active, 0)::DOUBLE / s.cohort_size AS pct_active,
       coalesce(CAST(a.revenue AS DOUBLE), 0) AS revenue
FROM s JOIN m ON m.month >= s.cohort LEFT JOIN a ON a.cohort = s.cohort AND a.month = m.month"""

_QUARTERS = [f"{year}-{month:02d}-01" for year in (2023, 2024, 2025) for month in (1, 4, 7, 10)][1:]

SEGMENT_BACKTEST_SQL = f"""WITH {_snapshot_sql(_QUARTERS)},
l AS (SELECT sg.as_of, sg.customer_id, count(DISTINCT t.order_id) AS orders, sum(CAST(t.order_value AS DECIMAL(38, 2))) AS revenue
      FROM sg JOIN customer_transactions t ON t.customer_id = sg.customer_id
       AND t.purchase_date >= sg.as_of AND t.purchase_date < sg.as_of + INTERVAL 3 MONTH GROUP BY 1, 2)
SELECT sg.as_of, sg.segment, count(*) AS customers, count(*) FILTER (WHERE l.orders > 0) AS returning_customers,
       CAST(coalesce(sum(l.orders), 0) AS BIGINT) AS later_orders, coalesce(CAST(sum(l.revenue) AS DOUBLE), 0) AS later_revenue
FROM sg LEFT JOIN l ON l.as_of = sg.as_of AND l.customer_id = sg.customer_id GROUP BY 1, 2"""
