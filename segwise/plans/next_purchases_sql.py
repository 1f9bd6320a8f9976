"""Reference SQL of the jobs for what customers do next."""

from segwise.plans.rfm_sql import NTILE_CTE, RULE_CASE

PURCHASE_RHYTHM_SQL = """WITH d AS (
  SELECT DISTINCT customer_id, CAST(purchase_date AS DATE) AS day FROM customer_transactions
  WHERE customer_id IS NOT NULL AND purchase_date >= TIMESTAMP '2023-01-01' AND purchase_date < TIMESTAMP '2026-01-01'),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM d)
SELECT customer_id, count(*) AS purchase_days, median(gap) AS typical_gap, max(gap) AS longest_gap,
       DATE '2026-01-01' - max(day) AS days_since, DATE '2026-01-01' - max(day) > max(gap) AS overdue
FROM g GROUP BY 1 HAVING count(*) > 1"""

PRODUCT_RECOMMENDATIONS_SQL = f"""WITH m AS (
  SELECT o_custkey AS customer_id, date_diff('day', CAST(max(o_orderdate) AS DATE), DATE '2001-08-02') AS recency_days,
         count(DISTINCT o_orderkey) AS frequency, round(coalesce(sum(CAST(o_totalprice AS DECIMAL(38,10))), 0), 2) AS monetary
  FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey), {NTILE_CTE},
c AS (SELECT customer_id FROM (SELECT *, {RULE_CASE} AS segment FROM s) WHERE segment = 'Potential'),
l AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
own AS (SELECT DISTINCT customer_id, p FROM c JOIN orders ON o_custkey = customer_id JOIN l ON o = o_orderkey),
r AS (SELECT own.customer_id, b.p AS part_key, count(*) AS score FROM own JOIN l a ON a.p = own.p JOIN l b ON b.o = a.o
      WHERE NOT EXISTS (SELECT 1 FROM own x WHERE x.customer_id = own.customer_id AND x.p = b.p) GROUP BY 1, 2),
t AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, part_key) AS position FROM r)
SELECT customer_id, position, part_key, p_name, score FROM t LEFT JOIN part ON p_partkey = part_key WHERE position <= 5"""
