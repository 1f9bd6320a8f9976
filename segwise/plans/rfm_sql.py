"""Reference SQL (DuckDB dialect) stating what the RFM queries return.

The tests run these over the same Parquet tables, registered as views under
their table names, and compare the rows with the Spark results.  They are
written for clarity, not speed: global windows, correlated subqueries.

Rounding is half-up on exact values, written as integer arithmetic:
``sign(N) * ((2*|N|*10^d + D) // (2*D)) / 10^d`` for a ratio ``N / D``.
"""

from __future__ import annotations


def _half_up(num: str, den: str, places: int) -> str:
    scale = 10 ** places
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * "
            f"((2 * abs(CAST({num} AS HUGEINT)) * {scale} + CAST({den} AS HUGEINT)) "
            f"// (2 * CAST({den} AS HUGEINT))) / {scale}.0 END)::DOUBLE")


def _metrics_cte(as_of: str = "2026-01-01") -> str:
    return f"""m AS (
    SELECT customer_id,
           CAST(date_diff('day', CAST(max(purchase_date) AS DATE), DATE '{as_of}') AS BIGINT) AS recency_days,
           CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
           coalesce(sum(order_value), 0) AS monetary
    FROM customer_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id)"""


NTILE_CTE = """s AS (
    SELECT customer_id, recency_days, frequency, monetary,
           CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY CAST(monetary AS DOUBLE), customer_id) AS INTEGER) AS m_score
    FROM m WHERE recency_days IS NOT NULL)"""

EDGES_CTE = """vals AS (
    SELECT 'recency_days' AS metric, CAST(recency_days AS DOUBLE) AS v FROM m WHERE recency_days IS NOT NULL
    UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM m WHERE recency_days IS NOT NULL
    UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM m WHERE recency_days IS NOT NULL),
r AS (
    SELECT metric, v, row_number() OVER (PARTITION BY metric ORDER BY v) - 1 AS k,
           count(*) OVER (PARTITION BY metric) AS n FROM vals),
pos AS (
    SELECT metric, n, j, (j * (n - 1)) // 5 AS lo, (j * (n - 1)) % 5 AS rem
    FROM (SELECT DISTINCT metric, n FROM r) d, range(1, 5) t(j)),
edges AS (
    SELECT p.metric, CAST(p.j AS INTEGER) AS edge,
           vlo.v + (vhi.v - vlo.v) * (CAST(p.rem AS DOUBLE) / 5.0::DOUBLE) AS edge_value
    FROM pos p
    JOIN r vlo ON vlo.metric = p.metric AND vlo.k = p.lo
    JOIN r vhi ON vhi.metric = p.metric AND vhi.k = p.lo + CASE WHEN p.rem > 0 THEN 1 ELSE 0 END)"""

QSCORES_CTE = """q AS (
    SELECT customer_id, recency_days, frequency, monetary,
           CAST(5 - (SELECT count(*) FROM edges e WHERE e.metric = 'recency_days'
                     AND e.edge_value < CAST(m.recency_days AS DOUBLE)) AS INTEGER) AS r_score,
           CAST(1 + (SELECT count(*) FROM edges e WHERE e.metric = 'frequency'
                     AND e.edge_value < CAST(m.frequency AS DOUBLE)) AS INTEGER) AS f_score,
           CAST(1 + (SELECT count(*) FROM edges e WHERE e.metric = 'monetary'
                     AND e.edge_value < CAST(m.monetary AS DOUBLE)) AS INTEGER) AS m_score
    FROM m WHERE recency_days IS NOT NULL)"""

RULE_CASE = """CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
         WHEN f_score >= 4 AND m_score >= 4 THEN 'Loyal'
         WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
         WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At Risk'
         WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost'
         ELSE 'Potential' END"""

SCORE_COLUMNS = """customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary,
       r_score, f_score, m_score"""


def _distribution(source: str) -> str:
    return f"""SELECT segment, CAST(count(*) AS BIGINT) AS customers,
       {_half_up('count(*) * 100', 'sum(count(*)) OVER ()', 1)} AS pct_customers,
       {_half_up('sum(recency_days)', 'count(*)', 1)} AS avg_recency_days,
       {_half_up('sum(frequency)', 'count(*)', 1)} AS avg_frequency,
       {_half_up('sum(monetary) * 100', 'count(*) * 100', 2)} AS avg_monetary,
       {_half_up('sum(monetary) * 100', '100', 2)} AS total_revenue,
       {_half_up('sum(monetary) * 10000', 'sum(sum(monetary)) OVER () * 100', 1)} AS pct_revenue
FROM {source} GROUP BY segment"""


CUSTOMER_METRICS_SQL = f"""WITH {_metrics_cte()}
SELECT customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary FROM m"""

_ELAPSED = """(CAST(epoch_us(TIMESTAMP '2026-02-26 00:00:00') - epoch_us(max(purchase_date)) AS HUGEINT))"""
CUSTOMER_METRICS_ELAPSED_DAYS_SQL = f"""SELECT customer_id,
       CAST(({_ELAPSED} - ((({_ELAPSED} % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS BIGINT) AS recency_days,
       CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
       CAST(coalesce(sum(order_value), 0) AS DOUBLE) AS monetary
FROM customer_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id"""

DEDUPLICATED_CUSTOMER_METRICS_SQL = """WITH d AS (
    SELECT * FROM customer_transactions QUALIFY row_number() OVER (PARTITION BY line_id) = 1)
SELECT customer_id,
       CAST(date_diff('day', CAST(max(purchase_date) AS DATE), DATE '2026-01-01') AS BIGINT) AS recency_days,
       CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
       CAST(coalesce(sum(order_value), 0) AS DOUBLE) AS monetary
FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id"""

TRANSACTION_PROFILE_SQL = """SELECT CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM customer_transactions"""

LINEITEM_CUSTOMER_METRICS_SQL = """SELECT o.o_custkey AS customer_id,
       CAST(date_diff('day', CAST(max(o.o_orderdate) AS DATE), DATE '2001-08-02') AS BIGINT) AS recency_days,
       CAST(count(DISTINCT l.l_orderkey) AS BIGINT) AS frequency,
       CAST(round(coalesce(sum(CAST(l.l_extendedprice AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS monetary
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE o.o_custkey IS NOT NULL GROUP BY o.o_custkey"""

_EV_ELAPSED = """(CAST(epoch_us(TIMESTAMP '2024-01-31 00:00:00') - epoch_us(max(ts)) AS HUGEINT))"""
EVENT_PURCHASE_METRICS_SQL = f"""SELECT user_id,
       CAST(date_diff('day', CAST(max(ts) AS DATE), DATE '2024-01-31') AS BIGINT) AS recency_days,
       CAST(({_EV_ELAPSED} - ((({_EV_ELAPSED} % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS BIGINT) AS recency_elapsed,
       CAST(count(DISTINCT event_id) AS BIGINT) AS frequency,
       CAST(round(coalesce(sum(CAST(value AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS monetary
FROM events WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id"""

NTILE_SCORES_SQL = f"""WITH {_metrics_cte()}, {NTILE_CTE}
SELECT {SCORE_COLUMNS} FROM s"""

QUANTILE_EDGES_SQL = f"""WITH {_metrics_cte()}, {EDGES_CTE}
SELECT metric, edge, edge_value FROM edges"""

QUANTILE_SCORES_SQL = f"""WITH {_metrics_cte()}, {EDGES_CTE}, {QSCORES_CTE}
SELECT {SCORE_COLUMNS} FROM q"""

COMPOSITE_SCORES_SQL = f"""WITH {_metrics_cte()}, {EDGES_CTE}, {QSCORES_CTE}
SELECT {SCORE_COLUMNS}, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) AS rf_code FROM q"""

RULE_SEGMENTS_SQL = f"""WITH {_metrics_cte()}, {NTILE_CTE}
SELECT {SCORE_COLUMNS}, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
       {RULE_CASE} AS segment FROM s"""

QUANTILE_RULE_SEGMENTS_SQL = f"""WITH {_metrics_cte()}, {EDGES_CTE}, {QSCORES_CTE}
SELECT {SCORE_COLUMNS}, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
       {RULE_CASE} AS segment FROM q"""

_RULES_ACTION = """(SELECT a.action_en || ' / ' || a.action_es FROM segment_actions a
        WHERE a.action_set = 'rules' AND a.segment = coalesce(
            (SELECT b.segment FROM segment_actions b WHERE b.action_set = 'rules' AND b.segment = x.segment),
            'Potential'))"""

SQL_RFM_SEGMENTS_SQL = f"""WITH {_metrics_cte()}, {NTILE_CTE},
x AS (SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total, {RULE_CASE} AS segment FROM s)
SELECT {SCORE_COLUMNS}, rfm_total, segment, {_RULES_ACTION} AS recommended_action
FROM x ORDER BY rfm_total DESC, customer_id"""

RANKED_CUSTOMERS_SQL = f"""WITH {_metrics_cte()}, {NTILE_CTE},
x AS (SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total, {RULE_CASE} AS segment FROM s)
SELECT CAST(row_number() OVER (ORDER BY rfm_total DESC, customer_id) AS BIGINT) AS position,
       {SCORE_COLUMNS}, rfm_total, segment, {_RULES_ACTION} AS recommended_action FROM x"""

SQL_SEGMENT_DISTRIBUTION_SQL = f"""WITH {_metrics_cte()}, {NTILE_CTE},
x AS (SELECT *, {RULE_CASE} AS segment FROM s)
{_distribution('x')} ORDER BY total_revenue DESC"""

QUANTILE_SEGMENT_DISTRIBUTION_SQL = f"""WITH {_metrics_cte()}, {EDGES_CTE}, {QSCORES_CTE},
x AS (SELECT *, {RULE_CASE} AS segment FROM q)
{_distribution('x')}"""

ORDERS_SEGMENT_REVENUE_SQL = f"""WITH m AS (
    SELECT o_custkey AS customer_id,
           CAST(date_diff('day', CAST(max(o_orderdate) AS DATE), DATE '2001-08-02') AS BIGINT) AS recency_days,
           CAST(count(DISTINCT o_orderkey) AS BIGINT) AS frequency,
           round(coalesce(sum(CAST(o_totalprice AS DECIMAL(38,10))), 0), 2) AS monetary
    FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey), {NTILE_CTE},
x AS (SELECT *, {RULE_CASE} AS segment FROM s)
{_distribution('x')}"""

_STAT_VALUES = """st AS (
    SELECT 'r_score' AS measure, r_score AS v FROM q UNION ALL
    SELECT 'f_score', f_score FROM q UNION ALL SELECT 'm_score', m_score FROM q UNION ALL
    SELECT 'rfm_total', r_score + f_score + m_score FROM q)"""

SCORE_STATISTICS_SQL = f"""WITH {_metrics_cte()}, {EDGES_CTE}, {QSCORES_CTE}, {_STAT_VALUES}
SELECT measure, CAST(count(v) AS BIGINT) AS n,
       {_half_up('sum(v)', 'count(v)', 2)} AS mean,
       round(CASE WHEN count(v) > 1 THEN sqrt(CAST(count(v) * sum(v * v) - sum(v) * sum(v) AS DOUBLE)
             / (CAST(count(v) AS DOUBLE) * CAST(count(v) - 1 AS DOUBLE))) END, 2) AS std,
       CAST(min(v) AS DOUBLE) AS min_value,
       round(quantile_cont(v, 0.25), 2) AS q25, round(quantile_cont(v, 0.5), 2) AS q50,
       round(quantile_cont(v, 0.75), 2) AS q75, CAST(max(v) AS DOUBLE) AS max_value
FROM st GROUP BY measure"""

SCORE_VALUE_RANGES_SQL = f"""WITH {_metrics_cte()}, {EDGES_CTE}, {QSCORES_CTE},
sv AS (
    SELECT 'recency_days' AS metric, r_score AS score, CAST(recency_days AS DOUBLE) AS v FROM q UNION ALL
    SELECT 'frequency', f_score, CAST(frequency AS DOUBLE) FROM q UNION ALL
    SELECT 'monetary', m_score, CAST(monetary AS DOUBLE) FROM q)
SELECT metric, score, CAST(count(*) AS BIGINT) AS customers, min(v) AS min_value, max(v) AS max_value
FROM sv GROUP BY metric, score"""

RF_CODE_COUNTS_SQL = f"""WITH {_metrics_cte()}, {NTILE_CTE}
SELECT CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) AS rf_code,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(monetary) AS DOUBLE) AS revenue
FROM s GROUP BY 1"""

SCORER_AGREEMENT_SQL = f"""WITH {_metrics_cte()}, {NTILE_CTE}, {EDGES_CTE}, {QSCORES_CTE},
b AS (SELECT s.r_score AS r1, q.r_score AS r2, s.f_score AS f1, q.f_score AS f2,
             s.m_score AS m1, q.m_score AS m2 FROM s JOIN q USING (customer_id)),
g AS (SELECT 'recency' AS metric, abs(r1 - r2) AS gap FROM b UNION ALL
      SELECT 'frequency', abs(f1 - f2) FROM b UNION ALL SELECT 'monetary', abs(m1 - m2) FROM b)
SELECT metric, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(CASE WHEN gap <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS differing,
       CAST(max(gap) AS INTEGER) AS max_gap FROM g GROUP BY metric"""

TOP_CUSTOMERS_SQL = f"""WITH {_metrics_cte()}, {EDGES_CTE}, {QSCORES_CTE}
SELECT CAST(row_number() OVER (ORDER BY r_score + f_score + m_score DESC, customer_id) AS INTEGER) AS position,
       customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary,
       CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total
FROM q ORDER BY r_score + f_score + m_score DESC, customer_id LIMIT 5"""

TOP_CUSTOMERS_PER_SEGMENT_SQL = f"""WITH {_metrics_cte()}, {NTILE_CTE},
x AS (SELECT *, {RULE_CASE} AS segment, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total FROM s),
y AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY monetary DESC, customer_id) AS position FROM x)
SELECT segment, CAST(position AS INTEGER) AS position, customer_id, CAST(monetary AS DOUBLE) AS monetary,
       frequency, recency_days, rfm_total FROM y WHERE position <= 5"""

SEGMENT_REVENUE_PARETO_SQL = f"""WITH {_metrics_cte()}, {NTILE_CTE},
x AS (SELECT *, {RULE_CASE} AS segment FROM s),
g AS (SELECT segment, count(*) AS customers, sum(monetary) AS revenue FROM x GROUP BY segment)
SELECT segment, CAST(row_number() OVER (ORDER BY revenue DESC, segment) AS INTEGER) AS position,
       CAST(customers AS BIGINT) AS customers, CAST(revenue AS DOUBLE) AS revenue,
       100.0::DOUBLE * CAST(sum(customers) OVER (ORDER BY revenue DESC, segment ROWS UNBOUNDED PRECEDING) AS DOUBLE)
           / CAST(sum(customers) OVER () AS DOUBLE) AS cum_pct_customers,
       CASE WHEN sum(revenue) OVER () <> 0 THEN 100.0::DOUBLE * CAST(sum(revenue) OVER (ORDER BY revenue DESC, segment
           ROWS UNBOUNDED PRECEDING) AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS cum_pct_revenue
FROM g"""


def _snapshot_sql(dates: list) -> str:
    values = ", ".join(f"(DATE '{d}')" for d in dates)
    return f"""d(as_of) AS (VALUES {values}),
sm AS (
    SELECT d.as_of, t.customer_id,
           CAST(date_diff('day', CAST(max(t.purchase_date) AS DATE), d.as_of) AS BIGINT) AS recency_days,
           CAST(count(DISTINCT t.order_id) AS BIGINT) AS frequency,
           coalesce(sum(t.order_value), 0) AS monetary
    FROM d JOIN customer_transactions t ON t.purchase_date < CAST(d.as_of AS TIMESTAMP)
    WHERE t.customer_id IS NOT NULL GROUP BY d.as_of, t.customer_id),
ss AS (
    SELECT *, ntile(5) OVER (PARTITION BY as_of ORDER BY recency_days DESC, customer_id) AS r_score,
           ntile(5) OVER (PARTITION BY as_of ORDER BY frequency, customer_id) AS f_score,
           ntile(5) OVER (PARTITION BY as_of ORDER BY CAST(monetary AS DOUBLE), customer_id) AS m_score
    FROM sm),
sg AS (SELECT *, {RULE_CASE} AS segment FROM ss)"""


def _month_starts(first: str, last: str) -> list:
    import datetime as dt
    day, end, out = dt.date.fromisoformat(first), dt.date.fromisoformat(last), []
    while day <= end:
        out.append(day.isoformat())
        day = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


MONTHLY_SEGMENT_SNAPSHOTS_SQL = f"""WITH {_snapshot_sql(_month_starts('2023-02-01', '2026-01-01'))}
SELECT as_of, segment, CAST(count(*) AS BIGINT) AS customers, CAST(sum(monetary) AS DOUBLE) AS revenue
FROM sg GROUP BY as_of, segment"""

SEGMENT_MIGRATION_SQL = f"""WITH {_snapshot_sql(['2025-07-01', '2026-01-01'])}
SELECT coalesce(a.segment, 'none') AS from_segment, b.segment AS to_segment, CAST(count(*) AS BIGINT) AS customers
FROM (SELECT * FROM sg WHERE as_of = DATE '2026-01-01') b
LEFT JOIN (SELECT * FROM sg WHERE as_of = DATE '2025-07-01') a ON a.customer_id = b.customer_id
GROUP BY 1, 2"""

MONTHLY_SEGMENT_MIGRATION_SQL = f"""WITH {_snapshot_sql(_month_starts('2023-02-01', '2026-01-01'))},
mv AS (SELECT as_of, lag(segment) OVER (PARTITION BY customer_id ORDER BY as_of) AS prev, segment FROM sg)
SELECT as_of, coalesce(prev, 'none') AS from_segment, segment AS to_segment, CAST(count(*) AS BIGINT) AS customers
FROM mv WHERE as_of > DATE '2023-02-01' GROUP BY 1, 2, 3"""

SEGMENT_ACTION_PLAN_SQL = f"""WITH {_metrics_cte()}, {NTILE_CTE},
x AS (SELECT *, {RULE_CASE} AS segment FROM s),
d AS ({_distribution('x')})
SELECT d.segment, d.customers, d.pct_customers, d.total_revenue, d.pct_revenue, a.action_en, a.action_es
FROM d LEFT JOIN (SELECT * FROM segment_actions WHERE action_set = 'rules') a ON a.segment = d.segment"""

WIN_BACK_TARGETS_SQL = f"""WITH {_snapshot_sql(['2025-07-01', '2026-01-01'])},
b AS (SELECT * FROM sg WHERE as_of = DATE '2026-01-01'),
a AS (SELECT * FROM sg WHERE as_of = DATE '2025-07-01')
SELECT b.customer_id, a.segment AS from_segment, b.segment AS to_segment, b.recency_days, b.frequency,
       CAST(b.monetary AS DOUBLE) AS monetary, r.action_en, r.action_es
FROM b JOIN a ON a.customer_id = b.customer_id
LEFT JOIN (SELECT * FROM segment_actions WHERE action_set = 'rules') r ON r.segment = b.segment
WHERE a.segment IN ('Champions', 'Loyal') AND b.segment IN ('At Risk', 'Lost')"""

CUSTOMER_SEGMENT_HISTORY_SQL = f"""WITH {_snapshot_sql(_month_starts('2023-02-01', '2026-01-01'))}
SELECT customer_id, as_of, segment, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
       CAST(m_score AS INTEGER) AS m_score FROM sg"""
