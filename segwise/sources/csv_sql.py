"""Reference SQL (DuckDB dialect) for the CSV export readers.

Same rules as the Spark readers, written as plain SQL over the line tables:
one record per non-empty line, the first record is the header, fields split
by a regular expression that accepts double-quoted fields.
"""

from __future__ import annotations

_Q = '"(?:[^"]|"")*"'
_B = '(?:[^,"][^,]*)?'
_TX_FIELD = f"(?:{_Q}|{_B})"
_SEG_FIELD = f"[ \\t]*(?:{_Q}|{_B})"


def _split(text: str, field: str, trim_leading: bool) -> str:
    lead = "regexp_replace(x, '^[ \\t]+', '')" if trim_leading else "x"
    return (f"list_transform(regexp_extract_all(',' || {text}, ',({field})', 1), lambda x: "
            f"CASE WHEN starts_with({lead}, '\"') THEN replace(regexp_extract({lead}, '^\"(.*)\"$', 1), '\"\"', '\"') "
            f"ELSE {lead} END)")


def _last_pos(names: str, name: str) -> str:
    return (f"(CASE WHEN coalesce(list_position(list_reverse({names}), '{name}'), 0) > 0 "
            f"THEN len({names}) - list_position(list_reverse({names}), '{name}') + 1 ELSE 0 END)")


def _lines_ctes(table: str, field: str, trim_leading: bool) -> str:
    line_rx = f"{field}(?:,{field})*"
    return f"""c AS (SELECT file_id, line_no, line AS raw, regexp_replace(line, '\\r$', '') AS text FROM {table}),
ne AS (SELECT * FROM c WHERE text <> ''),
h AS (SELECT file_id, min(line_no) AS header_no, arg_min(text, line_no) AS htext, arg_min(raw, line_no) AS hraw
      FROM ne GROUP BY file_id),
hh AS (SELECT file_id, header_no, hraw, regexp_full_match(htext, '{line_rx}') AS hok,
              {_split('htext', field, trim_leading)} AS hfields FROM h),
r AS (SELECT ne.file_id, ne.line_no, ne.raw, regexp_full_match(ne.text, '{line_rx}') AS ok,
             {_split('ne.text', field, trim_leading)} AS fields
      FROM ne JOIN h ON ne.file_id = h.file_id WHERE ne.line_no > h.header_no)"""


_TX_CHECK = f"""WITH {_lines_ctes('transaction_csv_lines', _TX_FIELD, False)},
hp AS (SELECT *, len(hfields) AS width,
              {_last_pos('hfields', 'customer_id')} AS p_c, {_last_pos('hfields', 'order_id')} AS p_o,
              {_last_pos('hfields', 'purchase_date')} AS p_d, {_last_pos('hfields', 'order_value')} AS p_v
       FROM hh),
hc AS (SELECT *, hok AND p_c > 0 AND p_o > 0 AND p_d > 0 AND p_v > 0 AS complete FROM hp),
rf AS (SELECT r.file_id, r.line_no, r.raw, r.ok, len(r.fields) AS n, hc.width, hc.complete,
              CASE WHEN hc.p_c <= len(r.fields) THEN r.fields[hc.p_c] END AS f_c,
              CASE WHEN hc.p_o <= len(r.fields) THEN r.fields[hc.p_o] END AS f_o,
              CASE WHEN hc.p_d <= len(r.fields) THEN r.fields[hc.p_d] END AS f_d,
              CASE WHEN hc.p_v <= len(r.fields) THEN r.fields[hc.p_v] END AS f_v
       FROM r JOIN hc ON r.file_id = hc.file_id),
chk AS (SELECT *,
    CASE WHEN NOT ok OR n <> width THEN 'field count'
         WHEN NOT (f_d = '' OR (regexp_full_match(f_d, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
                   AND coalesce(try_strptime(f_d, '%Y-%m-%d'), try_strptime(f_d, '%Y-%m-%d %H:%M:%S')) IS NOT NULL))
              THEN 'bad date'
         WHEN NOT (f_v = '' OR regexp_full_match(f_v, '-?\\d+(\\.\\d{{1,2}})?')) THEN 'bad value'
    END AS reason FROM rf WHERE complete)"""

READ_TRANSACTION_CSV_SQL = f"""{_TX_CHECK}
SELECT CAST(file_id AS BIGINT) AS file_id, CAST(line_no AS INTEGER) AS line_no,
       CASE WHEN trim(f_c) <> '' THEN trim(f_c) END AS customer_id,
       CASE WHEN trim(f_o) <> '' THEN trim(f_o) END AS order_id,
       CASE WHEN f_d <> '' THEN CAST(coalesce(try_strptime(f_d, '%Y-%m-%d'),
            try_strptime(f_d, '%Y-%m-%d %H:%M:%S')) AS TIMESTAMP) END AS purchase_date,
       CASE WHEN f_v <> '' THEN CAST(f_v AS DECIMAL(12,2)) END AS order_value
FROM chk WHERE reason IS NULL"""

TRANSACTION_CSV_REJECTS_SQL = f"""{_TX_CHECK}
SELECT CAST(file_id AS BIGINT) AS file_id, CAST(line_no AS INTEGER) AS line_no, reason, raw AS line
FROM chk WHERE reason IS NOT NULL
UNION ALL
SELECT CAST(file_id AS BIGINT), CAST(header_no AS INTEGER), 'missing column', hraw FROM hc WHERE NOT complete"""

_SEG = f"""WITH {_lines_ctes('segment_csv_lines', _SEG_FIELD, True)},
hn AS (SELECT *, list_transform(hfields, lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))) AS names FROM hh),
pf AS (SELECT r.file_id, count(*) AS records,
              sum(CASE WHEN NOT r.ok OR len(r.fields) <> len(hn.names) THEN 1 ELSE 0 END) AS bad
       FROM r JOIN hn ON r.file_id = hn.file_id GROUP BY r.file_id),
files AS (SELECT DISTINCT file_id FROM segment_csv_lines),
v AS (SELECT f.file_id, coalesce(pf.records, 0) AS records,
        CASE WHEN hn.names IS NOT NULL AND (NOT hn.hok OR coalesce(pf.bad, 0) > 0) THEN 'parse error'
             WHEN coalesce(pf.records, 0) = 0 THEN 'no data'
             WHEN NOT (list_contains(hn.names, 'segment') AND list_contains(hn.names, 'recency')
                       AND list_contains(hn.names, 'frequency') AND list_contains(hn.names, 'monetary'))
                  THEN 'missing column'
             ELSE 'ok' END AS reason
      FROM files f LEFT JOIN hn ON f.file_id = hn.file_id LEFT JOIN pf ON f.file_id = pf.file_id)"""

SEGMENT_FILE_VALIDATION_SQL = f"""{_SEG}
SELECT CAST(file_id AS BIGINT) AS file_id, reason = 'ok' AS valid, reason, CAST(records AS BIGINT) AS records FROM v"""


def _num(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '-?\\d+(\\.\\d+)?') THEN CAST({expr} AS DOUBLE) ELSE 0.0 END)"


SEGMENT_RECORDS_CTE = f"""{_SEG},
pos AS (SELECT hn.file_id, {_last_pos('names', 'customer_id')} AS p_id, {_last_pos('names', 'segment')} AS p_s,
               {_last_pos('names', 'recency')} AS p_r, {_last_pos('names', 'frequency')} AS p_f,
               {_last_pos('names', 'monetary')} AS p_m
        FROM hn JOIN v ON hn.file_id = v.file_id WHERE v.reason = 'ok'),
recs AS (SELECT CAST(r.file_id AS BIGINT) AS file_id, CAST(r.line_no AS INTEGER) AS line_no,
                CASE WHEN p_id > 0 THEN r.fields[p_id] END AS customer_id,
                regexp_replace(r.fields[p_s], '^\\s+|\\s+$', '', 'g') AS segment,
                {_num('r.fields[p_r]')} AS recency, {_num('r.fields[p_f]')} AS frequency,
                {_num('r.fields[p_m]')} AS monetary
         FROM r JOIN pos ON r.file_id = pos.file_id)"""

READ_SEGMENT_FILES_SQL = f"""{SEGMENT_RECORDS_CTE}
SELECT file_id, line_no, customer_id, segment, recency, frequency, monetary FROM recs"""
