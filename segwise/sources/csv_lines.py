"""Parse CSV export files stored one text line per row.

Input tables have ``file_id, line_no, line``.  A file is its rows in
``line_no`` order; each non-empty line is one record (a trailing carriage
return is dropped first).  Fields split at commas; a field may be
double-quoted, with ``""`` standing for a quote.

Everything is row-wise regular expressions on the JVM plus two aggregations
per file (its header, its record counts), joined back by ``file_id``.  No
window is partitioned by file, so one very large file does not end up whole
in a single task; AQE splits a skewed join partition instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive repeats: no backtracking, so neither the depth of the call stack nor
# the time depends on how long a field is.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_BARE = '(?:[^,"][^,]*+)?+'
# One field; segment exports drop leading spaces and tabs of every field.
FIELD = f"(?:{_QUOTED}|{_BARE})"
FIELD_TRIMMED = f"[ \\t]*+(?:{_QUOTED}|{_BARE})"


def _line_regex(field: str) -> str:
    return f"^{field}(?:,{field})*+\\z"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop one trailing carriage return; keep ``raw`` for quarantine output."""
    return lines.select("file_id", "line_no", F.col("line").alias("raw"),
                        F.regexp_replace("line", r"\r\z", "").alias("text"))


def split_fields(text: Column, trim_leading: bool) -> Column:
    """Array of unquoted fields of a well-formed record."""
    field = FIELD_TRIMMED if trim_leading else FIELD
    # Every match starts at a comma (one is prefixed), so no match is empty and
    # an empty first field cannot make the scan skip the next one.
    parts = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({field})"), 1)

    def unquote(x: Column) -> Column:
        if trim_leading:
            x = F.regexp_replace(x, "^[ \\t]+", "")
        inner = F.regexp_replace(F.regexp_extract(x, r'(?s)^"(.*)"\z', 1), '""', '"')
        return F.when(x.startswith('"'), inner).otherwise(x)

    return F.transform(parts, unquote)


def well_formed(text: Column, trim_leading: bool) -> Column:
    """True when every quoted field is closed and followed by a comma or the end."""
    return text.rlike(_line_regex(FIELD_TRIMMED if trim_leading else FIELD))


def last_position(names: Column, name: str) -> Column:
    """1-based index of the last ``name`` in ``names``, 0 if absent."""
    found = F.array_position(F.reverse(names), F.lit(name))
    return F.when(found > 0, F.size(names) - found + 1).otherwise(F.lit(0)).cast("int")


def split_files(lines: DataFrame, trim_leading: bool):
    """Return ``(headers, records)`` of the non-empty lines.

    ``headers``: one row per file with a non-empty line: ``header_no``,
    ``header_raw``, ``header_ok``, ``header_fields``.
    ``records``: every later non-empty line with ``ok`` and ``fields``.
    """
    cleaned = clean_lines(lines).where(F.col("text") != "")
    first = cleaned.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"),
        F.min_by(F.struct("raw", "text"), "line_no").alias("_h"))
    headers = first.select(
        "file_id", "header_no", F.col("_h.raw").alias("header_raw"),
        well_formed(F.col("_h.text"), trim_leading).alias("header_ok"),
        split_fields(F.col("_h.text"), trim_leading).alias("header_fields"))
    records = (cleaned.join(headers.select("file_id", "header_no"), "file_id")
               .where(F.col("line_no") > F.col("header_no"))
               .select("file_id", "line_no", "raw",
                       well_formed(F.col("text"), trim_leading).alias("ok"),
                       split_fields(F.col("text"), trim_leading).alias("fields")))
    return headers, records
