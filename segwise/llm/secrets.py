"""Secrets in documents, found with a trigram index.

From each rule's regular expression follow the trigrams that any match must
hold, as alternatives of sets.  An inverted index lists the documents of each
such trigram; intersecting the lists of a set and uniting the alternatives gives
the documents in which the rule can match at all, and only those are searched.
A rule without mandatory trigrams is searched for everywhere.

Everything runs in Spark SQL functions.
"""

from __future__ import annotations

from re import _constants as ops
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.llm.tables import small_side, stored


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github_token", r"github_pat_[A-Za-z0-9_]{22,}|gh[opusr]_[A-Za-z0-9]{36,}"),
    Rule("gitlab_token", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("slack_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("slack_webhook", r"hooks\.slack\.com/services/[A-Za-z0-9/]{20,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("package_token", r"npm_[A-Za-z0-9]{36}|pypi-[A-Za-z0-9_-]{50,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_password", r"[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\x00-\x20/:@]{1,100}:([^\x00-\x20/:@]{3,100})@", 1),
)
BASE_RULES = 3  # the first rules, whose places make up a document's checksum
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
_GAP = "\0"
_CHOICES = 8  # largest set of single characters that is spelt out


def _texts(parsed) -> list[str]:
    """Alternative texts of a parsed expression, in lower case, with gaps for what is not literal."""
    found = [""]
    for op, value in parsed:
        if op is ops.LITERAL:
            parts = [chr(value).lower()]
        elif op is ops.IN and len(value) <= _CHOICES and all(kind is ops.LITERAL for kind, _ in value):
            parts = sorted({chr(char).lower() for _, char in value})
        elif op is ops.SUBPATTERN:
            parts = _texts(value[3])
        elif op is ops.BRANCH:
            parts = [text for branch in value[1] for text in _texts(branch)]
        elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
            parts = ["", *_texts(value[2])]
        elif op is ops.MAX_REPEAT and value[0] > 0:
            parts = [text + _GAP for text in _texts(value[2])]
        else:
            parts = [_GAP]
        found = list(dict.fromkeys(head + tail for head in found for tail in parts))
    return found


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams, one of which every match holds in full; empty if some match needs none."""
    sets = {frozenset(run[i:i + 3] for run in text.split(_GAP) for i in range(len(run) - 2)) for text in _texts(_parser.parse(pattern))}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def _candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The kinds that can match in a document by its trigrams: (doc_id, kinds)."""
    queries = [(rule.kind, k, len(trigrams), trigram) for rule in rules
               for k, trigrams in enumerate(mandatory_trigrams(rule.pattern)) for trigram in sorted(trigrams)]
    wanted = F.array(*map(F.lit, sorted({query[3] for query in queries})))
    postings = (documents.where("doc_id is not null").select("doc_id", F.lower("text").alias("text"))
                .select("doc_id", F.explode(F.filter(wanted, lambda trigram: F.contains("text", trigram))).alias("trigram")))
    plan = documents.sparkSession.createDataFrame(queries, "kind string, alternative int, needed int, trigram string")
    return (postings.join(F.broadcast(plan), "trigram").groupBy("doc_id", "kind", "alternative", "needed")
            .agg(F.count(F.lit(1)).alias("held")).where("held >= needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(rule: Rule, rank: int) -> Column:
    """Matches of a rule: (start, rank, end, kind), counted in characters.

    Texts between the matches and the matches themselves take turns, so running
    sums of their lengths give the places.  Each step adds to every sum the one
    that lies twice as far back as in the step before, so the steps grow with the
    logarithm of the number of matches.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split("text", rule.pattern, -1).alias("before"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"))
    # The text after the last match is a part without a match.
    lengths = F.transform(parts, lambda part: F.struct(
        (F.length(part["before"]) + F.coalesce(F.length(part["match"]), F.lit(0))).alias("end"), F.length(part["match"]).alias("length"),
        F.coalesce(F.length(part["value"]) >= rule.least, F.lit(False)).alias("fits")))

    def add_earlier(sums: Column, back: Column) -> Column:
        return F.when(F.size(sums) <= back, sums).otherwise(F.transform(sums, lambda part, i: part.withField(
            "end", part["end"] + F.when(i >= back, F.get(sums, i - back)["end"]).otherwise(0))))

    steps = F.array(*(F.lit(1 << step) for step in range(31)))
    return F.aggregate(steps, lengths, add_earlier, lambda sums: F.transform(F.filter(sums, lambda part: part["fits"]), lambda part: F.struct(
        (part["end"] - part["length"]).alias("start"), F.lit(rank).alias("rank"), part["end"].alias("end"), F.lit(rule.kind).alias("kind"))))


def secret_spans(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of each document: ``doc_id`` and ``spans`` (start, rank, end, kind), ordered by start.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Places count characters from 0, ends are exclusive, ``rank`` is the rule's
    place in ``rules``.  Matches of one rule do not overlap.  A null text counts
    as empty.  Rows without an id are searched for every rule; rows that repeat
    an id for every rule that fits one of them.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = tuple(rule for rule in rules if mandatory_trigrams(rule.pattern))
    kinds = small_side(stored(_candidates(texts, indexed), "candidates")) if indexed else None
    rows = texts.join(kinds, "doc_id", "left") if indexed else texts.withColumn("kinds", F.array().cast("array<string>"))
    found = []
    for rank, rule in enumerate(rules):
        spans = _spans(rule, rank)
        none = F.array().cast(SPANS)
        possible = F.col("doc_id").isNull() | F.array_contains("kinds", rule.kind) if rule in indexed else F.col("text").rlike(rule.pattern)
        found.append(F.when(possible, spans).otherwise(none))
    return rows.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))
