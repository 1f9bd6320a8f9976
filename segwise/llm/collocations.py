"""Collocations: phrases whose words occur together more often than apart.

The corpus is a weighted de Bruijn graph.  Its nodes are word pairs, and each
occurrence of three words leads from their first pair to their second.  Only these
edges are counted in the text.  A pair occurs as often as the edges that leave it
say, plus once for each piece of text that ends with it.  Single words are counted
first, as the commonest ones get short codes that keep the table of edges small.

Where all occurrences of a pair continue to the same next pair, and that one is
reached from nowhere else, the two are one step of a path without branches.  These
paths are joined to the whole phrase that their parts never leave.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, product
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwise.llm.tables import small_side, stored

UNKNOWN_LANGUAGE = "und"
PIECE_ENDS = re.compile(rb"[.,;:!?\x0A-\x0D]")
COMMON_WORDS = 50_000  # words that have a short code while runs are counted
WORD_BITS = 1 << 24  # places for the checksums of frequent words, 2 MB
HELD_RUNS = 100_000  # runs that a task counts at once
PHRASES_BROADCAST = 200_000  # phrases and their counts, about 10 MB


def first_words(phrase: str, count: int) -> Column:
    return F.substring_index(phrase, " ", count)


def last_words(phrase: str, count: int) -> Column:
    return F.substring_index(phrase, " ", -count)


def cohesion(whole: str, left: str, right: str) -> Column:
    """``1000000 * whole**2 / (left * right)`` of three counts, rounded down; exact beyond 64 bits."""
    whole, left, right = (f"cast({name} as decimal(19,0))" for name in (whole, left, right))
    return F.expr(f"({whole} * {whole} * 1000000) div ({left} * {right})")


def _counts(documents: DataFrame, runs_of: Callable[[list[bytes]], Iterable[bytes]]) -> DataFrame:
    """How often each run that ``runs_of`` makes of the words of a piece occurs (``lang``, ``phrase``, ``f``)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):  # one text at a time, as some are long
                runs, text = held[lang.as_py()], text.as_py()
                size -= len(runs)
                for piece in PIECE_ENDS.split(text.lower()):  # of bytes, lower() changes A-Z only
                    runs += runs_of(piece.split())
                size += len(runs)
                if size >= HELD_RUNS:
                    yield from counted(held)
                    held.clear()
                    size = 0
        yield from counted(held)

    def counted(held: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, runs in held.items():
            values, counts = pa.array(runs, pa.binary()).value_counts().flatten()
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(values)), values.cast(pa.string()), counts], ["lang", "phrase", "f"])

    texts = documents.where("text <> ''").select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "lang string, phrase string, f bigint").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _word_codes(words: DataFrame) -> dict[bytes, bytes]:
    """Codes of two or three characters for the commonest of the counted ``words``."""
    totals = words.groupBy("phrase").agg(F.sum("f").alias("f"))
    common = [row["phrase"].encode() for row in totals.orderBy(F.desc("f"), "phrase").limit(COMMON_WORDS).collect()]
    letters = [bytes([c]) for c in range(33, 127)]
    codes = (b"".join(code) for size in (2, 3) for code in product(letters, repeat=size))
    return dict(zip(common, islice(codes, len(common))))


def _frequent_words(words: DataFrame) -> bytes:
    """Bits that are set at the checksums of ``words``; all other words are surely not among them."""
    place = F.crc32(F.col("phrase").cast("binary")) % WORD_BITS
    rows = words.select(place.alias("place")).groupBy(F.expr("place div 64").alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).collect()  # WORD_BITS / 64 rows at most
    bits = np.zeros(WORD_BITS // 64, "<i8")
    for part, value in rows:
        bits[part] = value
    return bits.tobytes()


def _runs(documents: DataFrame, codes: dict[bytes, bytes], frequent: bytes) -> DataFrame:
    """Counts of the runs of three words, and of the pairs that end a piece.

    Words are written as their codes, and those without one after a tab.  No frequent
    phrase holds a rare word, so pieces end before such a word and go on after it.
    """

    def code(word: bytes) -> bytes:
        place = crc32(word) % WORD_BITS
        return b"\t" + word if frequent[place >> 3] >> (place & 7) & 1 else b""

    def runs_of(words: list[bytes]) -> Iterable[bytes]:
        words = [codes.get(word) or code(word) for word in words]
        for part in ([words] if b"" not in words else (list(part) for known, part in groupby(words, bool) if known)):
            if len(part) > 1:
                yield from map(b" ".join, zip(part, part[1:], part[2:]))
                yield part[-2] + b" " + part[-1]

    return _counts(documents, runs_of)


def _decoded(counts: DataFrame, codes: dict[bytes, bytes]) -> DataFrame:
    """``counts`` with the words themselves."""
    words = {code.decode(): word.decode() for word, code in codes.items()}

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = [" ".join(words.get(word) or word[1:] for word in phrase.split(" ")) for phrase in batch["phrase"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(phrases, pa.string()), batch["f"]], ["lang", "phrase", "f"])

    return counts.select("lang", "phrase", "f").mapInArrow(decode, "lang string, phrase string, f bigint")


def _has_words(count: int) -> Column:
    """Whether ``phrase`` has so many words."""
    return F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) == count - 1


def _pairs(runs: DataFrame, least: int) -> DataFrame:
    """Frequent pairs of words: what flows out of each, and what ends there."""
    return (runs.groupBy("lang", first_words("phrase", 2).alias("phrase"))
            .agg(F.sum("f").alias("f")).where(F.col("f") >= least))


def _paths(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each edge on a path without branches the path's last pair and the steps to it (``lang``, ``phrase``, ``end``, ``steps``)."""
    all_of = lambda name: pairs.select("lang", F.col("phrase").alias(name), "f")
    links = (edges.select("lang", "phrase", "f", first_words("phrase", 2).alias("pair"), last_words("phrase", 2).alias("end"))
             .join(all_of("pair"), ["lang", "pair", "f"]).join(all_of("end"), ["lang", "end", "f"]))
    links = stored(links.select("lang", "phrase", "pair", "end", F.lit(1).cast("bigint").alias("steps")), "links")
    # Each round doubles the steps that an edge looks ahead, until all have reached the end.
    while True:
        ahead = links.select("lang", F.col("pair").alias("end"), F.col("end").alias("further"), F.col("steps").alias("more"))
        moved = stored(links.join(ahead, ["lang", "end"], "left"), "links")
        links = moved.select("lang", "phrase", "pair", F.coalesce("further", "end").alias("end"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
        if moved.where("further is not null").isEmpty():
            return links.drop("pair")


def _whole_phrases(ranked: DataFrame, paths: DataFrame) -> DataFrame:
    """Add ``path``: the longest phrase that all occurrences of a phrase are part of."""
    ends = stored(ranked.join(paths, ["lang", "phrase"]).select("lang", "phrase", "end"), "ends")
    needed = ends.select("lang", "end").distinct()
    texts = paths.join(needed, ["lang", "end"], "left_semi").groupBy("lang", "end").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("at"), first_words("phrase", 1).alias("word")))).alias("words"))
    texts = texts.select("lang", "end", F.concat_ws(" ", F.col("words.word"), "end").alias("path"))
    return (ranked.join(ends.join(texts, ["lang", "end"]).drop("end"), ["lang", "phrase"], "left")
            .withColumn("path", F.coalesce("path", "phrase")))


def collocations(documents: DataFrame, least: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of each language (``documents``: lang, text).

    Pieces end at ``.,;:!?`` and line breaks, words at spaces and tabs; A-Z count as
    a-z.  A phrase with ``a >= least`` occurrences is cut in two where its parts, with
    ``l`` and ``r`` occurrences, predict it least: ``score = 1000000 * a * a / (l * r)``,
    rounded down.  Of equal cuts the first counts.  A pair is left out if at
    least ``absorbed_percent`` of its occurrences lie in one longer phrase.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language),
    ``score`` and ``path``, the whole phrase that this one never occurs without.  A
    null language counts as ``und``; null and empty texts have no words.
    """
    all_words = stored(_counts(documents, lambda words: words), "words")
    words = all_words.where(F.col("f") >= least)
    codes = _word_codes(words)
    runs = stored(_runs(documents, codes, _frequent_words(words)), "runs")
    edges = stored(_decoded(runs.where((F.col("f") >= least) & _has_words(3)), codes), "edges")
    pairs = stored(_decoded(_pairs(runs, least), codes), "pairs")

    longer = edges.select("lang", F.explode(F.array(first_words("phrase", 2), last_words("phrase", 2))).alias("phrase"), F.col("f").alias("longer"))
    free = pairs.join(longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("f"), F.lit(True))).drop("longer")

    cut = lambda k, rest: F.struct(F.lit(k).alias("k"), first_words("phrase", k).alias("left"), last_words("phrase", rest).alias("right"))
    cuts = free.select("*", cut(1, 1).alias("cut")).unionByName(edges.select("*", F.explode(F.array(cut(1, 2), cut(2, 1))).alias("cut")))
    counts = stored(words.unionByName(pairs), "counts")
    counts = small_side(counts, limit=PHRASES_BROADCAST)
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = cuts.select("lang", "phrase", "f", "cut.*").join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    scored = cuts.withColumn("score", cohesion("f", "l", "r")).groupBy("lang", "phrase").agg(
        F.first("f").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    ranked = stored(ranked, "ranked")
    sizes = all_words.groupBy("lang").agg(F.sum("f").alias("n"))
    return _whole_phrases(ranked, _paths(edges, pairs)).join(sizes, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score", "path")
