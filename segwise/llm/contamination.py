"""Benchmark passages in training documents, found with suffix arrays.

The documents are cut into shards of some hundred thousand words.  Each shard
gets a suffix array over its words, and every window of every benchmark item is
looked up in it by binary search.  Hits that continue each other are joined to
the longest verbatim matches, with their places in the document and the item.

The benchmark is sent to the tasks in blocks of bounded size; a benchmark of
several blocks takes one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.llm.tables import stored
from segwise.llm.words import LETTER_WORDS, text_chunks

WINDOW = 10  # consecutive words that make a match
BLOCK_BYTES = 16_000_000  # benchmark text sent to the tasks at once

_MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("words", pa.int64())])
MATCHES = ("doc_id bigint, n_words bigint, "
           "matches array<struct<item_id string, item_word bigint, doc_word bigint, words bigint>>")


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by their first ``depth`` symbols or more.

    ``symbols`` are 32-bit values.  Two symbols are sorted at a time; then the
    sorted length doubles, and only suffixes that are still tied are moved.
    """
    size = len(symbols)
    padded = np.append(symbols, 0).astype(np.uint64)
    pairs = (padded[:-1] << np.uint64(32)) | padded[1:]
    order = np.argsort(pairs, kind="stable")
    rank = np.zeros(size + 1, dtype=np.int64)  # one past the place of the first equal suffix; 0 beyond the end

    def number(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Give ``order[places]``, sorted by ``keys``, their ranks; return the places still tied."""
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        first = np.maximum.accumulate(np.where(new, places, 0))
        rank[order[places]] = first + 1
        last = np.append(new[1:], True)
        return places[~(new & last)]

    tied, done = number(np.arange(size), pairs[order]), 2
    while done < depth and len(tied):
        at = order[tied]
        keys = (rank[at] << 32) | rank[np.minimum(at + done, size)]
        moved = np.argsort(keys, kind="stable")
        order[tied] = at[moved]
        tied = number(tied, keys[moved])
        done *= 2
    return order


def occurrences(symbols: np.ndarray, order: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search of all ``windows`` (one per row) at once: (window, position) of every occurrence."""
    length = windows.shape[1]
    padded = np.append(symbols, np.zeros(length, dtype=symbols.dtype))
    steps = np.arange(length)

    def bound(after_equal: bool) -> np.ndarray:
        low, high = np.zeros(len(windows), dtype=np.int64), np.full(len(windows), len(order))
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(order) - 1)
            found = padded[order[middle][:, None] + steps]
            differs = found != windows
            at = differs.argmax(axis=1)
            rows = np.arange(len(windows))
            before = np.where(differs[rows, at], found[rows, at] < windows[rows, at], after_equal)
            before &= low < high
            high = np.where((low < high) & ~before, middle, high)
            low = np.where(before, middle + 1, low)
        return low

    low = bound(False)
    counts = bound(True) - low
    window = np.repeat(np.arange(len(windows)), counts)
    return window, order[np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + low[window]]


class _Items:
    """Windows of a block of benchmark items, grouped by their length."""

    def __init__(self, items: list[tuple[str, bytes]], words: int):
        self.ids = [item for item, _ in items]
        hashes, first = LETTER_WORDS([text for _, text in items])
        self.hashes = hashes
        lengths: dict[int, list[tuple[int, int, int]]] = {}
        for k, (start, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            size = min(words, end - start)
            if size:
                lengths.setdefault(size, []).extend((k, i - start, i) for i in range(start, end - size + 1))
        self.windows = {size: np.array(found) for size, found in lengths.items()}

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Maximal matches in texts with these word hashes: rows (text, item, item word, text word, words)."""
        text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        place = np.arange(len(hashes)) + text_of  # one empty place between texts, so that no match crosses them
        spaced = np.zeros(len(hashes) + len(first) - 1, dtype=np.uint64)
        spaced[place] = hashes
        symbols = (spaced >> np.uint64(32)).astype(np.uint32)
        order = suffix_array(symbols, max(self.windows, default=0))
        found = [np.empty((0, 5), dtype=np.int64)]
        for size, windows in self.windows.items():
            wanted = self.hashes[windows[:, 2][:, None] + np.arange(size)]
            window, at = occurrences(symbols, order, (wanted >> np.uint64(32)).astype(np.uint32))
            same = (spaced[at[:, None] + np.arange(size)] == wanted[window]).all(axis=1)
            window, at = window[same], at[same]
            item, item_word = windows[window, 0], windows[window, 1]
            hit = np.lexsort((item_word, at - item_word, item))
            item, item_word, at = item[hit], item_word[hit], at[hit]
            starts = np.flatnonzero(np.concatenate(([True], (np.diff(item) != 0) | (np.diff(at) != 1) | (np.diff(item_word) != 1)))
                                    if len(at) else [])
            run = np.diff(np.append(starts, len(at)))
            text = np.searchsorted(first[1:] + np.arange(1, len(first)), at[starts], side="right")
            found.append(np.stack([text, item[starts], item_word[starts], at[starts] - text - first[text], run + size - 1], axis=1))
        rows = np.concatenate(found)
        return rows[np.lexsort((rows[:, 1], rows[:, 3], rows[:, 0]))]


def _block_matches(documents: DataFrame, block: Broadcast, words: int) -> DataFrame:
    """Matches of the (id, text) items of one block of the benchmark."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _Items(block.value, words)
        for batch in batches:
            sizes, lists = [], []
            for texts in text_chunks(text.as_py() for text in batch.column("text")):
                hashes, first = LETTER_WORDS(texts)
                own = [[] for _ in texts]
                for text, item, item_word, word, run in wanted.matches(hashes, first).tolist():
                    own[text].append({"item_id": wanted.ids[item], "item_word": item_word, "doc_word": word, "words": run})
                sizes += np.diff(first).tolist()
                lists += own
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(lists, pa.list_(_MATCH))], ["doc_id", "n_words", "matches"])

    return documents.mapInArrow(search, MATCHES)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, words: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Longest verbatim matches of ``benchmark`` items (item_id, text) in each document.

    Words are runs of letters, digits and non-ASCII characters, A-Z counting as
    a-z.  A match has at least ``words`` consecutive words of an item, or the
    whole item if it is shorter.  Returns one row per document: ``doc_id``,
    ``n_words`` and ``matches`` (item, first word in the item and in the
    document, number of words).  Null and wordless texts match nothing, on
    either side.  Other columns are ignored.  The benchmark is searched in blocks of
    about ``block_bytes``, one after the other; the result does not depend on them.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1

    def sent(k: int) -> Broadcast:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        return documents.sparkSession.sparkContext.broadcast([(row[0], bytes(row[1])) for row in rows])

    if blocks == 1:
        return _block_matches(texts, sent(0), words)
    # Rows are told apart by a key of their own, as ids may be null or repeat.
    keyed, found = stored(texts.withColumn("row", F.monotonically_increasing_id()), "texts"), []
    for k in range(blocks):
        block = sent(k)
        found.append(stored(_block_matches(keyed.select(F.col("row").alias("doc_id"), "text"), block, words), "matches"))
        block.unpersist()
    together = reduce(DataFrame.union, found).groupBy(F.col("doc_id").alias("row")).agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return keyed.select("row", "doc_id").join(together, "row").drop("row")


def words_hit(matches: str = "matches"):
    """Number of document words inside at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_word"].alias("start"), (m["doc_word"] + m["words"]).alias("end"))))
    zero = F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(0).cast("bigint").alias("hit"))
    return F.aggregate(spans, zero, lambda done, span: F.struct(
        F.greatest(done["upto"], span["end"]).alias("upto"),
        (done["hit"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["upto"]))).alias("hit")), lambda done: done["hit"])


def without_benchmark(documents: DataFrame, benchmark: DataFrame, words: int = WINDOW) -> DataFrame:
    """Documents that hold no match, with all their columns; a row without an id stays."""
    found = benchmark_matches(documents, benchmark, words).where(F.size("matches") > 0).select("doc_id").distinct()
    return documents.join(found, documents["doc_id"] == found["doc_id"], "left_anti")
