"""Registered jobs against brute force over small tables made up for the tests, down to their last columns."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from segwise.llm import queries
from segwise.llm.sharding import shard_index, sharded

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with invented credentials and passages of an invented benchmark."""
    rng = random.Random(5)
    folder = str(tmp_path_factory.mktemp("tables"))
    items = [(f"i{k}", " ".join(f"b{rng.randrange(40)}" for _ in range(size))) for k, size in enumerate([25, 30, 10, 9, 3, 12, 40])]
    items += [("none", None), ("blank", " . "), ("i2", items[2][1])]
    pieces = ["token=", "API_KEY : '", "Password:", "abcdefgh", "AKIA", "Z" * 12, "0123456789abcdef" * 2, "ghp_", "a1" * 18, "é", " ", "\n", "\"",
              "https://me:", "hidden", "@host", "plain words", "x.y", "-----BEGIN PRIVATE KEY-----"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(150)]
    for _ in range(60):
        words = (rng.choice(items)[1] or "").upper().split()
        start = rng.randrange(len(words) + 1)
        texts.append(" ".join(["other", *words[start:start + 14], "text", *words[:11]]))
    texts += [None, "", texts[0], texts[0], "b1"]
    docs = [(k, text, ("web", "books", None)[k % 3]) for k, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id bigint, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, items


def test_secrets(spark, tables):
    folder, docs, _ = tables
    rules = {"assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
             "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    rows = {row["doc_id"]: row for row in queries.document_secrets(spark, folder).collect()}
    assert len(rows) == len(docs)
    for doc_id, text, _ in docs:
        spans = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, group, least)) in enumerate(rules.items())
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        row = rows[doc_id]
        assert row["base_sha256"] == _digest(span for _, _, span in spans)
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(rank == k for _, rank, _ in spans) for k in range(3)]
        assert {span for _, _, span in spans} <= set(row["spans"].split(",")) | {""}
        assert row["spans"].count("github_token") == len(re.findall("ghp_[A-Za-z0-9]{36,}", text or ""))


def test_contamination(spark, tables):
    folder, docs, items = tables
    words = lambda text: WORD.findall((text or "").lower())  # the texts have no capitals but A-Z
    windows = {}
    for item, text in items:
        own = words(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[at:at + 10]), set()).add(item)
    sizes = {len(window) for window in windows}
    rows = {row["doc_id"]: row for row in queries.benchmark_contamination(spark, folder).collect()}
    assert len(rows) == len(docs)
    for doc_id, text, _ in docs:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if names := windows.get(tuple(own[at:at + size])):
                    hit.update(range(at, at + size))
                    found |= names
        assert tuple(rows[doc_id])[1:] == (len(own), len(hit), len(found), _digest(sorted(found)), bool(hit))
    assert sum(row["contaminated"] for row in rows.values()) > 20


def test_source_mix(spark, tables):
    folder, docs, _ = tables
    size = {doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text, _ in docs}
    sums = [sum(size[doc_id] for doc_id, _, source in docs if source == name) for name in ("books", "web", None)]
    targets, free, left = [0.0] * 3, {0, 1, 2}, float(sum(sums))
    while True:  # sources at their limit hand on what is left
        share = {k: left * (k + 1) / sum(j + 1 for j in free) for k in free}
        full = {k for k in free if share[k] > 3 * sums[k]}
        for k in full or free:
            targets[k] = 3.0 * sums[k] if full else share[k]
        if not full:
            break
        left -= sum(targets[k] for k in full)
        free -= full
    rows = queries.source_mix(spark, folder).collect()
    source = {doc_id: ("books", "web", None).index(name) for doc_id, _, name in docs}
    assert {row["doc_id"]: row["size"] for row in rows} == size
    taken = [0] * 3
    for row in rows:
        k = source[row["doc_id"]]
        assert row["source_size"] == sums[k] and row["target"] == pytest.approx(targets[k]) and 0 <= row["taken"] <= 3 * row["size"]
        taken[k] += row["taken"]
    assert all(abs(taken[k] - targets[k]) <= max(size.values()) for k in range(3))


def test_shards(spark, tables):
    folder, docs, _ = tables
    rows = {row["doc_id"]: row for row in queries.document_shards(spark, folder).collect()}
    texts = {doc_id: (text or "").encode() for doc_id, text, _ in docs}
    assert {k: (row["size"], row["text_crc32"]) for k, row in rows.items()} == {k: (len(text) + 1, zlib.crc32(text)) for k, text in texts.items()}
    for shard in range(16):
        own = sorted(row["slot"] for row in rows.values() if row["shard"] == shard)
        assert own == list(range(len(own)))
    assert {(row["law"], row["map_version"]) for row in rows.values()} == {("bytes", 1)}


def test_rebalancing_moves_only_what_it_must(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").selectExpr("*", "1 as key", "2 as size", "3 as _slot", "4 as shard")
    maps = str(tmp_path / "maps")
    before = sharded(docs, 4, maps).collect()
    assert before[0].asDict().keys() == {"doc_id", "text", "source", "key", "size", "_slot", "shard", "position"}
    shard = {row["doc_id"]: row["shard"] for row in before}
    after = shard_index(docs, 5, maps).collect()
    assert {row["map_version"] for row in after} == {2} and len(after) == len(before) == len(tables[1])
    moved = [row for row in after if row["shard"] != shard[row["doc_id"]]]
    assert moved and all(row["shard"] == 4 for row in moved)
    assert sharded(docs.where("false"), 4).count() == 0
