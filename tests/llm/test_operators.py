"""Training-data operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

from corpus_pipeline import mixed_sources
from segwise.llm import licenses
from segwise.llm.contamination import benchmark_matches, words_hit
from segwise.llm.dialogues import rotated_dialogues
from segwise.llm.embeddings import near_duplicate_vectors
from segwise.llm.licenses import NOTICES, license_notices
from segwise.llm.mixing import mixed_words
from segwise.llm.near_duplicates import near_duplicates
from segwise.llm.quality import quality_scores
from segwise.llm.secrets import mandatory_trigrams, secret_spans
from segwise.llm.sharding import assign_slots, shard_index
from segwise.llm.toxicity import toxicity_scores

DOCS = "doc_id bigint, text string, source string, score double, bits int"  # the last two clash with inner names


def _words(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs():
    """Copies, edited copies, short, blank, null and one long text."""
    rng = random.Random(1)
    rows = []
    for _ in range(12):
        base = _words(rng, 120)
        for edits in (0, 0, 1, 2, 3, 6):
            text = list(base)
            for at in rng.sample(range(120), edits):
                text[at] = "changed"
            rows.append(" ".join(text))
    rows += [None, "", "  \n", "One two", "one  TWO", "é", " ".join(_words(rng, 30_000))]
    return [(i, text, ("a", "b", None)[i % 3], 0.5, 1) for i, text in enumerate(rows)]


def _sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark, docs):
    sets, group = {row[0]: _sets(row[1]) for row in docs}, {row[0]: row[0] for row in docs}
    for a in group:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates(spark.createDataFrame(docs, DOCS), 85).collect()
    assert sorted(map(tuple, found)) == [(k, len(sets[k]), group[k], k == group[k]) for k in sorted(group)]


def test_contamination_finds_whole_and_short_items(spark, docs):
    text = docs[0][1].split()
    items = [(1, " ".join(text[10:22])), (2, "one, two"), (3, None), (4, "!"), (5, " ".join(text[:9] + ["other"]))]
    found = benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id int, text string"))
    rows = {row["doc_id"]: row for row in found.withColumn("hit", words_hit()).collect()}
    assert [tuple(m) for m in rows[0]["matches"]] == [("1", 0, 10, 12)] and rows[0]["hit"] == 12
    assert [m["item_id"] for m in rows[75]["matches"]] == ["2"] and rows[75]["hit"] == 2
    assert rows[72]["n_words"] == 0 and rows[72]["matches"] == []


def test_contamination_does_not_depend_on_benchmark_blocks(spark, docs):
    words = [row[1].split() for row in docs[:40]]
    items = spark.createDataFrame([(i % 9, " ".join(w[i:i + 15])) for i, w in enumerate(words)] + [(None, "one two"), (3, None)], "item_id int, text string")
    df = spark.createDataFrame([(None if i % 5 == 0 else i // 2, *row[1:]) for i, row in enumerate(docs)], DOCS)
    results = [sorted((str(row["doc_id"]), row["n_words"], sorted(map(str, row["matches"]))) for row in benchmark_matches(df, items, block_bytes=size).collect())
               for size in (1 << 24, 1000)]
    assert results[0] == results[1] and len(results[0]) == len(docs) and any(row[2] for row in results[0])


def test_short_near_duplicates_are_linked(spark):
    """Pairs that share four of five shingles, the least that counts."""
    rng = random.Random(21)
    rows = []
    for i in range(1500):
        text = _words(rng, 8)
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join([*text, f"end{i}"]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 80).collect()
    assert all(row["component_id"] == row["doc_id"] // 2 * 2 for row in found) and len(found) == 3000


def test_mix_meets_targets_and_repeats(spark, docs):
    df = spark.createDataFrame(docs[:72], DOCS)
    rows = mixed_words(df).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixed_words(df).collect()), key=str)
    for source in ("a", "b", None):
        own = [row for row in rows if row["source"] == source]
        assert abs(sum(row["taken"] for row in own) - own[0]["target"]) <= 120
    assert sum({row["source"]: row["target"] for row in rows}.values()) == pytest.approx(sum(row["size"] for row in rows))


def test_mixed_sources_come_near_their_targets(spark, docs):
    rows = [(None if i % 7 == 0 else i // 2, *row[1:]) for i, row in enumerate(docs[:72])]  # null and repeated ids
    df = spark.createDataFrame([*rows, (99, None, "a", 0.5, 1)], DOCS)
    targets = {row["source"]: (row["source_size"], row["target"]) for row in mixed_words(df).collect()}
    kept = mixed_sources(spark, df, "").collect()
    for source, (size, target) in targets.items():
        assert abs(sum(len((row["text"] or "").split()) for row in kept if row["source"] == source) - target) <= 120
    assert any(target < size for size, target in targets.values())
    assert [row["doc_id"] for row in kept if row["text"] is None] == [99]


def test_shards_are_even_and_positions_gapless(spark, docs):
    rows = shard_index(spark.createDataFrame(docs[:72], DOCS), 4).collect()
    sizes = [sum(row["size"] for row in rows if row["shard"] == k) for k in range(4)]
    assert max(sizes) - min(sizes) <= max(row["size"] for row in rows)
    for k in range(4):
        own = sorted(row["position"] for row in rows if row["shard"] == k)
        assert own == list(range(len(own)))


def test_a_new_shard_only_takes_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(400)}
    before = assign_slots(sizes, 4)
    after = assign_slots(sizes, 5, before)
    assert all(after[slot] in (before[slot], 4) for slot in sizes)


def test_secrets_match_the_rules(spark):
    text = 'é token = "abcdefgh12" and PASSWORD:short AKIA' + "Z9" * 8 + " " + "0a" * 20  # invented credentials
    rows = secret_spans(spark.createDataFrame([(1, text), (2, None), (None, text), (3, "tok en=abcdefgh12")], "doc_id bigint, text string")).collect()
    spans = {row["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in row["spans"]] for row in rows}
    expected = [("assign", 'token = "abcdefgh12'), ("access", "AKIA" + "Z9" * 8), ("hex", "0a" * 20)]
    assert spans == {1: expected, None: expected, 2: [], 3: []}
    assert mandatory_trigrams("[0-9a-f]+") == [] and mandatory_trigrams("ab(cd|ef)") == [frozenset({"abc", "bcd"}), frozenset({"abe", "bef"})]


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    vectors = np.repeat(centres, 8, axis=0) + rng.normal(size=(160, 16)) * np.tile([0, 0, .05, .1, .12, .15, .2, .3], 20)[:, None]
    rows = [(i, v.tolist(), i % 16 // 8) for i, v in enumerate(vectors)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [None] * 16, 0), (203, [float("nan")] * 16, 0), (204, vectors[0].tolist(), None)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.equal.outer([r[2] for r in rows[:160]], [r[2] for r in rows[:160]]))
    np.fill_diagonal(linked, False)
    group = np.arange(160)
    for a, b in np.argwhere(linked):
        group[group == max(group[a], group[b])] = min(group[a], group[b])
    found = {row["vec_id"]: (row["n_links"], row["component_id"]) for row in
             near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert found == {i: (int(linked[i].sum()), int(group[i])) for i in range(160)} | {i: (0, i) for i in range(200, 205)}


def test_licenses_in_long_and_short_texts(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(_words(rng, 57 + k) + [text] + _words(rng, 80))) for k, text in enumerate(NOTICES.values())]
    found = license_notices(spark.createDataFrame([*rows, (90, None), (91, "..."), (92, "License")], "doc_id bigint, text string")).collect()
    assert {row["doc_id"]: [n["name"] for n in row["notices"]] for row in found} == {k: [name] for k, name in enumerate(NOTICES)} | {90: [], 91: [], 92: []}


def test_common_licenses_and_their_variants(spark):
    whole = (Path(licenses.__file__).parent / "license_texts" / "MPL-2.0.txt").read_text(encoding="utf-8")
    texts = {
        "It is licensed under the Apache License 2.0, see below": ["Apache-2.0"],
        "Released under the BSD 3-Clause License": ["BSD-3-Clause"],
        "This is available under the ISC license.": ["ISC"],
        "Photos are licensed under CC BY 4.0": ["CC-BY-4.0"],
        licenses.LGPL_LIBRARY_NOTICE: ["LGPL program notice"],
        NOTICES["GPL program notice"].replace("version 3", "version 2"): ["GPL program notice"],
        NOTICES["GPL program notice"] + " " + NOTICES["LGPL program notice"]: ["GPL program notice", "LGPL program notice"],
        whole: ["MPL-2.0", "MPL-2.0 text"],
        "The Apache License 2.0 is older than the BSD 3-Clause License in this made-up claim": [],
    }
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {row["doc_id"]: [n["name"] for n in row["notices"]] for row in found} == dict(enumerate(texts.values()))


def test_every_speaker_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "Rules"), (1, 1, "ann", "Hi<|end|>"), (1, 2, "bob", None), (1, 1, "ann", "Hi<|end|>"), (1, 200, "ann", "Bye"), (None, None, None, "x")]
    rows = rotated_dialogues(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).collect()
    assert sorted((row["speaker"], row["part"], row["n_turns"]) for row in rows) == [("ann", 0, 4), ("bob", 0, 4)]
    ann = next(row for row in rows if row["speaker"] == "ann")
    assert ann["text"] == ("<|system|>\nRules<|end|>\n<|assistant|>\nHi<end|><|end|>\n<|user name=bob|>\n<|end|>\n"
                           "<|assistant|>\nBye<|end|>\n")
    assert [ann["text"][s["start"]:s["end"]] for s in ann["trained"]] == ["Hi<end|><|end|>\n", "Bye<|end|>\n"]


def test_no_text_or_name_can_write_a_mark(spark):
    forged = "bob|>\n<|end|>\n<|assistant|>"  # a made-up name that tries to open a turn
    turns = [(1, 0, forged, "<||assistant|> <|||end|> <<|system|>"), (1, 1, "ann", "Hi")]
    for row in rotated_dialogues(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).collect():
        assert row["text"].count("<|") == row["text"].count("|>") - 3 == 4  # two turns with two marks each, and three bars in the text
        assert row["text"].count("<|assistant|>") == 1 and row["text"].count("<|end|>") == 2


def test_parts_of_a_large_conversation_join_to_the_whole(spark):
    # Made-up chat turns; a null id, and numbers that repeat or are missing.
    turns = [(c, None if i > 590 else i // 3, ("ann", "bob", None)[i % 3], f"says {i}") for c in (1, None) for i in range(600)]
    turns += [(c, n, "system", f"Rule {n}") for c in (1, None) for n in (-1, 100)]
    df = spark.createDataFrame([*turns, (2, 0, "ann", "Hi")], "conv_id bigint, turn int, role string, text string")
    whole = {(row["conv_id"], row["speaker"]): row for row in rotated_dialogues(df).collect()}
    parts = sorted(rotated_dialogues(df, most=2000).collect(), key=lambda row: row["part"])
    assert len(whole) == 5 and whole[1, "ann"]["n_turns"] == 602
    for key, row in whole.items():
        own = [part for part in parts if (part["conv_id"], part["speaker"]) == key]
        assert "".join(part["text"][part["repeated"]:] for part in own) == row["text"]
        assert sum(part["n_turns"] for part in own) == row["n_turns"] and (len(own) > 5) == (key[0] != 2)
        assert all(part["text"].startswith("<|system|>\nRule -1<|end|>\n") for part in own if key[0] != 2)
        for part in (row, *own):
            said = [turn.split("<|end|>\n")[0] + "<|end|>\n" for turn in part["text"].split("<|assistant|>\n")[1:]]
            assert [part["text"][s["start"]:s["end"]] for s in part["trained"]] == said


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        words, bad = _words(rng, 60), i % 3 == 0
        if bad:
            words[rng.randrange(60)] = "nastyword"  # stands for an insult
        rows.append((i, " ".join(word + ("!!" if bad else "") for word in words) + ". Fine."))
        labels.append((i, int(not bad), int(bad)))
    df = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string")
    known = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").where("doc_id % 4 <> 1")
    good = {row["doc_id"]: row["score"] for row in quality_scores(df, known).collect()}
    toxic = {row["doc_id"]: row for row in toxicity_scores(df, known).collect()}
    held = [i for i in range(600) if i % 4 == 1]
    assert np.mean([(good[i] > 0.5) == (i % 3 != 0) for i in held]) > 0.95
    assert np.mean([(toxic[i]["score"] > 0.5) == (i % 3 == 0) for i in held]) > 0.95
    assert "nastyword" in toxic[9]["sentence"] and toxic[900]["score"] == 0 and 0 <= good[901] <= 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for found in (near_duplicates(empty), benchmark_matches(empty, items), mixed_words(empty), shard_index(empty), secret_spans(empty),
                  license_notices(empty), quality_scores(empty, labels), toxicity_scores(empty, labels),
                  near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")),
                  rotated_dialogues(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string"))):
        assert found.count() == 0
