"""Collocations against plain counting over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from segwise.llm.collocations import cohesion, collocations

DOCS = "doc_id bigint, text string, lang string, phrase string, f int"  # the last two clash with inner names


def _counted(rows, least, top):
    found, counts, totals = [], Counter(), Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang in totals:
        ranked = []
        for (own, phrase), a in counts.items():
            if own != lang or len(phrase) < 2 or a < least:
                continue
            if len(phrase) == 2 and any(own == k[0] and phrase in (k[1][:2], k[1][1:]) and len(k[1]) == 3 and f >= least and 2 * f >= a for k, f in counts.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k, counts[lang, phrase[:k]], counts[lang, phrase[k:]])
                                 for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score) for i, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["the", "The", "of", "new", "york", "été", "x", "\U0001F600", "～", "a b"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(60)) for _ in range(60)]
    texts += ["under the terms of this license you may copy"] * 12 + [None, "", " . ", "one", "go go go go go go go go go go go go go go"]
    texts += [f"new york rare{i} of the x rare{i} rare{i}" for i in range(12)]
    return [(i, text, ("en", "fr", None)[i % 3 if i < 60 else 0], "x", 1) for i, text in enumerate(texts)]


@pytest.mark.parametrize("least, top", [(10, 2000), (3, 20)])
def test_phrases_match_plain_counting(spark, rows, least, top):
    found = collocations(spark.createDataFrame(rows, DOCS), least=least, top=top)
    assert sorted(tuple(row)[:8] for row in found.collect()) == _counted(rows, least, top)


def test_a_fixed_passage_is_one_path(spark, rows):
    found = {row["phrase"]: row["path"] for row in collocations(spark.createDataFrame(rows, DOCS)).where("lang = 'en'").collect()}
    assert found["this license you"] == found["license you may"] == "under the terms of this license you may copy"
    assert found["go go go"] == "go go go"


def test_scores_beyond_64_bits_are_exact(spark):
    df = spark.createDataFrame([(4_000_000_007, 4_000_000_009, 4_000_000_011)], "f bigint, l bigint, r bigint")
    assert df.select(cohesion("f", "l", "r")).first()[0] == 1_000_000 * 4_000_000_007 ** 2 // (4_000_000_009 * 4_000_000_011)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
