"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but toxicity sits in sentences.  A document is
toxic if any of its sentences is: with sentence probabilities ``p`` its own is
``1 - product(1 - p)`` (noisy-or).  A sentence is scored by the words it holds and
by their first four and five bytes, which cover inflected and compound
forms.  Fitting the document probabilities to the labels leaves the blame with
the sentences, and the worst one of every document is returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.llm.numeric import labelled_sample, sigmoid
from segwise.llm.words import LETTER_WORDS, mix, text_chunks

PLACES = 1 << 18  # weights, shared by hash
BEGINNINGS = (4, 5)
SAMPLE_ROWS = 8_000  # labelled documents that the weights are fitted on, at most
EPOCHS, RATE, DECAY = 200, 0.2, 2e-5
SURE = 3.0  # standard errors by which a word's share of toxic documents must differ to count

_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[list(b".!?\n")] = True


class Sentences:
    """Sentences of a group of texts and the weight places of their words."""

    def __init__(self, texts: list[bytes | None]):
        self.buffer, starts, ends, first = LETTER_WORDS.spans(texts)
        kinds = LETTER_WORDS.hashes(self.buffer, starts, ends, *(np.minimum(ends, starts + n) for n in BEGINNINGS))
        self.places = np.stack([mix(hashes + np.uint64(k)) % np.uint64(PLACES) for k, hashes in enumerate(kinds)],
                               axis=1).astype(np.int32)
        cuts = np.cumsum(_ENDS_SENTENCE[self.buffer])[starts]
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (np.diff(cuts) != 0) | (np.diff(text) != 0)
        self.first = np.flatnonzero(new)  # first word of each sentence
        self.text = text[self.first]
        self.start, self.end = starts[self.first], ends[np.append(self.first[1:], len(starts))[:len(self.first)] - 1]

    def odds(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.add.reduceat(weights[self.places].sum(axis=1), self.first) + bias if len(self.first) else np.zeros(0)


def fit_weights(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias from labelled documents: the places of each word's weights, and the words of each sentence.

    Only words that are clearly more or less common in toxic documents count;
    the rest is left out before the arrays of all documents are built.
    """
    seen, toxic = np.zeros(PLACES), np.zeros(PLACES)
    for (places, _), label in zip(documents, labels):
        used = np.unique(places)
        seen[used] += 1
        toxic[used] += label
    share = labels.mean()
    weights = np.log((toxic + 2 * share) / (seen - toxic + 2 * (1 - share)) * (1 - share) / share)
    weights[(np.abs(toxic - seen * share) < SURE * np.sqrt(seen * share * (1 - share))) | (seen == 0)] = 0

    parts, sentences, before = [], [], 0
    for places, lengths in documents:
        counts = weights[places] != 0
        sentence = np.repeat(np.arange(before, before + len(lengths)), lengths)
        parts.append(places[counts])
        sentences.append(np.repeat(sentence, counts.sum(axis=1)))
        before += len(lengths)
    places, of = np.concatenate(parts), np.concatenate(sentences)
    document = np.repeat(np.arange(len(labels)), [len(lengths) for _, lengths in documents])

    slopes = np.zeros(PLACES)
    bias, bias_slope = -7.0, 0.0
    for _ in range(EPOCHS):
        chance = sigmoid(np.bincount(of, weights[places], len(document)) + bias)
        none = np.exp(np.bincount(document, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(labels)))
        pull = np.where(labels > 0, none / np.maximum(1 - none, 1e-9), -1.0)[document] * chance / len(labels)
        slope = np.bincount(places, pull[of], PLACES) - DECAY * weights
        slopes += slope ** 2
        weights += RATE * slope / (np.sqrt(slopes) + 1e-8)
        bias_slope += pull.sum() ** 2
        bias += RATE * pull.sum() / (np.sqrt(bias_slope) + 1e-8)
    return weights.astype(np.float32), float(bias)


def _fitted(sample: DataFrame) -> tuple[np.ndarray, float] | None:
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for texts in text_chunks(batch["text"]):
                parts = Sentences(texts)
                cuts = np.append(parts.first, len(parts.places))
                of_text = np.searchsorted(parts.text, np.arange(len(texts) + 1))
                for start, end in zip(of_text[:-1], of_text[1:]):
                    found.append((parts.places[cuts[start]:cuts[end]].tobytes(), np.diff(cuts[start:end + 1]).astype(np.int32).tobytes()))
            yield pd.DataFrame({"places": [x[0] for x in found], "lengths": [x[1] for x in found], "label": batch["label"]})

    rows = sample.mapInPandas(features, "places binary, lengths binary, label int").collect()
    rows.sort()  # tasks end in any order
    labels = np.array([row["label"] for row in rows], dtype=np.float64)
    if not 0 < labels.sum() < len(labels):
        return None
    return fit_weights([(np.frombuffer(row["places"], dtype=np.int32).reshape(-1, 1 + len(BEGINNINGS)), np.frombuffer(row["lengths"], dtype=np.int32))
                        for row in rows], labels)


def toxicity_scores(documents: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Probability that a document is toxic, as ``labels`` (doc_id, ``label`` 0 or 1) mark it, and its worst sentence.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``score``, ``sentence`` and ``sentence_score`` for every
    row.  Texts without words score 0 and have no sentence.  Labels other than 0
    and 1 are ignored; unless both occur, every score is 0.
    """
    fitted = _fitted(labelled_sample(documents, labels, label, sample_rows))
    model = documents.sparkSession.sparkContext.broadcast(fitted)

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for texts in text_chunks(batch["text"]):
                parts = Sentences(texts)
                chance = sigmoid(parts.odds(*model.value).astype(np.float64)) if model.value else np.zeros(len(parts.first))
                score = 1 - np.exp(np.bincount(parts.text, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(texts)))
                order = np.lexsort((np.arange(len(chance)), -chance, parts.text))
                worst = np.full(len(texts), -1)
                top = order[np.searchsorted(parts.text[order], np.unique(parts.text))]
                worst[parts.text[top]] = top
                for i, k in enumerate(worst):
                    text = bytes(parts.buffer[parts.start[k]:parts.end[k]]).decode("utf-8", "replace") if k >= 0 else None
                    found.append((score[i], text, chance[k] if k >= 0 else None))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [x[0] for x in found], "sentence": [x[1] for x in found],
                                "sentence_score": pd.array([x[2] for x in found], dtype="Float64")})

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInPandas(
        scores, "doc_id bigint, score double, sentence string, sentence_score double")
