"""Quality scores from random-indexing word vectors and a small neural network.

Every word, and every word form (capitals, final punctuation, repetition), has a
sparse random index vector.  One pass over the corpus adds up the index vectors
of the neighbours of each word: its word vector.  A document is the mean of the
vectors of its words and forms.  A network of two layers, fitted on labelled
documents, maps it to a probability that is calibrated by a temperature on
documents the network was not fitted on.

Words share 16384 vector places by their hash, so the vectors take 2 MB however
large the corpus and its vocabulary are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.llm.numeric import labelled_sample, sigmoid, slices, sum_by_text, summed, wide_tasks
from segwise.llm.words import WHITE_SPACE_WORDS, mix, text_chunks

PLACES, DIMENSIONS, NONZERO = 1 << 14, 32, 2
SAMPLE_ROWS = 20_000  # labelled documents that the network is fitted on, at most
HIDDEN, EPOCHS, BATCH, RATE = 32, 40, 128, 0.003

_random = np.random.default_rng(11)
_AT = _random.integers(0, DIMENSIONS, (PLACES, NONZERO))
_SIGN = _random.choice([-1.0, 1.0], (PLACES, NONZERO))

_KIND = np.zeros(256, dtype=np.uint64)  # what a final character says about a word: itself, if it is ASCII punctuation
for _c in range(33, 127):
    if not chr(_c).isalnum():
        _KIND[_c] = _c
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True


def _words_and_forms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vector places of each word and of its form, and the first word of each text."""
    buffer, starts, ends, first = WHITE_SPACE_WORDS.spans(texts)
    words = WHITE_SPACE_WORDS.hashes(buffer, starts, ends)[0]
    capitals = np.concatenate(([0], np.cumsum(_CAPITAL[buffer])))
    capitals = np.minimum(capitals[ends] - capitals[starts], 2).astype(np.uint64)
    before = np.where(ends - starts > 1, _KIND[buffer[ends - 2]], np.uint64(0))
    again = np.concatenate(([False], words[1:] == words[:-1]))[:len(words)].astype(np.uint64)
    forms = (((_KIND[buffer[ends - 1]] << np.uint64(8)) | before) << np.uint64(4)) | (capitals << np.uint64(1)) | again
    place = lambda hashes: (hashes % np.uint64(PLACES)).astype(np.int64)
    return place(words), place(mix(forms + np.uint64(1))), first


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Vectors (place, dimension) of all words and forms, from their neighbours in all texts."""

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(PLACES * DIMENSIONS)

        def add(targets: np.ndarray, neighbours: np.ndarray) -> None:
            for k in range(NONZERO):
                total[:] += np.bincount(targets * DIMENSIONS + _AT[neighbours, k], _SIGN[neighbours, k], len(total))

        for batch in batches:
            for texts in text_chunks(batch["text"]):
                words, forms, first = _words_and_forms(texts)
                inner = np.ones(len(words), dtype=bool)  # words that follow another one of their text
                inner[first[:-1][first[:-1] < len(words)]] = False
                later = np.flatnonzero(inner)
                add(np.concatenate([words, words[later], words[later - 1], forms[later], forms[later - 1]]),
                    np.concatenate([forms, words[later - 1], words[later], forms[later - 1], forms[later]]))
        yield slices(total)

    texts = wide_tasks(documents.select(F.col("text").cast("binary").alias("text")).where("text is not null"))
    vectors = summed(texts.mapInPandas(contexts, "slice int, numbers binary"), PLACES * DIMENSIONS).reshape(PLACES, DIMENSIONS)
    return (vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True) + 1)).astype(np.float32)


def document_vectors(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean vectors of the words and of the forms of each text, and the logarithm of its length."""
    words, forms, first = _words_and_forms(texts)
    count = np.diff(first)[:, None]
    pooled = [sum_by_text(vectors[places], first) / np.maximum(count, 1) for places in (words, forms)]
    return np.concatenate([*pooled, np.log1p(count)], axis=1)


@dataclass
class Network:
    """Two layers over standardised document vectors; ``temperature`` divides the output."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def output(self, features: np.ndarray) -> np.ndarray:
        weights, bias, out, out_bias = self.layers
        return (np.tanh((features - self.centre) / self.spread @ weights + bias) @ out + out_bias)[:, 0]

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.output(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 3) -> Network:
    """Fit on four fifths of the rows with Adam; calibrate the temperature on the rest."""
    random = np.random.default_rng(seed)
    features, labels = features.astype(np.float64), labels.astype(np.float64)
    rows = random.permutation(len(labels))
    held, rows = rows[:len(rows) // 5], rows[len(rows) // 5:]
    net = Network(features[rows].mean(axis=0), features[rows].std(axis=0) + 1e-3,
                  [random.normal(0, features.shape[1] ** -0.5, (features.shape[1], HIDDEN)), np.zeros(HIDDEN),
                   random.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)), np.zeros(1)])
    means = [(np.zeros_like(x), np.zeros_like(x)) for x in net.layers]
    step = 0
    for _ in range(EPOCHS):
        random.shuffle(rows)
        for start in range(0, len(rows), BATCH):
            own = rows[start:start + BATCH]
            x = (features[own] - net.centre) / net.spread
            hidden = np.tanh(x @ net.layers[0] + net.layers[1])
            error = (sigmoid(hidden @ net.layers[2] + net.layers[3]) - labels[own][:, None]) / len(own)
            back = error @ net.layers[2].T * (1 - hidden ** 2)
            step += 1
            for layer, (mean, square), slope in zip(net.layers, means, (x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                layer -= RATE * ((mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8) + 1e-3 * layer)
    if len(held):
        output = net.output(features[held])
        loss = lambda t: np.logaddexp(0, np.where(labels[held] > 0, -output, output) / t).mean()
        net.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return net


def quality_scores(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Probability that a document is of good quality, as ``labels`` (doc_id, ``label`` 0 or 1) mark it.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id`` and ``score`` for every row.  Null and empty texts are
    scored like a text of no words.  Labels other than 0 and 1 are ignored;
    without any label every score is 0.5.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [document_vectors(texts, shared.value[0]).astype(np.float32) for texts in text_chunks(batch["text"])]
            yield pd.DataFrame({"features": [row.tobytes() for part in vectors for row in part], "label": batch["label"]})

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, network = model.value
        for batch in batches:
            found = [network(document_vectors(texts, vectors)) if network else np.full(len(texts), 0.5) for texts in text_chunks(batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.concatenate(found) if found else []})

    context = documents.sparkSession.sparkContext
    vectors = word_vectors(documents)
    shared = context.broadcast((vectors,))
    known = labelled_sample(documents, labels, label, sample_rows).mapInPandas(examples, "features binary, label int").collect()
    known.sort()  # tasks end in any order
    network = fit_network(np.stack([np.frombuffer(row[0], dtype=np.float32) for row in known]), np.array([row[1] for row in known])) if known else None
    model = context.broadcast((vectors, network))
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInPandas(
        scores, "doc_id bigint, score double")
