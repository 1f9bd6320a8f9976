"""Word and shingle hashes of whole batches of texts, computed with NumPy.

Texts travel as UTF-8 bytes.  A word list is defined by the bytes that separate
words, so characters outside ASCII always belong to words.  A-Z count as a-z.

All words of a batch are hashed at once: a running sum of ``code(byte) *
P**position`` gives each word as the difference of two sums, which a
multiplication by ``P**-start`` makes independent of its place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
CHUNK_BYTES = 2_000_000  # texts are hashed in groups of about this size

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers = {factor: np.ones(1, dtype=np.uint64) for factor in (_FACTOR, _INVERSE)}
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.default_rng(8).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HALF = np.uint64(33)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    values = (values ^ (values >> _HALF)) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> _HALF)) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> _HALF)


def _power(factor: int, size: int) -> np.ndarray:
    """``factor ** 0 .. factor ** (size - 1)``, kept for the next call."""
    if len(_powers[factor]) < size:
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        _powers[factor] = np.multiply.accumulate(steps)
    return _powers[factor][:size]


class WordHasher:
    """Hashes the words between the given ASCII separators, with A-Z in lower case."""

    def __init__(self, separators: bytes):
        if b" "[0] not in separators:
            raise ValueError("a space must separate words")
        self.inside = np.ones(256, dtype=bool)
        self.inside[list(separators)] = False
        lower = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
        self.codes = np.where(self.inside, _CODES[lower], np.uint64(0))

    def spans(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(buffer, word starts, word ends, first word of each text and the total)."""
        texts = [text or b"" for text in texts]
        buffer = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
        edges = np.flatnonzero(np.diff(self.inside[buffer])) + 1
        starts, ends = edges[::2], edges[1::2]
        offsets = np.cumsum([1] + [len(text) + 1 for text in texts])
        return buffer, starts, ends, np.searchsorted(starts, offsets)

    def hashes(self, buffer: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """For each array of ends, hashes of the bytes from the starts to those ends."""
        total = np.cumsum(self.codes[buffer] * _power(_FACTOR, len(buffer)), dtype=np.uint64)
        before, back = total[starts - 1], _power(_INVERSE, len(buffer))[starts]
        return [mix((total[end - 1] - before) * back) for end in ends]

    def __call__(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the index of each text's first word (and the total)."""
        buffer, starts, ends, first = self.spans(texts)
        return self.hashes(buffer, starts, ends)[0], first


WHITE_SPACE_WORDS = WordHasher(b" \t\n\x0b\x0c\r")
# Letters, digits and everything outside ASCII.
LETTER_WORDS = WordHasher(bytes(c for c in range(128) if not chr(c).isalnum()))


def _combined(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words."""
    total = np.full(max(0, len(hashes) - size + 1), size, dtype=np.uint64)
    for i in range(size):
        total += mix(hashes[i:len(total) + i] ^ _PLACES[i]) * _PLACES[i]
    return mix(total)


def shingle_sets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of five words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes, first = WHITE_SPACE_WORDS(texts)
    runs = _combined(hashes, SHINGLE_WORDS)
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= SHINGLE_WORDS:
            own = np.sort(runs[start:end - SHINGLE_WORDS + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        else:
            yield _combined(hashes[start:end], end - start) if end > start else hashes[:0]


def chunks(rows: Iterable, weight, limit: int) -> Iterator[list]:
    """Group consecutive rows until their summed weight reaches ``limit``."""
    group, total = [], 0
    for row in rows:
        group.append(row)
        total += weight(row)
        if total >= limit:
            yield group
            group, total = [], 0
    if group:
        yield group


def text_chunks(texts: Iterable[bytes | None]) -> Iterator[list[bytes | None]]:
    """Groups of consecutive texts of about ``CHUNK_BYTES``; a longer text is a group of its own."""
    return chunks(texts, lambda text: len(text or b"") + 1, CHUNK_BYTES)
