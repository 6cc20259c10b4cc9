"""Words and shingles of whole texts, for tasks that work on Arrow batches.

A word is a maximal run of characters other than space and U+0009 to U+000D.
Splitting the UTF-8 form with ``bytes.split`` gives exactly these words, also
beside Unicode white space, which belongs to words here.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """64-bit hashes of words, remembered for frequent words.

    ``most`` bounds the memory: beyond it the table starts anew, which costs
    time only.
    """

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        h = self[word] = xxhash.xxh64_intdigest(word)
        return h

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order is as good as random."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """A hash for each window of ``width`` successive word hashes."""
    n = len(h) - width + 1
    out = h[:n].copy()
    for k in range(1, width):
        out *= _STEP
        out += h[k:k + n]
    return mixed(out)


def shingle_set(h: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; a shorter text is one shingle, no words none."""
    if len(h) >= width:
        return np.unique(window_hashes(h, width))
    if len(h) == 0:
        return h
    return mixed(window_hashes(h, len(h)) + np.uint64(len(h)))


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bounded_batches(texts: DataFrame, most: str = "32m") -> DataFrame:
    """``texts`` as they are, after limiting how many bytes reach a Python worker at once in this session.

    By rows alone, a batch of very long texts could outgrow the worker. A limit
    that the user has set stays.
    """
    conf = texts.sparkSession.conf
    if conf.get(BATCH_BYTES, None) is None:
        conf.set(BATCH_BYTES, most)
    return texts


def unused(documents: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``documents`` has such a column."""
    taken = {c.lower() for c in documents.columns}
    while name.lower() in taken:
        name += "_"
    return name
