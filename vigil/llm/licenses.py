"""Finding licences in texts by their likeness to licence templates.

Text and templates are normalised to lower-case words without punctuation and
compared by the Dice coefficient of their word bigrams. A licence may stand
anywhere in a text, so each passage as long as the template is a candidate.
Bounds prune nearly all of them before they are compared: a passage can only be
as alike as the number of its bigrams that occur in the template allows, and a
text that is too short for a template is not compared with it at all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.license_texts import TEMPLATES
from vigil.llm.words import bounded_batches

_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
FINDS = "doc_id long, license string, dice double, first_word int, n_words int"


def words_of(text: str) -> list[str]:
    """Words in lower case; punctuation and underscores only separate, but for points within numbers."""
    return _WORD.findall(text.lower())


def dice(a: Counter, b: Counter) -> float:
    """Twice the shared bigrams over the bigrams of both, with repeats."""
    total = a.total() + b.total()
    return 2 * (a & b).total() / total if total else 0.0


def bigrams(words: Sequence) -> Counter:
    return Counter(zip(words, words[1:], strict=False))


@dataclass(frozen=True)
class _Template:
    name: str
    size: int
    bigrams: Counter
    pairs: np.ndarray  # whether a pair of known words is one of its bigrams


class Scanner:
    """Templates over a vocabulary of their words; other words are all 0."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float):
        split = [(name, words_of(text)) for name, text in templates]
        self.codes = {w: k + 1 for k, w in enumerate(sorted({w for _, words in split for w in words}))}
        self.threshold = threshold
        self.width = len(self.codes) + 1
        self.any = np.zeros(self.width**2, bool)
        self.templates = []
        for name, words in split:
            coded = [self.codes[w] for w in words]
            pairs = np.zeros(self.width**2, bool)
            pairs[[a * self.width + b for a, b in zip(coded, coded[1:], strict=False)]] = True
            self.any |= pairs
            self.templates.append(_Template(name, len(words), bigrams(coded), pairs))

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, coefficient, first word, words) of the best passage for each licence that is alike enough."""
        words = words_of(text)
        codes = np.fromiter(map(self.codes.get, words, [0] * len(words)), np.int64, len(words))
        pairs = codes[:-1] * self.width + codes[1:]
        hits = np.flatnonzero(self.any[pairs]) if len(pairs) else pairs
        found: dict[str, tuple[float, int, int]] = {}  # coefficient, start below 0, words
        if not len(hits):
            return []
        near = pairs[hits]
        for template in self.templates:
            size = min(template.size, len(words))
            # Dice is at most 2 s / (s + t) for a passage with s of the template's t bigrams.
            least = self.threshold * (size + template.size - 2) / 2
            if size - 1 < least or len(hits) < least:
                continue
            own = hits[template.pairs[near]]
            if len(own) < least:
                continue
            # A passage is taken to begin with a bigram of the template, or as late as the text allows.
            starts = np.unique(np.minimum(own, len(words) - size))
            inside = np.searchsorted(own, starts + size - 1) - np.searchsorted(own, starts)
            for start in starts[inside >= least].tolist():
                value = dice(bigrams(codes[start:start + size].tolist()), template.bigrams)
                if value >= self.threshold:
                    found[template.name] = max(found.get(template.name, (0.0, 0, 0)), (value, -start, size))
        # Licences resemble each other: a passage names the one that it is most like.
        named: list[tuple[str, float, int, int]] = []
        for name, (value, start, size) in sorted(found.items(), key=lambda item: (item[1], item[0]), reverse=True):
            if all(-start + size <= at or at + length <= -start for *_, at, length in named):
                named.append((name, value, -start, size))
        return sorted(named)


def find_licenses(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  threshold: float = 0.8) -> DataFrame:
    """The licences in each whole text of ``documents`` (``doc_id``, ``text``).

    Returns a row per document and licence: ``license``, ``dice`` (the
    coefficient of its best passage, ``threshold`` at least), ``first_word`` (from
    0) and ``n_words``. Of passages that are equally alike, the first counts; where
    passages of several licences overlap, only the most alike is reported. A
    document without a licence, also one with a null or empty text, has one row
    with nulls. Repeated rows are reported as often as they occur; other columns
    are ignored.
    """
    scanner = Scanner(templates, threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            rows = [(i, *found) for i, t in zip(ids, texts, strict=True)
                    for found in (scanner.scan(t or "") or [(None, None, None, None)])]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()]
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "license", "dice", "first_word", "n_words"])

    return bounded_batches(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))).mapInArrow(run, FINDS)
