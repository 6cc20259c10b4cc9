"""Dropping boilerplate lines: a fixed-depth tree of line templates, as used for logs.

A line is parsed by its number of tokens and its leading tokens, which name a
leaf of the tree; tokens with digits count as variable fields everywhere. Behind
the leading tokens, the line is cut into segments. Segments that recur in the
leaf are the constant part of a template, the others are variable fields. A line
whose constant part is large enough, and found in enough documents, is dropped,
if that part has enough words: tables of numbers and lines of source code are
alike in many documents too, but say something in each.

Copies of a document share all their lines and would look like boilerplate. So a
segment recurs only as often as the documents around it differ: each document
has a sketch that copies and near copies mostly share, and both the number of
sketches and their share of the documents must be high.

Only hashes move between tasks, and every count is summed before it moves. What
recurs is stored, so that its size is known when lines look it up: while it is
small, every task gets it all and no line moves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import WordHashes, bounded_batches, mixed, unused, window_hashes
from vigil.session import stored

_DIGIT = re.compile(rb"[0-9]")
_WORD = re.compile(rb"[A-Za-z\x80-\xff]{2,}[.,:;!?]?")  # in UTF-8


@dataclass(frozen=True)
class Template:
    """``depth``: leading tokens that name a leaf. ``constant``: the least share of a line's tokens that recurs, and
    ``words``: how many of them are words, made of letters alone but for a mark behind. ``documents``: how many different documents make a line boilerplate. ``differing``: the least share of
    different ones among the documents with it."""

    depth: int = 2
    segments: int = 4
    constant: float = 0.75
    words: int = 5
    documents: int = 10
    differing: float = 0.5


_LINES = ("doc_id long, line int, tokens int, lead_words int, sketch long, leaf long, parts array<long>, sizes array<int>, "
          "words array<int>")


class _Tokens(WordHashes):
    """Hashes of tokens, odd ones for words; every token with a digit has the hash of a variable field."""

    def __missing__(self, word: bytes) -> int:
        if _DIGIT.search(word) and word != b"0":
            h = self[word] = self[b"0"]
            return h
        h = self[word] = super().__missing__(word) & ~1 | bool(_WORD.fullmatch(word))
        return h


def _parse(ids: list[int], texts: list[bytes | None], hashes: _Tokens, template: Template) -> pa.RecordBatch:
    """The lines of some texts, all hashed at once: a span's hash is a difference of running sums."""
    owners, numbers, counts, words = [], [], [], []
    for k, text in enumerate(texts):
        for number, line in enumerate((text or b"").split(b"\n")):
            if own := line.split():
                owners.append(k)
                numbers.append(number)
                counts.append(len(own))
                words += own
    owner, count = np.array(owners, np.int64), np.array(counts, np.int64)
    start = np.cumsum(count) - count
    h = hashes.of(words)
    # A token counts with its place in the line, so equal spans of lines of equal length have equal sums.
    place = (np.arange(len(h)) - np.repeat(start, count)).astype(np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(h + mixed(place + np.uint64(1))))))
    lead = start + np.minimum(count, template.depth)
    leaf = mixed(sums[lead] - sums[start] + mixed(count.astype(np.uint64)))
    pieces = np.minimum(template.segments, start + count - lead)
    line = np.repeat(np.arange(len(count)), pieces)
    nth = np.arange(len(line)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin, end = (lead[line] + (nth + k) * (start + count - lead)[line] // pieces[line] for k in (0, 1))
    lists = pa.array(np.concatenate(([0], np.cumsum(pieces))), pa.int32())
    words_to = np.concatenate(([0], np.cumsum((h & np.uint64(1)).astype(np.int64))))
    return pa.RecordBatch.from_arrays(
        [pa.array([ids[k] for k in owners], pa.int64()), pa.array(numbers, pa.int32()), pa.array(count, pa.int32()),
         pa.array(words_to[lead] - words_to[start], pa.int32()), pa.array(_sketches(h, owner, count, len(texts))[owner].view(np.int64)), pa.array(leaf.view(np.int64)),
         pa.ListArray.from_arrays(lists, pa.array(mixed(sums[end] - sums[begin]).view(np.int64))),
         pa.ListArray.from_arrays(lists, pa.array(end - begin, pa.int32())),
         pa.ListArray.from_arrays(lists, pa.array(words_to[end] - words_to[begin], pa.int32()))],
        names=["doc_id", "line", "tokens", "lead_words", "sketch", "leaf", "parts", "sizes", "words"])


def _sketches(h: np.ndarray, owner: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """For each text the least hash of five successive tokens, or of one token in a text of fewer."""
    size = np.bincount(owner, count, texts).astype(np.int64)
    start = np.cumsum(size) - size
    out = np.zeros(texts, np.uint64)
    for width, chosen in ((5, np.flatnonzero(size >= 5)), (1, np.flatnonzero((size > 0) & (size < 5)))):
        if len(chosen):
            windows = np.append(window_hashes(h, width), np.uint64(2**64 - 1))
            edges = np.column_stack((start[chosen], start[chosen] + size[chosen] - width + 1)).ravel()
            out[chosen] = np.minimum.reduceat(windows, edges)[::2]
    return out


def parsed_lines(documents: DataFrame, template: Template) -> DataFrame:
    """A row per line with a word: its leaf, and the hashes and sizes of its segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Tokens()
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                yield _parse(*(c.to_pylist() for c in batch.slice(first, 500).columns), hashes, template)

    return bounded_batches(documents.select("doc_id", F.col("text").cast("binary").alias("text"))).mapInArrow(run, _LINES)


def _recurring(rows: DataFrame, keys: list[str], template: Template) -> DataFrame:
    """The ``keys`` found in enough documents that differ otherwise."""
    by_sketch = rows.groupBy(*keys, "sketch").agg(F.count(F.lit(1)).alias("n"))
    return by_sketch.groupBy(*keys).agg(F.count(F.lit(1)).alias("different"), F.sum("n").alias("n")).where(
        (F.col("different") >= template.documents) & (F.col("different") >= template.differing * F.col("n"))).select(*keys)


def boilerplate_lines(documents: DataFrame, template: Template = Template()) -> DataFrame:
    """(doc_id, line): the lines, numbered from 0, that follow a template found across documents."""
    lines = stored(parsed_lines(documents, template), "lines")
    # Few words in all: the line stays whatever recurs. A line repeated within a document counts once.
    wordy = lines.where(F.col("lead_words") + F.aggregate("words", F.lit(0), lambda n, x: n + x) >= template.words)
    once = wordy.groupBy("doc_id", "leaf", "sketch").agg(F.lit(1).alias("n"))
    near = stored(wordy.join(stored(_recurring(once, ["leaf"], template), "leaves"), "leaf"), "near")
    parts = near.select("doc_id", "line", "tokens", "lead_words", "leaf", "sketch",
                        F.posexplode(F.arrays_zip("parts", "sizes", "words")).alias("at", "part"))
    parts = parts.select("doc_id", "line", "tokens", "lead_words", "leaf", "sketch", "at", "part.*")
    known = stored(_recurring(parts.select("doc_id", "leaf", "at", "parts", "sketch").distinct(), ["leaf", "at", "parts"], template), "parts")
    constant = parts.join(known, ["leaf", "at", "parts"]).groupBy("doc_id", "line", "tokens", "lead_words").agg(
        F.sum("sizes").alias("n"), F.sum("words").alias("words"))
    return constant.where((F.col("n") + template.depth >= template.constant * F.col("tokens"))
                          & (F.col("words") + F.col("lead_words") >= template.words)).select("doc_id", "line")


def drop_boilerplate(documents: DataFrame, template: Template = Template()) -> DataFrame:
    """``documents`` without their boilerplate lines, with the number of them as ``dropped_lines``.

    All rows and other columns stay, also where no line is left and the text is
    empty. Null and empty texts stay as they are. Rows that share an id, repeated
    rows among them, lose the lines that any of them would; rows without an id
    keep theirs. A column ``dropped_lines`` of ``documents`` is replaced.
    """
    source = documents.where(F.col("doc_id").isNotNull())
    key, lines = unused(documents, "_id"), unused(documents, "_drops")
    drops = boilerplate_lines(source.select("doc_id", "text"), template).groupBy(F.col("doc_id").alias(key)).agg(
        F.collect_set("line").alias(lines))
    marked = documents.join(drops, F.col("doc_id") == F.col(key), "left")
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains(lines, k)), "\n")
    text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(kept).alias("text")
    return marked.select(*[text if c == "text" else c for c in documents.columns if c.lower() != "dropped_lines"],
                         F.coalesce(F.size(lines), F.lit(0)).alias("dropped_lines"))
