"""Packing tokenized documents into training sequences by the sum-of-squares rule.

Windows of ``length`` tokens are filled online. A document fills whole windows
first; its rest goes to the open window whose new fill level leaves the least
sum of squared counts of partly filled windows. An array holds how many open
windows there are at each level, so a placement looks at levels, not windows.
The rule keeps the levels varied, so nearly every rest finds a window that it
completes.

Tasks pack their own documents in one pass over the text, without a shuffle.
What is still open at the end of a task, or when too many windows are open, is
settled: the emptiest windows are cut up to complete the fullest, so at most one
window per task needs padding.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from vigil.llm.words import LOWER, bounded_batches

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordIds(dict):
    """The token ids of words, as little-endian unsigned 32-bit numbers.

    For tokenizers that ignore case and white space and never join tokens across
    it: a text's ids are then those of its words in a row. ``most`` bounds the
    memory: beyond it words become old, and old ones that are not met again go.
    """

    BREAK = "\x01"

    def __init__(self, path: str, most: int = 500_000):
        super().__init__()
        self.tokenizer, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.most = most
        self.old: dict[bytes, bytes] = {}
        self.break_ids = self._encode(self.tokenizer, [self.BREAK])[0]
        # Words of the letters a to z end with a token marked for it. Where the tokenizer takes them as they are,
        # splitting at white space does for them.
        letters = "abcdefghijklmnopqrstuvwxyz"
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if (normalizer and splitter and normalizer.normalize_str(letters) == letters
                and [piece for piece, _ in splitter.pre_tokenize_str(f"{letters} {letters}")] == [letters] * 2):
            self.plain.normalizer, self.plain.pre_tokenizer = None, WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    @staticmethod
    def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: Iterable[bytes]) -> None:
        """Add ``words``. Many at a time are one text, as every call to the tokenizer costs; breaks part odd words."""
        mark, plain, joined, alone = self.BREAK.encode(), [], [], []
        for word in words:
            (plain if word.isalpha() else alone if mark in word or len(self.break_ids) != 1 else joined).append(word)
        for first in range(0, len(plain), 1000):
            part = plain[first:first + 1000]
            ids = np.array(self._encode(self.plain, [b" ".join(part).decode()])[0], "<u4")
            last = np.flatnonzero(self.ends[ids]) + 1
            if len(last) == len(part):
                data, start = ids.tobytes(), 0
                for word, end in zip(part, (4 * last).tolist(), strict=True):
                    self[word] = data[start:end]
                    start = end
            else:
                alone += part
        for first in range(0, len(joined), 1000):
            part = joined[first:first + 1000]
            text = b"".join(word + b" " + mark + b" " for word in part).decode("utf-8", "replace")
            ids = np.array(self._encode(self.tokenizer, [text])[0], "<u4")
            data, start = ids.tobytes(), 0
            for word, end in zip(part, np.flatnonzero(ids == self.break_ids[0]).tolist(), strict=True):
                self[word] = data[4 * start:4 * end]
                start = end + 1
        for word, ids in zip(alone, self._encode(self.tokenizer, [w.decode("utf-8", "replace") for w in alone]), strict=True):
            self[word] = np.array(ids, "<u4").tobytes()

    def _unknown(self, words: Iterable[bytes]) -> set[bytes]:
        """Those of ``words`` to learn; old ones are taken over."""
        unknown = set(filterfalse(self.__contains__, words))
        again = unknown & self.old.keys()
        self.update((word, self.old[word]) for word in again)
        return unknown - again

    def of(self, texts: list[bytes]) -> list[bytes]:
        # Names of special tokens are told from other text by their case.
        split = [(t if b"<|" in t else t.translate(LOWER)).split() for t in texts]
        if len(self) > self.most:
            self.old = dict(self)
            self.clear()
        new = self._unknown(chain.from_iterable(split))
        # Full stops and commas after a letter are tokens of their own.
        ends = {w: core for w in new if (core := w.rstrip(b".,")) != w and core[-1:].isalnum()}
        parts = {ends.get(w, w) for w in new}.union(w[len(c):] for w, c in ends.items())
        self._learn(self._unknown(parts))
        for word, core in ends.items():
            self[word] = self[core] + self[word[len(core):]]
        return [b"".join(map(self.__getitem__, words)) for words in split]


_KNOWN: dict[str, WordIds] = {}  # kept from task to task of a Python worker


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:4 * tokens], self.doc_tokens),
                Piece(self.doc_id, self.start + tokens, self.ids[4 * tokens:], self.doc_tokens))


@dataclass
class Packer:
    """Open windows by fill level; ``add`` and ``settle`` return windows that are complete."""

    length: int
    most_open: int = 4096
    levels: np.ndarray = field(init=False)
    windows: dict[int, list[list[Piece]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.levels = np.zeros(self.length + 1, np.int64)

    def _level(self, size: int) -> int:
        """The level to place ``size`` tokens on; 0 opens a window. Ties go to the fullest window."""
        before, after = self.levels[:self.length - size + 1], self.levels[size:]
        change = np.where(before > 0, after - before + 1, np.iinfo(np.int64).max)
        change[0] = after[0]
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, piece: Piece) -> list[list[Piece]]:
        done = []
        while len(piece) >= self.length:
            full, piece = piece.cut(self.length)
            done.append([full])
        if len(piece):
            level = self._level(len(piece))
            window = self.windows[level].pop() if level else []
            self.levels[level] -= bool(level)
            window.append(piece)
            level += len(piece)
            if level == self.length:
                done.append(window)
            else:
                self.windows.setdefault(level, []).append(window)
                self.levels[level] += 1
        if self.levels.sum() > self.most_open:
            *settled, last = self.settle()
            done += settled
            rest = sum(map(len, last))
            if rest == self.length:
                done.append(last)
            else:
                self.windows, self.levels[rest] = {rest: [last]}, 1
        return done

    def settle(self) -> list[list[Piece]]:
        """Close all windows. All but the last are full: the emptiest are cut up to complete the others."""
        kept = [w for level in sorted(self.windows, reverse=True) for w in self.windows[level]]
        for window in list(kept):
            room = self.length - sum(map(len, window))
            while room and kept[-1] is not window:
                piece = kept[-1].pop()
                if len(piece) > room:
                    rest, piece = piece.cut(len(piece) - room)
                    kept[-1].append(rest)
                window.append(piece)
                room -= len(piece)
                if not kept[-1]:
                    kept.pop()
            if kept[-1] is window:
                break
        self.windows = {}
        self.levels[:] = 0
        return kept


def pack(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document of ``documents`` (``doc_id``, ``text``) into sequences of ``length`` tokens.

    ``tokenizer`` is a tokenizer file that all machines see, or the name of one
    sent with ``addFile``. Each document's ids are followed by ``end_id``. Returns
    a row per piece of a document: ``start`` (its tokens before the piece),
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Pieces of a sequence follow each other without
    gaps; only the last sequence of a task may be short.

    A null or empty text is the end token alone. Repeated rows are packed as
    often as they occur, null ids included; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer if posixpath.isabs(tokenizer) else SparkFiles.get(tokenizer)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks are the parallelism
        if path not in _KNOWN:
            _KNOWN[path] = WordIds(path)
        known = _KNOWN[path]
        end = np.array([end_id], "<u4").tobytes()
        packer = Packer(length)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple[Piece, int, int]] = []

        def take(windows: list[list[Piece]]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for piece in window:
                    rows.append((piece, sequence, offset))
                    offset += len(piece)
                sequence += 1

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array([p.doc_id for p, *_ in rows], pa.int64()), pa.array([p.start for p, *_ in rows], pa.int64()),
                 pa.array([p.ids for p, *_ in rows], pa.binary()),
                 pa.array([p.doc_tokens for p, *_ in rows], pa.int64()),
                 pa.array([s for _, s, _ in rows], pa.int64()), pa.array([o for *_, o in rows], pa.int64())],
                names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
            rows.clear()
            return batch

        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [t or b"" for t in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), known.of(texts), strict=True):
                    ids += end
                    take(packer.add(Piece(doc_id, 0, ids, len(ids) // 4)))
                yield flush()
        take(packer.settle())
        yield flush()

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return bounded_batches(texts).mapInArrow(run, PIECES)
