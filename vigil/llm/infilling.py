"""Fill-in-the-middle training texts: a text's middle moves to its end, so that a model learns to fill gaps.

A text is a row of units: runs of the letters A to Z in either case, and every
other character by itself. One match of ``(unit)*`` against the whole text keeps
the end of every repetition, which gives the number of units and both cuts at
once. Cuts and forms follow from a hash of the document's id, so every run gives
the same texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import bounded_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
_OTHER = regex.compile(r"[^A-Za-z]")
_SPAN = 1 << 20  # characters matched at once; a match of several million units would exceed what the library can hold
_MARKS = (PREFIX, SUFFIX, MIDDLE)


@dataclass(frozen=True)
class Rates:
    """In hundredths, ``infilled``: texts whose middle moves; ``suffix_first``: those of them that begin with the suffix."""

    infilled: int = 90
    suffix_first: int = 20
    seed: int = 1


def unit_ends(text: str) -> list[int]:
    """Where each unit of ``text`` ends. A very long text is matched in spans, each up to the end of a unit."""
    ends: list[int] = []
    start = 0
    while start < len(text):
        cut = _OTHER.search(text, start + _SPAN)
        stop = cut.end() if cut else len(text)
        ends += _UNITS.fullmatch(text, start, stop).ends(1)
        start = stop
    return ends


def rearranged(text: str, draws: tuple[int, int, int, int], rates: Rates) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, lengths of prefix and middle in characters, and the new text.

    The first two draws choose the cuts, the others the form: ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix first) or ``plain``, the text itself.
    """
    ends = unit_ends(text)
    n = len(ends)
    if not text or draws[2] % 100 >= rates.infilled or any(mark in text for mark in _MARKS):
        return n, "plain", None, None, text
    first, last = (ends[cut - 1] if cut else 0 for cut in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if draws[3] % 100 < rates.suffix_first:
        return n, "spm", len(prefix), len(middle), f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", len(prefix), len(middle), f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def draws_of(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four numbers below 2**32 from a hash of ``<seed>:<doc_id>``."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    a, b, c, d = (int.from_bytes(digest[k:k + 4]) for k in (0, 4, 8, 12))
    return a, b, c, d


def fill_in_middle(documents: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """Rearrange every text of ``documents`` (``doc_id``, ``text``) for learning to fill gaps.

    Returns, per row, ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` (null if plain) and ``output``; ``restored_texts`` is the way back.
    A null text counts as empty; empty texts and texts that hold a mark stay
    plain. Rows without an id share one draw, as rows that share an id do; other
    columns are ignored. A task needs about 40 bytes for each unit of its
    longest text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (column.to_pylist() for column in batch.columns)
            rows = [rearranged(text or "", draws_of(i, rates.seed), rates) for i, text in zip(ids, texts, strict=True)]
            n, form, prefix, middle, output = zip(*rows, strict=True) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.columns[0], pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return bounded_batches(texts).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_texts(rearranged_texts: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with the original text, rebuilt from ``output`` and ``form``, as ``restored``.

    The parts of a rearranged text hold no marks, so the first of each mark shows where a part ends.
    """
    marks = {"psm": (PREFIX, SUFFIX), "spm": (SUFFIX, PREFIX)}

    def between(start: str, end: str | None) -> Column:
        first = F.instr("output", start) + len(start)
        last = F.instr("output", end) if end else F.length("output") + 1
        return F.substring(F.col("output"), first, last - first)

    middle = between(MIDDLE, None)
    parts = {form: (between(a, b), between(b, MIDDLE)) for form, (a, b) in marks.items()}
    return rearranged_texts.withColumn("restored", F.when(F.col("form") == "psm", F.concat(parts["psm"][0], middle, parts["psm"][1]))
                                       .when(F.col("form") == "spm", F.concat(parts["spm"][1], middle, parts["spm"][0]))
                                       .otherwise(F.col("output")))
