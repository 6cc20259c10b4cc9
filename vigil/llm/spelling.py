"""Groups spelling variants: words of a corpus that differ by one letter, led by the most frequent one.

Words are compared through an index of bitsets: one set for each position and
letter, with a bit per word that has the letter there. Reading a word letter by
letter, a few operations on such sets keep track of all words that agree with it
so far, and of those with one error: another letter in a place, or, by looking
one position further, one letter more. One operation handles 64 words.

Two words with one error agree in their first or their second half, so only
words that share a half meet in an index. A half that very many words share is
cut into tiles, and every pair of tiles is compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import bounded_batches
from vigil.session import stored


@dataclass(frozen=True)
class Rules:
    """``least_length`` and ``least_count``: letters and occurrences of a word that takes part. ``dominance``: how
    many times as frequent a neighbour must be to count as the right form. ``tile``: words of a tile."""

    least_length: int = 7
    least_count: int = 2
    dominance: int = 10
    tile: int = 1000


# Letters as single Latin-1 bytes, A to Z in lower case; everything else separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def word_counts(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words that are long and frequent enough.

    A word is a maximal run of the letters A to Z and U+00C0 to U+00FF; only A to Z lose their case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            # One conversion for all words: separated by a character that no word has.
            words = b" ".join(counts).decode("latin-1").split(" ") if counts else []
            out = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column("text"):
                # A character that Latin-1 lacks becomes a question mark, so positions stay and it separates words.
                words = (text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split()
                counts.update([w for w in words if len(w) >= rules.least_length])
                if len(counts) > 500_000:
                    yield flush()
        yield flush()

    found = bounded_batches(documents.select(F.col("text").cast("string"))).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rules.least_count)


def shared_halves(words: DataFrame, rules: Rules) -> DataFrame:
    """(region, a, b, tile, size, back, word, n): words to compare, a group for each pair of tiles of a region.

    A region holds the words of ``size`` letters, and those with one letter more, that agree in one half; ``back``
    says in which one.
    """
    length = F.char_length("word")
    entries = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"),
                           ).where(F.col("size") >= rules.least_length)
    first = F.floor(F.col("size") / 2).cast("int")
    entries = entries.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
    half = F.when(F.col("back"), F.substring(F.col("word"), length - F.col("size") + first + 1, F.col("size") - first)).otherwise(
        F.substring(F.col("word"), F.lit(1), first))
    entries = entries.withColumn("region", F.xxhash64("size", "back", half))
    # Only words of ``size`` letters look for others, so a region without one is empty work.
    sizes = entries.groupBy("region").agg(F.count(F.lit(1)).alias("words"), F.count_if(length == F.col("size")).alias("looking"))
    sizes = sizes.where("words > 1 AND looking > 0").select(
        F.col("region").alias("_region"), F.ceil(F.col("words") / rules.tile).cast("int").alias("tiles"))
    member = entries.join(sizes, F.col("region") == F.col("_region")).drop("_region").withColumn(
        "tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return member.select("*", other.alias("other")).select(
        "region", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), "tile", "size", "back", "word", "n")


def _sets(values: np.ndarray, most: int) -> np.ndarray:
    """For each value below ``most`` the set of places that hold it, a bit for each place."""
    member = np.zeros((most, -(-len(values) // 64) * 64), bool)
    member[values, np.arange(len(values))] = True
    return np.packbits(member, axis=1, bitorder="little").view(np.uint64)


def one_error_sets(letters: np.ndarray, group: np.ndarray, looking: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each word ``looking``, which words of the group ``among`` have one other letter, or one letter more.

    ``letters`` has a row of codes per word, with two zeros or more behind its
    end; ``group`` names each word's group. Returns a row of booleans per
    looking word. No word of the groups may be shorter than the one that looks.
    """
    position = [_sets(letters[:, k], 256) for k in range(letters.shape[1])]
    same = _sets(group, int(max(group.max(), among.max())) + 1)[among]
    other, longer = np.zeros_like(same), np.zeros_like(same)
    for k in range(letters.shape[1] - 1):
        code = letters[looking, k]
        here = position[k][code]
        longer = (longer | same) & position[k + 1][code]
        other = (other & here) | (same & ~here)
        same &= here
    near = (other | longer) & ~same
    return np.unpackbits(near.view(np.uint8), axis=1, bitorder="little", count=len(letters)).view(bool)


def _near_pairs(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near words among ``rows`` (region, a, b, tile, size, back, word, n), each pair in both directions."""
    region, a, b, tile, size, back = (np.array(column) for column in list(zip(*rows, strict=True))[:6])
    words = [row[6].encode("latin-1") for row in rows]
    length = np.fromiter(map(len, words), np.int64, len(words))
    width = int(length.max()) + 2
    letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
    changes = (np.diff(region) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)
    pair = 2 * np.concatenate(([0], np.cumsum(changes)))
    looking = np.flatnonzero(length == size)
    if not len(looking):
        return looking, looking
    # A word looks in the other tile of the pair, or in its own if there is one only.
    among = pair + ((a != b) & (tile == a))
    one, two = np.nonzero(one_error_sets(letters, pair + ((a != b) & (tile == b)), looking, among[looking]))
    one = looking[one]
    # Some pairs agree in both halves and meet twice: the region of the first half reports them.
    agree = np.logical_and.accumulate(letters[one] == letters[two], axis=1).sum(1) >= size[one] // 2
    one, two = (side[agree != back[one]] for side in (one, two))
    more = length[two] > length[one]
    return np.concatenate((one, two[more])), np.concatenate((two, one[more]))


def near_words(words: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(word, near, near_n): all pairs of ``words`` (``word``, ``n``) with exactly one letter more, less or replaced."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: list[tuple]) -> pa.RecordBatch:
            one, two = _near_pairs(rows)
            names, n = pa.array([row[6] for row in rows], pa.string()), pa.array([row[7] for row in rows], pa.int64())
            return pa.RecordBatch.from_arrays([names.take(pa.array(one)), names.take(pa.array(two)), n.take(pa.array(two))],
                                              ["word", "near", "near_n"])

        entries = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        block: list[tuple] = []
        for _, group in groupby(entries, key=lambda row: row[:3]):
            block += group
            if len(block) >= 2 * rules.tile:
                yield pairs(block)
                block = []
        if block:
            yield pairs(block)

    groups = shared_halves(words, rules).repartition("region", "a", "b").sortWithinPartitions("region", "a", "b")
    return groups.mapInArrow(run, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends. Every round doubles the steps taken."""
    reached = stored(forms, "roots")
    while True:
        further = reached.select(F.col("word").alias("form"), F.col("form").alias("_next"))
        step = stored(reached.join(further, "form", "left").select("word", F.coalesce("_next", "form").alias("form"), "_next"), "roots")
        reached = step.select("word", "form")
        if step.where("_next IS NOT NULL").isEmpty():
            return reached.withColumnRenamed("form", "root")


def group_variants(words: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Each of ``words`` (``word``, ``n``; each word once) with the form it is probably a variant of.

    ``n_near`` counts the words that differ by one letter. ``form`` is the most
    frequent of them (of equal ones the first in code-point order), with ``form_n``
    occurrences, if it is ``dominance`` times as frequent as the word, else null.
    ``root`` is where following the forms ends, the word itself if it has none.
    Words may hold the letters that ``word_counts`` gives.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words, rules).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    found = words.join(near, "word", "left")
    clear = -F.col("_best.less") >= rules.dominance * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(clear, F.col("_best.near")).alias("form"),
                                F.when(clear, -F.col("_best.less")).alias("form_n")), "variants")
    roots = _roots(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The words of all texts of ``documents`` grouped by ``group_variants``.

    Null and empty texts have no words; other columns are ignored.
    """
    return group_variants(word_counts(documents, rules), rules)
