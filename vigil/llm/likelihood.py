"""How likely texts are, by a hidden Markov model whose states are learnt from the corpus.

Each state has its own word frequencies, and a text moves from state to state as
it goes on, so states come to stand for languages, topics and kinds of layout.
Training is Baum-Welch: tasks compute expected counts of states, moves and words
over their texts, and Spark adds them up. A text's likelihood is exact: the
forward recursion over all its words, scaled so that it never underflows.

All words of the training texts are counted. Words that make up at least one in
``words`` tokens, of which there can be no more than that, have probabilities of
their own in every state. The others share those of a class, named by their last
letters, and within it each counts by its frequency. So the model that tasks
hold is bounded, while the table of word counts grows with the corpus and is
joined, never sent. No word of that join is frequent, so no task gets many rows.

Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import LOWER, bounded_batches
from vigil.session import stored


@dataclass(frozen=True)
class Settings:
    """``words`` and ``classes``: see above. The first ``partial`` rounds of training read a different part of the
    texts each, one in ``parts``; the ``whole`` ones after them read all. ``span``: tokens that are learnt from at a time."""

    states: int = 8
    words: int = 50_000
    classes: int = 4096
    parts: int = 8
    partial: int = 6
    whole: int = 2
    span: int = 256
    added: float = 0.1
    prior: float = 100.0
    seed: int = 42


END = b""  # the token behind every text, which no word equals


def _class_of(word: bytes, settings: Settings) -> int:
    return xxhash.xxh32_intdigest(word[-3:], settings.seed) % settings.classes


def word_totals(texts: DataFrame, settings: Settings) -> DataFrame:
    """``word`` (its hash), ``kind`` (its class) and ``n``, how often it occurs in all ``texts``, ends of texts included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(np.fromiter(map(xxhash.xxh64_intdigest, counts), np.uint64, len(counts)).view(np.int64)),
                 pa.array([_class_of(word, settings) for word in counts], pa.int32()), pa.array(counts.values(), pa.int64())],
                names=["word", "kind", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column("text"):
                counts.update((text.as_py() or b"").translate(LOWER).split())
                if len(counts) > 500_000:
                    yield flush()
            counts[END] += batch.num_rows
        yield flush()

    found = bounded_batches(texts.select(F.col("text").cast("binary").alias("text"))).mapInArrow(run, "word long, kind int, n long")
    return found.groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n"))


@dataclass(frozen=True)
class Symbols:
    """What tasks know of the words: ``frequent`` maps hashes to numbers from 0, with ``counts``; classes follow them.

    ``mass`` is the smoothed number of tokens of each class, ``total`` that of all words, ``tokens`` how many there are."""

    frequent: dict[int, int]
    counts: np.ndarray
    mass: np.ndarray
    total: float
    tokens: int

    @property
    def shares(self) -> np.ndarray:
        """The smoothed share of every symbol among all tokens."""
        all_ = np.concatenate((self.counts, self.mass))
        return all_ / all_.sum()


def choose_symbols(totals: DataFrame, settings: Settings) -> Symbols:
    """Split the words of ``totals`` into frequent ones and classes. Both are bounded by ``settings``."""
    tokens, words = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    own = F.col("n") * settings.words >= tokens
    frequent = sorted(((r["n"], r["word"]) for r in totals.where(own).select("n", "word").collect()), reverse=True)
    mass = np.full(settings.classes, settings.added)
    for kind, n, distinct in totals.where(~own).groupBy("kind").agg(F.sum("n"), F.count(F.lit(1))).collect():
        mass[kind] += n + settings.added * distinct
    return Symbols({word: k for k, (_, word) in enumerate(frequent)}, np.array([n for n, _ in frequent], np.float64) + settings.added,
                   mass, tokens + settings.added * (words + 1), tokens)


class _Numbered(dict):
    """A number from 0 for each word met, with its hash and symbol in arrays."""

    def __init__(self, symbols: Symbols, settings: Settings):
        super().__init__()
        self.known, self.settings = symbols.frequent, settings
        self.hashes, self.symbols = array("q"), array("H")

    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh64_intdigest(word)
        h -= (h >> 63) << 64
        symbol = self.known.get(h)
        self.hashes.append(h)
        self.symbols.append(len(self.known) + _class_of(word, self.settings) if symbol is None else symbol)
        number = self[word] = len(self)
        return number


_ENCODED = "doc_id long, training boolean, text_row long, n_tokens long, n_known long, base double, within double, symbols binary, rare array<long>"


def encode(documents: DataFrame, symbols: Symbols, settings: Settings) -> DataFrame:
    """Each text of ``documents`` (``doc_id``, ``text``, ``training``) as ``symbols``, 16 bits a token.

    ``rare`` has the hashes of the words of classes. ``n_known`` and ``base`` (the
    logarithm of the unigram likelihood) lack what their counts will add, and so
    does ``within``, the share of the words in their classes.
    """
    own, mass = np.log10(symbols.counts), np.log10(symbols.mass)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = _Numbered(symbols, settings)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                encoded, rare, sums = [], [], []
                if len(numbered) > 500_000:
                    numbered = _Numbered(symbols, settings)
                for text in part.column("text"):
                    words = (text.as_py() or b"").translate(LOWER).split()
                    words.append(END)
                    numbers = np.fromiter(map(numbered.__getitem__, words), np.int64, len(words))
                    encoded.append(numbers)
                hashes, codes = np.array(numbered.hashes, np.int64), np.array(numbered.symbols, np.uint16)
                for k, numbers in enumerate(encoded):
                    code = codes[numbers]
                    classed = code >= len(own)
                    known = own[code[~classed]]
                    rare.append(hashes[numbers[classed]])
                    sums.append((len(code), len(known), known.sum() - len(code) * np.log10(symbols.total),
                                 -mass[code[classed].astype(np.int64) - len(own)].sum()))
                    encoded[k] = code.tobytes()
                n, known, base, within = zip(*sums, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("training"), pa.array(np.arange(row, row + len(n))), pa.array(n, pa.int64()),
                     pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(within, pa.float64()),
                     pa.array(encoded, pa.binary()), pa.array(rare, pa.list_(pa.int64()))],
                    names=["doc_id", "training", "text_row", "n_tokens", "n_known", "base", "within", "symbols", "rare"])
                row += len(n)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), "training")
    return bounded_batches(texts).mapInArrow(run, _ENCODED)


@dataclass(frozen=True)
class Model:
    """Probabilities: ``start`` of each state, ``moves`` from state to state, ``words`` of each symbol (rows) by state."""

    start: np.ndarray
    moves: np.ndarray
    words: np.ndarray


def first_model(symbols: Symbols, settings: Settings) -> Model:
    """States that keep to themselves, with the words' overall shares disturbed at random."""
    k, rng = settings.states, np.random.default_rng(settings.seed)
    words = symbols.shares[:, None] * rng.gamma(2.0, 1.0, (len(symbols.shares), k))
    return Model(np.full(k, 1 / k), np.full((k, k), 0.1 / k) + 0.9 * np.eye(k), words / words.sum(0))


@dataclass(frozen=True)
class Steps:
    """Several sequences side by side, the longest first: step t is ``symbols[starts[t]:starts[t + 1]]``.

    The sequences that go on at a step are the first ones of the step before."""

    symbols: np.ndarray
    starts: np.ndarray
    order: np.ndarray

    @staticmethod
    def of(sequences: Sequence[np.ndarray]) -> Steps:
        lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
        order = np.argsort(-lengths, kind="stable")
        going_on = len(sequences) - np.cumsum(np.bincount(lengths))[:-1]
        starts = np.concatenate(([0], np.cumsum(going_on)))
        out = np.empty(starts[-1], np.uint16)
        for rank, k in enumerate(order):
            out[starts[:lengths[k]] + rank] = sequences[k]
        return Steps(out, starts, order)


def log_likelihoods(sequences: Sequence[np.ndarray], model: Model) -> np.ndarray:
    """The decimal logarithm of each sequence's probability, by the scaled forward recursion. None may be empty."""
    steps = Steps.of(sequences)
    state = np.broadcast_to(model.start, (len(sequences), len(model.start)))
    logs = np.zeros(len(sequences))
    for t, (lo, hi) in enumerate(zip(steps.starts[:-1].tolist(), steps.starts[1:].tolist(), strict=True)):
        state = state[:hi - lo]
        state = (state @ model.moves if t else state) * model.words[steps.symbols[lo:hi]]
        scale = state.sum(1)
        state /= scale[:, None]
        logs[:hi - lo] += np.log10(scale)
    out = np.empty(len(sequences))
    out[steps.order] = logs
    return out


def expected_counts(sequences: Sequence[np.ndarray], model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts of starts, moves and words by state, from the forward and backward recursions."""
    steps = Steps.of(sequences)
    sizes, starts = np.diff(steps.starts), steps.starts
    emitted = model.words[steps.symbols]
    forward, scale = np.empty_like(emitted), np.empty((len(emitted), 1))
    state = np.broadcast_to(model.start, (sizes[0], len(model.start)))
    for t, n in enumerate(sizes):
        here = slice(starts[t], starts[t] + n)
        state = (state[:n] @ model.moves if t else state) * emitted[here]
        scale[here] = state.sum(1, keepdims=True)
        forward[here] = state = state / scale[here]
    moves = np.zeros_like(model.moves)
    backward = np.ones((sizes[0], len(model.start)))
    emitted /= scale
    seen = forward.copy()
    for t in range(len(sizes) - 1, 0, -1):
        here, before = slice(starts[t], starts[t] + sizes[t]), slice(starts[t - 1], starts[t - 1] + sizes[t])
        seen[here] *= backward[:sizes[t]]
        ahead = emitted[here] * backward[:sizes[t]]
        moves += forward[before].T @ ahead
        backward[:sizes[t]] = ahead @ model.moves.T
    seen[:sizes[0]] *= backward
    words = np.column_stack([np.bincount(steps.symbols, column, len(model.words)) for column in seen.T])
    return seen[:sizes[0]].sum(0), moves * model.moves, words


def baum_welch_round(encoded: DataFrame, model: Model, symbols: Symbols, settings: Settings) -> Model:
    """A better model, from the expected counts over all texts of ``encoded``."""
    k = settings.states
    names = [f"state_{s}" for s in range(k)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + k + len(model.words), k))
        for batch in batches:
            spans = []
            for text in batch.column("symbols"):
                codes = np.frombuffer(text.as_py(), np.uint16)
                spans += [codes[at:at + settings.span] for at in range(0, len(codes), settings.span)]
                if len(spans) >= 1000:
                    total += np.vstack(expected_counts(spans, model))
                    spans = []
            if spans:
                total += np.vstack(expected_counts(spans, model))
        rows = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), *(pa.array(total[rows, s]) for s in range(k))], ["row", *names])

    counts = encoded.select("symbols").mapInArrow(run, "row long, " + ", ".join(f"{n} double" for n in names))
    summed = counts.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    total = np.zeros((1 + k + len(model.words), k))
    total[summed["row"].to_numpy()] = np.column_stack([summed[n].to_numpy() for n in names])
    start, moves, words = np.vsplit(total + settings.added, [1, 1 + k])
    words = words - settings.added + settings.prior * symbols.shares[:, None]
    return Model(start[0] / start.sum(), moves / moves.sum(1, keepdims=True), words / words.sum(0))


def train(encoded: DataFrame, symbols: Symbols, settings: Settings) -> Model:
    """Learn a model from the texts of ``encoded``, all of them at the end."""
    model = first_model(symbols, settings)
    part = F.pmod(F.xxhash64("text_row"), F.lit(settings.parts))
    for k in range(settings.partial + settings.whole):
        texts = encoded.where(part == k % settings.parts) if k < settings.partial else encoded
        model = baum_welch_round(texts, model, symbols, settings)
    return model


def likelihoods(documents: DataFrame, training: Column, settings: Settings = Settings()) -> DataFrame:
    """The likelihood of every text of ``documents`` (``doc_id``, ``text``), learnt from those where ``training`` is true.

    Texts are their words with A to Z in lower case and an end behind them.
    Returns, per row, ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens
    that occur in a training text), ``train_tokens`` (all of those), and decimal
    logarithms of the text's probability: ``base_score`` by word frequencies
    alone, ``score`` by the model.

    A null or empty text is the end alone. Where ``training`` is null, the text
    is not learnt from. Repeated rows, rows without an id and rows that share one
    are scored each by itself. Without training texts all words are unknown.
    """
    texts = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    totals = stored(word_totals(texts.where("training"), settings), "totals")
    symbols = choose_symbols(totals, settings)
    encoded = stored(encode(texts, symbols, settings), "encoded")
    model = train(encoded.where("training"), symbols, settings)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = log_likelihoods([np.frombuffer(text.as_py(), np.uint16) for text in batch.column("symbols")], model)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*batch.schema.names[:-1], "score"])

    fixed = ["doc_id", "training", "n_tokens"]
    scored = encoded.select("text_row", *fixed, "n_known", "base", "within", "symbols").mapInArrow(
        run, "text_row long, doc_id long, training boolean, n_tokens long, n_known long, base double, within double, score double")
    rare = encoded.select("text_row", F.explode("rare").alias("word")).join(totals.select("word", "n"), "word", "left")
    counted = rare.groupBy("text_row").agg(
        F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + settings.added)).alias("_counts"))
    counts = F.coalesce("_counts", F.lit(0.0))
    return scored.join(counted, "text_row", "left").select(
        *fixed, (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"), F.lit(symbols.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + counts).alias("base_score"), (F.col("score") + F.col("within") + counts).alias("score"))
