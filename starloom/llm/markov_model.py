"""Score texts with a hidden Markov language model trained on the whole corpus.

A hidden state emits a word class, and the class emits the word in proportion to its count
in the corpus. Frequent words are classes of their own; all others share classes by their
ending. States are trained by Baum-Welch: each step counts expected transitions and
emissions over all training texts, partition by partition, and adds them up. The scaled
forward recursion then gives the exact probability of each whole text.

The vocabulary is never broadcast: counts of frequent words travel with the code, those of
all others are joined to the texts that hold them.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import slices, staged

STATES = 8
#: Words that are classes of their own, and classes for the endings of the rest.
FREQUENT = 2000
ENDINGS = 256
#: Words whose counts travel with the code.
CARRIED = 65_536
#: Baum-Welch steps, each over all training texts.
STEPS = 8
#: Training works on stretches of this many tokens side by side, and on so many at once.
STRETCH = 256
TOGETHER = 1 << 9
#: Bytes of coded text (two a token) counted at once; so much stays in a processor's cache.
COUNTED_BYTES = 1 << 18
#: Expected counts are added as whole numbers, so that their order changes nothing.
UNIT = 1 << 16
#: Counted as a token after each text. No word holds white space.
END = b" "
REMEMBERED = 400_000


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def ending(word: bytes) -> int:
    return xxhash.xxh32_intdigest(word[-3:]) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and count ``n`` of every token in ``text``."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                counts: Counter = Counter()
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    counts.update((text or b"").lower().split())
                counts[END] += part.num_rows
                columns = [[word_hash(w) for w in counts], [ending(w) for w in counts], list(counts.values())]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64())], names=["word", "ending", "n"])

    counted = texts.select("text").mapInArrow(run, "word bigint, ending int, n bigint")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Corpus totals, counts of frequent words, and the size of each class of endings."""

    tokens: int
    distinct: int
    carried: dict[int, int]
    classes: dict[int, int]
    class_log: np.ndarray
    class_counts: np.ndarray


class Codes(dict):
    """Class, carried count (-1: to be joined) and hash of each word."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: bytes) -> tuple[int, int, int]:
        if len(self) >= REMEMBERED:
            self.clear()
        key = word_hash(word)
        own = self.vocabulary.classes.get(key)
        value = self[word] = (FREQUENT + ending(word) if own is None else own, self.vocabulary.carried.get(key, -1), key)
        return value


def summarize(words: DataFrame) -> Vocabulary:
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "word").limit(CARRIED).collect()
    classes = {r["word"]: i for i, r in enumerate(top[:FREQUENT])}
    sizes = np.zeros((ENDINGS, 2))
    for r in words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sizes[r["ending"]] = r["n"], r["v"]
    for r in top[:FREQUENT]:  # these have left the classes of endings
        sizes[r["ending"]] -= r["n"], 1
    # Each class of endings keeps a share for one unseen word.
    logs = np.concatenate((np.zeros(FREQUENT), np.log10(sizes.sum(axis=1) + 1)))
    own = [r["n"] for r in top[:FREQUENT]]
    counts = np.concatenate((own, np.zeros(FREQUENT - len(own)), sizes[:, 0])) + 0.5
    return Vocabulary(tokens, distinct, {r["word"]: r["n"] for r in top}, classes, logs, counts)


@dataclass
class Markov:
    """Start, transition and emission probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def of_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, prior: np.ndarray) -> Markov:
        start, move = start + 0.1, move + 0.1
        emit = emit + 5 * prior / prior.sum() + 1e-3
        return cls(*(x / x.sum(axis=1, keepdims=True) for x in (start, move, emit)))


def first_guess(counts: np.ndarray) -> Markov:
    """Class frequencies, disturbed differently in each state; states tend to last."""
    rng = np.random.default_rng(3)
    emit = counts * rng.gamma(0.7, 1.0, (STATES, len(counts))) + 1e-6
    return Markov.of_counts(np.ones((1, STATES)), np.ones((STATES, STATES)) + 30 * np.eye(STATES), emit, counts)


def borders(model: Markov, classes: np.ndarray, begins: np.ndarray, sizes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What stretches hear from the rest of their sequence, and the transitions between them.

    Gives the state probabilities in which each stretch begins, the weight of each state in
    which it ends, and the expected transitions from one stretch to the next. ``cuts`` is the
    number of stretches of each sequence.
    """
    enter, leave = np.tile(model.start[0], (len(sizes), 1)), np.ones((len(sizes), STATES))
    move = np.zeros((STATES, STATES))
    firsts = (np.cumsum(cuts) - cuts)[cuts > 1]
    if not len(firsts):
        return enter, leave, move
    # Longest sequences first: those that go on lie together.
    order = np.argsort(-cuts[cuts > 1], kind="stable")
    firsts, many = firsts[order], cuts[cuts > 1][order]
    goes_on = [int(n) for n in np.searchsorted(-many, -np.arange(many[0]))]
    # How each stretch leads from its first state to its last one. Only proportions matter.
    own = np.flatnonzero(np.repeat(cuts, cuts) > 1)
    through = np.empty((len(sizes), STATES, STATES), np.float32)
    odds = np.ascontiguousarray((model.emit / model.emit.max(axis=0)).T, np.float32)
    step = model.move.astype(np.float32)
    for at in range(0, len(own), TOGETHER):
        part = own[at : at + TOGETHER]
        part = part[np.argsort(-sizes[part], kind="stable")]
        first, alive = begins[part], np.searchsorted(-sizes[part], -np.arange(STRETCH)).tolist()
        paths = np.eye(STATES, dtype=np.float32) * odds[classes[first]][:, None]
        moved = np.empty_like(paths)
        for t, n in enumerate(alive[1:], 1):
            np.matmul(paths[:n].reshape(-1, STATES), step, out=moved[:n].reshape(-1, STATES))
            np.multiply(moved[:n], odds.take(classes[first[:n] + t], axis=0)[:, None], out=paths[:n])
            if t % 16 == 0:
                paths[:n] /= paths[:n].sum(axis=(1, 2), keepdims=True)
        through[part] = paths / paths.sum(axis=(1, 2), keepdims=True)
    ends = np.empty((len(sizes), STATES))
    for nth in range(1, len(goes_on)):
        before = firsts[: goes_on[nth]] + nth - 1
        state = (enter[before][:, None] @ through[before])[:, 0]
        ends[before] = state / state.sum(axis=1, keepdims=True)
        enter[before + 1] = ends[before] @ model.move
    for nth in range(len(goes_on) - 1, 0, -1):
        after = firsts[: goes_on[nth]] + nth
        ahead = (through[after] @ leave[after][:, :, None])[:, :, 0]
        ahead /= (enter[after] * ahead).sum(axis=1, keepdims=True)
        leave[after - 1] = ahead @ model.move.T
        move += model.move * (ends[after - 1].T @ ahead)
    return enter, leave, move


def expected_counts(model: Markov, classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over whole sequences, worked out in stretches side by side.

    ``classes`` holds the sequences one after another, ``lengths`` their lengths. The result
    is that of one pass over each whole sequence: each stretch starts and ends with what
    ``borders`` tells about the others.
    """
    cuts = -(-lengths // STRETCH)
    nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    sizes = np.minimum(np.repeat(lengths, cuts) - nth * STRETCH, STRETCH)
    begins = np.cumsum(sizes) - sizes
    enter, leave, move = borders(model, classes, begins, sizes, cuts)
    start, emit = np.zeros((1, STATES)), np.zeros(model.emit.shape)
    order = np.argsort(-sizes, kind="stable")
    for i in range(0, len(order), TOGETHER):
        part = order[i : i + TOGETHER]
        seen, chances, moved = count_stretches(model, classes, begins[part], sizes[part], enter[part].T, leave[part].T)
        start += chances[:, : len(part)][:, nth[part] == 0].sum(axis=1)
        move += moved
        emit += np.stack([np.bincount(seen, c, emit.shape[1]) for c in chances])
    return start, move, emit


def count_stretches(model: Markov, classes: np.ndarray, begins: np.ndarray, sizes: np.ndarray, enter: np.ndarray, leave: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes and state probabilities of all tokens by position, and transitions, of stretches by falling size."""
    alive = np.searchsorted(-sizes, -np.arange(STRETCH)).tolist()
    # States come first in every array, the stretches of a position lie together.
    at = [classes[begins[:n] + t] for t, n in enumerate(alive) if n]
    ahead, odds, scale = [], [], []
    state = enter
    for t, own in enumerate(at):
        odds.append(model.emit.take(own, axis=1))
        state = (state if t == 0 else model.move.T @ state[:, : len(own)]) * odds[t]
        scale.append(state.sum(axis=0))
        state /= scale[t]
        ahead.append(state)
    move = np.zeros((STATES, STATES))
    back = leave.copy()
    if len(at) == STRETCH:  # only full stretches are followed by others
        full = len(at[-1])
        back[:, :full] /= (ahead[-1] * back[:, :full]).sum(axis=0)
    chances = [back] * len(at)
    for t in range(len(at) - 1, -1, -1):
        if t + 1 < len(at):
            after = len(at[t + 1])
            coming = odds[t + 1] * back[:, :after] / scale[t + 1]
            move += model.move * (ahead[t][:, :after] @ coming.T)
            back[:, :after] = model.move @ coming
        chances[t] = ahead[t] * back[:, : len(at[t])]
    return np.concatenate(at), np.concatenate(chances, axis=1), move


def log_likelihoods(model: Markov, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural logarithm of each whole sequence's probability, by the scaled forward recursion."""
    lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
    order = np.argsort(-lengths, kind="stable")
    # Tokens of the same position lie together, longest sequences first.
    position = np.concatenate([np.arange(lengths[i]) for i in order])
    classes = np.concatenate([sequences[i] for i in order])[np.argsort(position, kind="stable")]
    alive = np.bincount(position)
    out, odds = np.zeros(len(sequences)), np.ascontiguousarray(model.emit.T)
    state, at = np.tile(model.start[0], (len(sequences), 1)), 0
    for t, n in enumerate(alive.tolist()):
        state = (state if t == 0 else state[:n] @ model.move) * odds[classes[at : at + n]]
        total = state.sum(axis=1)
        out[:n] += np.log(total)
        state /= total[:, None]
        at += n
    scores = np.empty(len(sequences))
    scores[order] = out
    return scores


def coded(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The word classes of each ``text`` and its end, as 16-bit numbers in ``classes``."""

    def run(batches):
        codes = Codes(vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                found = [[codes[w][0] for w in [*(text or b"").lower().split(), END]] for text in part.column("text").cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array([np.array(f, "<u2").tobytes() for f in found], pa.binary())], names=["classes"])

    return texts.select("text").mapInArrow(run, "classes binary")


def train(texts: DataFrame, vocabulary: Vocabulary) -> Markov:
    """Baum-Welch over ``text``: every step counts all rows."""
    width = FREQUENT + ENDINGS
    prior = vocabulary.class_counts
    model = first_guess(prior)
    a, b = STATES, STATES + STATES * STATES
    sequences = staged(coded(texts, vocabulary), "classes")
    for _ in range(STEPS):

        def run(batches, model=model):
            added = np.zeros(b + STATES * width)
            for batch in batches:
                for piece in slices(batch, "classes", COUNTED_BYTES):
                    rows = piece.column("classes").to_pylist()
                    lengths = np.fromiter(map(len, rows), np.int64, len(rows)) // 2
                    found = expected_counts(model, np.frombuffer(b"".join(rows), "<u2"), lengths)
                    added += np.concatenate([x.ravel() for x in found])
            cells = np.flatnonzero(added > 1 / UNIT)
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array((added[cells] * UNIT).astype(np.int64))], names=["cell", "n"])

        total = np.zeros(b + STATES * width)
        for cell, n in sequences.mapInArrow(run, "cell int, n bigint").groupBy("cell").agg(F.sum("n")).collect():
            total[cell] = n / UNIT
        model = Markov.of_counts(total[:a].reshape(1, -1), total[a:b].reshape(STATES, -1), total[b:].reshape(STATES, -1), prior)
    return model


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, token counts, ``base_score`` and ``score``, both log10 probabilities.

    ``training`` marks the rows that the model learns from. ``base_score`` is that of
    independent words with one added to each count. A null text is an empty one: only its
    end is scored. Without any training row all words are unseen ones.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    learned = docs.where(training).select(F.col(text).alias("text"))
    words = staged(count_words(learned), "words")
    vocabulary = summarize(words)
    model = train(learned, vocabulary)

    def run(batches):
        codes = Codes(vocabulary)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for piece in slices(batch, "text"):
                sequences, sums, rare = [], [], []
                for value in piece.column("text").cast(pa.binary()).to_pylist():
                    tokens = (value or b"").lower().split()
                    tokens.append(END)
                    found = np.array([codes[w] for w in tokens], np.int64)
                    sequences.append(found[:, 0])
                    counts = found[:, 1]
                    apart = counts < 0
                    rare.append(found[apart, 2])
                    logs = np.log10(counts[~apart] + 1.0)
                    within = logs[found[~apart, 0] >= FREQUENT].sum() - vocabulary.class_log[found[:, 0]].sum()
                    sums.append((len(tokens), int((counts > 0).sum()), logs.sum(), within))
                likely = log_likelihoods(model, sequences) / np.log(10)
                columns = [pa.array(np.arange(row, row + len(sums))), piece.column("_key")]
                columns += [pa.array(c, t) for c, t in zip(zip(*sums), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
                row += len(sums)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(likely), pa.array(rare, pa.list_(pa.int64()))], names=["row", "_key", "n_tokens", "n_known", "logs", "within", "likely", "rare"])

    kind = dict(docs.dtypes)[key]
    scored = staged(rows.mapInArrow(run, f"row bigint, _key {kind}, n_tokens bigint, n_known bigint, logs double, within double, likely double, rare array<bigint>"), "scored")
    # No word here is among the CARRIED most frequent, so none has a large share of the rows.
    joined = scored.select("row", F.explode("rare").alias("word")).join(words, "word")
    rest = joined.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more"))
    out = scored.drop("rare").join(rest, "row", "left").na.fill(0, ["more_known", "more"])
    base = F.col("logs") + F.col("more") - F.col("n_tokens") * F.log10(F.lit(float(vocabulary.tokens + vocabulary.distinct + 1)))
    return out.select(
        F.col("_key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("likely") + F.col("within") + F.col("more")).alias("score"),
    )
