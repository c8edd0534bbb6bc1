"""Find passages of benchmark items in training documents with an FM-index.

Documents are handled in shards. A shard's words, as numbers, get a suffix array, from
which follow the Burrows-Wheeler transform and its wavelet tree. Every window of 13 item
words is searched backwards, all windows at once; its occurrences are located by walking
to the next sampled suffix position. The word ranges found are merged into removal spans.

Words that no item holds cannot lie in an occurrence, so a run of them enters the index
as a single separator, and stretches too short for any window are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import map_text

WINDOW = 13
#: Every so many text positions, the suffix array entry is kept to locate occurrences.
SAMPLE_RATE = 8
#: Benchmark text sent to the executors at once; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20

#: Bytes of ASCII letters (as lower case), digits and non-ASCII characters; others part words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class WaveletTree:
    """Rank of any symbol in a sequence, one bit vector with running counts per level."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.levels, self.zeros = [], []
        for bit in range(bits - 1, -1, -1):
            ones = (sequence >> bit & 1).astype(bool)
            self.levels.append(np.concatenate(([0], np.cumsum(ones, dtype=np.int32))))
            self.zeros.append(len(sequence) - int(self.levels[-1][-1]))
            sequence = np.concatenate((sequence[~ones], sequence[ones]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        starts = np.zeros_like(ends)
        for depth, (ones, zeros) in enumerate(zip(self.levels, self.zeros)):
            high = (symbols >> (len(self.levels) - 1 - depth) & 1).astype(bool)
            starts = np.where(high, zeros + ones[starts], starts - ones[starts])
            ends = np.where(high, zeros + ones[ends], ends - ones[ends])
        return ends - starts


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Sort all suffixes by prefix doubling."""
    n = len(sequence)
    rank = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        second = np.zeros(n, np.int64)
        second[: max(n - width, 0)] = rank[width:] + 1
        key = rank * (n + 1) + second
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class FMIndex:
    """Backward search and location over a sequence of positive numbers."""

    def __init__(self, sequence: np.ndarray, largest: int):
        text = np.append(sequence, 0)  # the end sorts first
        order = suffix_array(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last, max(1, int(largest).bit_length()))
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 1))))
        self.sampled = order % SAMPLE_RATE == 0
        self.sample_rank = np.concatenate(([0], np.cumsum(self.sampled)))
        self.samples = order[self.sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each row of ``patterns``."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last))
        alive = np.arange(len(patterns))
        for column in patterns.T[::-1]:
            symbols = column[alive]
            low[alive] = self.before[symbols] + self.tree.rank(symbols, low[alive])
            high[alive] = self.before[symbols] + self.tree.rank(symbols, high[alive])
            alive = alive[low[alive] < high[alive]]
        high = np.maximum(high, low)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, each found at most SAMPLE_RATE - 1 steps away."""
        rows, out = rows.copy(), np.zeros(len(rows), np.int64)
        left = np.arange(len(rows))
        steps = 0
        while len(left):
            hit = self.sampled[rows[left]]
            out[left[hit]] = self.samples[self.sample_rank[rows[left[hit]]]] + steps
            left = left[~hit]
            symbols = self.last[rows[left]]
            rows[left] = self.before[symbols] + self.tree.rank(symbols, rows[left])
            steps += 1
        return out


@dataclass
class Phrases:
    """Distinct windows of benchmark items by length, and the items that hold each."""

    vocabulary: dict[bytes, int]
    windows: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]


def phrases_of(items: list[tuple[str | None, bytes | None]], window: int = WINDOW) -> Phrases:
    vocabulary: dict[bytes, int] = {}
    found: dict[int, dict[tuple, set]] = {}
    for item, text in items:
        numbers = [vocabulary.setdefault(w, len(vocabulary) + 2) for w in words_of(text)]
        length = min(window, len(numbers))
        for i in range(len(numbers) - length + 1 if numbers else 0):
            held = found.setdefault(length, {}).setdefault(tuple(numbers[i : i + length]), set())
            if item is not None:
                held.add(item)
    windows = {n: np.array(list(w), np.int64) for n, w in found.items()}
    return Phrases(vocabulary, windows, {n: [sorted(x) for x in w.values()] for n, w in found.items()})


def search_shard(texts: list[bytes | None], phrases: Phrases) -> tuple[list, list, list, list]:
    """Per text: words, starts and ends of merged removal spans (in words), item ids."""
    lengths, pieces, origins, owners = [], [], [], []
    shortest = min(phrases.windows, default=0)
    for i, text in enumerate(texts):
        words = words_of(text)
        lengths.append(len(words))
        if not phrases.windows:
            continue
        numbers = np.fromiter((phrases.vocabulary.get(w, 1) for w in words), np.int64, len(words))
        known = np.concatenate(([False], numbers > 1, [False]))
        edges = np.flatnonzero(known[1:] != known[:-1])
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= shortest:
                pieces += [numbers[start:end], np.ones(1, np.int64)]
                origins.append(np.arange(start, end + 1))
                owners.append(np.full(end - start + 1, i))
    starts = [[] for _ in texts]
    ends = [[] for _ in texts]
    items: list[set] = [set() for _ in texts]
    if pieces:
        origin, owner = np.concatenate(origins), np.concatenate(owners)
        index = FMIndex(np.concatenate(pieces), len(phrases.vocabulary) + 1)
        hits = []
        for length, windows in phrases.windows.items():
            low, high = index.search(windows)
            count = high - low
            which = np.repeat(np.arange(len(windows)), count)
            rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]
            at = index.locate(rows)
            hits.append((owner[at], origin[at], np.full(len(at), length)))
            for doc, w in {*zip(owner[at].tolist(), which.tolist())}:
                items[doc].update(phrases.items[length][w])
        doc, begin, length = (np.concatenate(x) for x in zip(*hits))
        order = np.lexsort((begin, doc))
        for d, a, b in zip(doc[order].tolist(), begin[order].tolist(), (begin + length)[order].tolist()):
            if ends[d] and a <= ends[d][-1]:
                ends[d][-1] = max(ends[d][-1], b)
            else:
                starts[d].append(a)
                ends[d].append(b)
    return lengths, starts, ends, [sorted(x) for x in items]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``span_starts``, ``span_ends`` (word ranges) and ``items``.

    ``benchmark`` has ``item_id`` and ``text``. An item of fewer than 13 words is one
    window; an item without words matches nothing; one without an id marks words only.
    A null text has no words. A benchmark larger than ``block_bytes`` is searched block
    by block, each pass adding to the spans of the one before.
    """
    fields = {"n_words": "bigint", "span_starts": "array<bigint>", "span_ends": "array<bigint>", "items": "array<string>"}
    sized = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    out = docs
    for block in range(blocks):
        part = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else sized
        phrases = phrases_of([(r["item_id"], bytes(r["text"] or b"")) for r in part.collect()])

        def start(phrases=phrases):
            return lambda texts: search_shard(texts, phrases)

        if block == 0:
            out = map_text(out, fields, start, text, binary=True)
            continue
        earlier = {f"_{n}": F.col(n) for n in fields}
        out = map_text(out.withColumns(earlier), fields, start, text, binary=True)
        spans = F.array_sort(F.zip_with(F.concat("_span_starts", "span_starts"), F.concat("_span_ends", "span_ends"), lambda a, b: F.struct(a.alias("a"), b.alias("b"))))
        out = out.withColumns({"_spans": spans, "items": F.array_sort(F.array_union("_items", "items"))})
        merged = F.expr(
            "aggregate(_spans, cast(array() as array<struct<a:bigint,b:bigint>>), (m, s) -> "
            "if(size(m) > 0 and s.a <= element_at(m, -1).b, "
            "concat(slice(m, 1, size(m) - 1), array(named_struct('a', element_at(m, -1).a, 'b', greatest(element_at(m, -1).b, s.b)))), "
            "concat(m, array(named_struct('a', s.a, 'b', s.b)))))"
        )
        out = out.withColumn("_merged", merged).withColumns({"span_starts": F.col("_merged.a"), "span_ends": F.col("_merged.b")})
        out = out.drop("_spans", "_merged", *earlier)
    return out


def words_hit() -> Column:
    """Words inside removal spans."""
    return F.aggregate(F.zip_with("span_ends", "span_starts", lambda b, a: b - a), F.lit(0).cast("bigint"), lambda x, y: x + y)


def contaminated() -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (words_hit() > 0) & (20 * words_hit() >= F.col("n_words"))
