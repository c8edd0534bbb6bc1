"""Pack tokenized documents into training sequences of fixed capacity.

Only the number of pieces of each length decides how well they pack, so the plan is made
on that histogram, which has one row per length however many documents there are. Pieces
above a third of the capacity are matched first, at most two to a sequence, the longest
with the longest partner that fits; smaller pieces then go to the tightest gap, longest
first. The plan says which ranks of each length go where, and Spark numbers the pieces.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import broadcast_if_small, slices, staged

CAPACITY = 2048
#: The id after each document.
END_ID = 0
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACED = re.compile(r"\s (?:\s|\Z)")
#: Distinct words whose ids a task remembers.
REMEMBERED = 600_000


def byte_ranks(vocabulary: str) -> dict[bytes, int]:
    """Ids of byte strings from a byte-level vocabulary file.

    The file writes each byte as a character: printable ones as themselves, the others as
    the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    content = json.loads(vocabulary)
    added = {t["content"] for t in content.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in added}


def added_tokens(vocabulary: str) -> dict[str, int]:
    """Ids of the strings that the vocabulary file takes whole wherever a text holds them."""
    return {t["content"]: t["id"] for t in json.loads(vocabulary).get("added_tokens", [])}


class Encoder:
    """Token ids as little-endian 32-bit bytes.

    Tokens start at the space before a word, so a text is cut there and each distinct word
    encoded once. A text with a space amid other white space goes whole. Added tokens such as
    ``<|endoftext|>`` have one id of their own, and the text between them is encoded by itself.
    """

    def __init__(self, vocabulary: str):
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=byte_ranks(vocabulary), special_tokens={})
        self.end = np.array([END_ID], "<u4").tobytes()
        self.added = {t: np.array([i], "<u4").tobytes() for t, i in added_tokens(vocabulary).items()}
        # The longest of those that start at one place is taken.
        self.cuts = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        encode = self.whole

        class Known(dict):
            def __missing__(self, word: str) -> bytes:
                ids = encode(" " + word)
                if len(self) >= REMEMBERED:
                    self.clear()
                if len(word) < 64:
                    self[word] = ids
                return ids

        self.known = Known()

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        parts = self.cuts.split(text or "") if self.cuts else [text or ""]
        return b"".join([self.added[p] if i % 2 else self.between(p) for i, p in enumerate(parts)]) + self.end

    def between(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        if not text:
            return b""
        if SPACED.search(text):
            return self.whole(text)
        first, *words = text.split(" ")
        return b"".join([self.whole(first), *map(self.known.__getitem__, words)])


def tokenized_pieces(docs: DataFrame, tokenizer: str, key: str, text: str, capacity: int, with_ids: bool) -> DataFrame:
    """One row per piece: its place in the document, its ids' crc32, its rank in the task.

    A document longer than the capacity is cut into full pieces; the first takes what is
    over. Ranks count the task's earlier pieces of the same length.
    """
    kind = dict(docs.dtypes)[key]
    schema = f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, place bigint" + ", ids binary" * with_ids
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches):
        encoder = Encoder(vocabulary)
        seen: Counter = Counter()
        task = TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, text):
                rows, which = [], []
                for i, value in enumerate(part.column(text).to_pylist()):
                    ids = encoder.encode(value)
                    n, start = len(ids) // 4, 0
                    length = n % capacity or capacity
                    piece = 0
                    while start < n:
                        own = ids[4 * start : 4 * (start + length)]
                        rows.append((piece, start, length, zlib.crc32(own), task, seen[length], own)[: 7 if with_ids else 6])
                        which.append(i)
                        seen[length] += 1
                        piece, start, length = piece + 1, start + length, capacity
                columns = [part.column(key).take(pa.array(which, pa.int64()))]
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                columns += [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                names = [key, "piece", "start", "length", "ids_crc32", "task", "place", "ids"]
                if rows:
                    yield pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])

    return docs.select(key, text).mapInArrow(run, schema)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[tuple], int]:
    """Runs (length, first rank, first sequence, offset, count) that place every piece.

    Works on bins of equal content at once, so its effort depends on the number of
    distinct lengths and not on the number of pieces.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    runs, used, sequence = [], Counter(), 0
    #: Groups of sequences with the same gap: gap -> [(first sequence, count)]
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []

    def put(length: int, first: int, count: int, offset: int) -> None:
        runs.append((length, used[length], first, offset, count))
        used[length] += count
        left[length] -= count

    def open_gap(gap: int, first: int, count: int) -> None:
        if gap > 0:
            if gap not in gaps:
                insort(order, gap)
            gaps.setdefault(gap, []).append((first, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        partner = large[at] if at >= 0 else 0
        count = left[longest] if not partner else left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        if partner == longest and count == 0:  # one piece is over
            partner, count = (large[at - 1], 1) if at > 0 else (0, 1)
        put(longest, sequence, count, 0)
        if partner:
            put(partner, sequence, count, longest)
        open_gap(capacity - longest - partner, sequence, count)
        sequence += count
        large = [n for n in large if left[n]]
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(order, length)
            if at == len(order):
                each = capacity // length
                full, over = divmod(left[length], each)
                if full:
                    for k in range(each):
                        put(length, sequence, full, k * length)
                    open_gap(capacity - each * length, sequence, full)
                    sequence += full
                else:
                    for k in range(over):
                        put(length, sequence, 1, k * length)
                    open_gap(capacity - over * length, sequence, 1)
                    sequence += 1
                continue
            gap = order[at]
            first, count = gaps[gap].pop()
            taken = min(count, left[length])
            put(length, first, taken, capacity - gap)
            open_gap(gap - length, first, taken)
            if taken < count:
                gaps[gap].append((first + taken, count - taken))
            if not gaps[gap]:
                del gaps[gap]
                order.remove(gap)
    return runs, sequence


def pack(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Place every document in a sequence: one row per piece, with ``sequence_id`` and ``offset``.

    ``tokenizer`` is the path of a byte-level vocabulary file. A null text is an empty
    one, whose only id is the closing 0. ``with_ids`` adds the ids of each piece as
    little-endian 32-bit numbers. An empty table gives an empty result.
    """
    pieces = staged(tokenized_pieces(docs, tokenizer, key, text, capacity, with_ids), "pieces")
    by_task = pieces.groupBy("task", "length").count()
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs, _ = plan(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(broadcast_if_small(offsets), ["task", "length"]).withColumn("place", F.col("place") + F.col("before")).drop("task", "before")

    table = np.array(sorted(runs), np.int64).reshape(-1, 5)

    def place(batches):
        length, rank, first, offset, _ = table.T
        starts = length * (1 << 48) + rank
        for batch in batches:
            own = np.asarray(batch.column("length")), np.asarray(batch.column("place"))
            at = np.searchsorted(starts, own[0] * (1 << 48) + own[1], side="right") - 1
            names = [n for n in batch.schema.names if n != "place"]
            columns = [batch.column(n) for n in names] + [pa.array(first[at] + own[1] - rank[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "sequence_id", "offset"])

    fields = [f"`{n}` {t}" for n, t in ranked.dtypes if n != "place"]
    return ranked.mapInArrow(place, ", ".join([*fields, "sequence_id bigint", "offset bigint"]))
