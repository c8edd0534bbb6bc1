"""Remove passages that an earlier document already holds.

A passage is a string of 50 bytes. In every passage the 16 bytes with the smallest hash
start a sampled suffix, which stands for the passage, so equal passages have samples with
equal starts. A sample carries what its passages cover: up to 34 bytes before it and 50
bytes from it on.

Samples are kept in suffix arrays: one sorts them by the text from their start on, one by the
text before it, read backwards. Two samples share a passage where the common lengths to
both sides add up to 50. Arrays form a logarithmic family: each new batch gets its own,
is merged with a level of its size, and so on upwards, and each merge is scanned for
passages that a later document repeats. A sample whose passages all repeat leaves the
family, so copies take no room in it.

Only samples whose start occurs in several documents are looked at; a first pass finds them
by hashes of the starts. They are scanned once where their texts are read, which leaves one
copy of a passage per batch, and then in shares, dealt out by their start. Frequent starts are chosen only where a
passage has no other, or else all texts around a common line would meet in one share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import slices, staged

PASSAGE = 50
START = 16
BEFORE = PASSAGE - START
#: Bytes of text read as one batch, and bytes whose samples form one share.
BATCH_BYTES = 2 << 20
SHARE_BYTES = 8 << 20
#: Samples that get a suffix array of their own.
BATCH_SAMPLES = 1 << 16
BUCKET_BITS = 18

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def least_in_row(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def common_lengths(texts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Common prefix length of each text in ``order`` with the one before it."""
    rows = texts[order].view(np.uint8).reshape(len(order), -1)
    differ = rows[1:] != rows[:-1]
    return np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])


class Suffixes:
    """Sampled suffixes in document order, with their two suffix arrays.

    ``docs`` and ``rows`` tell whose they are, ``starts`` where the first passage of each
    starts, ``lefts`` how far before the sample that is, ``counts`` how many passages there
    are. Bit b of ``repeated``: the passage that starts b bytes before the sample repeats.
    """

    COLUMNS = "docs", "rows", "starts", "lefts", "counts", "before", "after", "repeated"

    def __init__(self, *columns: np.ndarray, arrays: tuple[np.ndarray, np.ndarray] | None = None):
        order = np.argsort(columns[0], kind="stable")
        for name, values in zip(self.COLUMNS, columns):
            setattr(self, name, values[order])
        if arrays is None:
            self.arrays = tuple(np.argsort(t, kind="stable") for t in (self.before, self.after))
        else:
            moved = np.empty(len(order), np.int64)
            moved[order] = np.arange(len(order))
            self.arrays = tuple(moved[a] for a in arrays)

    def __len__(self) -> int:
        return len(self.docs)

    def merged(self, other: Suffixes) -> Suffixes:
        columns = [np.concatenate((getattr(self, n), getattr(other, n))) for n in self.COLUMNS]
        arrays = []
        for texts, mine, others in zip(columns[5:7], self.arrays, other.arrays):
            runs = np.concatenate((mine, others + len(self)))
            arrays.append(runs[np.argsort(texts[runs], kind="stable")])  # merges two sorted runs
        return Suffixes(*columns, arrays=tuple(arrays))

    def scan(self) -> None:
        """Mark each passage that a sample of an earlier document holds as well."""
        n = len(self)
        if n < 2:
            return
        common = [common_lengths(t, a) for t, a in zip((self.before, self.after), self.arrays)]
        nearest = []
        for lengths, array in zip(common, self.arrays):
            near = np.empty(n, np.int64)
            near[array] = np.maximum(np.append(lengths, 0), np.insert(lengths, 0, 0))
            nearest.append(near)
        bits = np.uint64(n.bit_length())
        group = np.zeros(n, np.uint64)
        for back in range(BEFORE + 1):
            sides = back, PASSAGE - back
            has = (self.lefts >= back) & (self.lefts - self.counts < back)
            at = np.flatnonzero(has & (nearest[0] >= sides[0]) & (nearest[1] >= sides[1]))
            if len(at) < 2:
                continue
            ids = []
            for lengths, array, side in zip(common, self.arrays, sides):
                group[array[0]] = 0
                group[array[1:]] = np.cumsum(lengths < side)
                ids.append(group[at])
            if 3 * int(bits) <= 64:
                keys = np.sort((ids[0] << bits | ids[1]) << bits | at.astype(np.uint64))
                at = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                new = np.diff(keys >> bits) != 0
            else:
                order = np.lexsort((at, ids[1], ids[0]))
                at = at[order]
                new = (np.diff(ids[0][order]) != 0) | (np.diff(ids[1][order]) != 0)
            first = np.maximum.accumulate(np.where(np.insert(new, 0, True), np.arange(len(at)), 0))
            later = at[self.docs[at] > self.docs[at[first]]]
            self.repeated[later] |= np.uint64(1 << back)

    def without_repeated(self) -> tuple[Suffixes, Suffixes]:
        """The samples with a passage still to be matched, and those without."""
        done = np.bitwise_count(self.repeated) == self.counts
        return self.only(~done), self.only(done)

    def only(self, chosen: np.ndarray) -> Suffixes:
        moved = np.cumsum(chosen) - 1
        columns = [getattr(self, n)[chosen] for n in self.COLUMNS]
        return Suffixes(*columns, arrays=tuple(moved[a[chosen[a]]] for a in self.arrays))

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Rows and their repeated stretches, each as start * 2**32 + end.

        Passages of one sample overlap, so what repeats of them is one stretch.
        """
        hit = np.flatnonzero(self.repeated)
        marks = self.repeated[hit].view(np.int64)
        sample = self.starts[hit] + self.lefts[hit]
        start = sample - (np.frexp(marks.astype(float))[1] - 1)
        end = sample - (np.frexp((marks & -marks).astype(float))[1] - 1) + PASSAGE
        rows = self.rows[hit]
        order = np.lexsort((start, rows))
        rows, start, end = rows[order], start[order], end[order]
        if len(rows):
            # Ends grow with starts within a row: stretches that touch become one.
            apart = (rows[1:] != rows[:-1]) | (start[1:] > end[:-1])
            rows, start, end = rows[np.insert(apart, 0, True)], start[np.insert(apart, 0, True)], end[np.append(apart, True)]
        return rows, start << 32 | end


class LogarithmicFamily:
    """Suffix arrays whose sizes grow geometrically, without samples that fully repeat."""

    def __init__(self) -> None:
        self.levels: list[Suffixes] = []

    def add(self, batch: Suffixes) -> Iterator[Suffixes]:
        """Take in a batch; give back the samples that leave the family."""
        batch.scan()
        batch, done = batch.without_repeated()
        yield done
        while self.levels and len(self.levels[-1]) <= 2 * len(batch):
            batch, done = self._with_last(batch)
            yield done
        self.levels.append(batch)

    def close(self) -> Iterator[Suffixes]:
        """Merge all levels; give back every sample that was left."""
        while len(self.levels) > 1:
            batch, done = self._with_last(self.levels.pop())
            self.levels.append(batch)
            yield done
        yield from self.levels

    def _with_last(self, batch: Suffixes) -> tuple[Suffixes, Suffixes]:
        both = self.levels.pop().merged(batch)
        both.scan()
        return both.without_repeated()


def hashed_starts(text: bytes, n: int) -> np.ndarray:
    """A hash of the 16 bytes from each of the first ``n`` places on."""
    words = np.ndarray(n + 8, np.dtype("<u8"), text, 0, (1,))
    return mixed(words[:n] * _MIX ^ words[8:])


def frequent_starts(rows: DataFrame) -> np.ndarray:
    """For each bucket of hashed starts, whether it is far fuller than most in any part of the texts.

    All texts are counted. A bucket that is far fuller overall is so in one part at least. The
    choice of starts never changes which passages are found, only where they meet.
    """
    def count(batches):
        sums = np.zeros(1 << BUCKET_BITS, np.int64)
        for texts in _pieces(batches):
            text = b"".join(t[2] for t in texts)
            starts = hashed_starts(text, len(text) - 2 * START)
            sums += np.bincount((starts >> np.uint64(64 - BUCKET_BITS)).view(np.int64), minlength=len(sums))
        full = np.flatnonzero(sums > 4 * sums.mean() + 10)
        yield pa.RecordBatch.from_arrays([pa.array(full)], names=["bucket"])

    frequent = np.zeros(1 << BUCKET_BITS, bool)
    frequent[[r.bucket for r in rows.mapInArrow(count, "bucket bigint").distinct().collect()]] = True
    return frequent


def sampled(texts: list[bytes], frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Samples of the texts: which text, the place as ``packed`` states it, and the hashed start."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    n = int(ends[-1])
    hashed = hashed_starts(b"".join(texts) + bytes(2 * PASSAGE), n + BEFORE)
    ranks = hashed >> np.uint64(1) | frequent[hashed >> np.uint64(64 - BUCKET_BITS)].astype(np.uint64) << np.uint64(63)
    least = least_in_row(ranks & ~_LOW | np.arange(len(ranks), dtype=np.uint64), BEFORE + 1)
    places = np.flatnonzero(np.repeat(ends, sizes) - np.arange(n) >= PASSAGE)
    samples = (least[places] & _LOW).astype(np.int64)
    first = np.flatnonzero(np.insert(samples[1:] != samples[:-1], 0, [True] * min(1, len(places))))
    counts = np.diff(np.append(first, len(places)))
    places, samples = places[first], samples[first]
    whose = np.searchsorted(ends, places, "right")
    return whose, packed(places - (ends - sizes)[whose], samples - places, counts), hashed[samples]


def packed(starts: np.ndarray, lefts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Start of a sample's first passage, distance to the sample, and number of passages."""
    return starts << 12 | lefts << 6 | counts


def suffixes(docs: np.ndarray, rows: np.ndarray, texts: list[bytes], places: list[np.ndarray]) -> Iterator[Suffixes]:
    """The samples at the given places of each text, with what their passages cover."""
    joined = np.frombuffer(bytes(BEFORE) + b"".join(texts) + bytes(PASSAGE), np.uint8)
    around = np.lib.stride_tricks.sliding_window_view(joined, BEFORE + PASSAGE)
    begins = np.cumsum([0] + [len(t) for t in texts])
    all_whose, all_places = np.repeat(np.arange(len(texts)), [len(p) for p in places]), np.concatenate(places)
    for i in range(0, len(all_places), BATCH_SAMPLES):
        whose, place = all_whose[i : i + BATCH_SAMPLES], all_places[i : i + BATCH_SAMPLES]
        starts, lefts, counts = place >> 12, place >> 6 & 63, place & 63
        text = around[begins[whose] + starts + lefts]
        before = text[:, BEFORE - 1 :: -1] * (np.arange(BEFORE) < lefts[:, None])
        after = text[:, BEFORE:] * (np.arange(PASSAGE) < (PASSAGE - lefts + counts - 1)[:, None])
        yield Suffixes(docs[whose], rows[whose], starts, lefts, counts, as_text(before), as_text(after), np.zeros(len(text), np.uint64))


def as_text(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Row, offset and bytes of texts, in lists of about ``BATCH_BYTES``.

    Long texts come in pieces, each passage in one of them.
    """
    held, size = [], 0
    for batch in batches:
        for row, text in zip(batch.column("row"), batch.column("text")):
            text = text.as_py()
            for start in range(0, len(text) - PASSAGE + 1, BATCH_BYTES):
                held.append((row.as_py(), start, text[start : start + BATCH_BYTES + PASSAGE - 1]))
                size += len(held[-1][2])
                if size >= BATCH_BYTES:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_bytes``, removed spans as ``span_starts`` and ``span_ends``, and ``kept_bytes``.

    Each byte is removed that lies in a passage which also starts in a document with a
    smaller key. Bytes are those of UTF-8; a null text has none. Passages never span two
    documents. Rows without a key come after all others; rows with equal keys are one
    document.
    """
    last = (1 << 63) - 1
    rows = docs.select(F.coalesce(F.col(key), F.lit(last)).cast("bigint").alias("doc"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    rows = rows.select("doc", F.xxhash64("doc", "text").alias("row"), "text")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    shares = total // SHARE_BYTES + 1
    frequent = frequent_starts(rows)

    def deal_starts(batches):
        for texts in _pieces(batches):
            row, offset = (np.array(c, np.int64) for c in list(zip(*texts))[:2])
            whose, places, starts = sampled([t[2] for t in texts], frequent)
            order = np.argsort(starts, kind="stable")
            whose, places, starts = whose[order], places[order], starts[order]
            new = np.insert(starts[1:] != starts[:-1], 0, [True] * min(1, len(starts)))
            ends = np.append(new[1:], [True] * min(1, len(starts))).astype(bool)
            group = np.cumsum(new) - 1
            # Of a start that several texts here have, two of them stand for all in its share.
            settled = (whose[new] != whose[ends])[group] & ~new & ~ends
            places += offset[whose] << 12
            for chosen, share in ((settled, places % shares), (~settled, (starts >> np.uint64(32)).astype(np.int64) % shares)):
                at = np.flatnonzero(chosen)
                at = at[np.argsort(share[at], kind="stable")]
                present, cuts = np.unique(share[at], return_index=True)
                cuts = pa.array(np.append(cuts, len(at)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(cuts, pa.array(c)) for c in (row[whose[at]], places[at], starts[at].astype(np.uint32).view(np.int32))]
                done = pa.array(np.full(len(present), chosen is settled))
                yield pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), done, *lists], names=["share", "settled", "rows", "places", "starts"])

    def shared_starts(table: pa.Table) -> pa.Table:
        found = []
        for settled in (True, False):
            part = table.filter(pc.equal(table.column("settled"), settled))
            row, place, start = (part.column(n).combine_chunks().flatten().to_numpy(zero_copy_only=False) for n in ("rows", "places", "starts"))
            if not settled and len(row):
                order = np.lexsort((row, start))
                row, place, start = row[order], place[order], start[order]
                new = np.insert(start[1:] != start[:-1], 0, True)
                several = (row[new] != row[np.append(new[1:], True)])[np.cumsum(new) - 1]
                row, place = row[several], place[several]
            found.append(pa.table({"row": pa.array(row, pa.int64()), "place": pa.array(place, pa.int64())}))
        return pa.concat_tables(found)

    starts = rows.mapInArrow(deal_starts, "share int, settled boolean, rows array<bigint>, places array<bigint>, starts array<int>")
    places = staged(starts.groupBy("share").applyInArrow(shared_starts, "row bigint, place bigint"), "starts")
    places = places.groupBy("row").agg(F.collect_list("place").alias("places"))
    names = ["share", "docs", "rows", "places", "texts"]

    def deal(batches):
        for whole in batches:
            for part in slices(whole, "text", BATCH_BYTES):
                doc, row = (np.asarray(part.column(n)) for n in ("doc", "row"))
                for batch in suffixes(doc, row, part.column("text").to_pylist(), [np.unique(np.asarray(p.values)) for p in part.column("places")]):
                    batch.scan()
                    row_found, span = batch.spans()
                    # Settled here: these only pass through a share.
                    if len(span):
                        share = pa.array([int(row_found[0]) % shares], pa.int32())
                        yield pa.RecordBatch.from_arrays([share, pa.array([None], pa.list_(pa.int64())), pa.array([row_found]), pa.array([span]), pa.array([None], pa.binary())], names=names)
                    batch, _ = batch.without_repeated()
                    text = np.hstack([t.view(np.uint8).reshape(len(batch), t.itemsize) for t in (batch.before, batch.after)])
                    words = np.ascontiguousarray(text[:, BEFORE : BEFORE + START]).view("<u8")
                    share = mixed(words[:, 0] * _MIX ^ words[:, 1]) % np.uint64(shares)
                    order = np.argsort(share, kind="stable")
                    present, cuts = np.unique(share[order], return_index=True)
                    cuts = np.append(cuts, len(order)).astype(np.int32)
                    lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(c[order])) for c in (batch.docs, batch.rows, packed(batch.starts, batch.lefts, batch.counts))]
                    text = text[order]
                    text = pa.array([text[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), *lists, text], names=names)

    def scan(table: pa.Table) -> pa.Table:
        found, family = [], LogarithmicFamily()

        def add(held: list[tuple]) -> None:
            doc, row, place = (np.concatenate([np.asarray(h[i].values) for h in held]) for i in range(3))
            text = np.frombuffer(b"".join(h[3].as_py() for h in held), np.uint8).reshape(len(doc), -1)
            batch = Suffixes(doc, row, place >> 12, place >> 6 & 63, place & 63, as_text(text[:, :BEFORE]), as_text(text[:, BEFORE:]), np.zeros(len(doc), np.uint64))
            found.extend(s.spans() for s in family.add(batch))

        held, size = [], 0
        for line in zip(*(table.column(n) for n in names[1:])):
            if not line[0].is_valid:
                found.append((np.asarray(line[1].values), np.asarray(line[2].values)))
                continue
            held.append(line)
            size += len(line[0])
            if size >= BATCH_SAMPLES:
                add(held)
                held, size = [], 0
        if held:
            add(held)
        found.extend(s.spans() for s in family.close())
        row, span = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        return pa.table({"row": row, "span": span})

    spans = rows.join(places, "row").mapInArrow(deal, "share int, docs array<bigint>, rows array<bigint>, places array<bigint>, texts binary")
    spans = staged(spans.groupBy("share").applyInArrow(scan, "row bigint, span bigint"), "spans")
    spans = spans.groupBy("row").agg(F.collect_list("span").alias("spans"))

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                starts, ends, kept, sizes = [], [], [], []
                for value, found in zip(part.column("text").to_pylist(), part.column("spans")):
                    found = np.sort(np.asarray(found.values)) if found.is_valid else np.zeros(0, np.int64)
                    start, end = found >> 32, np.maximum.accumulate(found & 0xFFFFFFFF)
                    apart = start[1:] > end[:-1]
                    some = len(found) > 0
                    start, end = start[np.insert(apart, 0, [True] * some)], end[np.append(apart, [True] * some).astype(bool)]
                    starts.append(start)
                    ends.append(end)
                    sizes.append(len(value))
                    kept.append(b"".join(value[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(value)])))
                columns = [part.column("doc"), pa.array(sizes, pa.int64()), pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64())), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "n_bytes", "span_starts", "span_ends", "kept_bytes"])

    found = rows.join(spans, "row", "left").mapInArrow(cut, "doc bigint, n_bytes bigint, span_starts array<bigint>, span_ends array<bigint>, kept_bytes binary")
    return found.withColumn(key, F.nullif("doc", F.lit(last))).select(key, "n_bytes", "span_starts", "span_ends", "kept_bytes")
