"""Link near duplicates with b-bit MinHash and confirm each link on whole shingle sets.

Documents with equal sets form a class, and one document stands for it from then on. Its
minima give band keys; classes that share a key are candidates. Of each minimum only the
low bits are kept, packed, and the share of equal ones, corrected for chance, sorts out
most false candidates before sets are compared.

A key shared by many classes does not yield all their pairs. First every class is compared
with the most central of its bucket, the one that shares most keys with others: of many
edited copies, that is the text they were made from. Where a bucket still holds several
components, those outside its largest one are compared with the rest, but only pairs that
share one of their rarest shingles. Two sets that are alike differ in few shingles, so one
of the rarest few must be common to both; an edited copy that strayed too far from its
origin has too many that hardly any other copy holds, and meets none of the others.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import broadcast_if_small, map_text, slices, staged

#: Candidates share all ROWS minima of at least one band. At a similarity of 0.8 a pair
#: escapes with probability (1 - 0.8 ** ROWS) ** BANDS, about 3 in a million.
BANDS = 24
ROWS = 4
#: Bits kept of each minimum.
BITS = 4
#: How far below the threshold an estimate may lie for the sets to be compared: the
#: estimate's standard error is below 0.05.
MARGIN = 0.2
REMEMBERED = 400_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_sets(texts: list[bytes | None], width: int, known: dict) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``width`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    out = []
    for text in texts:
        words = (text or b"").lower().split()
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        span = min(width, len(words))
        total = np.full(max(len(words) - span + 1, 0) if words else 0, span, np.uint64)
        for i in range(span):
            total = (total ^ hashes[i : i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        out.append(np.unique(total))
    return out


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values, one row per set; sets must not be empty."""
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values = np.concatenate(sets)
    out = np.empty((len(sets), BANDS * ROWS), np.uint64)
    for i, factor in enumerate(factors):
        mixed = values * factor
        mixed ^= mixed >> np.uint64(32)
        out[:, i] = np.minimum.reduceat(mixed * np.uint64(0xD6E8FEB86659FD93), starts)
    return out


def signatures(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """Per document: ``n_shingles``, two hashes of the set, band keys and packed low bits."""

    def start() -> Callable:
        known = WordHashes()

        def work(texts):
            sets = shingle_sets(texts, width, known)
            n = len(sets)
            full = [i for i, s in enumerate(sets) if len(s)]
            sums = np.zeros((n, 2), np.uint64)
            bands, packed = [None] * n, [None] * n
            if full:
                values = minima([sets[i] for i in full])
                keys = np.zeros((len(full), BANDS), np.uint64)
                for r in range(ROWS):
                    keys = (keys ^ values[:, r::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
                    keys ^= keys >> np.uint64(31)
                keys += np.arange(BANDS, dtype=np.uint64)
                low = (values >> np.uint64(64 - 32)).astype(np.uint8) & np.uint8((1 << BITS) - 1)
                halves = (low[:, ::2] << np.uint8(4)) | low[:, 1::2]
                for at, i in enumerate(full):
                    bands[i], packed[i] = keys[at].view(np.int64), halves[at].tobytes()
                    sums[i] = sets[i].sum(dtype=np.uint64), (sets[i] * sets[i] ^ (sets[i] >> np.uint64(7))).sum(dtype=np.uint64)
            return [len(s) for s in sets], sums.view(np.int64)[:, 0], sums.view(np.int64)[:, 1], bands, packed

        return work

    fields = {"n_shingles": "bigint", "sum_a": "bigint", "sum_b": "bigint", "bands": "array<bigint>", "packed": "binary"}
    return map_text(docs.select(F.col(key).alias("node"), F.col(text).alias("text")), fields, start, binary=True).drop("text")


def estimated(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity from packed low bits, less the equal ones that chance gives."""
    differ = a ^ b
    equal = ((differ & 15) == 0).sum(axis=1) + ((differ >> 4) == 0).sum(axis=1)
    chance = 1 / (1 << BITS)
    return (equal / (2 * a.shape[1]) - chance) / (1 - chance)


def _alike(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Pairs whose packed signatures promise a similarity of ``least`` or more."""
    one, other = (classes.select(F.col("node").alias(n), F.col("packed").alias(f"packed_{n}")) for n in "ab")

    def run(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(f"packed_{n}").to_pylist()), np.uint8).reshape(batch.num_rows, -1) for n in "ab")
            yield batch.select(["a", "b"]).filter(pa.array(estimated(a, b) >= least))

    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "packed_a", "packed_b")
    return joined.mapInArrow(run, pairs.select("a", "b").schema)


def _sets(nodes: DataFrame, docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """Whole shingle sets, packed, of the documents in ``nodes``: one for each row with such a key."""
    texts = docs.select(F.col(key).alias("node"), F.col(text).alias("text")).join(broadcast_if_small(nodes), "node", "left_semi")

    def start() -> Callable:
        known = WordHashes()
        return lambda values: ([s.tobytes() for s in shingle_sets(values, width, known)],)

    return staged(map_text(texts, {"shingles": "binary"}, start, binary=True).drop("text"), "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose whole sets have an intersection of ``percent`` of their union."""

    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, other = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"set_{n}")) for n in "ab")
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b")
    return joined.mapInArrow(run, pairs.select("a", "b").schema)


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, one of which any partner must hold.

    Returns ``node``, ``n`` (size of its set), ``shingle`` and ``rest``, the number of
    shingles that follow it when the set is ordered from rare to frequent.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, "shingles"):
                held = [np.frombuffer(x.as_buffer(), np.int64) for x in part.column("shingles")]
                sizes = np.array(list(map(len, held)))
                nodes = part.column("node").take(pa.array(np.repeat(np.arange(len(held)), sizes)))
                yield pa.RecordBatch.from_arrays([nodes, pa.array(np.repeat(sizes, sizes)), pa.array(np.concatenate(held))], names=["node", "n", "shingle"])

    single = sets.mapInArrow(run, f"node {dict(sets.dtypes)['node']}, n bigint, shingle bigint")
    holders = single.groupBy("shingle").agg(F.count("*").alias("holders"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("holders", "shingle"))
    ranked = single.join(holders, "shingle").withColumn("rest", F.col("n") - place)
    return ranked.where((100 * (F.col("rest") + 1) >= percent * F.col("n")) & (F.col("holders") > 1)).drop("holders")


def _across(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs in different components whose rarest shingles allow enough common ones.

    ``rare`` has the columns of ``_rarest_shingles``, the component ``part`` of each node
    and ``outside``, true where it is not in the largest component of some bucket. A
    shingle's holders are first grouped by size, and paired only within groups that can
    hold a partner.
    """

    def possible(rest_y: str, n_y: str) -> Column:
        return (100 + percent) * (F.least("rest_x", rest_y) + 1) >= percent * (F.col("n_x") + F.col(n_y))

    left = rare.where("outside").select("shingle", *[F.col(c).alias(f"{c}_x") for c in ("node", "part", "n", "rest")])
    right = rare.select("shingle", F.floor(50 * F.log("n")).alias("size"), *[F.col(c).alias(f"{c}_y") for c in ("node", "part", "n", "rest")])
    groups = right.groupBy("shingle", "size").agg(F.min("n_y").alias("least_n"), F.max("rest_y").alias("most_rest"))
    open_to = left.join(groups, "shingle").where(possible("most_rest", "least_n"))
    across = open_to.join(right, ["shingle", "size"]).where(possible("rest_y", "n_y") & F.expr("part_x != part_y"))
    return across.select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (a, b).

    Alternately joins each node's larger and smaller neighbours to its smallest one, until
    every component is a star. Each step is written to shared storage.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = staged(small.where("u != v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def link_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key reachable over links, and ``kept`` marks the
    document that has it. Texts without words are linked with nothing. Rows that share a
    key are one document; a row without a key is kept and linked with nothing.
    """
    rows = staged(signatures(docs, width, key, text), "signatures")
    sets = ["n_shingles", "sum_a", "sum_b"]
    classes = rows.where("n_shingles > 0 and node is not null").groupBy(*sets).agg(F.min("node").alias("node"))
    stand = rows.join(classes, [*sets, "node"], "left_semi").dropDuplicates(["node"]).select("node", "packed", "bands")
    buckets = stand.select("node", F.explode("bands").alias("band"))
    sizes = buckets.groupBy("band").agg(F.count("*").alias("held")).where("held > 1")
    shared = staged(buckets.join(sizes, "band").select("band", "node", "held"), "buckets")
    degrees = shared.groupBy("node").agg(F.sum("held").alias("degree"))
    central = F.max(F.struct("degree", (-F.col("node")).alias("node")))
    centres = shared.join(degrees, "node").groupBy("band").agg((-central["node"]).alias("a"))
    shared = staged(shared.join(centres, "band"), "buckets")
    least = percent / 100 - MARGIN

    pairs = shared.where("node != a").select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()
    pairs = staged(_alike(pairs, stand, least), "pairs")
    ends = lambda df: df.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = staged(_confirmed(pairs, _sets(ends(pairs), docs, width, key, text), percent), "confirmed")
    joined = components(links)

    # Members of a bucket that the comparison with its most central class left apart.
    member = shared.where("held > 2").join(joined, "node", "left").select("band", "node", F.coalesce("component", "node").alias("part"))
    parts = member.groupBy("band", "part").agg(F.count("*").alias("n"))
    main = parts.groupBy("band").agg(F.max(F.struct("n", "part")).alias("top"), F.count("*").alias("parts")).where("parts > 1")
    apart = member.join(main.select("band", F.col("top.part").alias("main")), "band")
    apart = staged(apart.groupBy("node", "part").agg(F.max(F.col("part") != F.col("main")).alias("outside")), "apart")
    if not apart.isEmpty():
        sets_apart = _sets(apart.select("node"), docs, width, key, text).dropDuplicates(["node"])
        rare = staged(_rarest_shingles(sets_apart, percent).join(apart, "node"), "rare")
        more = _across(rare, percent)
        more = staged(_alike(more, stand, least), "pairs")
        if not more.isEmpty():
            added = staged(_confirmed(more, sets_apart, percent), "confirmed")
            if not added.isEmpty():
                joined = components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(added))

    of_class = classes.join(joined, "node", "left").select(*sets, F.coalesce("component", "node").alias("component_id"))
    found = rows.select("node", *sets).join(of_class, sets, "left")
    own = F.when(F.col("node").isNull(), F.col("node")).otherwise(F.coalesce("component_id", "node"))
    return found.select(F.col("node").alias(key), "n_shingles", own.alias("component_id"), F.coalesce(F.col("node") == own, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group, with all its columns.

    Of rows that share a key one stays; rows without a key all stay.
    """
    found = link_near_duplicates(docs, width, percent, key, text).where(F.col(key).isNotNull())
    kept = found.groupBy(key).agg(F.count_if("kept").alias("_rows"))
    # Most keys have one row that stays. Only the others are sent to the texts, which mostly need no shuffle then.
    chosen = docs.where(F.col(key).isNotNull()).join(broadcast_if_small(kept.where("_rows != 1")), key, "left")
    repeated = chosen.where("_rows > 1").dropDuplicates([key])
    rest = chosen.where("_rows is null").union(repeated).select(docs.columns)
    return rest.union(docs.where(F.col(key).isNull()))
