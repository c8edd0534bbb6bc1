"""Join documents whose shingle sets have a small Jaccard distance, region by region.

Jaccard distance is a metric, so distances to a pivot say which documents can be close to
each other. Most documents are as far as can be from any pivot, however, and no pivot tells
them apart. Space is therefore first cut where distances are below one: every shingle stands
for a region, and a document belongs to all regions in which a close one can lie. With the
shingles of each set in one common order, frequent ones last, two close sets share their
first common shingle among the first few of both, which bounds these boundary copies.

Within a region the most central document becomes the pivot, and its distances to the others
are taken. Documents close to it join its component at once, so that thousands of edited
copies need no comparison with each other. If a region still holds several components, more
pivots follow, and they are compared only with documents of other components in the window
that the triangle inequality leaves: distances to the last pivot of two close documents
differ by no more than the radius. This goes on until every region is settled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import broadcast_if_small, map_text, slices, staged
from starloom.llm.near_duplicates import WordHashes, components, shingle_sets

#: Shingles put last because many documents hold them. Any choice gives the same result;
#: this bounds what every task has to know.
FREQUENT_SHINGLES = 500_000
#: A shingle repeated this often in one task's documents is frequent.
REPEATS = 3
#: Hashes a task gathers before it counts repeats.
GATHERED = 4_000_000


def frequent_shingles(docs: DataFrame, width: int, text: str) -> np.ndarray:
    """Sorted hashes of shingles that many documents hold, at most FREQUENT_SHINGLES."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        values, n = np.unique(np.concatenate(sets), return_counts=True)
        often = n >= REPEATS
        return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(n[often])], names=["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sets, held = WordHashes(), {}, 0
        for batch in batches:
            for part in slices(batch, "text"):
                for s in shingle_sets(part.column("text").cast(pa.binary()).to_pylist(), width, known):
                    if len(s):
                        sets[int(s.sum(dtype=np.uint64))] = s
                held = sum(map(len, sets.values()))
                if held > GATHERED:
                    yield counted(list(sets.values()))
                    sets = {}
        if sets:
            yield counted(list(sets.values()))

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "shingle bigint, n bigint")
    most = found.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES)
    return np.sort(most.select("shingle").toArrow().column(0).to_numpy().view(np.uint64))


def outlines(docs: DataFrame, width: int, percent: int, key: str, text: str) -> DataFrame:
    """Per document: ``key``, ``n_shingles``, ``set``, a hash of its set, and ``front``.

    ``front`` holds the first shingles in the common order: all that a close set can lack,
    and one more.
    """
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, width, text))

    def start() -> Callable:
        known, last = WordHashes(), frequent.value

        def work(texts):
            sets = shingle_sets(texts, width, known)
            fronts = []
            for s in sets:
                if len(last):
                    often = last[np.minimum(np.searchsorted(last, s), len(last) - 1)] == s
                    s = np.concatenate([s[~often], s[often]])
                fronts.append(s[: len(s) + percent * -len(s) // 100 + 1].view(np.int64))
            sums = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
            return [len(s) for s in sets], sums.view(np.int64), fronts

        return work

    fields = {"n_shingles": "bigint", "set": "bigint", "front": "array<bigint>"}
    return map_text(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), fields, start, binary=True).drop("text")


def _bounded_above(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with both sizes and ``common``, the most shingles they can share.

    A shingle common to both sets but not to both fronts lies behind one of the fronts.
    """
    one, other = (classes.select(F.col("set").alias(n), F.col("n").alias(f"n_{n}"), F.col("front").alias(f"front_{n}")) for n in "ab")
    in_front = F.size(F.array_intersect("front_a", "front_b"))
    behind = F.ceil(percent * F.greatest("n_a", "n_b") / 100) - 1
    most = F.least(in_front + behind, "n_a", "n_b").alias("common")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "n_a", "n_b", most)


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with both sizes and ``common``, the size of their intersection."""
    one, other = (sets.select(F.col("set").alias(n), F.col("n").alias(f"n_{n}"), F.col("shingles").alias(f"set_{n}")) for n in "ab")
    hashes = lambda x: np.frombuffer(x.as_buffer(), np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = [len(np.intersect1d(hashes(x), hashes(y), assume_unique=True)) for x, y in zip(batch.column("set_a"), batch.column("set_b"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "n_a", "n_b")), pa.array(common, pa.int64())], names=["a", "b", "n_a", "n_b", "common"])

    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "n_a", "n_b", "set_a", "set_b")
    return joined.mapInArrow(run, "a bigint, b bigint, n_a bigint, n_b bigint, common bigint")


def _whole_sets(docs: DataFrame, wanted: DataFrame, width: int, text: str, key: str) -> DataFrame:
    """Packed shingles of the sets in ``wanted`` (key, set, n)."""

    def start() -> Callable:
        known = WordHashes()

        def work(texts):
            sets = shingle_sets(texts, width, known)
            sums = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
            return sums.view(np.int64), [s.tobytes() for s in sets]

        return work

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(broadcast_if_small(wanted.select("key").distinct()), "key", "left_semi")
    made = map_text(texts, {"set": "bigint", "shingles": "binary"}, start, binary=True).drop("text")
    return staged(made.join(wanted, ["key", "set"]).select("set", "n", "shingles"), "shingles")


def _close(percent: int) -> Column:
    return 100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))


def _distance() -> Column:
    return 1 - F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))


def _pivots(members: DataFrame, number: int) -> DataFrame:
    """The next pivots of each region that is not settled, ``number`` of them at most.

    A region is settled when all its members are in one component. The most central members
    come first: most others are close to them, and join their component without being
    compared with each other.
    """
    open_regions = members.groupBy("region").agg(F.min("part").alias("one"), F.max("part").alias("other")).where("one < other").select("region")
    central = Window.partitionBy("region").orderBy(F.desc("degree"), "set")
    ranked = members.join(open_regions, "region").withColumn("place", F.row_number().over(central))
    return ranked.where(F.col("place") <= number)


def _candidates(members: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a pivot and another member of its region that may be close.

    Where the region's shingle is the first common one, only the rest of each set, from that
    shingle on, can be common. For any close pair that is enough in at least one region.
    """
    p = pivots.select("region", *[F.col(c).alias(f"p_{c}") for c in ("set", "n", "rest", "part", "least", "most")])
    radius = F.lit(1 - percent / 100 + 1e-9)
    may = (
        (F.col("part") != F.col("p_part"))
        & ((100 + percent) * F.least("rest", "p_rest") >= percent * (F.col("n") + F.col("p_n")))
        & (F.col("least") - F.col("p_most") <= radius)
        & (F.col("p_least") - F.col("most") <= radius)
    )
    return members.join(p, "region").where(may).select(F.least("set", "p_set").alias("a"), F.greatest("set", "p_set").alias("b")).distinct()


def _next_members(members: DataFrame, pivots: DataFrame, distances: DataFrame, links: DataFrame) -> DataFrame:
    """What is left of the regions: pivots leave, the others learn their component and their
    distance to the region's first pivot, as far as ``distances`` (a, b, least, most) has it."""
    left = members.drop("part", "least", "most").join(pivots.select("region", "set"), ["region", "set"], "left_anti")
    left = left.join(pivots.where("place = 1").select("region", F.col("set").alias("pivot")), "region")
    left = left.withColumns({"a": F.least("set", "pivot"), "b": F.greatest("set", "pivot")}).join(distances, ["a", "b"], "left")
    left = left.join(links, "set", "left")
    return left.select(
        "region", "set", "n", "rest", "degree", F.coalesce("component", "set").alias("part"),
        F.coalesce("least", F.lit(0.0)).alias("least"), F.coalesce("most", F.lit(1.0)).alias("most"),
    )


def _shared_regions(classes: DataFrame, percent: int) -> DataFrame:
    """``region``, ``set``, ``n`` and ``rest`` where a region holds two sets that may be close.

    ``rest`` counts a set's shingles from the region's one on. The smaller of two close sets
    has enough of them for a partner of its own size, so a region without such a set is empty.
    """
    spread = classes.select("set", "n", F.posexplode("front").alias("place", "region"))
    spread = spread.select("region", "set", "n", (F.col("n") - F.col("place")).alias("rest"))
    smaller = (100 + percent) * F.col("rest") >= 2 * percent * F.col("n")
    held = spread.groupBy("region").agg(F.count("*").alias("held"), F.max(smaller).alias("any"))
    held = broadcast_if_small(held.where("held > 1 and any").select("region", "held"), row_bytes=16)
    return staged(spread.join(held, "region"), "regions")


def _components_of_close(classes: DataFrame, docs: DataFrame, width: int, percent: int, key: str, text: str) -> DataFrame | None:
    """``set`` and ``component`` of the sets that are close to another one; None without any."""
    shared = _shared_regions(classes, percent)
    degrees = shared.groupBy("set").agg(F.sum("held").alias("degree"))
    unknown = [F.col("set").alias("part"), F.lit(0.0).alias("least"), F.lit(1.0).alias("most")]
    members = staged(shared.join(degrees, "set").select("region", "set", "n", "rest", "degree", *unknown), "members")
    number, links, tried = 1, None, None
    while True:
        pivots = staged(_pivots(members, number), "pivots")
        if pivots.isEmpty():
            return links
        pairs = _candidates(members, pivots, percent)
        pairs = staged(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        bounds = staged(_bounded_above(pairs, classes, percent), "bounds")
        near = bounds.where(_close(percent)).select("a", "b")
        ends = near.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        wanted = staged(classes.join(ends, "set").select("key", "set", "n"), "wanted")
        exact = staged(_measured(near, _whole_sets(docs, wanted, width, text, key)), "distances")
        found = exact.where(_close(percent)).select("a", "b")
        if links is not None:
            found = found.union(links.select("set", "component"))
        links = staged(components(found).toDF("set", "component"), "components")
        known = exact.select("a", "b", _distance().alias("least"), _distance().alias("most"))
        beyond = bounds.where(~_close(percent)).select("a", "b", _distance().alias("least"), F.lit(1.0).alias("most"))
        members = staged(_next_members(members, pivots, known.union(beyond), links), "members")
        tried = pairs if tried is None else tried.union(pairs)
        number *= 8


def join_close_documents(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, ``n_shingles`` and ``component_id``, the smallest key reachable.

    Two documents are linked when the intersection of their sets of ``width``-word shingles
    has ``percent`` (above 0) hundredths of the union's size. Words are lower-cased (A-Z only)
    and end at white space; a text with fewer words is one shingle. A text without words is
    linked with nothing, and so is a row without a key. Rows that share a key are documents
    of their own. Shingles are told apart by 64-bit hashes, and so are sets.
    """
    rows = staged(outlines(docs, width, percent, key, text), "outlines")
    filled = rows.where("n_shingles > 0 and key is not null")
    classes = staged(filled.groupBy("set").agg(F.min("key").alias("key"), F.first("n_shingles").alias("n"), F.first("front").alias("front")), "classes")
    links = _components_of_close(classes, docs, width, percent, key, text)
    group = classes.select("set", "key")
    if links is not None:
        joined = group.join(links, "set", "left").select("set", "key", F.coalesce("component", "set").alias("part"))
        group = joined.join(joined.groupBy("part").agg(F.min("key").alias("least")), "part").select("set", F.col("least").alias("key"))
    found = rows.select(F.col("key").alias(key), "n_shingles", "set").join(group, "set", "left")
    own = F.when((F.col("n_shingles") > 0) & F.col(key).isNotNull(), F.col("key")).otherwise(F.col(key))
    return found.select(key, "n_shingles", own.alias("component_id"))
