"""Cluster vectors around centroids, scanning only those whose nearest centroid is in doubt.

Every vector keeps its cluster and a lower bound on its distance to all other centroids.
When centroids move, the bound has to give way. The plain rule takes off the longest way any
of them went. Here each cluster is a sphere around its old centroid, and for a moved centroid
only the part of the way that leads towards that sphere counts: seen from anywhere on the way,
the sphere fills a cone, and the angle between the cone and the direction of travel says how
much nearer the centroid can have come to a vector inside. It may even have gone away, and
the bound then grows. A vector whose own centroid is nearer than its bound stays where it is;
all others are compared with every centroid.

Components are whole numbers, so distances and means are exact and the result does not depend
on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import staged

#: Largest whole component: squared distances of 64 to 500 such components fit 64 bits.
MOST = 1 << 26
#: Up to this size, double precision holds every sum of squares of 64 components exactly.
DOUBLE = 1 << 21
#: Share by which bounds are widened against rounding.
SLACK = 1e-9


def whole_vectors(df: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """``key`` and ``vector`` as whole numbers, floor(scale * x), of the usable rows.

    A row is left out if its vector is null, has another size, or holds a component that is
    null, not finite or beyond MOST after scaling.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) <= MOST))
    rows = df.where((F.size(vector) == size) & usable)
    return rows.select(F.col(key).alias("key"), F.transform(whole, lambda x: x.cast("int")).alias("vector"))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    small = max(abs(vectors).max(initial=0), abs(centroids).max(initial=0)) <= DOUBLE
    v, c = (x.astype(np.float64 if small else np.int64) for x in (vectors, centroids))
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def approaches(before: np.ndarray, after: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For clusters i and centroids j: how much nearer j can have come to a vector of i.

    ``radii`` are the distances from each old centroid to the farthest vector of its cluster.
    In the plane of the sphere's centre and the way of centroid j, the gain per step is the
    cosine of the angle between the direction of travel and the line to the vector. That angle
    is least at the start of the way, less the half angle of the widest cone.
    """
    before, after = before.astype(np.float64), after.astype(np.float64)
    way = after - before
    length = np.linalg.norm(way, axis=1)
    to_centre = before[:, None, :] - before[None, :, :]
    along = (to_centre * way).sum(axis=2) / np.maximum(length, 1e-300)
    apart = np.linalg.norm(to_centre, axis=2)
    # Nearest point of the way to the sphere's centre, where the cone is widest.
    met = np.clip(along, 0, length)
    nearest = np.sqrt(np.maximum(apart**2 - along**2, 0) + (along - met) ** 2)
    outside = nearest > radii[:, None]
    direction = np.arccos(np.clip(along / np.maximum(apart, 1e-300), -1, 1))
    cone = np.arcsin(np.clip(radii[:, None] / np.maximum(nearest, 1e-300), 0, 1))
    gain = np.where(outside, np.cos(np.maximum(direction - cone, 0)), 1.0) * length
    return gain + SLACK * (length + apart)


def loosening(before: np.ndarray, after: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Per cluster, what its vectors' lower bounds lose when the centroids move."""
    gain = approaches(before, after, radii)
    np.fill_diagonal(gain, -np.inf)
    return gain.max(axis=1)


def assign(vectors: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Cluster, squared distance to its centroid and lower bound; and how many were scanned.

    Ties go to the centroid with the smaller number. A cluster of -1 is not known yet.
    """
    cluster, bound = cluster.copy(), bound.copy()
    off = vectors.astype(np.int64) - centroids[cluster]
    distance = (off * off).sum(axis=1)
    doubt = np.flatnonzero((cluster < 0) | (np.sqrt(distance) * (1 + SLACK) >= bound))
    if len(doubt):
        table = squared_distances(vectors[doubt], centroids)
        cluster[doubt] = table.argmin(axis=1)
        rows = np.arange(len(doubt))
        distance[doubt] = table[rows, cluster[doubt]]
        others = table.astype(np.float64)
        others[rows, cluster[doubt]] = np.inf
        bound[doubt] = np.sqrt(others.min(axis=1)) * (1 - SLACK)
    return cluster, distance, bound, len(doubt)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _assigned(rows: DataFrame, centroids: np.ndarray, loss: np.ndarray | None) -> DataFrame:
    """One pass over all vectors: new clusters, from the bounds where there are some."""
    key_type, size = rows.schema["key"].dataType.simpleString(), centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if loss is None:
                cluster, bound = np.full(n, -1), np.zeros(n)
            else:
                cluster, bound = (batch.column(c).to_numpy() for c in ("cluster", "bound"))
                bound = bound - loss[cluster]
            cluster, distance, bound, _ = assign(_matrix(batch.column("vector"), size), centroids, cluster, bound)
            made = [pa.array(cluster, pa.int32()), pa.array(distance, pa.int64()), pa.array(bound, pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("vector"), *made], names=["key", "vector", "cluster", "distance", "bound"])

    return rows.select("key", "vector", *([] if loss is None else ["cluster", "bound"])).mapInArrow(
        run, f"key {key_type}, vector array<int>, cluster int, distance bigint, bound double"
    )


def _totals(rows: DataFrame, size: int) -> list:
    """Per cluster: number of vectors, their componentwise sums and the largest distance.

    Each task adds up its own vectors, so no more than one row per cluster leaves it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            vectors = _matrix(batch.column("vector"), size).astype(np.int64)
            cluster, distance = (batch.column(c).to_numpy() for c in ("cluster", "distance"))
            for c in np.unique(cluster):
                own = cluster == c
                n, sums, far = held.get(int(c), (0, np.zeros(size, np.int64), 0))
                held[int(c)] = [n + int(own.sum()), sums + vectors[own].sum(axis=0), max(far, int(distance[own].max()))]
        if held:
            columns = [list(held), [h[0] for h in held.values()], [h[1].tolist() for h in held.values()], [h[2] for h in held.values()]]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["cluster", "n", "sums", "far"])

    parts = rows.select("vector", "cluster", "distance").mapInArrow(run, "cluster int, n bigint, sums array<bigint>, far bigint")
    # Sums of all tasks may exceed 64 bits, so they are added as decimals.
    added = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(size)]
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.max("far").alias("far"), *added).collect()


def cluster_vectors(df: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per usable vector: its key, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid``, the whole components of its final centroid.

    The first centroids are the vectors whose key, hashed with ``seed``, comes first. Each
    round assigns every vector to its nearest centroid and moves centroids to the floor of
    their vectors' means; a centroid without vectors stays. With fewer vectors than
    ``clusters`` each vector starts a cluster, and an empty table gives an empty result.
    Rows that share a key are vectors of their own. See ``whole_vectors`` for rows left out.
    """
    spark = df.sparkSession
    rows = staged(whole_vectors(df, key, vector, size, scale), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = rows.select("vector", draw.alias("draw")).orderBy("draw", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, size)
    if not len(centroids):
        centroids = np.zeros((1, size), np.int64)
    loss = None
    for _ in range(rounds):
        rows = staged(_assigned(rows, centroids, loss), "clusters")
        moved, radii = centroids.copy(), np.zeros(len(centroids))
        for r in _totals(rows, size):
            moved[r["cluster"]] = [int(r[f"s{i}"]) // r["n"] for i in range(size)]
            radii[r["cluster"]] = np.sqrt(r["far"]) * (1 + SLACK)
        loss, centroids = loosening(centroids, moved, radii), moved
    rows = staged(_assigned(rows, centroids, loss).select("key", "cluster", "distance"), "clusters")
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    final = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    # One row per cluster: small whatever the number of vectors.
    about = inertia.join(final, "cluster").crossJoin(total)
    return rows.join(F.broadcast(about), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_digest(centroid: str = "centroid"):
    """SHA-256 of a centroid's components, written as decimals and joined by commas."""
    return F.sha2(F.array_join(F.transform(centroid, lambda x: x.cast("string")), ","), 256)
