"""Grouped running sums and ranks against brute force on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators.ordered import sum_before
from starloom.plans.analytics import rank_within_groups


def test_sum_before_matches_brute_force(spark):
    # One group holds most rows; a NULL group is its own group.
    rows = [("big", i, i % 7 + 1) for i in range(3000)] + [("small", i, 2) for i in range(5)] + [(None, i, 1) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, o int, v int").repartition(11)
    got = {(r.g, r.o): r.before for r in sum_before(df, ["g"], [F.col("o").desc()], "v", "before").collect()}
    for g in ("big", "small", None):
        members = sorted(((o, v) for gg, o, v in rows if gg == g), reverse=True)
        running = 0
        for o, v in members:
            assert got[(g, o)] == running
            running += v


def test_rank_within_groups_matches_brute_force(spark):
    rows = [(f"p{i}", "c1" if i % 3 else None, None if i % 11 == 0 else (i * 7) % 13) for i in range(200)]
    df = spark.createDataFrame(rows, "product string, category string, amount long").repartition(5)
    got = {r.product: r.rank for r in rank_within_groups(df, "category", "amount", "rank").collect()}
    for product, category, amount in rows:
        peers = [a for _, c, a in rows if c == category and a is not None]
        want = 1 + sum(1 for a in peers if amount is None or a > amount) if amount is not None else 1 + len(peers)
        assert got[product] == want, product


def test_ranks_compute_their_rows_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def counted(i):
        calls.add(1)
        return i % 50

    amounts = spark.range(0, 300, 1, 3).select("id", F.udf(counted, "long")("id").alias("amount")).repartition(4)
    assert rank_within_groups(amounts.withColumn("category", F.lit("c")), "category", "amount", "rank").count() == 300
    assert calls.value == 300


@pytest.fixture
def unmerged(spark):
    """Keep small shuffle partitions apart, so that a few rows span several."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def test_neighbours_match_lead_and_lag(spark, unmerged):
    from pyspark.sql import Window

    from starloom.operators.ordered import neighbour_within_groups

    # One group holds most rows, values include NULLs, and one group key is NULL.
    rows = [("hot", i, None if i % 9 == 0 else i * 3) for i in range(2500)]
    rows += [("a", i, i) for i in range(3)] + [(None, i, -i) for i in range(4)] + [("one", 0, 7)]
    df = spark.createDataFrame(rows, "g string, o int, v int").repartition(9)
    w = Window.partitionBy("g").orderBy("o")
    assert df.orderBy("g", "o").select(F.spark_partition_id()).distinct().count() > 1
    want = df.select("g", "o", F.lead("v").over(w).alias("n"), F.lag("v").over(w).alias("p"))
    nxt = neighbour_within_groups(df, ["g"], [F.col("o").asc()], F.col("v"), "n", 1)
    prv = neighbour_within_groups(df, ["g"], [F.col("o").asc()], F.col("v"), "p", -1)
    got = nxt.join(prv.select("g", "o", "p"), (nxt.g.eqNullSafe(prv.g)) & (nxt.o == prv.o)).select(nxt.g, nxt.o, "n", "p")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
