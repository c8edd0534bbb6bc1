"""Warehouse writes, extract readers and loads, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.operators.joins import bounded_join
from starloom.operators.keys import assign_surrogate_key, measure
from starloom.plans import loads as L
from starloom.plans.customer_keys import refresh_customers
from starloom.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS, TABLE_ORDER
from starloom.sources.raw import read_raw
from starloom.sources.warehouse import Warehouse

LINES = "file_path string, line_no bigint, line string"


def _wh(spark, tmp_path, prefix):
    return Warehouse(spark, root=str(tmp_path / "wh"), prefix=prefix)


def test_safe_refresh_keeps_old_rows_on_failure(spark, tmp_path):
    wh = _wh(spark, tmp_path, "safe_")
    ddl = CLEAN_SCHEMAS["erp_loc_a101"]
    good = spark.createDataFrame([("CS1", "Germany")], "cid string, cntry string").withColumn("dwh_create_date", F.localtimestamp())
    assert wh.safe_refresh(good, "clean", "erp_loc_a101", ddl).rows == 1
    too_long = spark.createDataFrame([("CS2", "x" * 51)], "cid string, cntry string").withColumn("dwh_create_date", F.localtimestamp())
    result = wh.safe_refresh(too_long, "clean", "erp_loc_a101", ddl)
    assert not result.ok and "50" in result.error
    assert [r.cid for r in wh.table("clean", "erp_loc_a101").collect()] == ["CS1"]
    # A task failure part way through the write also keeps the old rows.
    dying = good.withColumn("cntry", F.raise_error(F.lit("lost")).cast("string"))
    assert not wh.safe_refresh(dying, "clean", "erp_loc_a101", ddl).ok
    assert wh.table("clean", "erp_loc_a101").count() == 1


def test_new_session_catalog_reattaches_latest_version(spark, tmp_path):
    wh = _wh(spark, tmp_path, "attach_")
    ddl = CLEAN_SCHEMAS["erp_loc_a101"]
    for country in ("A", "B"):
        df = spark.createDataFrame([("CS1", country)], "cid string, cntry string").withColumn("dwh_create_date", F.localtimestamp())
        wh.safe_refresh(df, "clean", "erp_loc_a101", ddl)
    spark.sql("DROP TABLE attach_clean.erp_loc_a101")
    again = _wh(spark, tmp_path, "attach_")
    assert [r.cntry for r in again.table("clean", "erp_loc_a101").collect()] == ["B"]


def test_full_refresh_and_append_by_name(spark, tmp_path):
    wh = _wh(spark, tmp_path, "full_")
    ddl = RAW_SCHEMAS["erp_loc_a101"]
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", None)], "cid string, cntry string")
    for _ in range(3):
        assert wh.full_refresh(rows, "raw", "erp_loc_a101", ddl).rows == 3
    assert wh.table("raw", "erp_loc_a101").count() == 3
    clean = rows.withColumn("dwh_create_date", F.lit(None).cast("timestamp_ntz"))
    wh.safe_refresh(clean, "clean", "erp_loc_a101", CLEAN_SCHEMAS["erp_loc_a101"])
    assert wh.append_by_name(rows.select("cntry", "cid"), "clean", "erp_loc_a101").ok
    table = wh.table("clean", "erp_loc_a101")
    assert table.count() == 6
    assert table.where(F.col("dwh_create_date").isNotNull()).count() == 3
    assert wh.list_tables("clean") == sorted(TABLE_ORDER)


def test_known_customers_keep_their_key(spark, tmp_path):
    wh = _wh(spark, tmp_path, "keyed_")
    ddl = CLEAN_SCHEMAS["crm_cust_info"].removesuffix(", dwh_create_date timestamp_ntz")
    load = lambda *ids: spark.createDataFrame([(i, f"CS{i}", name, None, "Single", "Male", None) for i, name in ids], ddl)
    assert refresh_customers(wh, load((5, "A"), (3, "B"), (9, None))).ok
    for expected in ("new", "unchanged"):
        assert refresh_customers(wh, load((1, "N"), (3, "B"), (5, "Z"))).ok
        got = {r.customer_id: (r.customer_key, r.change) for r in wh.table("report", "keyed_customers").collect()}
        changed = "changed" if expected == "new" else "unchanged"
        assert got == {3: (1, "unchanged"), 5: (2, changed), 9: (3, "unchanged"), 1: (4, expected)}


def test_surrogate_keys_are_dense_under_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("a"), (F.col("id") % 13).alias("b")).repartition(17)
    keyed = assign_surrogate_key(df, [F.col("a").asc(), F.col("b").asc()], "k")
    rows = keyed.df.orderBy("k").collect()
    assert keyed.rows == 5000 and [r.k for r in rows] == list(range(1, 5001))
    pairs = [(r.a, r.b) for r in rows]
    assert pairs == sorted(pairs)


def test_salted_join_equals_plain_join(spark):
    spark.conf.set("starloom.join.broadcastMaxBytes", "0")
    try:
        # One key holds most rows, as a wholesale account does.
        left = spark.range(0, 20000).select(F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 50).alias("k"), "id")
        right = spark.createDataFrame([(1, "hot"), (1, "hot2"), (3, "x"), (None, "n")], "rk long, v string")
        got = bounded_join(left, measure(right), [F.col("k")], [F.col("rk")], hot_key_rows=500)
        want = left.join(right, F.col("k") == F.col("rk"), "left")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    finally:
        spark.conf.unset("starloom.join.broadcastMaxBytes")


def test_clean_load_rerun_after_stop_leaves_one_runs_rows(spark, tmp_path, sf001):
    wh = _wh(spark, tmp_path, "restart_")
    raw = {n: read_raw(spark, sf001, n) for n in TABLE_ORDER}
    L.load_clean_layer(wh, raw, tables=TABLE_ORDER[:2])
    steps = L.load_clean_layer(wh, raw)
    assert [s.status for s in steps] == ["loaded"] * 6
    for s in steps:
        table = wh.table("clean", s.table)
        assert table.count() == s.result.rows
        assert table.select("dwh_create_date").distinct().count() == 1
    again = L.load_clean_layer(wh, raw)
    assert [s.result.rows for s in again] == [s.result.rows for s in steps]


def test_raw_load_stops_at_first_failing_file(spark, tmp_path, sf01):
    wh = _wh(spark, tmp_path, "rawload_")
    lines = spark.read.parquet(f"{sf01}/extract_lines.parquet")
    steps = L.load_raw_layer(wh, lines, "drop_000")
    assert [s.status for s in steps] == ["loaded"] * 6
    failing = L.load_raw_layer(wh, lines, "drop_001")
    assert failing[-1].status == "failed" and len(failing) < 6
    # The failed table keeps the rows of the earlier delivery.
    assert wh.table("raw", failing[-1].table).count() == steps[failing[-1].order - 1].result.rows


def test_layers_views_and_listing(spark, tmp_path):
    wh = _wh(spark, tmp_path, "views_")
    ddl = CLEAN_SCHEMAS["erp_px_cat_g1v2"]
    rows = spark.createDataFrame([("A_B", "Cat", "Sub", "Yes")], "id string, cat string, subcat string, maintenance string")
    wh.safe_refresh(rows.withColumn("dwh_create_date", F.localtimestamp()), "clean", "erp_px_cat_g1v2", ddl)
    view = wh.publish_view("report", "categories", "SELECT id, cat FROM views_clean.erp_px_cat_g1v2")
    assert spark.table(view).count() == 1
    assert wh.list_tables("report") == []
    wh.define_layers(reset=True)
    again = _wh(spark, tmp_path, "views_")
    for layer in ("raw", "clean"):
        assert again.list_tables(layer) == sorted(TABLE_ORDER)
        assert all(again.table(layer, t).isEmpty() for t in TABLE_ORDER)


def test_load_log_totals(spark, tmp_path, sf001):
    wh = _wh(spark, tmp_path, "log_")
    raw = {n: read_raw(spark, sf001, n) for n in TABLE_ORDER}
    steps = L.load_clean_layer(wh, raw)
    log = L.append_log(wh, spark, L.log_rows("clean", steps)).collect()
    assert len(log) == 7
    total = log[-1]
    assert total.table_name is None and total.status == "completed"
    assert total.rows == sum(r.rows for r in log[:-1])
    assert total.seconds >= max(r.seconds for r in log[:-1])
    assert wh.table("audit", "load_log").count() == 7


def test_left_join_with_hot_right_key_equals_plain_left_join(spark):
    spark.conf.set("starloom.join.broadcastMaxBytes", "0")
    try:
        from starloom.operators.joins import bounded_left_join_many

        # Made-up rows: one customer number repeats thousands of times on the right.
        left = spark.createDataFrame([(i, f"K{i % 5}") for i in range(12)] + [(99, None)], "id int, k string")
        right = spark.range(0, 6000).select(
            F.when(F.col("id") % 10 < 8, F.lit("K1")).otherwise(F.concat(F.lit("K"), (F.col("id") % 3).cast("string"))).alias("rk"),
            F.col("id").alias("v"),
        )
        got = bounded_left_join_many(left, right, [F.col("k")], [F.col("rk")], hot_key_rows=200)
        want = left.join(right, F.col("k") == F.col("rk"), "left")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    finally:
        spark.conf.unset("starloom.join.broadcastMaxBytes")
