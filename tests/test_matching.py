"""Nearest keys and validity sweeps on small rows made up here."""

from __future__ import annotations

import datetime as dt
import random

from starloom.operators.near_keys import _spread, nearest_texts
from starloom.plans import jobs
from starloom.plans.erp_matches import suggest_customers
from starloom.plans.validity import product_validity_conflicts
from starloom.schemas import RAW_SCHEMAS


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_texts_equal_all_pairs(spark):
    rng = random.Random(6)
    text = lambda: "".join(rng.choice("ab1é𝄞") for _ in range(rng.randint(0, 8)))
    left, right = ([text() for _ in range(n)] for n in (60, 40))
    left += ["abab1abab1", None, left[0], "x" * 30]
    got = nearest_texts(*(spark.createDataFrame([(t,) for t in side], "text string") for side in (left, [*right, None])), most=3)
    want = set()
    for a in {t for t in left if t is not None}:
        found = {b: distance(a, b) for b in right}
        want |= {(a, b, d) for b, d in found.items() if d == min(found.values()) <= 3}
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_validity_conflicts_of_each_kind(spark):
    day = lambda text: dt.datetime.fromisoformat(text) if text else None
    version = lambda key, start, end, name="n": (1, key, name, 1, "M", day(start), day(end))
    rows = [
        version("overlap", "2024-01-01", "2024-01-10"), version("overlap", "2024-01-05T13:00", "2024-01-20"), version("overlap", "2024-01-08", "2024-01-08"),
        version("gap", "2024-01-01", "2024-01-10"), version("gap", "2024-01-12", "2024-01-31"), version("gap", "2024-02-01", None),
        version("open", "2024-01-01", None), version("open", "2024-03-01", None),
        version("copies", "2024-01-01", None), version("copies", "2024-01-01", None),
        version("touching", "2024-01-01", "2024-01-05"), version("touching", "2024-01-05", "2024-01-09"), version("touching", "2024-01-06", "2024-01-07", "m"),
        version("reversed", "2024-02-01", "2024-01-01"), version("unknown", None, None), version(None, "2024-01-01", None),
    ]
    got = product_validity_conflicts(spark.createDataFrame(rows, RAW_SCHEMAS["crm_prd_info"])).collect()
    date = dt.date.fromisoformat
    assert sorted(map(tuple, got)) == [
        ("gap", "gap", date("2024-01-11"), date("2024-01-11"), 0),
        ("open", "overlap", date("2024-03-01"), None, 2),
        ("overlap", "overlap", date("2024-01-05"), date("2024-01-10"), 3),
        ("touching", "overlap", date("2024-01-05"), date("2024-01-07"), 2),
    ]


def test_forms_are_listed_by_many_tasks(spark):
    texts = spark.createDataFrame([(f"CS{i}",) for i in range(50)], "text string").coalesce(1)
    assert _spread(texts, texts, 1).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_suggestions_keep_variants_and_skip_matched_numbers(spark):
    records = [("CS1101",), ("CS1101 ",), ("CS1101",), ("CS2000 ",), ("CS9999999",), (None,), (" CS3000",)]
    customers = [(1, "CS1100"), (2, "CS1100 "), (2, "CS1100 "), (3, "CS2000"), (None, "CS3000"), (4, None)]
    got = suggest_customers(spark.createDataFrame(records, "cid string"), spark.createDataFrame(customers, "cst_id int, cst_key string"))
    near = [(cid, i, number, 1) for cid in ("CS1101", "CS1101 ") for i, number in ((1, "CS1100"), (2, "CS1100 "), (2, "CS1100 "))]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([*near, (" CS3000", None, "CS3000", 1)], key=str)


def test_suggestions_do_not_read_the_tables_again_after_the_search(spark, sf001):
    found = jobs.suggest_customers_for_erp_records(spark, sf001)
    assert not [f for f in found.inputFiles() if f.startswith(f"file://{sf001}")]
