"""Column functions on hand-made edge values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions.dates import parse_int_date, plausible_int_date
from starloom.functions.measures import integer_quotient, repaired_amount, repaired_price, repaired_price_from_amount
from starloom.functions.text import flag_unmapped, map_codes
from starloom.operators.cleanse import strip_key_prefix, strip_key_separator, split_product_key
from starloom.plans.clean import COUNTRY, ERP_GENDER, MARITAL_STATUS


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_int_date(spark):
    values = [20240229, 0, 2023011, 202301011, None, 20230231, -2023011, 20231301, 19990101, 99991231]
    got = _one(spark, [(v,) for v in values], "v int", parse_int_date("v"))
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None, None, dt.date(1999, 1, 1), dt.date(9999, 12, 31)]


@pytest.mark.parametrize("bad", [20230231, -2023011, 20191301])
def test_strict_dates_fail_naming_the_column(spark, bad):
    df = spark.createDataFrame([(20240101,), (bad,)], "sls_due_dt int").select(parse_int_date("sls_due_dt", strict=True, name="sls_due_dt"))
    with pytest.raises(Exception, match="sls_due_dt"):
        df.collect()


def test_strict_dates_keep_short_values_null(spark):
    got = _one(spark, [(0,), (2023011,), (None,), (20240101,)], "v int", parse_int_date("v", strict=True))
    assert got == [None, None, None, dt.date(2024, 1, 1)]


def test_plausible_int_date(spark):
    got = _one(spark, [(v,) for v in [0, -5, 20600101, 18991231, 2023011, 20230231, None]], "v int", plausible_int_date("v"))
    assert got == [False, False, False, False, False, True, None]


# Amount, quantity, price -> (amount, price) by the side-by-side rule, and by the chained rule.
MEASURES = [
    ((20, 2, 10), (20, 10), (20, 10)),
    ((None, 2, 10), (20, 10), (20, 10)),
    ((25, 2, 10), (20, 10), (20, 10)),
    ((20, 2, -10), (20, 10), (20, 10)),
    ((25, 2, None), (25, 12), (25, 12)),
    ((50, 2, -10), (20, 25), (20, 10)),
    ((None, 2, -10), (20, None), (20, 10)),
    ((50, 2, 0), (0, 25), (0, 0)),
    ((-7, 2, None), (None, -3), (None, None)),
    ((20, 0, None), (20, None), (20, None)),
    ((20, None, 10), (20, 10), (20, 10)),
]


@pytest.mark.parametrize("given,side_by_side,chained", MEASURES)
def test_measure_repair(spark, given, side_by_side, chained):
    df = spark.createDataFrame([given], "a int, q int, p int")
    amount = repaired_amount("a", "q", "p")
    row = df.select(amount, repaired_price("a", "q", "p"), repaired_price_from_amount(amount, "q", "p")).first()
    assert (row[0], row[1]) == side_by_side
    assert (row[0], row[2]) == chained


def test_integer_quotient_truncates_toward_zero(spark):
    rows = [(-7, 2), (7, -2), (7, 2), (1, 0), (None, 3), (3, None)]
    got = _one(spark, rows, "n int, d int", integer_quotient("n", "d"))
    assert got == [-3, -3, 3, None, None, None]


def test_code_maps(spark):
    got = _one(spark, [(v,) for v in [" s", "X", "", None, "m "]], "v string", map_codes("v", MARITAL_STATUS))
    assert got == ["Single", "Unknown", "Unknown", "Unknown", "Married"]
    # 'F' followed by a tab is not trimmed, so it is no known code.
    got = _one(spark, [(v,) for v in [" female ", "F\t", "MALE", None]], "v string", map_codes("v", ERP_GENDER))
    assert got == ["Female", "Unknown", "Male", "Unknown"]
    got = _one(spark, [(v,) for v in ["X", " ", None, "s", "F\t"]], "v string", flag_unmapped("v", MARITAL_STATUS))
    assert got == ["error", "Unknown", "Unknown", "Single", "error"]
    got = _one(spark, [(v,) for v in [" de ", " us", "usa"]], "v string", map_codes("v", COUNTRY, otherwise=F.trim("v")))
    assert got == ["Germany", "United States", "United States"]


def test_key_rules(spark):
    got = _one(spark, [(v,) for v in ["NASCU1", "NASNAS1", "XNAS1", "NAS", "nasCU1", None]], "v string", strip_key_prefix("v", "NAS"))
    assert got == ["CU1", "NAS1", "XNAS1", "", "nasCU1", None]
    got = _one(spark, [("C-U-1",), (None,)], "v string", strip_key_separator("v"))
    assert got == ["CU1", None]
    cat, num = split_product_key("v")
    rows = spark.createDataFrame([("AB-CD-EF-1234",), ("AB",), (None,)], "v string").select(cat, num).collect()
    assert [tuple(r) for r in rows] == [("AB_CD", "EF-1234"), ("AB", ""), (None, None)]
