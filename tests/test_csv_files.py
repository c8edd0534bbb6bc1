"""CSV files as other tools write them, with commas, quotes and line breaks in fields."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from starloom.plans.loads import load_csv_files
from starloom.schemas import RAW_SCHEMAS
from starloom.sources.warehouse import Warehouse

CUSTOMERS = RAW_SCHEMAS["crm_cust_info"]
HEADER = ["CST_KEY", "cst_id", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date", "note"]
# Made-up customers.
ROWS = [
    ["CS1", "1", "Ann\nMarie", 'Smith, "Jr."', "M", "F", "2020-01-02", "a"],
    ["CS2", "2", " Bo ", "NA", "", "é", "", "line\r\nbreak"],
    ["CS3", "", '"', "x", "S", "M", "2021-12-31", ""],
]
WANT = [
    (1, "CS1", "Ann\nMarie", 'Smith, "Jr."', "M", "F", dt.date(2020, 1, 2)),
    (2, "CS2", " Bo ", None, None, "é", None),
    (None, "CS3", '"', "x", "S", "M", dt.date(2021, 12, 31)),
]


def written(path, rows, header=HEADER, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator=end).writerows([header, *rows])
    return str(path)


@pytest.mark.parametrize("bad", [["CS4", "4x"], ["CS4", "4", "", "", "", "", "2020-13-01"], ["CS4", "4", "a", "b", "c", "d", "", "e", "too many"]])
def test_malformed_record_keeps_the_table(spark, tmp_path, bad):
    wh = Warehouse(spark, str(tmp_path / "wh"), f"csv{abs(hash(tuple(bad)))}_")
    path = tmp_path / "in" / "source_crm" / "cust_info.csv"
    written(path, ROWS)
    steps = load_csv_files(wh, str(tmp_path / "in"))
    assert [s.result.ok for s in steps] == [True] + [False] * 5 and steps[0].result.rows == 3
    written(path, [*ROWS, bad])
    failed = load_csv_files(wh, str(tmp_path / "in"))[0].result
    assert "cust_info.csv holds a malformed record: CS4,4" in failed.error
    assert sorted(map(str, wh.table("raw", "crm_cust_info").collect())) == sorted(map(str, read_rows(spark)))


def read_rows(spark):
    return spark.createDataFrame(WANT, CUSTOMERS).collect()
