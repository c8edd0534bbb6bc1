"""Compare the rows of a DataFrame with those of reference SQL."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), "" if x is None else x) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(sql: str, folder: str, tables: list[str] | None = None) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    names = tables or [
        "crm_cust_info",
        "crm_prd_info",
        "crm_sales_details",
        "erp_cust_az12",
        "erp_loc_a101",
        "erp_px_cat_g1v2",
        "extract_lines",
        "sales_arrivals",
    ]
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{folder}/{n}.parquet')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(_norm(v) for v in r) for r in out), key=_key)


def assert_same_rows(df, sql: str, folder: str, drop: tuple[str, ...] = ()) -> None:
    if drop:
        df = df.drop(*drop)
    got = rows_of(df)
    want = duck_rows(sql, folder)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
