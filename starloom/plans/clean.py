"""Raw layer -> clean layer, one function per table.

Each function takes the raw DataFrame and the run's load time and returns the clean
DataFrame in the clean table's column order. Only customers (latest record per id) and
products (validity ranges per key) shuffle; the other four are single projections.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import repaired_amount, repaired_price, repaired_price_from_amount
from starloom.functions.text import flag_unmapped, map_codes
from starloom.operators.cleanse import (
    load_time_literal,
    null_future_dates,
    parse_int_dates,
    split_product_key,
    strip_key_prefix,
    strip_key_separator,
)
from starloom.operators.ordered import neighbour_within_groups
from starloom.operators.windows import latest_per_key, superseded_per_key

#: Date after which a birth date is treated as missing, unless a run passes its own.
DEFAULT_AS_OF = _dt.date(2025, 1, 1)

# Code lists of the source systems: code (trimmed, upper-cased) -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CUSTOMER_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _time(load_time: Column | _dt.datetime | None) -> Column:
    return load_time if isinstance(load_time, Column) else load_time_literal(load_time)


# Customers ---------------------------------------------------------------------------------

def customer_record_order() -> list[Column]:
    """Latest create date first (NULL last), then the raw text columns, NULL first."""
    return [
        F.col("cst_create_date").desc_nulls_last(),
        F.col("cst_key").asc_nulls_first(),
        F.col("cst_firstname").asc_nulls_first(),
        F.col("cst_lastname").asc_nulls_first(),
        F.col("cst_marital_status").asc_nulls_first(),
        F.col("cst_gndr").asc_nulls_first(),
    ]


def latest_customer_records(raw: DataFrame) -> DataFrame:
    """One raw record per non-NULL cst_id: the latest by create date, ties broken by text."""
    return latest_per_key(raw.where(F.col("cst_id").isNotNull()), ["cst_id"], customer_record_order())


def clean_customers(raw: DataFrame, load_time: Column | _dt.datetime | None = None, flag_unmapped_codes: bool = False) -> DataFrame:
    """One standardized row per customer id, from its most recent record.

    Names are trimmed; marital status and gender are decoded. With
    ``flag_unmapped_codes`` an unlisted code becomes 'error' instead of 'Unknown'.
    """
    return standardize_customers(latest_customer_records(raw), load_time, flag_unmapped_codes)


def standardize_customers(
    records: DataFrame, load_time: Column | _dt.datetime | None = None, flag_unmapped_codes: bool = False
) -> DataFrame:
    """The cleansing of each record by itself, for records that are already one per customer."""
    decode = flag_unmapped if flag_unmapped_codes else map_codes
    return records.select(
        "cst_id",
        "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", CUSTOMER_GENDER).alias("cst_gndr"),
        "cst_create_date",
        _time(load_time).alias("dwh_create_date"),
    )


def customer_records_discarded(raw: DataFrame) -> DataFrame:
    """Raw customer records that ``clean_customers`` drops, with the reason."""
    cols = raw.columns
    null_ids = raw.where(F.col("cst_id").isNull()).withColumn("reason", F.lit("null_id"))
    superseded = superseded_per_key(raw.where(F.col("cst_id").isNotNull()), ["cst_id"], customer_record_order()).withColumn(
        "reason", F.lit("superseded")
    )
    return null_ids.select(*cols, "reason").unionByName(superseded.select(*cols, "reason"))


# Products ----------------------------------------------------------------------------------

def product_version_order() -> list[Column]:
    """Order of versions within one raw product key: start, then id and the other columns."""
    return [
        F.col("prd_start_dt").asc_nulls_first(),
        F.col("prd_id").asc_nulls_first(),
        F.col("prd_nm").asc_nulls_first(),
        F.col("prd_cost").asc_nulls_first(),
        F.col("prd_line").asc_nulls_first(),
        F.col("prd_end_dt").asc_nulls_first(),
    ]


def clean_products(raw: DataFrame, load_time: Column | _dt.datetime | None = None) -> DataFrame:
    """Every product version with split keys, decoded line, filled cost and validity range.

    The range ends the day before the next version of the same **full raw** key starts,
    so the versions are ordered before the key is split. The next start is found with
    ``neighbour_within_groups``, which spreads a key with very many versions over many
    tasks.
    """
    category, number = split_product_key("prd_key")
    nxt = neighbour_within_groups(raw, ["prd_key"], product_version_order(), F.col("prd_start_dt"), "_next_start", 1)
    return nxt.select(
        "prd_id",
        category.alias("cat_id"),
        number.alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        map_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.date_sub(F.col("_next_start").cast("date"), 1).alias("prd_end_dt"),
        _time(load_time).alias("dwh_create_date"),
    )


def product_cost_history(raw: DataFrame) -> DataFrame:
    """Each product version with the cost of the previous version of the same raw key."""
    category, number = split_product_key("prd_key")
    order = product_version_order()
    cost = F.coalesce(F.col("prd_cost"), F.lit(0))
    nxt = neighbour_within_groups(raw, ["prd_key"], order, F.col("prd_start_dt"), "_next_start", 1)
    both = neighbour_within_groups(nxt, ["prd_key"], order, cost, "_previous_cost", -1)
    return both.select(
        "prd_id",
        category.alias("cat_id"),
        number.alias("prd_key"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.date_sub(F.col("_next_start").cast("date"), 1).alias("prd_end_dt"),
        cost.alias("prd_cost"),
        F.col("_previous_cost").alias("previous_cost"),
    ).withColumn("cost_change", F.col("prd_cost") - F.col("previous_cost"))


# Sales -------------------------------------------------------------------------------------

SALES_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def clean_sales(
    raw: DataFrame,
    load_time: Column | _dt.datetime | None = None,
    strict_dates: bool = False,
    chained_repair: bool = False,
    carry_raw: Sequence[str] = (),
) -> DataFrame:
    """Every sales line with parsed dates and repaired amount and price; no line is dropped.

    The amount and price repairs both read the **raw** amount (one projection), unless
    ``chained_repair`` derives the price from the repaired amount. ``strict_dates`` fails
    the query on an 8-character integer date that names no real day. ``carry_raw`` adds
    the named raw columns unchanged as ``raw_<name>``.
    """
    carried = raw.select("*", *[F.col(c).alias(f"raw_{c}") for c in carry_raw]) if carry_raw else raw
    dated = parse_int_dates(carried, SALES_DATES, strict=strict_dates)
    amount = repaired_amount("sls_sales", "sls_quantity", "sls_price")
    if chained_repair:
        price = repaired_price_from_amount(amount, "sls_quantity", "sls_price")
    else:
        price = repaired_price("sls_sales", "sls_quantity", "sls_price")
    return dated.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        *SALES_DATES,
        amount.alias("sls_sales"),
        "sls_quantity",
        price.alias("sls_price"),
        _time(load_time).alias("dwh_create_date"),
        *[F.col(f"raw_{c}") for c in carry_raw],
    )


# ERP ---------------------------------------------------------------------------------------

def clean_demographics(
    raw: DataFrame, load_time: Column | _dt.datetime | None = None, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Customer number without the NAS prefix, future birth dates nulled, gender normalized."""
    return raw.select(
        strip_key_prefix("cid", "NAS").alias("cid"),
        null_future_dates("bdate", as_of).alias("bdate"),
        map_codes("gen", ERP_GENDER).alias("gen"),
        _time(load_time).alias("dwh_create_date"),
    )


def clean_locations(raw: DataFrame, load_time: Column | _dt.datetime | None = None) -> DataFrame:
    """Customer number without hyphens; country codes spelled out, other names trimmed."""
    trimmed = F.trim("cntry")
    country = F.when(F.col("cntry").isNull() | (trimmed == ""), F.lit("Unknown")).otherwise(map_codes("cntry", COUNTRY, otherwise=trimmed))
    return raw.select(
        strip_key_separator("cid", "-").alias("cid"),
        country.alias("cntry"),
        _time(load_time).alias("dwh_create_date"),
    )


def clean_categories(raw: DataFrame, load_time: Column | _dt.datetime | None = None) -> DataFrame:
    """The category list, copied unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance", _time(load_time).alias("dwh_create_date"))


CLEANERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}
