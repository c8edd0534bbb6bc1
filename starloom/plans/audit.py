"""The audit: nineteen checks over the clean and report layers, and a summary report.

Each check is a function of the tables it reads and returns the offending rows (or, for
the five domain listings, the values to review). ``quality_report`` counts all of them
in a single Spark job built from one union of one-row aggregates.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.config import checkpoint_dir
from starloom.operators.aggregates import distinct_values, duplicate_keys
from starloom.operators.checks import (
    check_date_bounds,
    check_date_sequence,
    check_int_dates,
    check_measure_consistency,
    check_non_negative,
    check_primary_key,
    check_untrimmed,
    check_validity_range,
)
from starloom.operators.joins import bounded_join, referenced_rows
from starloom.operators.keys import Sized
from starloom.plans.star import CUSTOMER_COLUMNS, FACT_COLUMNS, PRODUCT_COLUMNS

OLDEST_BIRTHDATE = _dt.date(1924, 1, 1)


@dataclass
class AuditInputs:
    """What the audit reads: the clean tables, raw sales, and the star schema."""

    clean: dict[str, DataFrame]
    raw_sales: DataFrame
    dim_customers: Sized
    dim_products: Sized
    fact: DataFrame
    as_of: _dt.date


def customer_ids(clean_customers: DataFrame) -> DataFrame:
    return check_primary_key(clean_customers, "cst_id")


def customer_key_spaces(clean_customers: DataFrame) -> DataFrame:
    return check_untrimmed(clean_customers, ["cst_key"]).select("cst_key")


def marital_status_domain(clean_customers: DataFrame) -> DataFrame:
    return distinct_values(clean_customers, "cst_marital_status")


def product_ids(clean_products: DataFrame) -> DataFrame:
    return check_primary_key(clean_products, "prd_id")


def product_name_spaces(clean_products: DataFrame) -> DataFrame:
    return check_untrimmed(clean_products, ["prd_nm"]).select("prd_nm")


def product_cost(clean_products: DataFrame) -> DataFrame:
    return check_non_negative(clean_products, "prd_cost").select("prd_cost")


def product_line_domain(clean_products: DataFrame) -> DataFrame:
    return distinct_values(clean_products, "prd_line")


def product_date_order(clean_products: DataFrame) -> DataFrame:
    return check_validity_range(clean_products, "prd_start_dt", "prd_end_dt")


def raw_due_dates(raw_sales: DataFrame) -> DataFrame:
    return check_int_dates(raw_sales, "sls_due_dt")


def sales_date_order(clean_sales: DataFrame) -> DataFrame:
    return check_date_sequence(clean_sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def sales_measures(clean_sales: DataFrame) -> DataFrame:
    return check_measure_consistency(clean_sales, "sls_sales", "sls_quantity", "sls_price")


def birthdates(clean_demographics: DataFrame, as_of: _dt.date) -> DataFrame:
    return check_date_bounds(clean_demographics, "bdate", OLDEST_BIRTHDATE, as_of)


def gender_domain(clean_demographics: DataFrame) -> DataFrame:
    return distinct_values(clean_demographics, "gen")


def country_domain(clean_locations: DataFrame) -> DataFrame:
    return distinct_values(clean_locations, "cntry").orderBy(F.asc_nulls_first("cntry"))


def category_spaces(clean_categories: DataFrame) -> DataFrame:
    return check_untrimmed(clean_categories, ["cat", "subcat", "maintenance"])


def maintenance_domain(clean_categories: DataFrame) -> DataFrame:
    return distinct_values(clean_categories, "maintenance")


def customer_key_unique(dim_customers: DataFrame) -> DataFrame:
    return duplicate_keys(dim_customers, ["customer_key"])


def product_key_unique(dim_products: DataFrame) -> DataFrame:
    return duplicate_keys(dim_products, ["product_key"])


def _orphan() -> F.Column:
    return F.col("customer_key").isNull() | F.col("product_key").isNull()


def orphan_sales(fact: DataFrame, dim_customers: Sized, dim_products: Sized) -> DataFrame:
    """Fact lines missing their customer row, their product row, or both.

    A line has a surrogate key exactly when its dimension row exists, so the few lines
    with a NULL key are picked first and only they are joined, for the columns of the
    dimension row that they do have, prefixed ``c_`` and ``p_``. They are stored first, so
    that the fact is built once.
    """
    checkpoint_dir(fact.sparkSession)
    orphans = fact.where(_orphan()).checkpoint()
    cdim = Sized(dim_customers.df.select(*[F.col(c).alias("c_" + c) for c in CUSTOMER_COLUMNS]), dim_customers.rows, dim_customers.bytes)
    pdim = Sized(dim_products.df.select(*[F.col(c).alias("p_" + c) for c in PRODUCT_COLUMNS]), dim_products.rows, dim_products.bytes)
    cdim = referenced_rows(cdim, F.col("c_customer_key"), orphans, F.col("customer_key"))
    pdim = referenced_rows(pdim, F.col("p_product_key"), orphans, F.col("product_key"))
    out = bounded_join(orphans, cdim, [F.col("customer_key")], [F.col("c_customer_key")])
    out = bounded_join(out, pdim, [F.col("product_key")], [F.col("p_product_key")], searched=orphans)
    return out.select(
        *FACT_COLUMNS, *["c_" + c for c in CUSTOMER_COLUMNS], *["p_" + c for c in PRODUCT_COLUMNS]
    )


def null_product_ids(raw_products: DataFrame) -> DataFrame:
    """Raw product versions with no id."""
    return raw_products.where(F.col("prd_id").isNull())


def dimension_natural_keys(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Natural keys repeated in a dimension; each repeat multiplies matching fact lines."""
    c = duplicate_keys(dim_customers, ["customer_id"]).select(
        F.lit("dim_customers").alias("dimension"),
        F.col("customer_id").cast("string").alias("natural_key"),
        "duplicate_count",
    )
    p = duplicate_keys(dim_products, ["product_number"]).select(
        F.lit("dim_products").alias("dimension"),
        F.col("product_number").alias("natural_key"),
        "duplicate_count",
    )
    return c.unionByName(p)


#: The audit in order: (name, relation, is a domain listing, check over AuditInputs).
CHECKS: list[tuple[str, str, bool, Callable[[AuditInputs], DataFrame]]] = [
    ("audit_customer_ids", "clean.crm_cust_info", False, lambda a: customer_ids(a.clean["crm_cust_info"])),
    ("audit_customer_key_spaces", "clean.crm_cust_info", False, lambda a: customer_key_spaces(a.clean["crm_cust_info"])),
    ("audit_marital_status_domain", "clean.crm_cust_info", True, lambda a: marital_status_domain(a.clean["crm_cust_info"])),
    ("audit_product_ids", "clean.crm_prd_info", False, lambda a: product_ids(a.clean["crm_prd_info"])),
    ("audit_product_name_spaces", "clean.crm_prd_info", False, lambda a: product_name_spaces(a.clean["crm_prd_info"])),
    ("audit_product_cost", "clean.crm_prd_info", False, lambda a: product_cost(a.clean["crm_prd_info"])),
    ("audit_product_line_domain", "clean.crm_prd_info", True, lambda a: product_line_domain(a.clean["crm_prd_info"])),
    ("audit_product_date_order", "clean.crm_prd_info", False, lambda a: product_date_order(a.clean["crm_prd_info"])),
    ("audit_raw_due_dates", "raw.crm_sales_details", False, lambda a: raw_due_dates(a.raw_sales)),
    ("audit_sales_date_order", "clean.crm_sales_details", False, lambda a: sales_date_order(a.clean["crm_sales_details"])),
    ("audit_sales_measures", "clean.crm_sales_details", False, lambda a: sales_measures(a.clean["crm_sales_details"])),
    ("audit_birthdates", "clean.erp_cust_az12", False, lambda a: birthdates(a.clean["erp_cust_az12"], a.as_of)),
    ("audit_gender_domain", "clean.erp_cust_az12", True, lambda a: gender_domain(a.clean["erp_cust_az12"])),
    ("audit_country_domain", "clean.erp_loc_a101", True, lambda a: country_domain(a.clean["erp_loc_a101"])),
    ("audit_category_spaces", "clean.erp_px_cat_g1v2", False, lambda a: category_spaces(a.clean["erp_px_cat_g1v2"])),
    ("audit_maintenance_domain", "clean.erp_px_cat_g1v2", True, lambda a: maintenance_domain(a.clean["erp_px_cat_g1v2"])),
    ("audit_customer_key_unique", "report.dim_customers", False, lambda a: customer_key_unique(a.dim_customers.df)),
    ("audit_product_key_unique", "report.dim_products", False, lambda a: product_key_unique(a.dim_products.df)),
    ("audit_orphan_sales", "report.fact_sales", False, lambda a: orphan_sales(a.fact, a.dim_customers, a.dim_products)),
]


def _distinct_count(c) -> F.Column:
    """Distinct values of a column, NULL counted as one value when present."""
    return F.countDistinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))


def _untrimmed(*cols: str) -> F.Column:
    bad = None
    for c in cols:
        one = F.coalesce(F.col(c) != F.trim(F.col(c)), F.lit(False))
        bad = one if bad is None else bad | one
    return F.count_if(bad)


def check_counts(inputs: AuditInputs) -> DataFrame:
    """The row count of every check: one (check_no, rows) row per check.

    Checks that only filter or list one table share one aggregation over it, so the
    sales lines are scanned once for checks 9 to 11, and each other table once for its
    row-level checks. Key checks (1, 4, 17, 18) need their own grouping, and the orphan
    check counts lines with a NULL key.
    """
    clean = inputs.clean
    cust, prod, dem = clean["crm_cust_info"], clean["crm_prd_info"], clean["erp_cust_az12"]
    loc, cat = clean["erp_loc_a101"], clean["erp_px_cat_g1v2"]
    parts = [
        customer_ids(cust).agg(F.count(F.lit(1)).alias("c1")),
        cust.agg(_untrimmed("cst_key").alias("c2"), _distinct_count(F.col("cst_marital_status")).alias("c3")),
        product_ids(prod).agg(F.count(F.lit(1)).alias("c4")),
        prod.agg(
            _untrimmed("prd_nm").alias("c5"),
            F.count_if(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).alias("c6"),
            _distinct_count(F.col("prd_line")).alias("c7"),
            F.count_if(F.col("prd_end_dt") < F.col("prd_start_dt")).alias("c8"),
        ),
        _sales_counts(inputs.raw_sales),
        dem.agg(
            F.countDistinct(F.when((F.col("bdate") < F.lit(OLDEST_BIRTHDATE)) | (F.col("bdate") > F.lit(inputs.as_of)), F.col("bdate"))).alias("c12"),
            _distinct_count(F.col("gen")).alias("c13"),
        ),
        loc.agg(_distinct_count(F.col("cntry")).alias("c14")),
        cat.agg(_untrimmed("cat", "subcat", "maintenance").alias("c15"), _distinct_count(F.col("maintenance")).alias("c16")),
        customer_key_unique(inputs.dim_customers.df).agg(F.count(F.lit(1)).alias("c17")),
        product_key_unique(inputs.dim_products.df).agg(F.count(F.lit(1)).alias("c18")),
        inputs.fact.where(_orphan()).agg(F.count(F.lit(1)).alias("c19")),
    ]
    # Each part is a one-row aggregate with columns c<no>; turn each into (check_no, rows)
    # rows and stack the parts.
    out = None
    for part in parts:
        pairs = F.array(
            *[
                F.struct(F.lit(int(c[1:])).alias("check_no"), F.col(c).cast("bigint").alias("rows"))
                for c in part.columns
            ]
        )
        rows = part.select(F.inline(pairs))
        out = rows if out is None else out.unionByName(rows)
    return out


def _sales_counts(raw_sales: DataFrame) -> DataFrame:
    """Checks 9-11 in one pass: raw due dates, then the same lines cleansed."""
    from starloom.functions.dates import plausible_int_date
    from starloom.plans.clean import clean_sales

    cleaned = clean_sales(raw_sales, F.lit(None).cast("timestamp_ntz"), carry_raw=["sls_due_dt"])
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad_measure = (
        a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
        | (a.cast("bigint") != q.cast("bigint") * p.cast("bigint"))
    )
    order = F.col("sls_order_dt")
    return cleaned.agg(
        F.count_if(~plausible_int_date("raw_sls_due_dt")).alias("c9"),
        F.count_if((order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt"))).alias("c10"),
        F.countDistinct(F.when(bad_measure, F.struct(a, q, p))).alias("c11"),
    )


def quality_report(inputs: AuditInputs) -> DataFrame:
    """One row per check: check_no, check_name, relation, rows, passed.

    ``passed`` is ``rows = 0``, and NULL for the domain listings, which a person reviews.
    """
    counts = check_counts(inputs)
    no = F.col("check_no")
    names = F.array(*[F.lit(name) for name, _, _, _ in CHECKS])
    relations = F.array(*[F.lit(rel) for _, rel, _, _ in CHECKS])
    listings = F.array(*[F.lit(listing) for _, _, listing, _ in CHECKS])
    return counts.select(
        no.cast("int").alias("check_no"),
        F.element_at(names, no).alias("check_name"),
        F.element_at(relations, no).alias("relation"),
        F.col("rows"),
        F.when(~F.element_at(listings, no), F.col("rows") == 0).alias("passed"),
    )
