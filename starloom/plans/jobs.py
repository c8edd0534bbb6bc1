"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

These are the entry points a scheduler calls. Each reads the six raw extracts it needs
from ``<folder>/<table>.parquet`` and returns a DataFrame; jobs that maintain tables
write them under the session's warehouse folder and return what a reader sees after.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.config import checkpoint_dir, scratch_path
from starloom.functions.text import join_key
from starloom.operators import profile as P
from starloom.operators.aggregates import preview_rows, repeated_rows
from starloom.operators.cleanse import filter_range
from starloom.operators.key_search import minimal_keys
from starloom.operators.table_diff import table_differences

from starloom.plans import analytics as N
from starloom.plans import audit as A
from starloom.plans import clean as C
from starloom.plans import deliveries as D
from starloom.plans import erp_matches as E
from starloom.plans import live_views as W
from starloom.plans import loads as L
from starloom.plans import sales_months as M
from starloom.plans import star as S
from starloom.plans import validity as V
from starloom.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS, REPORT_SCHEMAS, TABLE_ORDER
from starloom.sources import extracts as X
from starloom.sources.raw import read_raw, read_table
from starloom.sources.warehouse import Warehouse

AS_OF = C.DEFAULT_AS_OF
SECOND_RELEASE_FROM = _dt.date(2016, 1, 1)
RELEASED_SALES = (
    "line_id bigint, sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
    "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
)


def _now() -> _dt.datetime:
    return _dt.datetime.now()


class CleanTables(Mapping):
    """The six clean tables of one run, sharing one load time, each built when first used.

    Building some clean tables runs Spark jobs (product versions are staged), so a job
    that needs only a few of them should not pay for the rest.
    """

    def __init__(self, spark: SparkSession, folder: str, load_time: _dt.datetime | None = None, as_of: _dt.date = AS_OF):
        at = load_time or _now()
        self._builders = {
            "crm_cust_info": lambda: C.clean_customers(read_raw(spark, folder, "crm_cust_info"), at),
            "crm_prd_info": lambda: C.clean_products(read_raw(spark, folder, "crm_prd_info"), at),
            "crm_sales_details": lambda: C.clean_sales(read_raw(spark, folder, "crm_sales_details"), at),
            "erp_cust_az12": lambda: C.clean_demographics(read_raw(spark, folder, "erp_cust_az12"), at, as_of),
            "erp_loc_a101": lambda: C.clean_locations(read_raw(spark, folder, "erp_loc_a101"), at),
            "erp_px_cat_g1v2": lambda: C.clean_categories(read_raw(spark, folder, "erp_px_cat_g1v2"), at),
        }
        self._built: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    def __getitem__(self, name: str) -> DataFrame:
        with self._lock:
            if name not in self._built:
                self._built[name] = self._builders[name]()
            return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def clean_tables(spark: SparkSession, folder: str, load_time: _dt.datetime | None = None, as_of: _dt.date = AS_OF) -> CleanTables:
    """All six clean tables of one run, sharing one load time."""
    return CleanTables(spark, folder, load_time, as_of)


def build_star(spark: SparkSession, folder: str, load_time: _dt.datetime | None = None, as_of: _dt.date = AS_OF) -> S.Star:
    """Clean layer plus both dimensions (materialized); the fact stays lazy."""
    return S.build_star(clean_tables(spark, folder, load_time, as_of))


def _stored(spark: SparkSession, layer: str, table: str, rows: DataFrame, ddl: str) -> DataFrame:
    """Replace a stored table by ``rows`` and return it as a reader sees it."""
    wh = Warehouse(spark)
    result = wh.safe_refresh(rows, layer, table, ddl)
    if not result.ok:
        raise ValueError(result.error)
    return wh.table(layer, table)


# Cleansing ---------------------------------------------------------------------------------

def _clean_stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return _stored(spark, "clean", table, clean_tables(spark, folder)[table], CLEAN_SCHEMAS[table])


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_stored(spark, folder, "crm_cust_info")


def clean_customers_flag_unmapped(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_customers(read_raw(spark, folder, "crm_cust_info"), _now(), flag_unmapped_codes=True)


def customer_records_discarded(spark: SparkSession, folder: str) -> DataFrame:
    return C.customer_records_discarded(read_raw(spark, folder, "crm_cust_info"))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_stored(spark, folder, "crm_prd_info")


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_stored(spark, folder, "crm_sales_details")


def clean_sales_chained_repair(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_sales(read_raw(spark, folder, "crm_sales_details"), _now(), chained_repair=True)


def clean_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_stored(spark, folder, "erp_cust_az12")


def clean_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_stored(spark, folder, "erp_loc_a101")


def clean_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_stored(spark, folder, "erp_px_cat_g1v2")


# Star schema -------------------------------------------------------------------------------

def _customers(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_tables(spark, folder)
    return S.dim_customers(clean["crm_cust_info"], clean["erp_cust_az12"], clean["erp_loc_a101"]).df


def _products(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_tables(spark, folder)
    return S.dim_products(clean["crm_prd_info"], clean["erp_px_cat_g1v2"]).df


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, "report", "dim_customers", _customers(spark, folder), REPORT_SCHEMAS["dim_customers"])


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, "report", "dim_products", _products(spark, folder), REPORT_SCHEMAS["dim_products"])


def dim_products_history(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_tables(spark, folder)
    return S.dim_products_history(clean["crm_prd_info"], clean["erp_px_cat_g1v2"]).df


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, "report", "fact_sales", build_star(spark, folder).fact_sales(), REPORT_SCHEMAS["fact_sales"])


def fact_sales_as_of_version(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_tables(spark, folder)
    customers = S.dim_customers(clean["crm_cust_info"], clean["erp_cust_az12"], clean["erp_loc_a101"])
    versions = S.dim_products_history(clean["crm_prd_info"], clean["erp_px_cat_g1v2"])
    return S.fact_sales_as_of_version(clean["crm_sales_details"], customers, versions)


# Audit -------------------------------------------------------------------------------------

def _clean(spark: SparkSession, folder: str, name: str) -> DataFrame:
    raw = read_raw(spark, folder, name)
    if name == "erp_cust_az12":
        return C.clean_demographics(raw, _now(), AS_OF)
    return C.CLEANERS[name](raw, _now())


def audit_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    return A.customer_ids(_clean(spark, folder, "crm_cust_info"))


def audit_customer_key_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return A.customer_key_spaces(_clean(spark, folder, "crm_cust_info"))


def audit_marital_status_domain(spark: SparkSession, folder: str) -> DataFrame:
    return A.marital_status_domain(_clean(spark, folder, "crm_cust_info"))


def audit_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    return A.product_ids(_clean(spark, folder, "crm_prd_info"))


def audit_product_name_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return A.product_name_spaces(_clean(spark, folder, "crm_prd_info"))


def audit_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    return A.product_cost(_clean(spark, folder, "crm_prd_info"))


def audit_product_line_domain(spark: SparkSession, folder: str) -> DataFrame:
    return A.product_line_domain(_clean(spark, folder, "crm_prd_info"))


def audit_product_date_order(spark: SparkSession, folder: str) -> DataFrame:
    return A.product_date_order(_clean(spark, folder, "crm_prd_info"))


def audit_raw_due_dates(spark: SparkSession, folder: str) -> DataFrame:
    return A.raw_due_dates(read_raw(spark, folder, "crm_sales_details"))


def audit_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    return A.sales_date_order(_clean(spark, folder, "crm_sales_details"))


def audit_sales_measures(spark: SparkSession, folder: str) -> DataFrame:
    return A.sales_measures(_clean(spark, folder, "crm_sales_details"))


def audit_birthdates(spark: SparkSession, folder: str) -> DataFrame:
    return A.birthdates(_clean(spark, folder, "erp_cust_az12"), AS_OF)


def audit_gender_domain(spark: SparkSession, folder: str) -> DataFrame:
    return A.gender_domain(_clean(spark, folder, "erp_cust_az12"))


def audit_country_domain(spark: SparkSession, folder: str) -> DataFrame:
    return A.country_domain(_clean(spark, folder, "erp_loc_a101"))


def audit_category_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_spaces(_clean(spark, folder, "erp_px_cat_g1v2"))


def audit_maintenance_domain(spark: SparkSession, folder: str) -> DataFrame:
    return A.maintenance_domain(_clean(spark, folder, "erp_px_cat_g1v2"))


def audit_customer_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    return A.customer_key_unique(_customers(spark, folder))


def audit_product_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    return A.product_key_unique(_products(spark, folder))


def audit_orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    star = build_star(spark, folder)
    return A.orphan_sales(star.fact_without_dimension(), star.dim_customers, star.dim_products)


def audit_null_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    return A.null_product_ids(read_raw(spark, folder, "crm_prd_info"))


def audit_dimension_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    star = build_star(spark, folder)
    return A.dimension_natural_keys(star.dim_customers.df, star.dim_products.df)


def audit_inputs(spark: SparkSession, folder: str, load_time: _dt.datetime | None = None) -> A.AuditInputs:
    star = build_star(spark, folder, load_time)
    return A.AuditInputs(
        clean=star.clean,
        raw_sales=read_raw(spark, folder, "crm_sales_details"),
        dim_customers=star.dim_customers,
        dim_products=star.dim_products,
        fact=star.fact_sales(),
        as_of=AS_OF,
    )


def quality_report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The nineteen-check summary, computed but not stored."""
    return A.quality_report(audit_inputs(spark, folder))


# Analyses ----------------------------------------------------------------------------------

def sales_by_country_category(spark: SparkSession, folder: str) -> DataFrame:
    return N.sales_by_country_category(build_star(spark, folder).fact(["country"], ["category"]))


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return N.monthly_sales_trend(build_star(spark, folder).fact_sales())


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return N.customer_sales_summary(build_star(spark, folder).fact(["customer_id", "country"]))


def top_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return N.top_customers_by_country(customer_sales_summary(spark, folder))


def product_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return N.product_sales_ranking(build_star(spark, folder).fact((), ["product_number", "category"]))


def sales_by_birth_decade_gender(spark: SparkSession, folder: str) -> DataFrame:
    return N.sales_by_birth_decade_gender(build_star(spark, folder).fact(["birthdate", "gender"]))


def sales_by_customer_segment_month(spark: SparkSession, folder: str) -> DataFrame:
    return N.sales_by_customer_segment_month(build_star(spark, folder).fact(["marital_status", "gender"]))


def sales_by_product_line_year(spark: SparkSession, folder: str) -> DataFrame:
    return N.sales_by_product_line_year(build_star(spark, folder).fact((), ["product_line"]))


def shipping_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return N.shipping_lag_by_month(_clean(spark, folder, "crm_sales_details"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return N.customer_cohort_retention(build_star(spark, folder).fact_sales())


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return N.customer_rfm_scores(customer_sales_summary(spark, folder), AS_OF)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return N.products_bought_together(read_raw(spark, folder, "crm_sales_details"))


def _arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_arrivals", "line_id bigint, delivered_on date, " + RAW_SCHEMAS["crm_sales_details"])


def revenue_restatement_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return N.revenue_restatement_by_month(C.clean_sales(_arrivals(spark, folder), carry_raw=["delivered_on"]))


def flag_unusual_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return D.flag_unusual_deliveries(C.clean_sales(_arrivals(spark, folder), carry_raw=["delivered_on"]))


def reconcile_sales_amount(spark: SparkSession, folder: str) -> DataFrame:
    lines = C.clean_sales(read_raw(spark, folder, "crm_sales_details"), carry_raw=["sls_sales"])
    return N.reconcile_sales_amount(lines, build_star(spark, folder).fact_sales())


def product_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    return C.product_cost_history(read_raw(spark, folder, "crm_prd_info"))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return N.approx_distinct_customers_by_month(_clean(spark, folder, "crm_sales_details"))


def approx_amount_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return N.approx_amount_quantiles_by_category(build_star(spark, folder).fact((), ["category"]))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return N.heavy_hitter_products(read_raw(spark, folder, "crm_sales_details"))


# Profiling and inspection ------------------------------------------------------------------

def _raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_raw(spark, folder, n) for n in TABLE_ORDER}


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    parts = [P.profile_table(df, name) for name, df in _raw_tables(spark, folder).items()]
    return _union(parts)


def approx_profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _union([P.approx_profile_table(df, name, N.APPROX_DISTINCT_RSD) for name, df in _raw_tables(spark, folder).items()])


def discover_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every minimal key of each raw table. The tables are searched side by side."""
    tables = _raw_tables(spark, folder)
    checkpoint_dir(spark)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        keys = dict(zip(tables, pool.map(minimal_keys, tables.values())))
    found = [(name, ",".join(key), len(key)) for name, own in keys.items() for key in own]
    return spark.createDataFrame(found, "table_name string, key_columns string, column_count int")


#: Code columns profiled before and after cleansing.
CODE_COLUMNS = [
    ("crm_cust_info", "cst_marital_status"),
    ("crm_cust_info", "cst_gndr"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
]


def profile_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw, clean = _raw_tables(spark, folder), clean_tables(spark, folder)
    layers = {"raw": raw, "clean": clean}
    return P.value_frequencies([(f"{layer}.{t}", c, tables[t]) for t, c in CODE_COLUMNS for layer, tables in layers.items()])


def preview_table(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` clean customers by id: a sorted top-n, not a full sort."""
    return preview_rows(_clean(spark, folder, "crm_cust_info"), n, ["cst_id"])


def products_in_id_range(spark: SparkSession, folder: str, low: int = 409, high: int = 417) -> DataFrame:
    return filter_range(read_raw(spark, folder, "crm_prd_info"), "prd_id", low, high)


def unmatched_erp_records(spark: SparkSession, folder: str) -> DataFrame:
    customers = _clean(spark, folder, "crm_cust_info").select(join_key("cst_key").alias("_k"))
    out = []
    for table in ("erp_cust_az12", "erp_loc_a101"):
        erp = _clean(spark, folder, table)
        orphans = erp.join(customers, join_key("cid") == F.col("_k"), "left_anti")
        out.append(orphans.select(F.lit(table).alias("source"), "cid"))
    return _union(out)


def suggest_customers_for_erp_records(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_dir(spark)
    customers = _clean(spark, folder, "crm_cust_info").select("cst_id", "cst_key").checkpoint()
    sources = ("erp_cust_az12", "erp_loc_a101")
    return _union([E.suggest_customers(_clean(spark, folder, t), customers).select(F.lit(t).alias("source"), "*") for t in sources])


def product_validity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return V.product_validity_conflicts(read_raw(spark, folder, "crm_prd_info"))


def duplicate_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_rows(read_raw(spark, folder, "crm_sales_details"), "copies")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Loads and storage -------------------------------------------------------------------------

#: Delivery loaded by the CSV jobs unless a caller names another.
DEFAULT_DELIVERY = "drop_001"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_lines", "file_path string, line_no bigint, line string")


def csv_load_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales lines of the well-formed files; the others are listed in audit.extract_failures."""
    parsed = X.parse_positional(_lines(spark, folder), RAW_SCHEMAS["crm_sales_details"], "source_crm/sales_details.csv")
    _stored(spark, "audit", "extract_failures", parsed.failures, "file_path string, first_bad_line bigint")
    return parsed.rows


def csv_load_typed_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Sales extract files that fail the positional read, with their first bad line."""
    return X.parse_positional(_lines(spark, folder), RAW_SCHEMAS["crm_sales_details"], "source_crm/sales_details.csv").failures


def csv_load_by_header(spark: SparkSession, folder: str) -> DataFrame:
    return X.parse_by_header(_lines(spark, folder), RAW_SCHEMAS["crm_cust_info"], "source_crm/cust_info.csv").rows


def load_raw_layer(spark: SparkSession, folder: str, delivery: str = DEFAULT_DELIVERY) -> DataFrame:
    wh = Warehouse(spark)
    return L.raw_report(spark, L.load_raw_layer(wh, _lines(spark, folder), delivery))


def load_raw_layer_by_header(spark: SparkSession, folder: str, delivery: str = DEFAULT_DELIVERY) -> DataFrame:
    wh = Warehouse(spark)
    return L.raw_report(spark, L.load_raw_layer(wh, _lines(spark, folder), delivery, by_header=True))


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_raw(spark, folder, n) for n in TABLE_ORDER}


def load_clean_layer(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark)
    return L.clean_report(spark, L.load_clean_layer(wh, _raw(spark, folder), as_of=AS_OF))


def clean_sales_strict_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Strict sales cleansing stored in the clean layer; fails on an impossible date."""
    wh = Warehouse(spark)
    steps = L.load_clean_layer(wh, _raw(spark, folder), tables=["crm_sales_details"], strict_dates=True)
    if not steps[-1].result.ok:
        raise ValueError(steps[-1].result.error)
    return wh.table("clean", "crm_sales_details")


def safe_refresh_table(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark)
    rows = C.clean_customers(read_raw(spark, folder, "crm_cust_info")).drop("dwh_create_date")
    result = wh.safe_refresh(rows.withColumn("dwh_create_date", F.localtimestamp()), "clean", "crm_cust_info", CLEAN_SCHEMAS["crm_cust_info"])
    if not result.ok:
        raise ValueError(result.error)
    return wh.table("clean", "crm_cust_info")


def full_refresh_table(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark)
    result = wh.full_refresh(read_raw(spark, folder, "crm_sales_details"), "raw", "crm_sales_details", RAW_SCHEMAS["crm_sales_details"])
    if not result.ok:
        raise ValueError(result.error)
    return wh.table("raw", "crm_sales_details")


def append_by_name(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark)
    rows = C.clean_locations(read_raw(spark, folder, "erp_loc_a101"), _now())
    first = wh.safe_refresh(rows, "clean", "erp_loc_a101", CLEAN_SCHEMAS["erp_loc_a101"])
    if not first.ok:
        raise ValueError(first.error)
    again = wh.append_by_name(rows.select("cntry", "cid"), "clean", "erp_loc_a101")
    if not again.ok:
        raise ValueError(again.error)
    return wh.table("clean", "erp_loc_a101")


def refresh_changed_sales_months(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by order month after a first load and every later delivery, in a warehouse of its own."""
    wh = Warehouse(spark, scratch_path(spark, "sales-months"), f"months_{uuid.uuid4().hex[:8]}_")
    return M.load_deliveries(wh, _arrivals(spark, folder), first_load_before=AS_OF)


def delivery_value_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Shifts of every delivery, from summaries stored by a first load and by a later one."""
    wh = Warehouse(spark, scratch_path(spark, "delivery-values"), f"values_{uuid.uuid4().hex[:8]}_")
    arrivals, later = _arrivals(spark, folder), F.col("delivered_on") >= F.lit(AS_OF)
    for delivered in (arrivals.where(~later), arrivals.where(later)):
        result = D.summarize_deliveries(wh, delivered)
        if not result.ok:
            raise ValueError(result.error)
    return D.delivery_value_shifts(wh)


def compare_clean_sales_versions(spark: SparkSession, folder: str) -> DataFrame:
    """What changes between two stored releases of the clean sales lines.

    The second release drops the deliveries of the first year, adds those of the last one and
    derives missing prices from repaired amounts.
    """
    wh = Warehouse(spark, scratch_path(spark, "releases"), f"releases_{uuid.uuid4().hex[:8]}_")
    arrivals, day = _arrivals(spark, folder), F.col("delivered_on")
    releases = {"sales_release_1": (day < F.lit(AS_OF), False), "sales_release_2": (day >= F.lit(SECOND_RELEASE_FROM), True)}
    for table, (chosen, chained) in releases.items():
        lines = C.clean_sales(arrivals.where(chosen), chained_repair=chained, carry_raw=["line_id"])
        result = wh.safe_refresh(lines.withColumnRenamed("raw_line_id", "line_id"), "clean", table, RELEASED_SALES)
        if not result.ok:
            raise ValueError(result.error)
    old, new = (wh.table("clean", t) for t in releases)
    return table_differences(old, new, "line_id", [c for c in old.columns if c != "line_id"])


def publish_report_layer(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark)
    steps = L.load_clean_layer(wh, _raw(spark, folder), as_of=AS_OF)
    if not all(s.result.ok for s in steps):
        raise ValueError(next(s.result.error for s in steps if not s.result.ok))
    results, _ = L.publish_report_layer(wh)
    bad = [r.error for r in results if not r.ok]
    if bad:
        raise ValueError("; ".join(bad))
    return _row_counts(spark, wh, [("report", t) for t in ("dim_customers", "dim_products", "fact_sales")])


def live_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact read from views that were published before the clean layer was loaded."""
    wh = Warehouse(spark, scratch_path(spark, "live-views"), f"live_{uuid.uuid4().hex[:8]}_")
    for view in W.publish_live_views(wh):
        if not spark.table(view).isEmpty():
            raise ValueError(f"{view} has rows, but nothing is loaded yet")
    steps = L.load_clean_layer(wh, _raw(spark, folder), as_of=AS_OF)
    if not steps[-1].result.ok:
        raise ValueError(steps[-1].result.error)
    return wh.table("report", "fact_sales")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark)
    result = L.write_quality_report(wh, audit_inputs(spark, folder))
    if not result.ok:
        raise ValueError(result.error)
    return wh.table("audit", "quality_report")


def load_audit_log(spark: SparkSession, folder: str, delivery: str = DEFAULT_DELIVERY) -> DataFrame:
    """Raw load of one delivery over the given raw layer, then a clean load, logged."""
    wh = Warehouse(spark)
    L.seed_raw_layer(wh, _raw(spark, folder))
    raw_steps = L.load_raw_layer(wh, _lines(spark, folder), delivery)
    clean_steps = L.load_clean_layer(wh, {t: wh.table("raw", t) for t in TABLE_ORDER}, as_of=AS_OF)
    return L.append_log(wh, spark, L.log_rows("raw", raw_steps) + L.log_rows("clean", clean_steps))


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Clean load, report publication and audit in one run, with stored row counts."""
    wh = Warehouse(spark)
    at = _now()
    steps = L.load_clean_layer(wh, _raw(spark, folder), at, AS_OF)
    if not all(s.result.ok for s in steps):
        L.append_log(wh, spark, L.log_rows("clean", steps))
        raise ValueError(next(s.result.error for s in steps if not s.result.ok))
    results, star = L.publish_report_layer(wh)
    inputs = A.AuditInputs(
        clean=L.clean_layer(wh),
        raw_sales=read_raw(spark, folder, "crm_sales_details"),
        dim_customers=star.dim_customers,
        dim_products=star.dim_products,
        fact=wh.table("report", "fact_sales"),
        as_of=AS_OF,
    )
    results.append(L.write_quality_report(wh, inputs))
    L.append_log(wh, spark, L.log_rows("clean", steps))
    bad = [r.error for r in results if not r.ok]
    if bad:
        raise ValueError("; ".join(bad))
    relations = [("clean", t) for t in TABLE_ORDER]
    relations += [("report", t) for t in ("dim_customers", "dim_products", "fact_sales")]
    relations.append(("audit", "quality_report"))
    return _row_counts(spark, wh, relations)


def _row_counts(spark: SparkSession, wh: Warehouse, relations: list[tuple[str, str]]) -> DataFrame:
    parts = [
        wh.table(layer, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(f"{layer}.{t}").alias("relation"), F.col("row_count").cast("bigint")
        )
        for layer, t in relations
    ]
    return _union(parts)
