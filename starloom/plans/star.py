"""Clean layer -> star schema: two dimensions with dense surrogate keys and a sales fact.

Dimensions are materialized once (their keys need a stable order), which also cuts the
lineage the fact build depends on. The fact joins each dimension through
``bounded_join``: broadcast when the measured dimension fits the broadcast budget,
otherwise a shuffle join that salts hot customers (one wholesale account can hold a
large share of all lines).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.config import broadcast_max_bytes, checkpoint_dir
from starloom.functions.text import join_key
from starloom.operators.cleanse import prefer_source
from starloom.operators.joins import bounded_join, bounded_left_join_many
from starloom.operators.keys import Sized, assign_surrogate_key, measure

FACT_COLUMNS = [
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
]

CUSTOMER_COLUMNS = [
    "customer_key",
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
]

PRODUCT_COLUMNS = [
    "product_key",
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "product_cost",
    "product_line",
    "start_date",
]


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


# Customers ---------------------------------------------------------------------------------

def enrich_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach demographics and location on the customer number (trailing spaces ignored).

    Unmatched customers keep NULLs; a repeated ERP number multiplies the customer.
    """
    d = demographics.select(join_key("cid").alias("_d_cid"), F.col("bdate").alias("_d_bdate"), F.col("gen").alias("_d_gen"))
    loc = locations.select(join_key("cid").alias("_l_cid"), F.col("cntry").alias("_l_cntry"))
    keyed = customers.withColumn("_c_key", join_key("cst_key"))
    with_d = bounded_left_join_many(keyed, d, [F.col("_c_key")], [F.col("_d_cid")])
    return bounded_left_join_many(with_d, loc, [F.col("_c_key")], [F.col("_l_cid")]).drop("_c_key")


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> Sized:
    """The customer dimension, numbered 1..N by id, then country, gender and birth date."""
    enriched = enrich_customers(customers, demographics, locations)
    rows = enriched.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_l_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source(F.col("cst_gndr"), F.col("_d_gen")).alias("gender"),
        F.col("_d_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    keyed = assign_surrogate_key(rows, _asc("customer_id", "country", "gender", "birthdate"), "customer_key")
    return Sized(keyed.df.select(*CUSTOMER_COLUMNS), keyed.rows, keyed.bytes)


# Products ----------------------------------------------------------------------------------

PRODUCT_ORDER_COLUMNS = (
    "start_date",
    "product_number",
    "product_id",
    "category",
    "subcategory",
    "maintenance",
    "product_name",
    "product_cost",
    "product_line",
    "category_id",
)


def product_order(with_end: bool = False) -> list[Column]:
    """Order of product keys: start date, product number, id, then the other attributes.

    Versions that agree on all of these are told apart by their end date.
    """
    return _asc(*PRODUCT_ORDER_COLUMNS, *(["end_date"] if with_end else []))


def _product_rows(products: DataFrame, categories: Sized | DataFrame, with_end: bool) -> DataFrame:
    cats = categories.df if isinstance(categories, Sized) else categories
    g = cats.select(
        join_key("id").alias("_g_id"),
        F.col("cat").alias("_g_cat"),
        F.col("subcat").alias("_g_subcat"),
        F.col("maintenance").alias("_g_maintenance"),
    )
    sized = Sized(g, categories.rows, categories.bytes) if isinstance(categories, Sized) else g
    joined = bounded_join(products, sized, [join_key("cat_id")], [F.col("_g_id")])
    cols = [
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("_g_cat").alias("category"),
        F.col("_g_subcat").alias("subcategory"),
        F.col("_g_maintenance").alias("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    ]
    if with_end:
        cols += [F.col("prd_end_dt").alias("end_date"), F.col("prd_end_dt").isNull().alias("is_current")]
    return joined.select(*cols)


def dim_products(products: DataFrame, categories: Sized | DataFrame) -> Sized:
    """Current product versions with their category, numbered 1..N by start date and key."""
    current = products.where(F.col("prd_end_dt").isNull())
    keyed = assign_surrogate_key(_product_rows(current, categories, False), product_order(), "product_key")
    return Sized(keyed.df.select(*PRODUCT_COLUMNS), keyed.rows, keyed.bytes)


def dim_products_history(products: DataFrame, categories: Sized | DataFrame) -> Sized:
    """Every product version with its validity range, numbered like ``dim_products``."""
    keyed = assign_surrogate_key(_product_rows(products, categories, True), product_order(True), "product_key")
    return Sized(keyed.df.select(*PRODUCT_COLUMNS, "end_date", "is_current"), keyed.rows, keyed.bytes)


# Fact --------------------------------------------------------------------------------------

def _project(dim: Sized, cols: Sequence[Column]) -> Sized:
    """Some columns of a dimension, measured themselves only where the whole one is too big to broadcast."""
    df = dim.df.select(*cols)
    return Sized(df, dim.rows, dim.bytes) if dim.bytes <= broadcast_max_bytes(df.sparkSession) else measure(df)


def fact_lines(
    sales: DataFrame,
    customers: Sized,
    products: Sized,
    customer_attrs: Sequence[str] = (),
    product_attrs: Sequence[str] = (),
    product_versions: Sized | None = None,
) -> DataFrame:
    """Sales lines with surrogate keys, plus any requested dimension attributes.

    Attributes come back as ``c_<name>`` and ``p_<name>``; reading them here saves the
    second join an analysis over fact and dimension would otherwise need. With
    ``product_versions`` (the history dimension) a line binds to the version valid on
    its order date instead of the current one.
    """
    cdim = _project(
        customers,
        [F.col("customer_id").alias("_c_id"), F.col("customer_key").alias("_c_key")]
        + [F.col(a).alias(f"c_{a}") for a in customer_attrs],
    )
    lines = bounded_join(sales, cdim, [F.col("sls_cust_id")], [F.col("_c_id")])
    if product_versions is None:
        pdim = _project(
            products,
            [join_key("product_number").alias("_p_num"), F.col("product_key").alias("_p_key")]
            + [F.col(a).alias(f"p_{a}") for a in product_attrs],
        )
        lines = bounded_join(lines, pdim, [join_key("sls_prd_key")], [F.col("_p_num")], searched=sales)
    else:
        pdim = _project(
            product_versions,
            [
                join_key("product_number").alias("_p_num"),
                F.col("product_key").alias("_p_key"),
                F.col("start_date").alias("_p_start"),
                F.col("end_date").alias("_p_end"),
            ]
            + [F.col(a).alias(f"p_{a}") for a in product_attrs],
        )
        covers = (F.col("_p_start") <= F.col("sls_order_dt")) & (
            F.col("_p_end").isNull() | (F.col("sls_order_dt") <= F.col("_p_end"))
        )
        lines = bounded_join(lines, pdim, [join_key("sls_prd_key")], [F.col("_p_num")], extra=covers, searched=sales)
    return lines.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("_p_key").alias("product_key"),
        F.col("_c_key").alias("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *[F.col(f"c_{a}") for a in customer_attrs],
        *[F.col(f"p_{a}") for a in product_attrs],
    )


def fact_sales(sales: DataFrame, customers: Sized, products: Sized) -> DataFrame:
    """The sales fact: every clean line, keys in place of natural keys, repeats kept."""
    return fact_lines(sales, customers, products).select(*FACT_COLUMNS)


def unmatched_lines(sales: DataFrame, customers: Sized, products: Sized) -> DataFrame:
    """The clean sales lines whose customer or product is in no dimension row.

    Only distinct keys are compared with the dimensions. The lines themselves are shuffled only
    where too many keys are missing to broadcast them. The lines found are stored.
    """
    checkpoint_dir(sales.sparkSession)
    pairs = [
        (F.col("sls_cust_id"), customers.df.select(F.col("customer_id").alias("_known")), "_no_customer"),
        (join_key("sls_prd_key"), products.df.select(join_key("product_number").alias("_known")), "_no_product"),
    ]
    lines, unmatched = sales, F.lit(False)
    for key, known, name in pairs:
        keys = sales.select(key.alias(name)).where(F.col(name).isNotNull()).distinct()
        missing = measure(keys.join(known, F.col(name) == F.col("_known"), "left_anti").checkpoint())
        lines = bounded_join(lines, missing, [key], [F.col(name)], searched=sales)
        unmatched = unmatched | key.isNull() | F.col(name).isNotNull()
    return lines.where(unmatched).select(*sales.columns).checkpoint()


def fact_sales_as_of_version(sales: DataFrame, customers: Sized, versions: Sized) -> DataFrame:
    """The sales fact bound to the product version valid on each line's order date."""
    return fact_lines(sales, customers, versions, product_versions=versions).select(*FACT_COLUMNS)


@dataclass
class Star:
    """The clean tables and the star schema built from them in one run."""

    clean: dict[str, DataFrame]
    dim_customers: Sized
    dim_products: Sized

    def fact(self, customer_attrs: Sequence[str] = (), product_attrs: Sequence[str] = ()) -> DataFrame:
        return fact_lines(
            self.clean["crm_sales_details"], self.dim_customers, self.dim_products, customer_attrs, product_attrs
        )

    def fact_sales(self) -> DataFrame:
        return self.fact().select(*FACT_COLUMNS)

    def fact_without_dimension(self) -> DataFrame:
        """The fact lines that miss their customer, their product or both."""
        lines = unmatched_lines(self.clean["crm_sales_details"], self.dim_customers, self.dim_products)
        return fact_sales(lines, self.dim_customers, self.dim_products)


def build_star(clean: Mapping[str, DataFrame]) -> Star:
    """Both dimensions of a clean layer, keyed; the fact stays lazy.

    The two dimensions do not depend on each other, so their Spark jobs are submitted
    from two driver threads and run side by side on the cluster.
    """
    checkpoint_dir(clean["erp_px_cat_g1v2"].sparkSession)
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(dim_customers, clean["crm_cust_info"], clean["erp_cust_az12"], clean["erp_loc_a101"])
        products = pool.submit(dim_products, clean["crm_prd_info"], clean["erp_px_cat_g1v2"])
        return Star(clean, customers.result(), products.result())
