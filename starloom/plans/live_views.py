"""The star schema as views over the clean tables, current after every load.

Surrogate keys run 1..N in the same order as in the stored dimensions. A single numbering
over all rows would put them into one task at every read, so rows are numbered within
buckets that follow each other in key order (ranges of customer ids, start dates of
products), and each bucket goes on where the ones before it end.
"""

from __future__ import annotations

from starloom.sources.warehouse import Warehouse

#: Customer ids numbered together.
IDS_PER_BUCKET = 100_000


def _numbered(rows: str, bucket: str, order: str, key: str, columns: str) -> str:
    """SQL that numbers ``rows`` by ``order``, of which ``bucket`` is a non-decreasing function."""
    order = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in order.split(","))
    return f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY {order}) AS position
  FROM (SELECT *, {bucket} AS bucket FROM ({rows}))),
offsets AS (
  SELECT bucket AS before, sum(n) OVER (ORDER BY bucket ASC NULLS FIRST) - n AS offset
  FROM (SELECT bucket, count(*) AS n FROM numbered GROUP BY bucket))
SELECT offset + position AS {key}, {columns}
FROM numbered JOIN offsets ON bucket <=> before"""


def publish_live_views(wh: Warehouse) -> list[str]:
    """Create ``report.dim_customers``, ``report.dim_products`` and ``report.fact_sales`` as views.

    They hold no rows: each read shows the clean tables as they are then. Tables of these
    names make way, their files stay.
    """
    clean = {t: wh.name("clean", t) for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")}
    customers = f"""
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
           coalesce(nullif(c.cst_gndr, 'Unknown'), d.gen, 'Unknown') AS gender, d.bdate AS birthdate,
           c.cst_create_date AS create_date
    FROM {clean['crm_cust_info']} c
    LEFT JOIN {clean['erp_cust_az12']} d ON rtrim(c.cst_key) = rtrim(d.cid)
    LEFT JOIN {clean['erp_loc_a101']} l ON rtrim(c.cst_key) = rtrim(l.cid)"""
    products = f"""
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
           g.cat AS category, g.subcat AS subcategory, g.maintenance, p.prd_cost AS product_cost,
           p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM {clean['crm_prd_info']} p LEFT JOIN {clean['erp_px_cat_g1v2']} g ON rtrim(p.cat_id) = rtrim(g.id)
    WHERE p.prd_end_dt IS NULL"""
    views = {
        "dim_customers": _numbered(
            customers, f"floor(customer_id / {IDS_PER_BUCKET})", "customer_id, country, gender, birthdate", "customer_key",
            "customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date",
        ),
        "dim_products": _numbered(
            products, "start_date",
            "start_date, product_number, product_id, category, subcategory, maintenance, product_name, product_cost, product_line, category_id",
            "product_key",
            "product_id, product_number, product_name, category_id, category, subcategory, maintenance, product_cost, product_line, start_date",
        ),
        "fact_sales": f"""
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM {clean['crm_sales_details']} s
LEFT JOIN {wh.name('report', 'dim_customers')} c ON s.sls_cust_id = c.customer_id
LEFT JOIN {wh.name('report', 'dim_products')} p ON rtrim(s.sls_prd_key) = rtrim(p.product_number)""",
    }
    published = []
    for name, sql in views.items():
        if name in wh.list_tables("report"):
            wh.spark.sql(f"DROP TABLE {wh.name('report', name)}")
        published.append(wh.publish_view("report", name, sql))
    return published
