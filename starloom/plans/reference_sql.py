"""Reference SQL for the deterministic jobs, written for DuckDB over the raw tables.

Each constant states, in plain SQL over views named like the raw tables, what one job
returns. The test suite runs them with DuckDB on small inputs and compares the rows with
the Spark jobs. Columns holding the load time are left out, since they depend on the
moment a job runs.
"""

from __future__ import annotations

AS_OF_SQL = "DATE '2025-01-01'"

# Building blocks: the clean layer and the star schema as common table expressions.

CLEAN_CUSTOMERS_CTE = """
clean_customers AS (
  SELECT cst_id, cst_key,
         trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
              ELSE 'Unknown' END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
              ELSE 'Unknown' END AS cst_gndr,
         cst_create_date
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY cst_id
             ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
                      cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                      cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL) ranked
  WHERE rn = 1)"""

CLEAN_PRODUCTS_CTE = """
clean_products AS (
  SELECT prd_id,
         replace(substr(raw_key, 1, 5), '-', '_') AS cat_id,
         substr(raw_key, 7) AS prd_key,
         prd_nm,
         coalesce(prd_cost, 0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'Unknown' END AS prd_line,
         CAST(prd_start_dt AS DATE) AS prd_start_dt,
         CAST(lead(prd_start_dt) OVER (
              PARTITION BY raw_key
              ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                       prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST)
              AS DATE) - 1 AS prd_end_dt
  FROM (SELECT *, prd_key AS raw_key FROM crm_prd_info) p)"""


def _int_date(col: str) -> str:
    return (
        f"CASE WHEN {col} <> 0 AND length(CAST({col} AS VARCHAR)) = 8 "
        f"THEN CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


CLEAN_SALES_CTE = f"""
clean_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         {_int_date('sls_order_dt')} AS sls_order_dt,
         {_int_date('sls_ship_dt')} AS sls_ship_dt,
         {_int_date('sls_due_dt')} AS sls_due_dt,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
         sls_quantity,
         CASE WHEN sls_price > 0 THEN sls_price
              ELSE CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) END AS sls_price,
         sls_sales AS raw_sales, sls_price AS raw_price
  FROM crm_sales_details)"""

CLEAN_DEMOGRAPHICS_CTE = f"""
clean_demographics AS (
  SELECT CASE WHEN starts_with(cid, 'NAS') THEN substr(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate <= {AS_OF_SQL} THEN bdate END AS bdate,
         CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'Unknown' END AS gen
  FROM erp_cust_az12)"""

CLEAN_LOCATIONS_CTE = """
clean_locations AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'Unknown'
              WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              ELSE trim(cntry, ' ') END AS cntry
  FROM erp_loc_a101)"""

CLEAN_CATEGORIES_CTE = """
clean_categories AS (SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2)"""

DIM_CUSTOMERS_CTE = """
dim_customers AS (
  SELECT row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, country ASC NULLS FIRST,
                                     gender ASC NULLS FIRST, birthdate ASC NULLS FIRST) AS customer_key, *
  FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
           coalesce(nullif(c.cst_gndr, 'Unknown'), d.gen, 'Unknown') AS gender,
           d.bdate AS birthdate, c.cst_create_date AS create_date
    FROM clean_customers c
    LEFT JOIN clean_demographics d ON rtrim(c.cst_key, ' ') = rtrim(d.cid, ' ')
    LEFT JOIN clean_locations l ON rtrim(c.cst_key, ' ') = rtrim(l.cid, ' ')) x)"""

_PRODUCT_ORDER = (
    "start_date ASC NULLS FIRST, product_number ASC NULLS FIRST, product_id ASC NULLS FIRST, "
    "category ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST, "
    "product_name ASC NULLS FIRST, product_cost ASC NULLS FIRST, product_line ASC NULLS FIRST, "
    "category_id ASC NULLS FIRST"
)

_PRODUCT_ROWS = """
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, g.cat AS category, g.subcat AS subcategory,
           g.maintenance AS maintenance, p.prd_cost AS product_cost, p.prd_line AS product_line,
           p.prd_start_dt AS start_date, p.prd_end_dt AS end_date
    FROM clean_products p
    LEFT JOIN clean_categories g ON rtrim(p.cat_id, ' ') = rtrim(g.id, ' ')"""

DIM_PRODUCTS_CTE = f"""
dim_products AS (
  SELECT row_number() OVER (ORDER BY {_PRODUCT_ORDER}) AS product_key,
         product_id, product_number, product_name, category_id, category, subcategory,
         maintenance, product_cost, product_line, start_date
  FROM ({_PRODUCT_ROWS}
    WHERE p.prd_end_dt IS NULL) x)"""

DIM_PRODUCTS_HISTORY_CTE = f"""
dim_products_history AS (
  SELECT row_number() OVER (ORDER BY {_PRODUCT_ORDER}, end_date ASC NULLS FIRST) AS product_key,
         product_id, product_number, product_name, category_id, category, subcategory,
         maintenance, product_cost, product_line, start_date, end_date,
         end_date IS NULL AS is_current
  FROM ({_PRODUCT_ROWS}) x)"""

FACT_SALES_CTE = """
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM clean_sales s
  LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
  LEFT JOIN dim_products p ON rtrim(p.product_number, ' ') = rtrim(s.sls_prd_key, ' '))"""

STAR_CTES = ",".join(
    [
        CLEAN_CUSTOMERS_CTE,
        CLEAN_PRODUCTS_CTE,
        CLEAN_SALES_CTE,
        CLEAN_DEMOGRAPHICS_CTE,
        CLEAN_LOCATIONS_CTE,
        CLEAN_CATEGORIES_CTE,
        DIM_CUSTOMERS_CTE,
        DIM_PRODUCTS_CTE,
        DIM_PRODUCTS_HISTORY_CTE,
        FACT_SALES_CTE,
    ]
)


def over_star(select: str) -> str:
    """A query over the whole clean layer and star schema."""
    return f"WITH {STAR_CTES}\n{select}"


# Cleansing (load time left out) -------------------------------------------------------------

CLEAN_CUSTOMERS_SQL = over_star("SELECT * FROM clean_customers")
CLEAN_PRODUCTS_SQL = over_star("SELECT * FROM clean_products")
CLEAN_SALES_SQL = over_star(
    "SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, "
    "sls_sales, sls_quantity, sls_price FROM clean_sales"
)
CLEAN_SALES_CHAINED_REPAIR_SQL = over_star(
    "SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, "
    "sls_quantity, CASE WHEN raw_price > 0 THEN raw_price "
    "ELSE CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) END AS sls_price FROM clean_sales"
)
CLEAN_DEMOGRAPHICS_SQL = over_star("SELECT * FROM clean_demographics")
CLEAN_LOCATIONS_SQL = over_star("SELECT * FROM clean_locations")
CLEAN_CATEGORIES_SQL = over_star("SELECT * FROM clean_categories")
CLEAN_CUSTOMERS_FLAG_UNMAPPED_SQL = over_star(
    """SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE WHEN cst_marital_status IS NULL OR trim(cst_marital_status, ' ') = '' THEN 'Unknown'
            WHEN upper(trim(cst_marital_status, ' ')) = 'S' THEN 'Single'
            WHEN upper(trim(cst_marital_status, ' ')) = 'M' THEN 'Married' ELSE 'error' END AS cst_marital_status,
       CASE WHEN cst_gndr IS NULL OR trim(cst_gndr, ' ') = '' THEN 'Unknown'
            WHEN upper(trim(cst_gndr, ' ')) = 'F' THEN 'Female'
            WHEN upper(trim(cst_gndr, ' ')) = 'M' THEN 'Male' ELSE 'error' END AS cst_gndr,
       cst_create_date
    FROM (SELECT *, row_number() OVER (
             PARTITION BY cst_id
             ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
                      cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                      cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
          FROM crm_cust_info WHERE cst_id IS NOT NULL) r WHERE rn = 1"""
)
CUSTOMER_RECORDS_DISCARDED_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
       CASE WHEN cst_id IS NULL THEN 'null_id' ELSE 'superseded' END AS reason
FROM (SELECT *, CASE WHEN cst_id IS NULL THEN 2 ELSE row_number() OVER (
             PARTITION BY cst_id
             ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
                      cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                      cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) END AS rn
      FROM crm_cust_info) r
WHERE rn > 1"""

# Star schema --------------------------------------------------------------------------------

DIM_CUSTOMERS_SQL = over_star("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = over_star("SELECT * FROM dim_products")
DIM_PRODUCTS_HISTORY_SQL = over_star("SELECT * FROM dim_products_history")
FACT_SALES_SQL = over_star("SELECT * FROM fact_sales")
FACT_SALES_AS_OF_VERSION_SQL = over_star(
    """SELECT s.sls_ord_num AS order_number, h.product_key, c.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
    FROM clean_sales s
    LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
    LEFT JOIN dim_products_history h
      ON rtrim(h.product_number, ' ') = rtrim(s.sls_prd_key, ' ')
     AND h.start_date <= s.sls_order_dt
     AND (h.end_date IS NULL OR s.sls_order_dt <= h.end_date)"""
)


# Audit --------------------------------------------------------------------------------------

AUDIT_CUSTOMER_IDS_SQL = over_star(
    "SELECT cst_id, count(*) AS row_count FROM clean_customers GROUP BY cst_id "
    "HAVING count(*) > 1 OR cst_id IS NULL"
)
AUDIT_CUSTOMER_KEY_SPACES_SQL = over_star(
    "SELECT cst_key FROM clean_customers WHERE cst_key <> trim(cst_key, ' ')"
)
AUDIT_MARITAL_STATUS_DOMAIN_SQL = over_star("SELECT DISTINCT cst_marital_status FROM clean_customers")
AUDIT_PRODUCT_IDS_SQL = over_star(
    "SELECT prd_id, count(*) AS row_count FROM clean_products GROUP BY prd_id "
    "HAVING count(*) > 1 OR prd_id IS NULL"
)
AUDIT_PRODUCT_NAME_SPACES_SQL = over_star("SELECT prd_nm FROM clean_products WHERE prd_nm <> trim(prd_nm, ' ')")
AUDIT_PRODUCT_COST_SQL = over_star("SELECT prd_cost FROM clean_products WHERE prd_cost < 0 OR prd_cost IS NULL")
AUDIT_PRODUCT_LINE_DOMAIN_SQL = over_star("SELECT DISTINCT prd_line FROM clean_products")
AUDIT_PRODUCT_DATE_ORDER_SQL = over_star("SELECT * FROM clean_products WHERE prd_end_dt < prd_start_dt")
AUDIT_RAW_DUE_DATES_SQL = """
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8
   OR sls_due_dt > 20500101 OR sls_due_dt < 19000101"""
AUDIT_SALES_DATE_ORDER_SQL = over_star(
    "SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, "
    "sls_quantity, sls_price FROM clean_sales "
    "WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"
)
AUDIT_SALES_MEASURES_SQL = over_star(
    """SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM clean_sales
    WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
       OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
       OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
    ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST"""
)
AUDIT_BIRTHDATES_SQL = over_star(
    f"SELECT DISTINCT bdate FROM clean_demographics WHERE bdate < DATE '1924-01-01' OR bdate > {AS_OF_SQL}"
)
AUDIT_GENDER_DOMAIN_SQL = over_star("SELECT DISTINCT gen FROM clean_demographics")
AUDIT_COUNTRY_DOMAIN_SQL = over_star("SELECT DISTINCT cntry FROM clean_locations ORDER BY cntry NULLS FIRST")
AUDIT_CATEGORY_SPACES_SQL = over_star(
    "SELECT * FROM clean_categories WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') "
    "OR maintenance <> trim(maintenance, ' ')"
)
AUDIT_MAINTENANCE_DOMAIN_SQL = over_star("SELECT DISTINCT maintenance FROM clean_categories")
AUDIT_CUSTOMER_KEY_UNIQUE_SQL = over_star(
    "SELECT customer_key, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_key HAVING count(*) > 1"
)
AUDIT_PRODUCT_KEY_UNIQUE_SQL = over_star(
    "SELECT product_key, count(*) AS duplicate_count FROM dim_products GROUP BY product_key HAVING count(*) > 1"
)
_ORPHAN_SELECT = """
SELECT f.*,
       c.customer_key AS c_customer_key, c.customer_id AS c_customer_id,
       c.customer_number AS c_customer_number, c.first_name AS c_first_name,
       c.last_name AS c_last_name, c.country AS c_country, c.marital_status AS c_marital_status,
       c.gender AS c_gender, c.birthdate AS c_birthdate, c.create_date AS c_create_date,
       p.product_key AS p_product_key, p.product_id AS p_product_id,
       p.product_number AS p_product_number, p.product_name AS p_product_name,
       p.category_id AS p_category_id, p.category AS p_category, p.subcategory AS p_subcategory,
       p.maintenance AS p_maintenance, p.product_cost AS p_product_cost,
       p.product_line AS p_product_line, p.start_date AS p_start_date
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE c.customer_key IS NULL OR p.product_key IS NULL"""
AUDIT_ORPHAN_SALES_SQL = over_star(_ORPHAN_SELECT)
AUDIT_NULL_PRODUCT_IDS_SQL = "SELECT * FROM crm_prd_info WHERE prd_id IS NULL"
AUDIT_DIMENSION_NATURAL_KEYS_SQL = over_star(
    """SELECT 'dim_customers' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key,
              count(*) AS duplicate_count
       FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
       UNION ALL
       SELECT 'dim_products', product_number, count(*)
       FROM dim_products GROUP BY product_number HAVING count(*) > 1"""
)

_AUDIT_COUNTS = [
    ("audit_customer_ids", "clean.crm_cust_info", False, "SELECT cst_id FROM clean_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"),
    ("audit_customer_key_spaces", "clean.crm_cust_info", False, "SELECT 1 FROM clean_customers WHERE cst_key <> trim(cst_key, ' ')"),
    ("audit_marital_status_domain", "clean.crm_cust_info", True, "SELECT DISTINCT cst_marital_status FROM clean_customers"),
    ("audit_product_ids", "clean.crm_prd_info", False, "SELECT prd_id FROM clean_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"),
    ("audit_product_name_spaces", "clean.crm_prd_info", False, "SELECT 1 FROM clean_products WHERE prd_nm <> trim(prd_nm, ' ')"),
    ("audit_product_cost", "clean.crm_prd_info", False, "SELECT 1 FROM clean_products WHERE prd_cost < 0 OR prd_cost IS NULL"),
    ("audit_product_line_domain", "clean.crm_prd_info", True, "SELECT DISTINCT prd_line FROM clean_products"),
    ("audit_product_date_order", "clean.crm_prd_info", False, "SELECT 1 FROM clean_products WHERE prd_end_dt < prd_start_dt"),
    ("audit_raw_due_dates", "raw.crm_sales_details", False, "SELECT 1 FROM crm_sales_details WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101"),
    ("audit_sales_date_order", "clean.crm_sales_details", False, "SELECT 1 FROM clean_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"),
    ("audit_sales_measures", "clean.crm_sales_details", False, "SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM clean_sales WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)"),
    ("audit_birthdates", "clean.erp_cust_az12", False, f"SELECT DISTINCT bdate FROM clean_demographics WHERE bdate < DATE '1924-01-01' OR bdate > {AS_OF_SQL}"),
    ("audit_gender_domain", "clean.erp_cust_az12", True, "SELECT DISTINCT gen FROM clean_demographics"),
    ("audit_country_domain", "clean.erp_loc_a101", True, "SELECT DISTINCT cntry FROM clean_locations"),
    ("audit_category_spaces", "clean.erp_px_cat_g1v2", False, "SELECT 1 FROM clean_categories WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' ')"),
    ("audit_maintenance_domain", "clean.erp_px_cat_g1v2", True, "SELECT DISTINCT maintenance FROM clean_categories"),
    ("audit_customer_key_unique", "report.dim_customers", False, "SELECT customer_key FROM dim_customers GROUP BY customer_key HAVING count(*) > 1"),
    ("audit_product_key_unique", "report.dim_products", False, "SELECT product_key FROM dim_products GROUP BY product_key HAVING count(*) > 1"),
    ("audit_orphan_sales", "report.fact_sales", False, _ORPHAN_SELECT),
]

QUALITY_REPORT_SQL = over_star(
    "\nUNION ALL\n".join(
        f"SELECT {no} AS check_no, '{name}' AS check_name, '{rel}' AS relation, "
        f"(SELECT count(*) FROM ({q}) q{no}) AS rows, "
        + ("CAST(NULL AS BOOLEAN)" if listing else f"(SELECT count(*) FROM ({q}) r{no}) = 0")
        + " AS passed"
        for no, (name, rel, listing, q) in enumerate(_AUDIT_COUNTS, start=1)
    )
)

# Analyses -----------------------------------------------------------------------------------

_LINES = """
lines AS (
  SELECT f.*, c.customer_id AS c_customer_id, c.country AS c_country, c.gender AS c_gender,
         c.marital_status AS c_marital_status,
         c.birthdate AS c_birthdate, p.product_number AS p_product_number,
         p.category AS p_category, p.product_line AS p_product_line
  FROM fact_sales f
  LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
  LEFT JOIN dim_products p ON p.product_key = f.product_key)"""


def over_lines(select: str) -> str:
    """A query over fact lines with their dimension attributes."""
    return f"WITH {STAR_CTES},{_LINES}\n{select}"


SALES_BY_COUNTRY_CATEGORY_SQL = over_lines(
    """SELECT c_country AS country, p_category AS category,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(DISTINCT order_number) AS order_count
    FROM lines GROUP BY 1, 2"""
)
MONTHLY_SALES_TREND_SQL = over_lines(
    """SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count
    FROM lines GROUP BY 1"""
)
_SUMMARY = """
    SELECT customer_key, c_customer_id AS customer_id, c_country AS country,
           count(DISTINCT order_number) AS order_count, count(*) AS line_count,
           CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM lines WHERE customer_key IS NOT NULL GROUP BY 1, 2, 3"""
CUSTOMER_SALES_SUMMARY_SQL = over_lines(_SUMMARY)
TOP_CUSTOMERS_BY_COUNTRY_SQL = over_lines(
    f"""SELECT country, CAST(rank AS INTEGER) AS rank, customer_key, customer_id, sales_amount FROM (
      SELECT *, row_number() OVER (PARTITION BY country ORDER BY sales_amount DESC, customer_key ASC) AS rank
      FROM ({_SUMMARY}) s WHERE sales_amount IS NOT NULL) r
    WHERE rank <= 10"""
)
PRODUCT_SALES_RANKING_SQL = over_lines(
    """SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY sales_amount DESC NULLS LAST) AS INTEGER) AS category_rank
    FROM (SELECT product_key, p_product_number AS product_number, p_category AS category,
                 count(*) AS line_count, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
                 CAST(sum(quantity) AS BIGINT) AS quantity
          FROM lines WHERE product_key IS NOT NULL GROUP BY 1, 2, 3) p"""
)
SALES_BY_BIRTH_DECADE_GENDER_SQL = over_lines(
    """SELECT CAST(floor(year(c_birthdate) / 10) * 10 AS INTEGER) AS birth_decade, c_gender AS gender,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount, count(*) AS line_count,
       count(DISTINCT customer_key) AS customer_count
    FROM lines WHERE customer_key IS NOT NULL GROUP BY 1, 2"""
)
SALES_BY_PRODUCT_LINE_YEAR_SQL = over_lines(
    """SELECT CAST(year(order_date) AS INTEGER) AS order_year, p_product_line AS product_line,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(*) AS line_count
    FROM lines GROUP BY 1, 2"""
)
SHIPPING_LAG_BY_MONTH_SQL = over_star(
    """SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS line_count,
       count(sls_ship_dt) AS dated_lines,
       avg(CAST(sls_ship_dt - sls_order_dt AS DOUBLE)) AS avg_ship_days,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS shipped_before_order,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS shipped_after_due
    FROM clean_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1"""
)
CUSTOMER_COHORT_RETENTION_SQL = over_star(
    """, active AS (
      SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
    cohorts AS (SELECT customer_key, min(month) AS cohort_month FROM active GROUP BY 1)
    SELECT c.cohort_month,
           CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
           count(*) AS active_customers,
           (SELECT count(*) FROM cohorts c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size
    FROM active a JOIN cohorts c USING (customer_key) GROUP BY 1, 2"""
).replace("\n, active AS", ", active AS")
PRODUCT_COST_HISTORY_SQL = """
SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER w AS DATE) - 1 AS prd_end_dt,
       coalesce(prd_cost, 0) AS prd_cost,
       lag(coalesce(prd_cost, 0)) OVER w AS previous_cost,
       coalesce(prd_cost, 0) - lag(coalesce(prd_cost, 0)) OVER w AS cost_change
FROM crm_prd_info
WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
             prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
             prd_end_dt ASC NULLS FIRST)"""
PRODUCTS_IN_ID_RANGE_SQL = "SELECT * FROM crm_prd_info WHERE prd_id > 409 AND prd_id < 417"
PREVIEW_TABLE_SQL = over_star("SELECT * FROM clean_customers ORDER BY cst_id LIMIT 5")
UNMATCHED_ERP_RECORDS_SQL = over_star(
    """SELECT 'erp_cust_az12' AS source, d.cid FROM clean_demographics d
       WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE rtrim(c.cst_key, ' ') = rtrim(d.cid, ' '))
       UNION ALL
       SELECT 'erp_loc_a101', l.cid FROM clean_locations l
       WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE rtrim(c.cst_key, ' ') = rtrim(l.cid, ' '))"""
)
SUGGEST_CUSTOMERS_FOR_ERP_RECORDS_SQL = over_star(
    """SELECT source, cid, cst_id, cst_key, distance FROM (
         SELECT u.source, u.cid, c.cst_id, c.cst_key, CAST(levenshtein(rtrim(u.cid, ' '), rtrim(c.cst_key, ' ')) AS INTEGER) AS distance,
                min(distance) OVER (PARTITION BY u.source, u.cid) AS least
         FROM (SELECT DISTINCT source, cid FROM records WHERE cid IS NOT NULL) u, clean_customers c
         WHERE NOT EXISTS (SELECT 1 FROM clean_customers x WHERE rtrim(x.cst_key, ' ') = rtrim(u.cid, ' '))
           AND c.cst_key IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM records r WHERE r.source = u.source AND rtrim(r.cid, ' ') = rtrim(c.cst_key, ' '))) pairs
       WHERE distance = least AND distance <= 3""".replace(
        "records", "(SELECT 'erp_cust_az12' AS source, cid FROM clean_demographics UNION ALL SELECT 'erp_loc_a101', cid FROM clean_locations)"
    )
)
PRODUCT_VALIDITY_CONFLICTS_SQL = """
WITH versions AS (
  SELECT prd_key, CAST(prd_start_dt AS DATE) AS a, CAST(prd_end_dt AS DATE) AS b
  FROM (SELECT DISTINCT * FROM crm_prd_info) p
  WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL
    AND (prd_end_dt IS NULL OR CAST(prd_end_dt AS DATE) >= CAST(prd_start_dt AS DATE))),
horizon AS (  -- the day after a product's last date: what covers it never ends
  SELECT prd_key, min(a) AS first_day, greatest(max(a), max(coalesce(b, a))) + 1 AS last_day FROM versions GROUP BY prd_key),
days AS (
  SELECT h.prd_key, h.last_day, CAST(h.day AS DATE) AS day, count(v.a) AS n
  FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day FROM horizon) h
  LEFT JOIN versions v ON v.prd_key = h.prd_key AND h.day >= v.a AND (v.b IS NULL OR h.day <= v.b)
  GROUP BY ALL),
runs AS (
  SELECT *, least(n, 2) AS kind,
         day - CAST(row_number() OVER (PARTITION BY prd_key, least(n, 2) ORDER BY day) AS INTEGER) AS run
  FROM days)
SELECT prd_key, CASE kind WHEN 0 THEN 'gap' ELSE 'overlap' END AS kind, min(day) AS from_date,
       CASE WHEN max(day) < last_day THEN max(day) END AS to_date, CAST(max(n) AS INTEGER) AS max_versions
FROM runs r WHERE kind <> 1
GROUP BY prd_key, r.kind, run, last_day
HAVING r.kind = 2 OR max(day) < last_day"""
DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1"""
SALES_BY_CUSTOMER_SEGMENT_MONTH_SQL = over_lines(
    """SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, c_marital_status AS marital_status,
       c_gender AS gender, CAST(sum(sales_amount) AS BIGINT) AS sales_amount, count(*) AS line_count,
       count(DISTINCT customer_key) AS customer_count
    FROM lines WHERE customer_key IS NOT NULL GROUP BY 1, 2, 3"""
)


def _profile_select(table: str, column: str, text: bool) -> str:
    if text:
        extra = (
            f"count(*) FILTER (WHERE {column} <> trim({column}, ' ')) AS untrimmed_count, "
            f"CAST(min(length({column})) AS INTEGER) AS min_length, CAST(max(length({column})) AS INTEGER) AS max_length"
        )
    else:
        extra = "CAST(NULL AS BIGINT) AS untrimmed_count, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count, {extra} FROM {table}"
    )


def _profile_sql() -> str:
    from starloom.schemas import RAW_SCHEMAS, TABLE_ORDER

    parts = []
    for table in TABLE_ORDER:
        for column in RAW_SCHEMAS[table].split(", "):
            name, typ = column.split(" ", 1)
            parts.append(_profile_select(table, name, typ == "string"))
    return "\nUNION ALL\n".join(parts)


#: One row per raw column: rows, NULLs, exact distinct values, untrimmed text, text lengths.
PROFILE_COLUMNS_SQL = _profile_sql()

PROFILE_VALUE_COUNTS_SQL = over_star(
    "\nUNION ALL\n".join(
        f"""SELECT '{layer}.{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value,
               count(*) AS row_count, CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
        FROM {source} GROUP BY {column}"""
        for table, column, clean_cte in [
            ("crm_cust_info", "cst_marital_status", "clean_customers"),
            ("crm_cust_info", "cst_gndr", "clean_customers"),
            ("crm_prd_info", "prd_line", "clean_products"),
            ("erp_cust_az12", "gen", "clean_demographics"),
            ("erp_loc_a101", "cntry", "clean_locations"),
        ]
        for layer, source in (("raw", table), ("clean", clean_cte))
    )
)
CUSTOMER_RFM_SCORES_SQL = over_lines(
    f"""SELECT customer_key, customer_id, CAST(recency_days AS INTEGER) AS recency_days, order_count, sales_amount,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER () AS INTEGER) AS amount_score
    FROM (SELECT *, {AS_OF_SQL} - last_order_date AS recency_days FROM ({_SUMMARY}) s
          WHERE sales_amount IS NOT NULL AND last_order_date IS NOT NULL) r"""
)
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT sls_ord_num AS o, rtrim(sls_prd_key, ' ') AS p FROM crm_sales_details
              WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
sizes AS (SELECT p, count(*) AS n FROM held GROUP BY p),
pairs AS (SELECT a.p AS a, b.p AS b, count(*) AS n FROM held a JOIN held b ON a.o = b.o AND a.p <> b.p GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY n DESC, b) AS r FROM pairs)
SELECT a AS product_number, CAST(r AS INTEGER) AS rank, b AS companion, ranked.n AS order_count,
       ranked.n / x.n AS confidence,
       (ranked.n / x.n) / (y.n / (SELECT count(DISTINCT o) FROM held)) AS lift
FROM ranked JOIN sizes x ON x.p = a JOIN sizes y ON y.p = b WHERE r <= 5"""
REVENUE_RESTATEMENT_BY_MONTH_SQL = (
    "WITH " + CLEAN_SALES_CTE.replace("FROM crm_sales_details", ", delivered_on FROM sales_arrivals") + """
SELECT order_month, delivered_on, line_count, sales_amount,
       CAST(sum(sales_amount) OVER (PARTITION BY order_month ORDER BY delivered_on) AS BIGINT) AS sales_to_date
FROM (SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, delivered_on, count(*) AS line_count,
             CAST(sum(sls_sales) AS BIGINT) AS sales_amount
      FROM clean_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2) m"""
)
_DELIVERED_SALES_CTE = CLEAN_SALES_CTE.replace("FROM crm_sales_details", ", line_id, delivered_on FROM sales_arrivals")
FLAG_UNUSUAL_DELIVERIES_SQL = "WITH " + _DELIVERED_SALES_CTE + """,
measures AS (
  SELECT delivered_on, 'line_count' AS measure, count(*) AS value FROM clean_sales GROUP BY 1
  UNION ALL
  SELECT delivered_on, 'sales_amount', CAST(coalesce(sum(sls_sales), 0) AS BIGINT) FROM clean_sales GROUP BY 1),
earlier AS (
  SELECT m.delivered_on, m.measure, m.value, e.value AS before
  FROM measures m LEFT JOIN measures e ON e.measure = m.measure AND e.delivered_on < m.delivered_on
  QUALIFY row_number() OVER (PARTITION BY m.measure, m.delivered_on ORDER BY e.delivered_on DESC NULLS LAST) <= 12),
expected AS (
  SELECT delivered_on, measure, CASE WHEN count(before) = 12 THEN median(before) END AS expected FROM earlier GROUP BY 1, 2)
SELECT delivered_on, measure, value, expected, median(abs(before - expected)) AS spread,
       abs(value - expected) > 5 * median(abs(before - expected)) AS unusual
FROM earlier JOIN expected USING (delivered_on, measure) GROUP BY delivered_on, measure, value, expected"""

DELIVERY_VALUE_SHIFTS_SQL = """
WITH lines AS (
  SELECT delivered_on, unnest(['sls_prd_key', 'sls_cust_id', 'sls_quantity', 'sls_price']) AS column_name,
         unnest([sls_prd_key, CAST(sls_cust_id AS VARCHAR), CAST(sls_quantity AS VARCHAR), CAST(sls_price AS VARCHAR)]) AS value
  FROM sales_arrivals),
totals AS (SELECT delivered_on, count(*) AS line_count FROM sales_arrivals GROUP BY 1),
before AS (SELECT *, sum(line_count) OVER (ORDER BY delivered_on ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lines_before FROM totals),
counts AS (SELECT delivered_on, column_name, value, count(*) AS n FROM lines GROUP BY ALL),
grid AS (
  SELECT b.*, v.column_name, v.value, coalesce(c.n, 0) AS n
  FROM before b CROSS JOIN (SELECT DISTINCT column_name, value FROM counts) v
  LEFT JOIN counts c ON c.delivered_on = b.delivered_on AND c.column_name = v.column_name AND c.value IS NOT DISTINCT FROM v.value),
so_far AS (
  SELECT *, sum(n) OVER (PARTITION BY column_name, value ORDER BY delivered_on ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before
  FROM grid)
SELECT delivered_on, column_name, line_count, sum(abs(n / line_count - n_before / lines_before)) / 2 AS shift
FROM so_far WHERE lines_before IS NOT NULL GROUP BY delivered_on, column_name, line_count"""

_RELEASED = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]
COMPARE_CLEAN_SALES_VERSIONS_SQL = "WITH " + _DELIVERED_SALES_CTE + f""",
old AS (SELECT * FROM clean_sales WHERE delivered_on < {AS_OF_SQL}),
new AS (
  SELECT * REPLACE (CASE WHEN raw_price > 0 THEN raw_price ELSE CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) END AS sls_price)
  FROM clean_sales WHERE delivered_on >= DATE '2016-01-01')
SELECT line_id, 'added' AS change, NULL AS column_name, NULL AS old_value, NULL AS new_value FROM new ANTI JOIN old USING (line_id)
UNION ALL SELECT line_id, 'removed', NULL, NULL, NULL FROM old ANTI JOIN new USING (line_id)
""" + "\n".join(
    f"UNION ALL SELECT line_id, 'changed', '{c}', CAST(old.{c} AS VARCHAR), CAST(new.{c} AS VARCHAR) "
    f"FROM old JOIN new USING (line_id) WHERE old.{c} IS DISTINCT FROM new.{c}"
    for c in _RELEASED
)

RECONCILE_SALES_AMOUNT_SQL = over_star("""
SELECT order_month, raw_amount, clean_amount - raw_amount AS repair_change, report_amount - clean_amount AS multiplied_change,
       report_amount, no_customer_amount, no_product_amount
FROM (SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, CAST(coalesce(sum(raw_sales), 0) AS BIGINT) AS raw_amount,
             CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS clean_amount FROM clean_sales GROUP BY 1) c
JOIN (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS report_amount,
             CAST(coalesce(sum(sales_amount) FILTER (customer_key IS NULL), 0) AS BIGINT) AS no_customer_amount,
             CAST(coalesce(sum(sales_amount) FILTER (product_key IS NULL), 0) AS BIGINT) AS no_product_amount
      FROM fact_sales GROUP BY 1) f ON month IS NOT DISTINCT FROM order_month""")
