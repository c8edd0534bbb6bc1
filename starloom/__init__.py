"""starloom: a PySpark library that turns raw CRM and ERP extracts into a star schema.

The library loads six operational extracts (customers, product versions, sales lines,
demographics, locations and categories) into a raw layer, cleanses them into a clean layer,
builds two dimensions and a sales fact with dense surrogate keys, and audits the result with
data-quality checks that return the offending rows.

Every transformation is a DataFrame -> DataFrame function built from native Spark
expressions, so Catalyst can prune, push down and code-generate the whole plan.
"""

__version__ = "0.1.0"
