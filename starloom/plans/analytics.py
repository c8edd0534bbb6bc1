"""Business analyses over the star schema and the clean layer.

Each analysis reads the fact lines with the dimension attributes it needs attached in
the same pass (``Star.fact(customer_attrs, product_attrs)``), so no analysis joins the
fact to a dimension twice. Aggregations combine partially on the map side; distinct
counts are planned by Catalyst as a two-level aggregation keyed on the counted value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.config import checkpoint_dir
from starloom.functions.dates import month_start
from starloom.functions.text import join_key
from starloom.operators.aggregates import top_n_per_group
from starloom.operators.ordered import sum_before

# Relative standard error asked of the approximate distinct counts; 1% keeps 95% of
# estimates within 2% and costs 16 KB of registers per group.
APPROX_DISTINCT_RSD = 0.01
# Rank accuracy of the approximate percentiles: a relative rank error of 1/10000.
PERCENTILE_ACCURACY = 10_000


def _sum(c: str) -> F.Column:
    return F.sum(F.col(c).cast("bigint"))


def sales_by_country_category(lines: DataFrame) -> DataFrame:
    """Amount, quantity and distinct orders per (customer country, product category)."""
    return lines.groupBy(F.col("c_country").alias("country"), F.col("p_category").alias("category")).agg(
        _sum("sales_amount").alias("sales_amount"),
        _sum("quantity").alias("quantity"),
        F.countDistinct("order_number").alias("order_count"),
    )


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Amount, quantity, distinct orders and distinct customers per order month."""
    return fact.groupBy(month_start("order_date").alias("month")).agg(
        _sum("sales_amount").alias("sales_amount"),
        _sum("quantity").alias("quantity"),
        F.countDistinct("order_number").alias("order_count"),
        F.countDistinct("customer_key").alias("customer_count"),
    )


def customer_sales_summary(lines: DataFrame) -> DataFrame:
    """Per customer key: orders, lines, amount and first and last order dates."""
    return (
        lines.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", F.col("c_customer_id").alias("customer_id"), F.col("c_country").alias("country"))
        .agg(
            F.countDistinct("order_number").alias("order_count"),
            F.count(F.lit(1)).alias("line_count"),
            _sum("sales_amount").alias("sales_amount"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def top_customers_by_country(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest amount per country (NULL is a country)."""
    ranked = top_n_per_group(
        summary.where(F.col("sales_amount").isNotNull()),
        [F.col("country")],
        [F.col("sales_amount").desc(), F.col("customer_key").asc()],
        n,
    )
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "customer_key", "customer_id", "sales_amount")


def product_sales_ranking(lines: DataFrame) -> DataFrame:
    """Per product: lines, amount, quantity and the rank of its amount in its category."""
    per_product = (
        lines.where(F.col("product_key").isNotNull())
        .groupBy("product_key", F.col("p_product_number").alias("product_number"), F.col("p_category").alias("category"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            _sum("sales_amount").alias("sales_amount"),
            _sum("quantity").alias("quantity"),
        )
    )
    return rank_within_groups(per_product, "category", "sales_amount", "category_rank")


def rank_within_groups(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """1 + the number of rows of the same group with a strictly larger ``value``.

    NULL values rank after all others and share one rank. Rows are first reduced to
    distinct (group, value) pairs with their counts; a running sum of those counts in
    descending value order (``sum_before``) gives each pair its rank without putting a
    whole group in one task. The ranks are then joined back to the rows, which are stored
    first, because they are read three times.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    present = rows.where(F.col(value).isNotNull())
    pairs = present.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = sum_before(pairs, [group], [F.col(value).desc()], "_n", "_larger")
    ranks = ranked.select(
        F.col(group).alias("_r_group"), F.col(value).alias("_r_value"), (F.col("_larger") + 1).cast("int").alias("_rank")
    )
    with_rank = rows.join(
        ranks, F.col(group).eqNullSafe(F.col("_r_group")) & (F.col(value) == F.col("_r_value")), "left"
    )
    counts = present.groupBy(F.col(group).alias("_c_group")).agg((F.count(F.lit(1)) + 1).cast("int").alias("_null_rank"))
    with_null = with_rank.join(counts, F.col(group).eqNullSafe(F.col("_c_group")), "left")
    rank = F.when(F.col(value).isNotNull(), F.col("_rank")).otherwise(F.coalesce(F.col("_null_rank"), F.lit(1)))
    return with_null.select(*rows.columns, rank.alias(name))


def sales_by_birth_decade_gender(lines: DataFrame) -> DataFrame:
    """Amount, lines and distinct customers per (birth decade, gender)."""
    decade = (F.floor(F.year("c_birthdate") / 10) * 10).cast("int")
    return (
        lines.where(F.col("customer_key").isNotNull())
        .groupBy(decade.alias("birth_decade"), F.col("c_gender").alias("gender"))
        .agg(
            _sum("sales_amount").alias("sales_amount"),
            F.count(F.lit(1)).alias("line_count"),
            F.countDistinct("customer_key").alias("customer_count"),
        )
    )


def sales_by_customer_segment_month(lines: DataFrame) -> DataFrame:
    """Monthly amount, lines and distinct customers per marital status and gender."""
    return (
        lines.where(F.col("customer_key").isNotNull())
        .groupBy(
            month_start("order_date").alias("month"),
            F.col("c_marital_status").alias("marital_status"),
            F.col("c_gender").alias("gender"),
        )
        .agg(
            _sum("sales_amount").alias("sales_amount"),
            F.count(F.lit(1)).alias("line_count"),
            F.countDistinct("customer_key").alias("customer_count"),
        )
    )


def sales_by_product_line_year(lines: DataFrame) -> DataFrame:
    """Amount, quantity and lines per (order year, product line)."""
    return lines.groupBy(F.year("order_date").cast("int").alias("order_year"), F.col("p_product_line").alias("product_line")).agg(
        _sum("sales_amount").alias("sales_amount"),
        _sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("line_count"),
    )


def shipping_lag_by_month(clean_sales: DataFrame) -> DataFrame:
    """Per order month: lines, dated lines, mean days to ship, out-of-sequence lines."""
    order, ship, due = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    return (
        clean_sales.where(order.isNotNull())
        .groupBy(month_start(order).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count(ship).alias("dated_lines"),
            F.avg(F.datediff(ship, order).cast("double")).alias("avg_ship_days"),
            F.count_if(ship < order).alias("shipped_before_order"),
            F.count_if(ship > due).alias("shipped_after_due"),
        )
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers of each first-purchase-month cohort in every later month.

    The fact is first reduced to distinct (customer, month) pairs, which bounds the
    per-customer work by the number of months, however many lines one customer has.
    """
    active = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", month_start("order_date").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    with_cohort = active.withColumn("cohort_month", cohort)
    per_month = with_cohort.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer is active in its own cohort month, so the cohort size is the
    # month-0 count; a window over the small aggregated result reads it without a join.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return per_month.select("cohort_month", "months_since", "active_customers", size.alias("cohort_size"))


def approx_distinct_customers_by_month(clean_sales: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Lines and an estimate of distinct buying customers per order month (HyperLogLog++)."""
    order = F.col("sls_order_dt")
    return (
        clean_sales.where(order.isNotNull())
        .groupBy(month_start(order).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("approx_customers"),
        )
    )


def approx_amount_quantiles_by_category(lines: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Lines, approximate median and 90th percentile of line amount per category."""
    q = F.percentile_approx("sales_amount", [0.5, 0.9], accuracy)
    return (
        lines.where(F.col("sales_amount").isNotNull())
        .groupBy(F.col("p_category").alias("category"))
        .agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
        .select(
            "category",
            "line_count",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )


def heavy_hitter_products(raw_sales: DataFrame, share: float = 0.005) -> DataFrame:
    """Product keys holding more than ``share`` of all raw lines, with their line counts.

    Counting per key combines partially on the map side, so the shuffle carries at most
    one row per key per task; the total comes from the same counts.
    """
    counts = raw_sales.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("lines")).checkpoint(eager=True)
    total = counts.agg(F.sum("lines")).collect()[0][0] or 0
    return counts.where(F.col("lines") > F.lit(share * total)).select(
        "sls_prd_key", F.col("lines").cast("double").alias("approx_lines")
    )


def customer_rfm_scores(summary: DataFrame, as_of: _dt.date) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer buys.

    A score is 1 plus the whole part of five times the share of customers who do worse.
    Those are counted by running sums over the distinct values, so no task ranks everyone.
    """
    scored = summary.where(F.col("sales_amount").isNotNull() & F.col("last_order_date").isNotNull()).select(
        "customer_key", "customer_id", F.datediff(F.lit(as_of), "last_order_date").alias("recency_days"), "order_count", "sales_amount"
    )
    scored = scored.checkpoint()
    total = scored.count()
    worst_first = {"recency": F.col("recency_days").desc(), "frequency": F.col("order_count").asc(), "amount": F.col("sales_amount").asc()}
    for (name, order), value in zip(worst_first.items(), ("recency_days", "order_count", "sales_amount")):
        levels = scored.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
        worse = sum_before(levels, [], [order], "_n", "_worse")
        score = (F.floor(F.col("_worse") * 5 / F.lit(max(total, 1))) + 1).cast("int")
        scored = scored.join(worse.select(value, score.alias(f"{name}_score")), value)
    return scored.select("customer_key", "customer_id", "recency_days", "order_count", "sales_amount", *[f"{n}_score" for n in worst_first])


def products_bought_together(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products most often in the same order as each product, with confidence and lift.

    Lines are dealt out by order once: repeats of a product are dropped from the sorted order,
    and the pairs and both counts are taken from the same rows. Each pair of an order is counted
    once and mirrored after counting.
    """
    lines = sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()).select(
        F.col("sls_ord_num").alias("order"), join_key("sls_prd_key").alias("product")
    )
    before = F.lag("product").over(Window.partitionBy("order").orderBy("product"))
    held = lines.withColumn("before", before).where("before is null or before <> product")
    # Only the first product of an order has none before it.
    orders = held.agg(F.count_if(F.col("before").isNull()).alias("_orders"))
    sizes = held.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    a, b = held.select("order", F.col("product").alias("a")), held.select("order", F.col("product").alias("b"))
    pairs = a.join(b, "order").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("order_count"))
    both = F.array(F.struct(F.col("a").alias("product_number"), F.col("b").alias("companion")), F.struct(F.col("b").alias("product_number"), F.col("a").alias("companion")))
    mirrored = pairs.select(F.inline(both), "order_count")
    top = top_n_per_group(mirrored, ["product_number"], [F.desc("order_count"), F.asc("companion")], n)
    own = sizes.select(F.col("product").alias("product_number"), F.col("orders").alias("_own"))
    other = sizes.select(F.col("product").alias("companion"), F.col("orders").alias("_other"))
    confidence = F.col("order_count") / F.col("_own")
    return top.join(own, "product_number").join(other, "companion").crossJoin(F.broadcast(orders)).select(
        "product_number",
        F.col("rank").cast("int").alias("rank"),
        "companion",
        "order_count",
        confidence.alias("confidence"),
        (confidence / (F.col("_other") / F.col("_orders"))).alias("lift"),
    )


def reconcile_sales_amount(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """How the delivered sales amount of each order month becomes the reported one.

    ``lines`` are clean sales lines with ``raw_sls_sales``. Lines without an order date make
    up a month of their own, NULL. The delivered amount and both changes add up to the
    reported amount, of which the last two columns lack a customer or a product.
    """
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("bigint")
    lacking = lambda key: total(F.when(F.col(key).isNull(), F.col("sales_amount")))
    cleansed = lines.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        total("raw_sls_sales").alias("raw_amount"), total("sls_sales").alias("clean_amount")
    )
    reported = fact.groupBy(month_start("order_date").alias("month")).agg(
        total("sales_amount").alias("report_amount"), lacking("customer_key").alias("no_customer_amount"), lacking("product_key").alias("no_product_amount")
    )
    # The fact keeps every line, so it has the same months.
    return cleansed.join(reported, F.col("order_month").eqNullSafe(F.col("month"))).select(
        "order_month",
        "raw_amount",
        (F.col("clean_amount") - F.col("raw_amount")).alias("repair_change"),
        (F.col("report_amount") - F.col("clean_amount")).alias("multiplied_change"),
        "report_amount",
        "no_customer_amount",
        "no_product_amount",
    )


def revenue_restatement_by_month(lines: DataFrame) -> DataFrame:
    """Revenue of each order month as known after each delivery; ``lines`` carry ``raw_delivered_on``."""
    known = (
        lines.where(F.col("sls_order_dt").isNotNull())
        .groupBy(month_start("sls_order_dt").alias("order_month"), F.col("raw_delivered_on").alias("delivered_on"))
        .agg(F.count(F.lit(1)).alias("line_count"), _sum("sls_sales").alias("sales_amount"))
    )
    # One row per month and delivery is left to order.
    so_far = Window.partitionBy("order_month").orderBy("delivered_on").rowsBetween(Window.unboundedPreceding, 0)
    return known.withColumn("sales_to_date", F.sum("sales_amount").over(so_far))
