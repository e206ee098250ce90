"""Reports over the cleansed layer and the star schema.

Where a report joins the fact to a dimension, the fact is first aggregated
on the dimension key (combined map-side, so a hot key never gathers in one
task) and only the much smaller per-key result is joined and regrouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import match_key, month_start
from strata.operators.intervals import previous_value
from strata.operators.joins import broadcast_if_few_rows, broadcast_if_small, estimated_bytes, looked_up_by_hash
from strata.operators.neighbors import with_next_value
from strata.plans.cleansed import UNKNOWN
from strata.plans.layers import Layers

DIMENSION_BROADCAST_BYTES = 64 * 1024 * 1024
PRODUCT_KEY_BYTES = 128  # room for one product number in a broadcast table


def _long_sum(c: Column | str) -> Column:
    return F.sum(F.col(c) if isinstance(c, str) else c).cast("long")


def _count() -> Column:
    return F.count(F.lit(1)).cast("long")


def _by_product(
    fact: DataFrame, dim_products: DataFrame, attrs: list[str], keys: list[Column], aggs: dict[str, Column]
) -> DataFrame:
    """Aggregate the fact per (product_key, keys), then attach product attributes.

    Returns one row per (product_key, keys) with ``aggs`` and ``attrs``; a
    NULL or unknown product_key gives NULL attributes.
    """
    per_key = fact.groupBy(F.col("product_key"), *keys).agg(*[c.alias(n) for n, c in aggs.items()])
    dim = dim_products.select(F.col("product_key").alias("_dim_key"), *attrs)
    dim = broadcast_if_small(dim, DIMENSION_BROADCAST_BYTES)
    return per_key.join(dim, per_key["product_key"] == dim["_dim_key"], "left").drop("_dim_key")


def revenue_by_category_year(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Order lines, quantity and sales per product category and order year."""
    year = F.year("order_date").alias("order_year")
    per_key = _by_product(
        fact,
        dim_products,
        ["product_category"],
        [year],
        {"_lines": _count(), "_qty": _long_sum("quantity"), "_sales": _long_sum("sales")},
    )
    return per_key.groupBy("product_category", "order_year").agg(
        _long_sum("_lines").alias("order_lines"),
        _long_sum("_qty").alias("quantity"),
        _long_sum("_sales").alias("sales_total"),
    )


def revenue_rollup_category_year(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales per category and year, with category subtotals and a grand total."""
    year = F.year("order_date").alias("order_year")
    per_key = _by_product(
        fact, dim_products, ["product_category"], [year], {"_lines": _count(), "_sales": _long_sum("sales")}
    )
    level = (
        F.when(F.grouping_id() == 0, F.lit("category_year"))
        .when(F.grouping_id() == 1, F.lit("category"))
        .otherwise(F.lit("total"))
    )
    return per_key.rollup("product_category", "order_year").agg(
        level.alias("level"),
        _long_sum("_lines").alias("order_lines"),
        _long_sum("_sales").alias("sales_total"),
    ).select("level", "product_category", "order_year", "order_lines", "sales_total")


def revenue_by_country_month(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, distinct customers and sales per customer country and order month.

    Lines are first combined per (customer_key, month, order); the
    dimension join and the distinct counts then work on orders, not lines.
    """
    month = month_start("order_date").alias("order_month")
    per_order = fact.groupBy("customer_key", month, "order_number").agg(_long_sum("sales").alias("_sales"))
    dim = dim_customers.select(F.col("customer_key").alias("_dim_key"), "country")
    dim = broadcast_if_small(dim, DIMENSION_BROADCAST_BYTES)
    joined = per_order.join(dim, per_order["customer_key"] == dim["_dim_key"], "left")
    return joined.groupBy("country", "order_month").agg(
        F.count_distinct("order_number").cast("long").alias("orders"),
        F.count_distinct("customer_key").cast("long").alias("customers"),
        _long_sum("_sales").alias("sales_total"),
    )


def sales_by_customer_segment(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Customers, orders, lines and sales per marital status, gender and birth decade.

    Each fact row belongs to the dimension row its customer_key refers to;
    without one (or without a birth date) the attributes are NULL and form
    their own groups. Lines are combined per (customer, order) first, so the
    dimension join and the distinct counts see orders, not lines.
    """
    per_order = fact.groupBy("customer_key", "order_number").agg(
        _count().alias("_lines"), _long_sum("sales").alias("_sales")
    )
    dim = dim_customers.select(
        F.col("customer_key").alias("_dim_key"),
        "marital_status",
        "gender",
        (F.floor(F.year("birthdate") / 10) * 10).cast("int").alias("birth_decade"),
    )
    dim = looked_up_by_hash(dim, DIMENSION_BROADCAST_BYTES)
    joined = per_order.join(dim, per_order["customer_key"] == dim["_dim_key"], "left")
    return joined.groupBy("marital_status", "gender", "birth_decade").agg(
        F.count_distinct("customer_key").cast("long").alias("customers"),
        F.count_distinct("order_number").cast("long").alias("orders"),
        _long_sum("_lines").alias("order_lines"),
        _long_sum("_sales").alias("sales_total"),
    )


def top_products_by_category(fact: DataFrame, dim_products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products of each category by sales (ties by product number).

    The rank filter lets Spark keep only the top rows per category in each
    task before the shuffle.
    """
    per_key = _by_product(
        fact.filter(F.col("product_key").isNotNull()),
        dim_products,
        ["product_category", "product_number"],
        [],
        {"_sales": _long_sum(F.coalesce(F.col("sales"), F.lit(0))), "_lines": _count()},
    )
    per_product = per_key.groupBy("product_category", "product_number").agg(
        _long_sum("_sales").alias("sales_total"), _long_sum("_lines").alias("order_lines")
    )
    w = Window.partitionBy("product_category").orderBy(
        F.col("sales_total").desc(), F.col("product_number").asc_nulls_first()
    )
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("product_category", "rank", "product_number", "sales_total", "order_lines")
    )


def shipping_lead_time_by_product_line(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Days from order to shipment, and late shipments, per product line."""
    dated = F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()
    late = F.coalesce(F.col("shipping_date") > F.col("due_date"), F.lit(False))
    per_key = _by_product(
        fact,
        dim_products,
        ["product_line"],
        [],
        {
            "_lines": _count(),
            "_dated": F.count_if(dated).cast("long"),
            "_days": _long_sum(F.date_diff("shipping_date", "order_date")),
            "_late": F.count_if(late).cast("long"),
        },
    )
    out = per_key.groupBy("product_line").agg(
        _long_sum("_lines").alias("order_lines"),
        _long_sum("_dated").alias("dated_lines"),
        _long_sum("_days").alias("_days"),
        _long_sum("_late").alias("late_lines"),
    )
    return out.select(
        "product_line",
        "order_lines",
        "dated_lines",
        F.when(F.col("dated_lines") > 0, F.col("_days") / F.col("dated_lines")).alias("avg_ship_days"),
        "late_lines",
    )


def customer_order_summary(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Orders, lines, sales and first and last order date of every customer.

    Two-level aggregation: lines per (customer, order) first, then per
    customer, so a customer with a huge share of orders is combined map-side
    at both levels.
    """
    per_order = sales.groupBy("sls_cust_id", "sls_ord_num").agg(
        _count().alias("_lines"),
        _long_sum("sls_sales").alias("_sales"),
        F.min("sls_order_dt").alias("_first"),
        F.max("sls_order_dt").alias("_last"),
    )
    per_customer = per_order.groupBy(F.col("sls_cust_id").alias("_cid")).agg(
        F.count("sls_ord_num").cast("long").alias("_orders"),
        _long_sum("_lines").alias("_lines"),
        _long_sum("_sales").alias("_sales"),
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
    )
    c = customers.select("cst_id")
    joined = c.join(per_customer, c["cst_id"] == per_customer["_cid"], "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "cst_id",
        F.coalesce("_orders", zero).alias("orders"),
        F.coalesce("_lines", zero).alias("order_lines"),
        F.coalesce("_sales", zero).alias("sales_total"),
        "first_order_date",
        "last_order_date",
    )


def monthly_revenue_running_total(sales: DataFrame) -> DataFrame:
    """Sales per order month with a running total across months.

    The running total is a window over the per-month rows, one row per
    calendar month, so its single ordered partition stays tiny.
    """
    monthly = (
        sales.filter(F.col("sls_order_dt").isNotNull())
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(_count().alias("order_lines"), _long_sum(F.coalesce(F.col("sls_sales"), F.lit(0))).alias("sales_total"))
    )
    running = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_total", F.sum("sales_total").over(running).cast("long"))


def new_customers_by_month(sales: DataFrame) -> DataFrame:
    """Customers by the month of their first order, with that month's sales.

    Sales are combined per (customer, month); the first month per customer
    is a grouped ``min`` over (month, sales), so no join is needed.
    """
    per_month = (
        sales.filter(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
        .groupBy("sls_cust_id", month_start("sls_order_dt").alias("_month"))
        .agg(_long_sum(F.coalesce(F.col("sls_sales"), F.lit(0))).alias("_sales"))
    )
    first = per_month.groupBy("sls_cust_id").agg(F.min(F.struct("_month", "_sales")).alias("_first"))
    return first.groupBy(F.col("_first._month").alias("first_month")).agg(
        _count().alias("new_customers"), _long_sum("_first._sales").alias("first_month_sales")
    )


def product_pair_cooccurrence(sales: DataFrame, min_orders: int = 2) -> DataFrame:
    """Orders containing both products, for every pair seen in ``min_orders`` orders.

    A product on fewer than ``min_orders`` order lines cannot be in a reported
    pair, so such products are left out first. The other lines are shuffled
    once, to the basket of their order: its distinct products in order, each
    of which forms a pair with every later one.
    """
    lines = sales.select(F.col("sls_ord_num").alias("order"), match_key("sls_prd_key").alias("product"))
    lines = lines.filter(F.col("order").isNotNull() & F.col("product").isNotNull())
    frequent = lines.groupBy("product").agg(_count().alias("_lines")).filter(F.col("_lines") >= min_orders).select("product")
    if estimated_bytes(frequent) > DIMENSION_BROADCAST_BYTES:  # the estimate follows the lines, but products are far fewer
        frequent = broadcast_if_few_rows(frequent, DIMENSION_BROADCAST_BYTES // PRODUCT_KEY_BYTES)
    kept = lines.join(broadcast_if_small(frequent, DIMENSION_BROADCAST_BYTES), "product", "left_semi")
    baskets = kept.groupBy("order").agg(F.sort_array(F.collect_set("product")).alias("products"))
    first = baskets.select("products", F.posexplode("products").alias("_position", "product_a"))
    later = F.slice("products", F.col("_position") + 2, F.size("products"))
    pairs = first.select("product_a", F.explode(later).alias("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(_count().alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )


def product_cost_history(products: DataFrame) -> DataFrame:
    """Each product version's cost next to the previous version's cost.

    Versions of a product share (cat_id, prd_key) and are ordered by start
    date, then version id.
    """
    base = products.select("prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_cost")
    with_prev = previous_value(
        base,
        F.struct("cat_id", "prd_key"),
        [F.col("prd_start_dt"), F.col("prd_id")],
        F.col("prd_cost"),
        "prev_cost",
    )
    return with_prev.withColumn("cost_change", F.col("prd_cost") - F.col("prev_cost"))


def sales_with_product_version_at_order(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with the product version valid on its order date.

    An equi-join on the product number (ignoring case and trailing spaces)
    with the validity interval as a join condition; a line matching several
    versions appears once per version. Versions are looked up by hash, so the
    lines of a best-seller aren't sorted in one task.
    """
    s = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", match_key("sls_prd_key").alias("_skey"))
    p = products.select(
        match_key("prd_key").alias("_pkey"), "prd_id", "prd_cost", "cat_id", "prd_start_dt", "prd_end_dt"
    )
    d = F.col("sls_order_dt")
    valid = (
        (s["_skey"] == p["_pkey"])
        & (F.col("prd_start_dt") <= d)
        & (F.col("prd_end_dt").isNull() | (d <= F.col("prd_end_dt")))
    )
    return s.join(looked_up_by_hash(p), valid, "left").select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "prd_id", "prd_cost", "cat_id"
    )


def gross_margin_by_category_year(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales, cost and margin per category and order year, each line at the cost that held on its order date.

    A line's version is the one that started last by then, of equal starts
    the greatest id. Lines are first added up per product and day, so a hot
    product is combined map-side and every day meets one version at most.
    Lines without a version, amount or quantity count but bear no margin.
    """
    costed = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    per_day = sales.groupBy(match_key("sls_prd_key").alias("_skey"), "sls_order_dt").agg(
        _count().alias("_lines"),
        F.count_if(costed).alias("_costed"),
        _long_sum(F.when(costed, F.col("sls_sales"))).alias("_sales"),
        _long_sum(F.when(costed, F.col("sls_quantity"))).alias("_quantity"),
    )
    dated = products.filter(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull())
    versions = dated.groupBy(match_key("prd_key").alias("_pkey"), F.col("prd_start_dt").alias("_from")).agg(
        F.max(F.struct("prd_id", "prd_cost", "cat_id")).alias("_version")
    )
    versions = with_next_value(versions, F.col("_pkey"), [F.col("_from")], F.col("_from"), "_until")
    day = F.col("sls_order_dt")
    held = (F.col("_skey") == F.col("_pkey")) & (F.col("_from") <= day) & (F.col("_until").isNull() | (day < F.col("_until")))
    found = F.col("_version").isNotNull()
    per_id = (
        per_day.join(versions, held, "left")
        .groupBy(found.alias("_found"), match_key("_version.cat_id").alias("_ckey"), F.year(day).alias("order_year"))
        .agg(
            _long_sum("_lines").alias("_lines"),
            _long_sum(F.when(found, F.col("_costed"))).alias("_costed"),
            _long_sum(F.when(found, F.col("_sales"))).alias("_sales"),
            _long_sum(F.col("_version.prd_cost") * F.col("_quantity")).alias("_cost"),
        )
    )
    names = categories.groupBy(match_key("id").alias("_gkey")).agg(F.min("cat").alias("_cat"))
    named = per_id.join(broadcast_if_small(names), F.col("_ckey") == F.col("_gkey"), "left")
    # A category without a name stays NULL; only an id without a category is unknown.
    category = F.when(F.col("_gkey").isNotNull(), F.col("_cat")).when(F.col("_found"), UNKNOWN).alias("product_category")
    zero = F.lit(0).cast("long")
    out = named.groupBy(category, "order_year").agg(
        _long_sum("_lines").alias("order_lines"),
        F.coalesce(_long_sum("_costed"), zero).alias("costed_lines"),
        F.coalesce(_long_sum("_sales"), zero).alias("sales_total"),
        F.coalesce(_long_sum("_cost"), zero).alias("cost_total"),
    )
    margin = F.col("sales_total") - F.col("cost_total")
    share = F.when(F.col("sales_total") != 0, margin / F.col("sales_total"))
    return out.select("*", margin.alias("gross_margin"), share.alias("margin_share"))


def customer_retention_by_first_month(sales: DataFrame) -> DataFrame:
    """Per month of first orders: how many of its customers ordered again in each later month, and for how much.

    Lines without customer or order date are left out. After the first step
    a customer has one row per month, however many lines it holds.
    """
    per_month = (
        sales.filter(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
        .groupBy("sls_cust_id", month_start("sls_order_dt").alias("_month"))
        .agg(_long_sum(F.coalesce(F.col("sls_sales"), F.lit(0))).alias("_sales"))
    )
    first = F.min("_month").over(Window.partitionBy("sls_cust_id"))
    later = (F.year("_month") - F.year("first_month")) * 12 + F.month("_month") - F.month("first_month")
    active = (
        per_month.withColumn("first_month", first)
        .groupBy("first_month", later.cast("int").alias("months_later"))
        .agg(_count().alias("active_customers"), _long_sum("_sales").alias("sales_total"))
    )
    # Every customer is active in its own first month.
    cohort = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("first_month"))
    return active.withColumn("cohort_customers", cohort).select(
        "first_month",
        "months_later",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        "sales_total",
    )


def product_version_gaps(products: DataFrame) -> DataFrame:
    """Product histories with versions that are never valid, overlap or leave days without a valid one.

    A history is every version of a product number, ignoring case and
    trailing spaces. Versions with equal intervals are counted first, so the
    window over a history sees each interval once.
    """
    forever = F.lit("9999-12-31").cast("date")
    spans = (
        products.filter(F.col("prd_key").isNotNull())
        .groupBy(
            match_key("prd_key").alias("prd_key"),
            F.col("prd_start_dt").alias("_from"),
            F.coalesce("prd_end_dt", forever).alias("_to"),
        )
        .agg(_count().alias("_rows"))
        .withColumn("_valid", F.coalesce(F.col("_from") <= F.col("_to"), F.lit(False)))
    )
    history = Window.partitionBy("prd_key", "_valid").orderBy("_from", "_to")
    spans = spans.select(
        "*",
        F.max("_to").over(history.rowsBetween(Window.unboundedPreceding, -1)).alias("_covered"),
        F.lead("_from").over(history).alias("_next"),
    )
    shared = (F.col("_rows") > 1) | (F.col("_covered") >= F.col("_from")) | (F.col("_next") <= F.col("_to"))
    zero = F.lit(0)
    out = spans.groupBy("prd_key").agg(
        _long_sum("_rows").alias("versions"),
        _long_sum(F.when(F.col("_valid"), zero).otherwise(F.col("_rows"))).alias("never_valid"),
        _long_sum(F.when(F.col("_valid") & shared, F.col("_rows")).otherwise(zero)).alias("overlapping"),
        _long_sum(
            F.when(F.col("_valid"), F.greatest(F.date_diff("_from", "_covered") - 1, zero)).otherwise(zero)
        ).alias("gap_days"),
    )
    return out.filter("never_valid > 0 OR overlapping > 0 OR gap_days > 0")


def reconcile_sales_across_layers(raw_sales: DataFrame, sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Line counts, orders and sales totals of the raw, cleansed and fact layers."""
    def totals(df: DataFrame, layer: str, order: str, amount: str) -> DataFrame:
        return df.agg(
            F.lit(layer).alias("layer"),
            _count().alias("order_lines"),
            F.count_distinct(order).cast("long").alias("orders"),
            _long_sum(amount).alias("sales_total"),
            F.count_if(F.col(amount).isNull()).cast("long").alias("null_amounts"),
        )

    return (
        totals(raw_sales, "raw", "sls_ord_num", "sls_sales")
        .unionByName(totals(sales, "cleansed", "sls_ord_num", "sls_sales"))
        .unionByName(totals(fact, "fact", "order_number", "sales"))
    )


# ---- jobs over a folder of raw tables -------------------------------------------

def revenue_by_category_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines, quantity and sales per product category and order year."""
    s = Layers(spark, tables_dir).star
    return revenue_by_category_year(s["fact_sales"], s["dim_products"])


def revenue_rollup_category_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per category and year with subtotals and a grand total."""
    s = Layers(spark, tables_dir).star
    return revenue_rollup_category_year(s["fact_sales"], s["dim_products"])


def revenue_by_country_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers and sales per country and order month."""
    s = Layers(spark, tables_dir).star
    return revenue_by_country_month(s["fact_sales"], s["dim_customers"])


def sales_by_customer_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per customer segment (marital status, gender, birth decade)."""
    s = Layers(spark, tables_dir).star
    return sales_by_customer_segment(s["fact_sales"], s["dim_customers"])


def top_products_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five products per category by sales."""
    s = Layers(spark, tables_dir).star
    return top_products_by_category(s["fact_sales"], s["dim_products"])


def shipping_lead_time_by_product_line_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipping lead time and late shipments per product line."""
    s = Layers(spark, tables_dir).star
    return shipping_lead_time_by_product_line(s["fact_sales"], s["dim_products"])


def customer_order_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order summary of every cleansed customer."""
    c = Layers(spark, tables_dir).cleansed
    return customer_order_summary(c["crm_cust_info"], c["crm_sales_details"])


def monthly_revenue_running_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales with a running total."""
    return monthly_revenue_running_total(Layers(spark, tables_dir).cleansed["crm_sales_details"])


def new_customers_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New customers per first-order month."""
    return new_customers_by_month(Layers(spark, tables_dir).cleansed["crm_sales_details"])


def product_pair_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought together in at least two orders."""
    return product_pair_cooccurrence(Layers(spark, tables_dir).cleansed["crm_sales_details"])


def product_cost_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product version costs next to the previous version's cost."""
    return product_cost_history(Layers(spark, tables_dir).cleansed["crm_prd_info"])


def sales_with_product_version_at_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with the product version valid at order time."""
    c = Layers(spark, tables_dir).cleansed
    return sales_with_product_version_at_order(c["crm_sales_details"], c["crm_prd_info"])


def reconcile_sales_across_layers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts, orders and totals of the raw, cleansed and fact layers."""
    layers = Layers(spark, tables_dir)
    return reconcile_sales_across_layers(
        layers.raw["crm_sales_details"], layers.cleansed["crm_sales_details"], layers.star["fact_sales"]
    )


def gross_margin_by_category_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross margin per category and order year."""
    c = Layers(spark, tables_dir).cleansed
    return gross_margin_by_category_year(c["crm_sales_details"], c["crm_prd_info"], c["erp_px_cat_g1v2"])


def customer_retention_by_first_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who order again, by the month of their first order."""
    return customer_retention_by_first_month(Layers(spark, tables_dir).cleansed["crm_sales_details"])


def product_version_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product histories whose validity intervals overlap, leave gaps or are empty."""
    return product_version_gaps(Layers(spark, tables_dir).cleansed["crm_prd_info"])
