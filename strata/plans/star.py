"""The star schema: customer and product dimensions and the sales fact.

``mode="repaired"`` (the default) joins categories on the cleansed category
id and gives the fact surrogate keys of the latest product version.
``mode="as_written"`` keeps the source system's view definitions: the
category join reads an already shortened key, and the fact joins every
product version and carries natural keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators.columns import fill_defaults, resolve_attribute
from strata.operators.joins import broadcast_if_small, looked_up_by_hash
from strata.operators.keys import surrogate_key
from strata.plans.cleansed import UNKNOWN, cleanse_all
from strata.plans.storage import TableStore
from strata.sources.tables import LazyTables, read_raw_tables

MODES = ("repaired", "as_written")
STAR_TABLES = ("dim_customers", "dim_products", "fact_sales")

# Broadcast bounds (estimated bytes): the category extract has a fixed size;
# the latest-version product lookup grows with the product count.
CATEGORY_BROADCAST_BYTES = 16 * 1024 * 1024
PRODUCT_BROADCAST_BYTES = 64 * 1024 * 1024


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def customer_attributes(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleansed customers enriched with ERP demographics and location.

    Customer numbers match ignoring case and trailing spaces. Both ERP
    joins use the same key, so the customer side is shuffled once. A
    repeated ERP id repeats the customer. Gender prefers a known CRM value
    that disagrees with the ERP one, else the ERP value; with no ERP row it
    is ``Unknown``.
    """
    c = customers.withColumn("_key", match_key("cst_key"))
    d = demographics.select(
        match_key("cid").alias("_dkey"), "bdate", "gen", F.lit(True).alias("_has_demographics")
    )
    loc = locations.select(match_key("cid").alias("_lkey"), "cntry")
    joined = c.join(d, c["_key"] == d["_dkey"], "left").join(loc, c["_key"] == loc["_lkey"], "left")
    gender = resolve_attribute(F.col("cst_gndr"), F.col("gen"), F.col("_has_demographics"), UNKNOWN)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_material_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The rows of :func:`customer_attributes`, numbered by customer id."""
    rows = customer_attributes(customers, demographics, locations)
    keyed = surrogate_key(rows, "customer_key", [F.col("customer_id").asc_nulls_first()])
    return keyed.select("customer_key", *rows.columns)


def dim_products(products: DataFrame, categories: DataFrame, mode: str = "repaired") -> DataFrame:
    """Every product version with its category attributes.

    Repaired: the cleansed ``cat_id`` matches the category ``id``. As
    written: the first five characters of the shortened product number are
    matched against the id with ``_`` turned into ``-``, so almost nothing
    matches. A repeated category id repeats the version. Missing line and
    category attributes become ``Unknown``.
    """
    _check_mode(mode)
    p = products
    if mode == "repaired":
        p_key = match_key("cat_id")
        g_key = match_key("id")
    else:
        p_key = match_key(F.substring("prd_key", 1, 5))
        g_key = match_key(F.replace(F.col("id"), F.lit("_"), F.lit("-")))
    p = p.withColumn("_ckey", p_key)
    g = categories.select(g_key.alias("_gkey"), "cat", "subcat", "maintance")
    joined = p.join(broadcast_if_small(g, CATEGORY_BROADCAST_BYTES), p["_ckey"] == g["_gkey"], "left")
    defaults = {c: UNKNOWN for c in ("prd_line", "cat", "subcat", "maintance")}
    joined = fill_defaults(joined, defaults)
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_name").alias("product_name"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("cat").alias("product_category"),
        F.col("subcat").alias("product_subcategory"),
        F.col("maintance").alias("product_maintance"),
        F.col("prd_start_dt").alias("product_start_date"),
        F.col("prd_end_dt").alias("product_end_date"),
    )
    keyed = surrogate_key(rows, "product_key", [F.col("product_id").asc_nulls_first()])
    return keyed.select("product_key", *rows.columns)


FACT_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales",
    "quantity",
    "price",
)


def latest_product_keys(products: DataFrame) -> DataFrame:
    """One row per product number (matched ignoring case and trailing spaces):
    the surrogate key of its latest version, by start date then product id.

    A grouped ``max`` over a struct is combined map-side, so a product with
    many versions or category copies never gathers in one task.
    """
    latest = F.max(F.struct("product_start_date", "product_id", "product_key"))
    return (
        products.groupBy(match_key("product_number").alias("_pkey"))
        .agg(latest.alias("_latest"))
        .select("_pkey", F.col("_latest.product_key").alias("product_key"))
    )


def _measure_columns() -> list:
    return [
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    ]


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per cleansed order line with the latest product version's key
    and the customer's key.

    Unmatched keys are NULL and the line stays. Repeated customer rows in
    the dimension (repeated ERP ids) repeat the line. Both keys are looked up
    by hash, so the lines of a customer who buys very much aren't sorted in
    one task; adaptive execution may split them.
    """
    lookup = looked_up_by_hash(latest_product_keys(products), PRODUCT_BROADCAST_BYTES)
    s = sales.withColumn("_skey", match_key("sls_prd_key"))
    k = looked_up_by_hash(customers.select(F.col("customer_id").alias("_cid"), "customer_key"))
    joined = s.join(lookup, s["_skey"] == lookup["_pkey"], "left").join(
        k, s["sls_cust_id"] == k["_cid"], "left"
    )
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        *_measure_columns(),
    )


def fact_sales_as_written(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The fact as the source view defines it: every product version joins,
    and the keys are the natural product number and customer id.

    Customers are joined first, as the versions of a product repeat its lines.
    """
    s = sales.withColumn("_skey", match_key("sls_prd_key"))
    p = products.select(match_key("product_number").alias("_pkey"), F.col("product_number").alias("product_key"))
    k = customers.select(F.col("customer_id").alias("_cid"), F.col("customer_id").alias("customer_key"))
    p = broadcast_if_small(p, PRODUCT_BROADCAST_BYTES)
    joined = s.join(k, s["sls_cust_id"] == k["_cid"], "left").join(p, s["_skey"] == p["_pkey"], "left")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        *_measure_columns(),
    )


def build_star(
    cleansed: Mapping[str, DataFrame],
    mode: str = "repaired",
    keep: Callable[[str, DataFrame], DataFrame] | None = None,
) -> Mapping[str, DataFrame]:
    """The three star tables from the six cleansed tables, each built when first asked for.

    ``keep(name, rows)`` stores a dimension and returns it as stored, before
    the fact is built on it. Everything that reads it then shares one set of
    surrogate keys, and joins are planned by its stored size.
    """
    _check_mode(mode)

    def build(name: str) -> DataFrame:
        if name == "fact_sales":
            build_fact = fact_sales if mode == "repaired" else fact_sales_as_written
            return build_fact(cleansed["crm_sales_details"], star["dim_products"], star["dim_customers"])
        if name == "dim_customers":
            out = dim_customers(cleansed["crm_cust_info"], cleansed["erp_cust_az12"], cleansed["erp_loc_a101"])
        else:
            out = dim_products(cleansed["crm_prd_info"], cleansed["erp_px_cat_g1v2"], mode)
        return out if keep is None else keep(name, out)

    star = LazyTables(STAR_TABLES, build)
    return star


def _published(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Publish one star table of a folder's raw tables, with those it is built on, and return it as stored."""
    store = TableStore(spark)
    keep = partial(store.stored, "star")
    with store.together("star"):
        out = build_star(cleanse_all(read_raw_tables(spark, tables_dir)), "repaired", keep)[name]
        if name == "fact_sales":
            out = keep(name, out)
    store.publish("star", STAR_TABLES if name == "fact_sales" else (name,))
    return out


def dim_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the customer dimension of the raw tables in ``tables_dir``."""
    return _published(spark, tables_dir, "dim_customers")


def dim_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the product dimension of the raw tables in ``tables_dir``."""
    return _published(spark, tables_dir, "dim_products")


def dim_products_as_written_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension with the source system's category join."""
    c = cleanse_all(read_raw_tables(spark, tables_dir))
    return dim_products(c["crm_prd_info"], c["erp_px_cat_g1v2"], "as_written")


def fact_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the sales fact of the raw tables in ``tables_dir``, with the dimensions its keys refer to."""
    return _published(spark, tables_dir, "fact_sales")


def fact_sales_as_written_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact as the source view defines it."""
    cleansed = cleanse_all(read_raw_tables(spark, tables_dir))
    return build_star(cleansed, "as_written", partial(TableStore(spark).stored, "star"))["fact_sales"]
