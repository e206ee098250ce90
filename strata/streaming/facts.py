"""Streaming jobs over arriving order lines.

``stream_sales_into_fact``: each arriving raw order line is cleansed and
keyed against dimensions built once from the other tables (stream-static
left joins), then appended to a Parquet file sink whose commit log makes
the output exactly-once across restarts.

``stream_quality_counts``: running per-month counts of date-order and
amount violations. Months form a small, bounded key set, so the state needs
no watermark and late rows for any month update it; the full result is
rewritten as a new table version after each batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import match_key, month_start
from strata.plans.cleansed import clean_sales, cleanse_all
from strata.plans.star import build_star, latest_product_keys
from strata.plans.storage import TableStore
from strata.sources.schemas import RAW_SCHEMAS
from strata.sources.tables import read_raw_tables
from strata.streaming.sources import stream_table

SALES = "crm_sales_details"


def publish_dimensions(store: TableStore, raw: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Build both dimensions once, store them, and return the stored tables."""
    with store.together("star"):
        star = build_star(cleanse_all(raw), "repaired", partial(store.stored, "star"))
        return star["dim_customers"], star["dim_products"]


def keyed_fact_rows(sales: DataFrame, customers: DataFrame, products: DataFrame, load_time=None) -> DataFrame:
    """Cleanse raw order lines and attach surrogate keys, as the batch fact does."""
    s = clean_sales(sales, load_time).withColumn("_skey", match_key("sls_prd_key"))
    lookup = latest_product_keys(products)
    k = customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    joined = s.join(lookup, s["_skey"] == lookup["_pkey"], "left").join(k, s["sls_cust_id"] == k["_cid"], "left")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def start_sales_into_fact(
    store: TableStore,
    sales_dir: str,
    customers: DataFrame,
    products: DataFrame,
    max_files_per_trigger: int | None = None,
):
    """Start the stream from raw order-line files in ``sales_dir`` to the fact sink."""
    lines = stream_table(store.spark, sales_dir, SALES, RAW_SCHEMAS[SALES], max_files_per_trigger)
    fact = keyed_fact_rows(lines, customers, products)
    return (
        fact.writeStream.format("parquet")
        .option("path", f"{store.table_path('star', 'fact_sales_stream')}/sink")
        .option("checkpointLocation", f"{store.root}/state/checkpoints/sales_into_fact")
        .trigger(availableNow=True)
        .start()
    )


def streamed_fact(store: TableStore) -> DataFrame:
    return store.spark.read.parquet(f"{store.table_path('star', 'fact_sales_stream')}/sink")


def quality_counts(sales: DataFrame) -> DataFrame:
    """Per order month: lines, date-order violations and amount violations."""
    c = clean_sales(sales)
    order, ship, due = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    date_bad = F.coalesce((order > ship) | (order > due), F.lit(False))
    amount_bad = F.coalesce(
        (a != q.cast("long") * p) | a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0), F.lit(False)
    )
    return c.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).cast("long").alias("order_lines"),
        F.count_if(date_bad).cast("long").alias("date_violations"),
        F.count_if(amount_bad).cast("long").alias("amount_violations"),
    )


def start_quality_counts(store: TableStore, sales_dir: str, max_files_per_trigger: int | None = None):
    """Start the running quality counts; each batch stores the complete current counts."""
    lines = stream_table(store.spark, sales_dir, SALES, RAW_SCHEMAS[SALES], max_files_per_trigger)

    def store_counts(df: DataFrame, batch_id: int) -> None:
        store.replace("quality", "sales_counts_by_month", df)

    return (
        quality_counts(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(store_counts)
        .option("checkpointLocation", f"{store.root}/state/checkpoints/quality_counts")
        .trigger(availableNow=True)
        .start()
    )


def stream_sales_into_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream a folder's order lines into fact rows against dimensions built once."""
    store = TableStore(spark)
    store.ensure_layers()
    customers, products = publish_dimensions(store, read_raw_tables(spark, tables_dir))
    start_sales_into_fact(store, tables_dir, customers, products).awaitTermination()
    return streamed_fact(store)


def stream_quality_counts_by_order_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-month violation counts over a folder's streamed order lines."""
    store = TableStore(spark)
    store.ensure_layers()
    start_quality_counts(store, tables_dir).awaitTermination()
    return store.read("quality", "sales_counts_by_month")

