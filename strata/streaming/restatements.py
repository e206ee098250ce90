"""How each delivery restates the sales history, kept current as files arrive.

A batch adds up the order lines of files it is the first to bring, per delivery
and order month, and stores these small sums. Earlier files are never read
again: a delivery's totals are the sums over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import month_start, parse_yyyymmdd, repaired_amount
from strata.plans.storage import TableStore
from strata.sources.extracts import accepted_lines, delivery_date_of, parse_lines
from strata.sources.schemas import EXTRACTS
from strata.streaming.batches import batch_path, read_batches, write_batch
from strata.streaming.ingest import SALES, first_copies
from strata.streaming.sources import LINES_SCHEMA, stream_table

TOTALS, FILES = "delivered_sales_by_month", "delivered_sales_files"
TOTALS_SCHEMA = "delivery_date date, order_month date, order_lines bigint, sales_total bigint"


def add_delivered_lines(store: TableStore, lines: DataFrame, batch_id: int) -> None:
    """Add one batch of delivered lines to the stored monthly sums (idempotent per batch id)."""
    registry = batch_path(store, "state", FILES)
    kept, new_files = first_copies(store, lines, batch_id, registry)
    accepted = accepted_lines(parse_lines(kept, EXTRACTS[SALES]))
    amount = repaired_amount("sls_sales", "sls_quantity", "sls_price")
    sums = accepted.groupBy(
        delivery_date_of(F.col("file_name")).alias("delivery_date"),
        month_start(parse_yyyymmdd("sls_order_dt")).alias("order_month"),
    ).agg(F.count(F.lit(1)).alias("order_lines"), F.coalesce(F.sum(amount), F.lit(0)).cast("long").alias("sales_total"))
    write_batch(sums, batch_path(store, "state", TOTALS), batch_id)
    write_batch(new_files, registry, batch_id)


def sales_restatements(store: TableStore) -> DataFrame:
    """Lines and sales per delivery and order month, and their change against the delivery before.

    A month that only the delivery before has counts as 0. The first delivery
    has no changes.
    """
    sums = read_batches(store, batch_path(store, "state", TOTALS), TOTALS_SCHEMA)
    totals = sums.groupBy("delivery_date", "order_month").agg(F.sum("order_lines").alias("lines"), F.sum("sales_total").alias("sales"))
    by_date = Window.orderBy("delivery_date")
    deliveries = totals.select("delivery_date").distinct().select(
        "delivery_date", F.lead("delivery_date").over(by_date).alias("next"), (F.row_number().over(by_date) == 1).alias("first")
    )
    zero = F.lit(0).cast("long")
    own = totals.select("delivery_date", "order_month", "lines", "sales", zero.alias("lines_before"), zero.alias("sales_before"))
    before = totals.join(deliveries, "delivery_date").where("next IS NOT NULL").select(
        F.col("next").alias("delivery_date"), "order_month", zero.alias("lines"), zero.alias("sales"),
        F.col("lines").alias("lines_before"), F.col("sales").alias("sales_before"),
    )
    both = own.unionByName(before).groupBy("delivery_date", "order_month").agg(
        *[F.sum(name).alias(name) for name in ("lines", "sales", "lines_before", "sales_before")]
    )
    return both.join(deliveries, "delivery_date").select(
        "delivery_date",
        "order_month",
        F.col("lines").alias("order_lines"),
        F.col("sales").alias("sales_total"),
        F.when(~F.col("first"), F.col("lines") - F.col("lines_before")).alias("lines_change"),
        F.when(~F.col("first"), F.col("sales") - F.col("sales_before")).alias("sales_change"),
    )


def start_sales_restatements(store: TableStore, lines_dir: str, max_files_per_trigger: int | None = None):
    """Start the stream over the delivered-lines files of ``lines_dir``."""
    lines = stream_table(store.spark, lines_dir, "extract_lines", LINES_SCHEMA, max_files_per_trigger)
    return (
        lines.writeStream.foreachBatch(lambda df, batch_id: add_delivered_lines(store, df, batch_id))
        .option("checkpointLocation", f"{store.root}/state/checkpoints/sales_restatements")
        .trigger(availableNow=True)
        .start()
    )


def stream_sales_restatements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restatements over all sales files that a folder's lines ever delivered."""
    store = TableStore(spark)
    start_sales_restatements(store, tables_dir).awaitTermination()
    return sales_restatements(store)
