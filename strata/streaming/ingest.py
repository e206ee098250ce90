"""Incremental ingest of delivered sales extract files.

Delivered lines stream in; each micro-batch keeps the lines of the first
copy of each sales file (a file delivered again adds nothing), parses them by
position, appends accepted rows to the raw sales history and rejected lines
to the quarantine, and records the files. Every batch writes into its own
``batch_id=<n>`` partition with dynamic overwrite, so a batch replayed after
a failure replaces its own output instead of duplicating it. The query
checkpoint records which input files were consumed, so a restart neither
loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.plans.storage import TableStore
from strata.sources.extracts import delivery_date_of, parse_lines, rows_where
from strata.sources.schemas import EXTRACTS, RAW_SCHEMAS
from strata.streaming.batches import batch_path, read_batches, write_batch
from strata.streaming.sources import LINES_SCHEMA, stream_table

SALES = "crm_sales_details"
HISTORY = "sales_lines_history"
REJECTS = "sales_lines_rejects"
INGESTED = "sales_files_ingested"


def first_copies(store: TableStore, lines: DataFrame, batch_id: int, registry: str) -> tuple[DataFrame, DataFrame]:
    """Lines of the first copy of each sales file, and the files that this batch is the first to bring.

    The first copy of a file to arrive (smallest delivered_at within its
    batch) is adopted; its lines are kept in this and any later batch, while
    lines of other copies of the same file are dropped. ``registry`` holds the
    files of earlier batches.
    """
    adopted_before = (
        read_batches(store, registry, "file_name string, delivered_at timestamp_ntz")
        .filter(F.col("batch_id") < batch_id)
        .select("file_name", "delivered_at")
    )
    sales = lines.filter(F.col("file_name").startswith(f"{SALES}/"))
    first = sales.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
    new_files = first.join(adopted_before.select("file_name"), "file_name", "left_anti")
    adopted = broadcast_if_small(adopted_before.unionByName(new_files))
    return sales.join(adopted, ["file_name", "delivered_at"], "left_semi"), new_files


def ingest_batch(store: TableStore, lines: DataFrame, batch_id: int) -> None:
    """Ingest one micro-batch of delivered lines (idempotent per batch id)."""
    registry = batch_path(store, "state", INGESTED)
    kept, new_files = first_copies(store, lines, batch_id, registry)
    parsed = parse_lines(kept, EXTRACTS[SALES]).withColumn("delivery_date", delivery_date_of(F.col("file_name")))
    accepted = rows_where(parsed, accepted=True).select(
        "file_name", "delivery_date", "line_no", *EXTRACTS[SALES].columns
    )
    rejected = rows_where(parsed, accepted=False).select("file_name", "line_no", "line", "reason")
    write_batch(accepted, batch_path(store, "raw", HISTORY), batch_id)
    write_batch(rejected, batch_path(store, "quality", REJECTS), batch_id)
    write_batch(new_files, registry, batch_id)


def start_sales_extract_ingest(
    store: TableStore, lines_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Start the ingest stream over the delivered-lines files of ``lines_dir``."""
    store.ensure_layers()
    lines = stream_table(store.spark, lines_dir, "extract_lines", LINES_SCHEMA, max_files_per_trigger)
    writer = (
        lines.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(store, df, batch_id))
        .option("checkpointLocation", f"{store.root}/state/checkpoints/sales_extract_ingest")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_sales_lines(store: TableStore) -> DataFrame:
    """All ingested sales lines so far, without the batch column."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMAS[SALES])
    schema = f"file_name string, delivery_date date, line_no bigint, {fields}"
    return read_batches(store, batch_path(store, "raw", HISTORY), schema).drop("batch_id")


def stream_sales_extract_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every sales file of a folder's delivered lines; return the history."""
    store = TableStore(spark)
    start_sales_extract_ingest(store, tables_dir).awaitTermination()
    return ingested_sales_lines(store)
