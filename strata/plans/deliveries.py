"""Merging successive customer deliveries into one cleansed customer table.

Each delivery is a full snapshot, but a customer missing from a later one
is kept: the table holds, per customer id, the row of the latest delivery
that contained it. Deliveries are applied in date order. The files already
applied are recorded, so a restart continues where it stopped and a chunk
that arrives late is still merged into its delivery. Applying a delivery
twice gives the same table, so a stop between the table write and the record
is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.plans.cleansed import clean_customers
from strata.plans.extracts import read_lines
from strata.plans.storage import TableStore
from strata.sources.extracts import accepted_rows, delivered_files, parse_extract

CUSTOMER_EXTRACT = "crm_cust_info"
MERGED_TABLE = "customers_by_delivery"
APPLIED_TABLE = "customer_files_applied"
MERGED_COLUMNS = [
    "cst_id",
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_material_status",
    "cst_gndr",
    "cst_create_date",
    "delivery_date",
]


def cleansed_delivery(lines: DataFrame, delivery_date) -> DataFrame:
    """One delivery's customers, cleansed within the delivery, tagged with its date."""
    parsed = accepted_rows(parse_extract(lines, CUSTOMER_EXTRACT, delivery_date), CUSTOMER_EXTRACT)
    return (
        clean_customers(parsed)
        .drop("dwh_create_date")
        .withColumn("delivery_date", F.lit(delivery_date).cast("date"))
    )


def merge_delivery(current: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Per customer id, keep the row of the latest delivery, in it the one created last; ties go by the row values."""
    both = delivery if current is None else current.unionByName(delivery)
    others = [c for c in MERGED_COLUMNS if c not in ("cst_id", "delivery_date")]
    return latest_per_key(
        both,
        ["cst_id"],
        [F.col("delivery_date").desc(), F.col("cst_create_date").desc_nulls_last()],
        [F.col(c).asc_nulls_last() for c in others],
    ).select(*MERGED_COLUMNS)


def files_to_apply(store: TableStore, lines: DataFrame) -> DataFrame:
    """``file_name, delivery_date`` of the customer files not merged yet."""
    files = delivered_files(lines.filter(F.col("file_name").startswith(f"{CUSTOMER_EXTRACT}/")))
    files = files.filter(F.col("delivery_date").isNotNull()).select("file_name", "delivery_date").distinct()
    if store.has_appended("state", APPLIED_TABLE):
        files = files.join(store.read_appended("state", APPLIED_TABLE), "file_name", "left_anti")
    return files


def upsert_customers_from_deliveries(store: TableStore, lines: DataFrame) -> DataFrame:
    """Apply every delivery with customer files not yet applied, in date order; return the table."""
    store.ensure_layers()
    days = files_to_apply(store, lines).select("delivery_date").distinct().collect()
    for day in sorted(r["delivery_date"] for r in days):
        files = files_to_apply(store, lines).filter(F.col("delivery_date") == F.lit(day)).select("file_name")
        files = store.spark.createDataFrame(files.collect(), "file_name string")  # as they are before the merge
        current = store.read("cleansed", MERGED_TABLE) if store.exists("cleansed", MERGED_TABLE) else None
        store.replace("cleansed", MERGED_TABLE, merge_delivery(current, cleansed_delivery(lines, day)))
        store.append("state", APPLIED_TABLE, files)
    return store.read("cleansed", MERGED_TABLE)


def upsert_customers_from_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every customer delivery of a folder's delivered lines into a fresh table."""
    return upsert_customers_from_deliveries(TableStore(spark), read_lines(spark, tables_dir))
