"""Every version of each customer over successive deliveries.

Each delivery is a full snapshot, so a customer's history is read off the
snapshots: a version is a longest run of deliveries that hold the customer with
the same values. One table per delivery keeps its snapshot. A file that arrives
late changes only the snapshots that it takes part in, and the versions are then
derived anew. Files are recorded as applied after that; a stop in between only
repeats work.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.cleansed import clean_demographics, clean_locations, shaped_customers
from strata.plans.extracts import read_lines
from strata.plans.star import customer_attributes
from strata.plans.storage import TableStore
from strata.sources.extracts import accepted_rows, delivered_files, parse_extract
from strata.sources.schemas import EXTRACTS

CUSTOMERS, DEMOGRAPHICS, LOCATIONS = "crm_cust_info", "erp_cust_az12", "erp_loc_a101"
HISTORY_TABLE, FILES_TABLE = "customer_history", "customer_history_files_applied"
ATTRIBUTES = (
    "customer_number", "first_name", "last_name", "country", "marital_status", "gender", "birthdate", "create_date",
)
HISTORY_SCHEMA = (
    "customer_id bigint, customer_number string, first_name string, last_name string, country string, "
    "marital_status string, gender string, birthdate date, create_date date, valid_from date, valid_to date"
)


def latest_up_to(days: list[dt.date], day: dt.date) -> dt.date | None:
    return max((d for d in days if d <= day), default=None)


def customer_snapshot(lines: DataFrame, day: dt.date, deliveries: dict[str, list[dt.date]]) -> DataFrame:
    """The customer dimension as of one delivery: ``customer_id`` and its attributes, one row per customer.

    ERP attributes come from their latest delivery up to that day. Where
    records created on the same day or repeated ERP ids leave a choice, the
    smallest row counts, NULL last in every column.
    """

    def delivered(extract: str) -> DataFrame:
        of = latest_up_to(deliveries.get(extract, []), day)
        if of is None:
            return lines.sparkSession.createDataFrame([], EXTRACTS[extract].schema)
        return accepted_rows(parse_extract(lines, extract, of), extract)

    newest = F.rank().over(Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").desc_nulls_last()))
    newest = delivered(CUSTOMERS).where("cst_id IS NOT NULL").withColumn("_rank", newest).where("_rank = 1")
    rows = customer_attributes(shaped_customers(newest), clean_demographics(delivered(DEMOGRAPHICS)), clean_locations(delivered(LOCATIONS)))
    in_order = [column for name in ATTRIBUTES for column in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    least = rows.groupBy("customer_id").agg(F.min(F.struct(*in_order)).alias("row"))
    return least.select("customer_id", *[F.col(f"row.{name}").alias(name) for name in ATTRIBUTES])


def versions(snapshots: DataFrame, days: list[dt.date]) -> DataFrame:
    """Runs of equal values over successive deliveries; ``snapshots`` holds ``delivery``, the place of its day in ``days``."""
    by_delivery = Window.partitionBy("customer_id").orderBy("delivery")
    same = F.lag("delivery").over(by_delivery) == F.col("delivery") - 1
    for name in ATTRIBUTES:
        same = same & F.lag(name).over(by_delivery).eqNullSafe(F.col(name))
    marked = snapshots.withColumn("_new", F.when(same, 0).otherwise(1))
    marked = marked.withColumn("_version", F.sum("_new").over(by_delivery))
    runs = marked.groupBy("customer_id", "_version", *ATTRIBUTES).agg(F.min("delivery").alias("first"), F.max("delivery").alias("last"))
    dates = F.array(*[F.lit(day) for day in days])
    return runs.select(
        "customer_id", *ATTRIBUTES, F.get(dates, F.col("first")).alias("valid_from"),
        F.date_sub(F.get(dates, F.col("last") + 1), 1).alias("valid_to"),
    )


def build_customer_history(store: TableStore, lines: DataFrame) -> DataFrame:
    """Apply the files not applied yet and return all versions: attributes, ``valid_from`` and ``valid_to``."""
    store.ensure_layers()
    files = delivered_files(lines).where(F.col("extract").isin(CUSTOMERS, DEMOGRAPHICS, LOCATIONS) & F.col("delivery_date").isNotNull())
    files = files.select("extract", "delivery_date", "file_name").distinct()
    new = files
    if store.has_appended("state", FILES_TABLE):
        new = files.join(store.read_appended("state", FILES_TABLE), "file_name", "left_anti")
    new = store.stored("state", "customer_history_new_files", new)
    if new.isEmpty():
        return store.read("star", HISTORY_TABLE) if store.exists("star", HISTORY_TABLE) else store.spark.createDataFrame([], HISTORY_SCHEMA)
    deliveries: dict[str, list[dt.date]] = {}
    for row in files.select("extract", "delivery_date").distinct().collect():
        deliveries.setdefault(row["extract"], []).append(row["delivery_date"])
    changed = {tuple(r) for r in new.select("extract", "delivery_date").distinct().collect()}
    days = sorted(deliveries.get(CUSTOMERS, []))
    for day in days:
        if any((extract, latest_up_to(own, day)) in changed for extract, own in deliveries.items()):
            store.replace("state", f"customers_{day:%Y%m%d}", customer_snapshot(lines, day, deliveries))
    if days:
        snapshots = [store.read("state", f"customers_{day:%Y%m%d}").withColumn("delivery", F.lit(i)) for i, day in enumerate(days)]
        store.replace("star", HISTORY_TABLE, versions(reduce(DataFrame.unionByName, snapshots), days))
    else:
        store.create_if_missing("star", HISTORY_TABLE, HISTORY_SCHEMA)
    store.append("state", FILES_TABLE, new.select("file_name"))
    return store.read("star", HISTORY_TABLE)


def build_customer_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of the customers that a folder's lines ever delivered."""
    return build_customer_history(TableStore(spark), read_lines(spark, tables_dir))
