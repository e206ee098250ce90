"""Surrogate keys that stay the same through every refresh.

The dimensions are numbered anew by each build. Facts that are stored for
longer need keys that never change: an id gets the next free number when it
is first delivered and keeps it, whether or not later deliveries hold it.

The files already applied are recorded after the keys are written. A stop in
between is harmless, since a file applied again brings no new ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_few_rows
from strata.operators.keys import surrogate_key
from strata.plans.extracts import read_lines
from strata.plans.storage import TableStore
from strata.sources.extracts import accepted_lines, delivered_files, parse_lines
from strata.sources.schemas import EXTRACTS

# Per dimension the extract that delivers it and the column of its ids.
SOURCES = {"customer": ("crm_cust_info", "cst_id"), "product": ("crm_prd_info", "prd_id")}
KEYS_TABLE, FILES_TABLE = "lasting_dimension_keys", "lasting_key_files_applied"
KEYS_SCHEMA = "dimension string, source_id bigint, surrogate_key bigint, first_seen timestamp_ntz"
FILE = ["file_name", "delivered_at"]
FEW_FILES = 1_000_000  # largest file list that is broadcast


def assign_lasting_keys(store: TableStore, lines: DataFrame) -> DataFrame:
    """Give the ids of files not applied yet their keys; return all keys.

    New ids are numbered by the arrival of the first file that holds them,
    then by id. Rejected lines and NULL ids get no key.
    """
    store.ensure_layers()
    store.create_if_missing("state", KEYS_TABLE, KEYS_SCHEMA)
    files = delivered_files(lines).filter(F.col("extract").isin([extract for extract, _ in SOURCES.values()])).select(*FILE)
    if store.has_appended("state", FILES_TABLE):
        files = files.join(store.read_appended("state", FILES_TABLE), FILE, "left_anti")
    files = store.stored("state", "lasting_key_files", files)
    if files.isEmpty():
        return store.read("state", KEYS_TABLE)
    known = keys = store.read("state", KEYS_TABLE)
    listed = broadcast_if_few_rows(files, FEW_FILES)
    last = {r["dimension"]: r["last"] for r in known.groupBy("dimension").agg(F.max("surrogate_key").alias("last")).collect()}
    for dimension, (extract, column) in SOURCES.items():
        delivered = lines.filter(F.col("file_name").startswith(f"{extract}/")).join(listed, FILE, "left_semi")
        accepted = accepted_lines(parse_lines(delivered, EXTRACTS[extract]))
        ids = accepted.groupBy(F.col(column).cast("bigint").alias("source_id")).agg(F.min("delivered_at").alias("first_seen"))
        has_key = known.filter(F.col("dimension") == dimension).select("source_id")
        new = ids.filter(F.col("source_id").isNotNull()).join(has_key, "source_id", "left_anti")
        # Stored, since numbering reads its input twice.
        new = surrogate_key(store.stored("state", f"new_{dimension}_ids", new), "number", [F.col("first_seen"), F.col("source_id")])
        number = (F.col("number") + last.get(dimension, 0)).alias("surrogate_key")
        keys = keys.unionByName(new.select(F.lit(dimension).alias("dimension"), "source_id", number, "first_seen"))
    store.replace("state", KEYS_TABLE, keys)
    store.append("state", FILES_TABLE, files)
    return store.read("state", KEYS_TABLE)


def assign_lasting_dimension_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting keys of all customers and product versions that a folder's lines ever delivered."""
    return assign_lasting_keys(TableStore(spark), read_lines(spark, tables_dir))
