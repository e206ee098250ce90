"""Erasing customers who have been inactive for long, from every layer of a warehouse.

Their sales stay, without a customer. Check results and other tables beside the usual ones, which
may hold copies of their rows and which later loads write anew, are dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans.cleansed import CLEANSED_TABLES, cleanse_all, clean_sales
from strata.plans.star import STAR_TABLES, build_star
from strata.plans.storage import TableStore
from strata.plans.warehouse import load_cleansed_layer, publish_star_schema, sales_mart, table_rows
from strata.sources.schemas import RAW_TABLES
from strata.sources.tables import read_raw_tables

INACTIVE_SINCE = dt.date(2021, 1, 1)
LAYERS = {"raw": RAW_TABLES, "cleansed": CLEANSED_TABLES, "star": (*STAR_TABLES, "sales_mart")}
# The column that holds a customer's number, in each table that has one.
NUMBERS = {"crm_cust_info": "cst_key", "erp_cust_az12": "cid", "erp_loc_a101": "cid"}


def customer_number(number: str) -> Column:
    """A customer number as all systems share it: upper case, no spaces, hyphens or leading 'NAS'; NULL if nothing is left."""
    shared = F.regexp_replace(F.upper(F.translate(number, " -", "")), "^(NAS)+", "")
    return F.nullif(shared, F.lit(""))


def inactive_customers(customers: DataFrame, sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """``cst_id`` of every customer neither created nor buying on or after ``cutoff``; undated rows don't count as activity."""
    buyers = clean_sales(sales).where(F.col("sls_order_dt") >= F.lit(cutoff)).select(F.col("sls_cust_id").alias("cst_id")).distinct()
    created = customers.where("cst_id IS NOT NULL").groupBy("cst_id").agg(F.max("cst_create_date").alias("created"))
    return created.where(F.col("created").isNull() | (F.col("created") < F.lit(cutoff))).join(buyers, "cst_id", "left_anti").select("cst_id")


def erased_numbers(customers: DataFrame, erased: DataFrame) -> DataFrame:
    """Every ``number`` that customers in ``erased`` (``cst_id``) have and no remaining one does."""
    known = customers.where("cst_id IS NOT NULL").join(erased.withColumnRenamed("cst_id", "gone"), F.col("cst_id") == F.col("gone"), "left")
    numbers = known.groupBy(customer_number("cst_key").alias("number")).agg(F.every(F.col("gone").isNotNull()).alias("all_gone"))
    return numbers.where("all_gone").select("number")


def without_customers(raw: Mapping[str, DataFrame], erased: DataFrame, numbers: DataFrame) -> dict[str, DataFrame]:
    """The raw tables that hold customers, without those in ``erased`` (``cst_id``).

    Rows known by a customer number only go if it is in ``numbers`` (see
    ``erased_numbers``). Order lines stay, with NULL as customer.
    """
    customers, sales = raw["crm_cust_info"], raw["crm_sales_details"]
    remaining = customers.where("cst_id IS NOT NULL").join(erased, "cst_id", "left_anti")

    def unknown(rows: DataFrame, column: str) -> DataFrame:
        return rows.withColumn("number", customer_number(column)).join(numbers, "number", "left_anti").drop("number")

    kept = {table: unknown(raw[table], column) for table, column in NUMBERS.items() if table != "crm_cust_info"}
    kept["crm_cust_info"] = remaining.select(customers.columns).unionByName(unknown(customers.where("cst_id IS NULL"), "cst_key"))
    # Lines without a customer would all meet in one task. A hash spreads them; if it equals an erased id, they stay without a customer.
    buyer = F.coalesce("sls_cust_id", F.xxhash64(*sales.columns))
    bought = sales.join(erased.withColumnRenamed("cst_id", "gone"), buyer == F.col("gone"), "left")
    kept["crm_sales_details"] = bought.withColumn("sls_cust_id", F.when(F.col("gone").isNull(), F.col("sls_cust_id"))).select(sales.columns)
    return kept


def erase_inactive_customers(store: TableStore, cutoff: dt.date = INACTIVE_SINCE, mode: str = "repaired") -> DataFrame:
    """Erase customers inactive since ``cutoff``; rows per raw and cleansed table before and after.

    All layers switch to their new tables once these are written; a failure
    before that leaves everything as it was. Then the files that ``store``
    wrote earlier are deleted. Files that other runs wrote stay, and if there
    are any, an error names their tables, as they still hold erased customers.
    Tables of the layer ``state``, such as a customer history, aren't touched.
    ``anonymized`` counts order lines that lost their customer.
    """
    raw = {name: store.read("raw", name) for name in RAW_TABLES}
    counted = [(layer, LAYERS[layer]) for layer in ("raw", "cleansed")]
    before = table_rows(store, counted).withColumnRenamed("rows", "rows_before")
    erased = store.stored("state", "erased_customers", inactive_customers(raw["crm_cust_info"], raw["crm_sales_details"], cutoff))

    unnamed = {layer: store.read(layer, "crm_sales_details").where("sls_cust_id IS NULL").count() for layer, _ in counted}
    written: dict[tuple[str, str], int] = {}
    lost: dict[str, int] = {}

    def keep(layer: str, table: str, rows: DataFrame) -> DataFrame:
        """Store a table and return it as stored; its rows are counted while they are written."""
        written[layer, table] = store.replace(layer, table, rows)
        return store.read(layer, table)

    def keep_all(layer: str, tables: Mapping[str, DataFrame]) -> None:
        for name, rows in tables.items():
            if name == "crm_sales_details":
                seen = Observation()
                keep(layer, name, rows.observe(seen, F.count_if(F.col("sls_cust_id").isNull()).alias("unnamed")))
                lost[layer] = seen.get["unnamed"] - unnamed[layer]
            else:
                keep(layer, name, rows)

    numbers = erased_numbers(raw["crm_cust_info"], erased).persist()
    try:
        numbers.count()  # once known, their size tells how to join them
        with store.together("raw"), store.together("cleansed"), store.together("star"):
            keep_all("raw", without_customers(raw, erased, numbers))
            keep_all("cleansed", cleanse_all({n: store.read("raw", n) for n in RAW_TABLES}, dt.datetime.now().replace(microsecond=0)))
            built = build_star({n: store.read("cleansed", n) for n in CLEANSED_TABLES}, mode, partial(keep, "star"))
            fact = keep("star", "fact_sales", built["fact_sales"])
            if store.exists("star", "sales_mart"):
                keep("star", "sales_mart", sales_mart(fact, store.read("star", "dim_customers"), store.read("star", "dim_products")))
    finally:
        numbers.unpersist()
    store.publish("star", STAR_TABLES)
    store.forget("state", ("erased_customers",))
    store.forget("quality")
    for layer, tables in LAYERS.items():
        store.forget(layer, tuple(t for t in store.tables(layer) if t not in tables))
    for layer in (*LAYERS, "quality", "state"):
        store.remove_replaced(layer)

    def current_rows(layer: str, table: str) -> int:
        return written[layer, table] if (layer, table) in written else store.read(layer, table).count()

    old = [f"{layer}.{t}" for layer, tables in LAYERS.items() for t in tables if store.exists(layer, t) and store.stored_rows(layer, t) != current_rows(layer, t)]
    if old:
        raise RuntimeError(f"files of earlier runs still hold erased customers; delete those that are no longer read: {', '.join(old)}")
    anonymized = store.spark.createDataFrame([(layer, "crm_sales_details", n) for layer, n in lost.items()], "layer string, table_name string, anonymized bigint")
    rows = before.join(table_rows(store, counted, written).withColumnRenamed("rows", "rows_after"), ["layer", "table_name"])
    return rows.join(anonymized, ["layer", "table_name"], "left").fillna(0, ["anonymized"])


def erase_inactive_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a fresh warehouse from a folder's raw tables and erase its inactive customers."""
    store, raw = TableStore(spark), read_raw_tables(spark, tables_dir)
    for name in RAW_TABLES:
        store.replace("raw", name, raw[name])
    load_cleansed_layer(store)
    publish_star_schema(store)
    return erase_inactive_customers(store)
