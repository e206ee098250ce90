"""Customers that any two months have in common, estimated from one stored sketch per month.

A theta sketch keeps a bounded sample of hashed ids. Sketches of the same month
merge, so new order lines never need the old ones; sketches of two months
intersect, which sketches for plain distinct counts can't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import month_start
from strata.operators.joins import broadcast_if_small
from strata.plans.cleansed import clean_sales
from strata.plans.storage import TableStore
from strata.sources.tables import read_raw_table

MONTHS_TABLE = "customers_by_month"
# 2^14 sampled ids, 128 KB a month: the standard error stays below 0.8 % of both months' customers.
LG_ENTRIES = 14


def add_order_lines(store: TableStore, sales: DataFrame) -> DataFrame:
    """Add cleansed order lines to the stored monthly sketches and return these; lines added twice count once."""
    known = sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
    months = known.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.theta_sketch_agg("sls_cust_id", LG_ENTRIES).alias("customers")
    )
    if store.exists("state", MONTHS_TABLE):
        both = months.unionByName(store.read("state", MONTHS_TABLE))
        months = both.groupBy("order_month").agg(F.theta_union_agg("customers", LG_ENTRIES).alias("customers"))
    return store.stored("state", MONTHS_TABLE, months)


def customers_shared_by_months(months: DataFrame) -> DataFrame:
    """Estimated common customers of every pair of different months in the stored sketches."""
    # Pairs are made of dates alone; sketches are attached to them afterwards.
    listed = months.agg(F.sort_array(F.collect_set("order_month")).alias("all"))
    pairs = listed.select("all", F.explode("all").alias("month_a")).select(
        "month_a", F.explode(F.filter("all", lambda month: month > F.col("month_a"))).alias("month_b")
    )
    sketches = broadcast_if_small(months)
    pairs = pairs.repartition("month_a", "month_b")
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("order_month").alias(f"month_{side}"), F.col("customers").alias(side)), f"month_{side}")
    shared = F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double")
    return pairs.select("month_a", "month_b", shared.alias("approx_shared"))


def approx_customers_shared_by_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common customers of any two months, over a folder's order lines."""
    sales = clean_sales(read_raw_table(spark, tables_dir, "crm_sales_details"))
    return customers_shared_by_months(add_order_lines(TableStore(spark), sales))
