"""Profiles of the raw tables and approximate analytics over the star schema.

The approximate queries use mergeable sketches (HLL for distinct counts,
Greenwald-Khanna summaries for quantiles) that Spark combines map-side, so
their shuffles carry one small sketch per group and task, not the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import match_key, month_start
from strata.operators.joins import broadcast_if_small
from strata.operators.profile import HLL_LG_CONFIG_K, approx_profile_columns, profile_columns
from strata.plans.layers import Layers
from strata.sources.schemas import RAW_TABLES

DIMENSION_BROADCAST_BYTES = 64 * 1024 * 1024
# Percentile summaries keep rank error below 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# A heavy hitter holds at least this share of all order lines.
HEAVY_HITTER_SHARE = 0.01


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_raw_columns(raw: dict[str, DataFrame]) -> DataFrame:
    """Exact profile of every column of the six raw tables."""
    return _union([profile_columns(raw[name], name) for name in RAW_TABLES])


def approx_profile_raw_columns(raw: dict[str, DataFrame]) -> DataFrame:
    """Exact null counts and approximate distinct counts of every raw column."""
    return _union([approx_profile_columns(raw[name], name) for name in RAW_TABLES])


def approx_distinct_customers_by_country_month(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per customer country and order month.

    Lines are reduced to distinct (customer, month) pairs before the
    dimension join; the per-group HLL sketch is merged map-side.
    """
    pairs = fact.select("customer_key", month_start("order_date").alias("order_month")).distinct()
    dim = broadcast_if_small(
        dim_customers.select(F.col("customer_key").alias("_dim_key"), "country"), DIMENSION_BROADCAST_BYTES
    )
    joined = pairs.join(dim, pairs["customer_key"] == dim["_dim_key"], "left")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", HLL_LG_CONFIG_K))
    return joined.groupBy("country", "order_month").agg(
        F.coalesce(estimate, F.lit(0)).cast("double").alias("approx_customers")
    )


def approx_sales_quantiles_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile line sales per product category."""
    dim = broadcast_if_small(
        dim_products.select(F.col("product_key").alias("_dim_key"), "product_category"), DIMENSION_BROADCAST_BYTES
    )
    joined = fact.select("product_key", "sales").join(dim, F.col("product_key") == dim["_dim_key"], "left")
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = joined.groupBy("product_category").agg(F.count("sales").cast("long").alias("n"), q.alias("_q"))
    return out.select(
        "product_category",
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_heavy_hitter_products(sales: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products holding at least ``share`` of the order lines, with their line counts.

    Counts per product are exact (combined map-side); the threshold uses the
    total line count, a scalar subquery over those counts (no join).
    """
    keyed = sales.select(match_key("sls_prd_key").alias("product")).filter(F.col("product").isNotNull())
    counts = keyed.groupBy("product").agg(F.count(F.lit(1)).cast("long").alias("approx_lines"))
    total = counts.agg(F.sum("approx_lines")).scalar()
    return counts.filter(F.col("approx_lines") >= total * F.lit(share)).select("product", "approx_lines")


# ---- jobs ----------------------------------------------------------------------------

def profile_raw_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of every raw column."""
    return profile_raw_columns(Layers(spark, tables_dir).raw)


def approx_profile_raw_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts and approximate distinct counts of every raw column."""
    return approx_profile_raw_columns(Layers(spark, tables_dir).raw)


def approx_distinct_customers_by_country_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per country and month."""
    s = Layers(spark, tables_dir).star
    return approx_distinct_customers_by_country_month(s["fact_sales"], s["dim_customers"])


def approx_sales_quantiles_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate line-sales quantiles per category."""
    s = Layers(spark, tables_dir).star
    return approx_sales_quantiles_by_category(s["fact_sales"], s["dim_products"])


def approx_heavy_hitter_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least one percent of order lines."""
    return approx_heavy_hitter_products(Layers(spark, tables_dir).cleansed["crm_sales_details"])
