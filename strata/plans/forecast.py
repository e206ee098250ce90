"""Sales forecast per product category from the monthly sales history.

Method: the level is a weighted mean of all of a category's monthly totals,
where a month weighs half as much as one ``half_life`` months later. A
least-squares trend over the whole history (Spark's ``regr_slope`` aggregate)
can be added, damped by ``trend_damping``. Months without sales count as zero,
up to the last month in which any category sold, so a category that stopped
selling fades out and all forecasts start in the same month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import month_start
from strata.operators.joins import broadcast_if_small
from strata.plans.layers import Layers

DEFAULT_HORIZON = 3
DEFAULT_HALF_LIFE = 6.0  # months


def _month_index(d):
    return F.year(d) * 12 + F.month(d) - 1


def monthly_sales_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales per (product_category, order_month), fact pre-aggregated per product key."""
    per_key = fact.filter(F.col("order_date").isNotNull()).groupBy(
        "product_key", month_start("order_date").alias("order_month")
    ).agg(F.sum("sales").cast("long").alias("_sales"))
    dim = broadcast_if_small(dim_products.select(F.col("product_key").alias("_dim_key"), "product_category"))
    joined = per_key.join(dim, per_key["product_key"] == dim["_dim_key"], "left")
    return joined.groupBy("product_category", "order_month").agg(
        F.coalesce(F.sum("_sales"), F.lit(0)).cast("long").alias("sales")
    )


def forecast_monthly_revenue(
    fact: DataFrame,
    dim_products: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    half_life: float = DEFAULT_HALF_LIFE,
    trend_damping: float = 0.0,
) -> DataFrame:
    """Forecast sales of the next ``horizon`` months per product category.

    Columns: product_category, forecast_month, forecast_sales (never
    negative), trend_per_month (the fitted slope), fitted_months (months from
    the category's first sale on). Every step is a grouped aggregate over one row per
    category and month.
    """
    monthly = monthly_sales_by_category(fact, dim_products).withColumn("t", _month_index(F.col("order_month")))
    # One row per category: the last month of all of them.
    span = monthly.groupBy("product_category").agg(F.min("t").alias("_first"), F.max("t").alias("_last"))
    span = span.withColumn("_last", F.max("_last").over(Window.partitionBy(F.lit(1))))
    grid = span.select("product_category", "_last", F.explode(F.sequence("_first", "_last")).alias("t"))
    filled = grid.join(monthly.select("product_category", "t", "sales"), ["product_category", "t"], "left").select(
        "product_category", "t", "_last", F.coalesce("sales", F.lit(0)).cast("double").alias("sales")
    )
    weight = F.pow(F.lit(0.5), (F.col("_last") - F.col("t")) / F.lit(half_life))
    fit = filled.groupBy("product_category").agg(
        F.coalesce(F.regr_slope("sales", "t"), F.lit(0.0)).alias("slope"),
        (F.sum(weight * F.col("sales")) / F.sum(weight)).alias("level"),
        F.max("t").alias("last_t"),
        F.count(F.lit(1)).cast("long").alias("fitted_months"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    t = F.col("last_t") + F.col("step")
    distance = F.col("step") + F.lit(half_life / 2)
    value = F.col("level") + F.lit(trend_damping) * F.col("slope") * distance
    month = F.make_date((t / 12).cast("int"), (t % 12 + 1).cast("int"), F.lit(1))
    return ahead.select(
        "product_category",
        month.alias("forecast_month"),
        F.greatest(value, F.lit(0.0)).alias("forecast_sales"),
        F.col("slope").alias("trend_per_month"),
        "fitted_months",
    )


def forecast_monthly_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month sales forecast per product category."""
    s = Layers(spark, tables_dir).star
    return forecast_monthly_revenue(s["fact_sales"], s["dim_products"])
