"""How long customers wait: between their orders, and for shipments that could go together.

A customer may hold a large share of all orders. So rows are first counted per
customer and day; what is ordered or accumulated afterwards is bounded by the
calendar, not by the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.cleansed import clean_sales
from strata.sources.tables import read_raw_table


def time_to_next_order(sales: DataFrame) -> DataFrame:
    """Share of customers still waiting, by days since an order (the Kaplan-Meier estimate).

    Every order date of a customer starts a wait that ends with the next one.
    Waits without a next order last until the latest order date of all, and
    count as open. One row per length that a finished wait has.
    """
    dates = sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL").select("sls_cust_id", "sls_order_dt").distinct()
    following = F.lead("sls_order_dt").over(Window.partitionBy("sls_cust_id").orderBy("sls_order_dt"))
    waits = dates.select(F.col("sls_order_dt").alias("since"), F.date_diff(following, "sls_order_dt").alias("days"))
    # Finished waits are counted by length, open ones by the day they began: two short lists, whatever the number of orders.
    counts = waits.groupBy("days", F.when(F.col("days").isNull(), F.col("since")).alias("since")).agg(F.count(F.lit(1)).alias("waits"))
    latest = F.max("since").over(Window.partitionBy())
    lengths = counts.select(
        F.coalesce("days", F.date_diff(latest, "since")).alias("days"),
        "waits",
        F.when(F.col("days").isNotNull(), F.col("waits")).otherwise(0).alias("ended"),
    )
    lengths = lengths.groupBy("days").agg(F.sum("waits").alias("waits"), F.sum("ended").alias("reordered"))
    at_risk = F.sum("waits").over(Window.orderBy(F.desc("days")))
    table = lengths.select("days", at_risk.alias("at_risk"), "reordered").where("reordered > 0")
    stayed = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.orderBy("days"))
    return table.select("days", "at_risk", "reordered", stayed.alias("still_waiting"))


def orders_to_ship_together(sales: DataFrame) -> DataFrame:
    """Per order, how many other orders of the customer wait for shipment on at least one of the same days.

    These are the orders placed by the day this one ships, less those shipped
    before it was placed. Both are running counts, so orders are never paired.
    Orders without an order or ship date, or shipped before they were placed,
    are left out.
    """
    lines = sales.where("sls_cust_id IS NOT NULL AND sls_ord_num IS NOT NULL")
    orders = lines.groupBy("sls_cust_id", "sls_ord_num").agg(
        F.min("sls_order_dt").alias("ordered_on"), F.max("sls_ship_dt").alias("shipped_on")
    ).where("ordered_on <= shipped_on")
    ends = orders.select("sls_cust_id", F.explode(F.array(
        F.struct(F.col("ordered_on").alias("day"), F.lit(1).alias("placed"), F.lit(0).alias("shipped")),
        F.struct(F.col("shipped_on").alias("day"), F.lit(0).alias("placed"), F.lit(1).alias("shipped")),
    )).alias("end"))
    days = ends.groupBy("sls_cust_id", "end.day").agg(F.sum("end.placed").alias("placed"), F.sum("end.shipped").alias("shipped"))
    so_far = Window.partitionBy("sls_cust_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.select(
        "sls_cust_id",
        "day",
        F.sum("placed").over(so_far).alias("placed_by"),
        (F.sum("shipped").over(so_far) - F.col("shipped")).alias("shipped_before"),
    )
    placed = days.select("sls_cust_id", F.col("day").alias("shipped_on"), "placed_by")
    shipped = days.select("sls_cust_id", F.col("day").alias("ordered_on"), "shipped_before")
    together = F.col("placed_by") - F.col("shipped_before") - 1
    return orders.join(placed, ["sls_cust_id", "shipped_on"]).join(shipped, ["sls_cust_id", "ordered_on"]).select(
        "sls_cust_id", "sls_ord_num", "ordered_on", "shipped_on", together.alias("waiting_together")
    )


def time_to_next_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers still waiting for their next order, over a folder's order lines."""
    return time_to_next_order(clean_sales(read_raw_table(spark, tables_dir, "crm_sales_details")))


def orders_to_ship_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of a folder's order lines that could share a parcel with others."""
    return orders_to_ship_together(clean_sales(read_raw_table(spark, tables_dir, "crm_sales_details")))
