"""Column profiles of a table: nulls, distinct values, blanks and text lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_SCHEMA = (
    "table_name string, column_name string, rows bigint, nulls bigint, distinct_values bigint, "
    "blank_values bigint, min_length int, max_length int"
)
APPROX_PROFILE_SCHEMA = "table_name string, column_name string, rows bigint, nulls bigint, approx_distinct double"

# log2 of the number of HLL buckets: relative standard error about 0.8%,
# and exact counting (list mode) for small cardinalities.
HLL_LG_CONFIG_K = 14


def _columns(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    rows = [(f.name, i, isinstance(f.dataType, T.StringType)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column_name string, pos int, is_text boolean")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Exact profile of every column of ``df``.

    The table is unpivoted to (column, value) pairs and counted per pair
    (combined map-side, so a value held by most rows costs one row per
    task), then per column. Values are compared as stored, as text.
    """
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"))
        for f in df.schema.fields
    ]
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("value").isNotNull() & (F.rtrim("value") == F.lit(""))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(blank, F.col("n"))).alias("blank_values"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    )
    cols = _columns(df)
    joined = cols.join(F.broadcast(per_column), "column_name", "left")
    text = F.col("is_text")
    zero = F.lit(0).cast("long")
    return joined.orderBy("pos").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce(F.col("rows").cast("long"), zero).alias("rows"),
        F.coalesce(F.col("nulls").cast("long"), zero).alias("nulls"),
        F.coalesce(F.col("distinct_values").cast("long"), zero).alias("distinct_values"),
        F.when(text, F.coalesce(F.col("blank_values").cast("long"), zero)).alias("blank_values"),
        F.when(text, F.col("min_length")).cast("int").alias("min_length"),
        F.when(text, F.col("max_length")).cast("int").alias("max_length"),
    )


def _sketchable(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        # The sketch skips empty strings; a fixed prefix keeps '' countable
        # and distinct values distinct.
        return F.concat(F.lit("#"), c)
    if isinstance(field.dataType, (T.IntegerType, T.LongType, T.BinaryType)):
        return c
    if isinstance(field.dataType, T.DateType):
        return F.unix_date(c)
    return c.cast("string")


def approx_profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Exact row and null counts, approximate distinct counts, in one pass.

    One global aggregation per table: counts and one mergeable HLL sketch
    per column, combined map-side, so no value is shuffled.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(f), HLL_LG_CONFIG_K)).alias(f"_d{i}"))
    totals = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_n{i}").cast("long").alias("nulls"),
            F.col(f"_d{i}").cast("double").alias("approx_distinct"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return totals.select(F.col("_rows").cast("long").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", "rows", "e.nulls", "e.approx_distinct"
    )
