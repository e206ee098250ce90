"""Next and previous values along an ordered key, without gathering a key in one task.

A window partitioned by key puts every row of a key into one task, so a key
holding a large share of the rows becomes a straggler. Here the rows are
range-partitioned on (key, order, every column, a seeded random value)
instead, which splits a hot key, even one made of identical copies, over
several partitions; each row takes its neighbour within its partition, and
the one row per partition whose neighbour lies in the next partition is
patched from a small table holding the first row of every partition (one
row per partition, broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import copy_spread

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _neighbor(
    df: DataFrame, key: Column, order: Sequence[Column], value: Column, name: str, forward: bool
) -> DataFrame:
    cols = df.columns

    def sort(c: Column) -> Column:
        return c.asc_nulls_first() if forward else c.desc_nulls_last()

    staged = df.select("*", key.alias("_key"), value.alias("_value"))
    ordered = staged.orderBy(
        F.col("_key").asc_nulls_first(), *[sort(c) for c in order], *[sort(F.col(c)) for c in cols], copy_spread()
    ).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_row_id", _POSITION_BITS))
    within = Window.partitionBy("_part").orderBy("_row_id")
    local = ordered.select(
        *cols,
        "_key",
        "_part",
        F.lead("_key").over(within).alias("_next_key"),
        F.lead("_value").over(within).alias("_next_value"),
        F.lead("_row_id").over(within).isNull().alias("_last_in_part"),
    )
    first_rows = ordered.groupBy("_part").agg(F.min(F.struct("_row_id", "_key", "_value")).alias("_first"))
    following = Window.orderBy("_part")
    boundary = first_rows.select(
        F.col("_part").alias("_bpart"),
        F.lead("_first._key").over(following).alias("_bkey"),
        F.lead("_first._value").over(following).alias("_bvalue"),
        F.lead("_part").over(following).isNotNull().alias("_has_next"),
    )
    joined = local.join(F.broadcast(boundary), local["_part"] == boundary["_bpart"], "left")
    same_local = ~F.col("_last_in_part") & F.col("_next_key").eqNullSafe(F.col("_key"))
    same_boundary = (
        F.col("_last_in_part") & F.coalesce(F.col("_has_next"), F.lit(False)) & F.col("_bkey").eqNullSafe(F.col("_key"))
    )
    result = F.when(same_local, F.col("_next_value")).when(same_boundary, F.col("_bvalue"))
    return joined.select(*cols, result.alias(name))


def with_next_value(df: DataFrame, key: Column, order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Add column ``name``: ``value`` of the next row with the same ``key``.

    Rows of a key are ordered ascending by ``order`` (NULL first), ties
    broken by every column; the last row of a key gets NULL. NULL keys form
    one key, as in a window partitioned by key.
    """
    return _neighbor(df, key, order, value, name, forward=True)


def with_previous_value(df: DataFrame, key: Column, order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Add column ``name``: ``value`` of the previous row with the same ``key``.

    The same order as :func:`with_next_value`, read backwards; the first row
    of a key gets NULL.
    """
    return _neighbor(df, key, order, value, name, forward=False)
