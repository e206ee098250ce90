"""Top-1 per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[Column],
    tie_break: Sequence[Column] = (),
) -> DataFrame:
    """Keep one row per key: the first under ``newest_first`` then ``tie_break``.

    Rows with a NULL key are dropped before the shuffle. The filter on
    ``row_number() == 1`` lets Spark insert a partial window-group limit
    before the exchange, so each map task ships at most one row per key and a
    hot key cannot flood a single reducer.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    window = Window.partitionBy(*keys).orderBy(*newest_first, *tie_break)
    return (
        df.filter(not_null)
        .withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )
