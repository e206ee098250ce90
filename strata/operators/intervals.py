"""Version histories: validity intervals and previous values.

Both are computed with :mod:`strata.operators.neighbors`, which orders the
rows by (key, order) across range partitions, so a key with very many
versions is spread over several tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.neighbors import with_next_value, with_previous_value


def validity_intervals(
    df: DataFrame, key: Column, start: str, end: str, tie_break: Sequence[Column] = ()
) -> DataFrame:
    """Add column ``end``: the next version's start minus one day.

    Versions of one ``key`` are ordered by ``start`` (NULL first), then
    ``tie_break``. The last version has a NULL end. Of two versions sharing a
    start date, the first ends the day before its own start.
    """
    nxt = with_next_value(df, key, [F.col(start), *tie_break], F.col(start), "_next_start")
    return nxt.withColumn(end, F.date_sub(F.col("_next_start"), 1)).drop("_next_start")


def previous_value(
    df: DataFrame, key: Column, order: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """Add column ``name``: the value of the previous version of the same key; NULL for the first."""
    return with_previous_value(df, key, order, value, name)
