"""Key shaping: composite-key splitting, cross-system ids, surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits



def copy_spread() -> Column:
    """Last sort key: orders identical copies of a row among themselves.

    Range partitioning can then split a large group of copies. Which copy
    gets which position does not change the result, since the copies are
    equal.
    """
    return F.rand(seed=17)


def key_part(c: Column, start: int, length: int | None = None, replace: tuple[str, str] | None = None) -> Column:
    """Characters ``start`` (1-based) onward of a composite key, optionally a
    fixed number of them, with one character replaced by another."""
    part = F.substring(c, start, length) if length is not None else c.substr(F.lit(start), F.lit(1 << 30))
    if replace is not None:
        part = F.replace(part, F.lit(replace[0]), F.lit(replace[1]))
    return part


def split_key(df: DataFrame, col: str, parts: dict[str, tuple]) -> DataFrame:
    """Cut a composite key into named parts given as ``key_part`` arguments."""
    return df.select("*", *[key_part(F.col(col), *args).alias(name) for name, args in parts.items()])


def normalize_key(c: Column, strip_prefix: str | None = None, remove: str | None = None) -> Column:
    """Make an id joinable with another system's ids.

    ``strip_prefix`` removes one leading prefix, matched ignoring case;
    ``remove`` deletes every occurrence of a character.
    """
    out = c
    if strip_prefix:
        out = F.when(
            F.upper(out).startswith(strip_prefix.upper()),
            out.substr(F.lit(len(strip_prefix) + 1), F.lit(1 << 30)),
        ).otherwise(out)
    if remove:
        out = F.replace(out, F.lit(remove), F.lit(""))
    return out


def surrogate_key(df: DataFrame, name: str, order_by: Sequence[Column]) -> DataFrame:
    """Number rows 1..N in ``order_by`` order, without a single-partition step.

    The rows are range-partitioned and sorted by ``order_by`` followed by
    every column and a seeded random value, so rows sharing a hot key, and
    even many identical copies of one row, are spread over several
    partitions. Each row gets its position inside its partition; the row
    count of each partition (one small row per partition) is turned into a
    running offset and broadcast back. The broadcast holds one row per
    partition, so its size is bounded by the partition count, not the data.
    Equal rows are interchangeable, so the keys are a dense, unique 1..N.
    """
    tie_break = [F.col(c).asc_nulls_first() for c in df.columns]
    positioned = df.orderBy(*order_by, *tie_break, copy_spread()).withColumn(
        "_row_id", F.monotonically_increasing_id()
    )
    part = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    counts = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_row_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    return (
        positioned.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_offset") + position + 1).cast("long"))
        .drop("_row_id", "_part", "_offset")
    )
