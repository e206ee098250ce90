"""Join helpers: size-checked broadcast and joins that look rows up by hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size we broadcast. Lookup tables beyond it are joined
# by shuffle (sort-merge), which adaptive execution may still turn into a
# broadcast once it has measured the side at run time.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``'s optimized plan, without running it.

    For scans it is the bytes of the columns read; aggregates and filters
    never raise it, and joins raise it, so it errs on the large side.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if its estimated size is at most ``max_bytes``.

    A side whose estimate grows with the data falls back to a shuffle join
    instead of overflowing executor memory; no job runs for the check.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def broadcast_if_few_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    For small aggregates of large inputs (one row per file, say), whose
    size estimate follows the input, not the output. The check runs
    ``limit(max_rows + 1).count()``, which stops as soon as the bound is
    passed.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def looked_up_by_hash(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` as the side of a join that is kept in hash tables, one per task.

    The other side then streams past without being sorted, so a key that very
    many of its rows share takes no more memory than a rare one. ``df`` should
    be the smaller side, with few rows per key. It is broadcast instead if its
    estimated size is at most ``max_bytes``, by default Spark's own bound.
    """
    if max_bytes is None:
        max_bytes = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df.hint("shuffle_hash")
