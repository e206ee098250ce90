"""Data-quality operators. Each returns the offending rows or a listing.

An empty result means the check passes. All are plain filters or
aggregations with map-side partial aggregation, so they run in one pass
(plus one shuffle for the grouped ones) however large the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import has_edge_spaces, has_leading_space, match_key
from strata.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small, estimated_bytes


def _any(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_name: str = "row_count", flag_null: bool = True
) -> DataFrame:
    """Key values held by more than one row; with ``flag_null`` also the NULL key.

    NULL keys form one group, as SQL ``GROUP BY`` does.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    cond = F.col(count_name) > 1
    if flag_null:
        cond = cond | _any([F.col(k).isNull() for k in keys])
    return counted.filter(cond)


def repeated_rows(
    df: DataFrame, count_name: str = "row_count", keep: Callable[[str, DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Distinct rows occurring more than once (NULL equal to NULL), with their counts.

    Two passes: a narrow count per row hash, then an exact count of the rows
    whose hash repeats. The list of repeating hashes is joined by shuffle
    unless its estimate is small enough to broadcast. ``keep(name, rows)``
    stores the list and returns it as stored, so that its true size decides.
    """
    cols = df.columns
    hashed = df.withColumn("_hash", F.xxhash64(*[F.col(c) for c in cols]))
    repeating = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_hash")
    if keep is not None:
        repeating = keep("repeating_hashes", repeating)
    candidates = hashed.join(broadcast_if_small(repeating), "_hash", "left_semi")
    counted = candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
    return counted.filter(F.col(count_name) > 1)


def untrimmed(df: DataFrame, cols: Sequence[str], mode: str = "repaired") -> DataFrame:
    """Rows where any of ``cols`` has spaces at an end.

    ``mode="repaired"`` reports spaces at either end. ``mode="as_written"``
    reports only a leading space before some other character, which is what
    a comparison that ignores trailing spaces finds.
    """
    test = has_edge_spaces if mode == "repaired" else has_leading_space
    if mode not in ("repaired", "as_written"):
        raise ValueError(f"unknown mode {mode!r}")
    return df.filter(_any([test(c) for c in cols]))


def value_domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column, equal ignoring case and trailing spaces.

    One row per group, showing the smallest spelling in the group; NULL is
    its own group.
    """
    return df.groupBy(match_key(col).alias("_key")).agg(F.min(col).alias(col)).select(col)


def out_of_range(
    df: DataFrame, col: str, low: object = None, high: object = None, flag_null: bool = False
) -> DataFrame:
    """Rows whose value lies below ``low`` or above ``high``; bounds are kept."""
    c = F.col(col)
    conds = []
    if low is not None:
        conds.append(c < F.lit(low))
    if high is not None:
        conds.append(c > (high if isinstance(high, Column) else F.lit(high)))
    if flag_null:
        conds.append(c.isNull())
    return df.filter(_any(conds))


def out_of_order(df: DataFrame, earlier: str, later: Sequence[str]) -> DataFrame:
    """Rows where ``earlier`` is after any of ``later``; NULL dates pass."""
    return df.filter(F.coalesce(_any([F.col(earlier) > F.col(c) for c in later]), F.lit(False)))


def invalid_int_dates(df: DataFrame, col: str, low: int, high: int) -> DataFrame:
    """Integer ``yyyymmdd`` values that are implausible; the calendar is not checked.

    Fires when the value is not positive, its text is not eight characters,
    or it lies outside ``low``..``high``. NULL passes. The value is shown
    with 0 as NULL.
    """
    c = F.col(col)
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > high) | (c < low)
    return df.filter(bad).select(F.nullif(c, F.lit(0)).alias(col))


def inconsistent_amounts(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, qty, price) triples that are missing, not positive or inconsistent.

    Sorted ascending, NULL first, like the source check.
    """
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    bad = (
        (a != q.cast("long") * p)
        | a.isNull()
        | q.isNull()
        | p.isNull()
        | (a <= 0)
        | (q <= 0)
        | (p <= 0)
    )
    return (
        df.filter(bad)
        .select(amount, qty, price)
        .distinct()
        .orderBy(a.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first())
    )


def with_missing_key(
    fact: DataFrame, lookups: Sequence[tuple[Column, DataFrame, Column]], keep: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Rows of ``fact`` of which some key is NULL or finds no row in its lookup.

    ``lookups`` holds ``(fact_key, lookup, lookup_key)``. Every key value is
    looked up once, so that rows whose keys are all found, nearly all as a
    rule, aren't shuffled. ``keep(name, rows)`` stores the values without a
    match. If they are too many to broadcast, all rows of ``fact`` are returned.
    """
    out, found = fact, []
    for i, (key, lookup, lookup_key) in enumerate(lookups):
        values = fact.select(key.alias("_value")).where("_value IS NOT NULL").distinct()
        absent = keep(f"absent_keys_{i}", values.join(lookup.select(lookup_key.alias("_value")), "_value", "left_anti"))
        if estimated_bytes(absent) > DEFAULT_BROADCAST_BYTES:
            return fact
        absent = absent.select(F.col("_value").alias(f"_absent{i}"))
        out = out.join(F.broadcast(absent), key == F.col(f"_absent{i}"), "left")
        found.append(key.isNull() | F.col(f"_absent{i}").isNotNull())
    return out.filter(_any(found)).select(*fact.columns)


def orphans(fact: DataFrame, lookups: Sequence[tuple[str, DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Fact rows whose key finds no row in some lookup.

    ``lookups`` holds ``(fact_key, lookup, lookup_key, carried_columns)``.
    Each lookup is left-joined once; a row is kept when any lookup side is
    unmatched (a NULL key counts as unmatched), so a row missing several
    lookups is reported once. The carried columns come from the lookup
    rows, NULL on the unmatched side. Rows without a key, which may be many,
    are spread over the tasks of the join.
    """
    out = fact
    unmatched = []
    for i, (fact_key, lookup, lookup_key, carried) in enumerate(lookups):
        flag = f"_hit{i}"
        side = lookup.select(
            F.col(lookup_key).alias(f"_key{i}"), *[F.col(c) for c in carried], F.lit(True).alias(flag),
            F.when(F.col(lookup_key).isNull(), 1).otherwise(0).alias(f"_spread{i}"),
        )
        apart = F.when(F.col(fact_key).isNull(), F.pmod(F.xxhash64(*fact.columns), F.lit(1024)).cast("int")).otherwise(0)
        out = out.withColumn("_apart", apart)
        match = (F.col(fact_key) == F.col(f"_key{i}")) & (F.col("_apart") == F.col(f"_spread{i}"))
        out = out.join(side, match, "left").drop(f"_key{i}", f"_spread{i}", "_apart")
        unmatched.append(F.col(flag).isNull())
    flags = [f"_hit{i}" for i in range(len(lookups))]
    return out.filter(_any(unmatched)).drop(*flags)
