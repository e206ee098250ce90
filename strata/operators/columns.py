"""Column-wise table transforms that take column names and parameters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import match_key, strip_spaces


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip U+0020 spaces at both ends of the given text columns."""
    return df.withColumns({c: strip_spaces(c) for c in cols})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL (not blanks) in each column by its default."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def null_out_of_range(c: Column | str, low: object = None, high: object = None) -> Column:
    """The value, or NULL when it lies beyond a bound; the bounds themselves are kept."""
    c = F.col(c) if isinstance(c, str) else c
    cond = F.lit(True)
    if low is not None:
        cond = cond & (c >= F.lit(low))
    if high is not None:
        cond = cond & (c <= F.lit(high))
    return F.when(cond, c)


def resolve_attribute(primary: Column, secondary: Column, secondary_present: Column, unknown: str) -> Column:
    """Choose between two systems' values of one attribute.

    Without a secondary row the result is ``unknown``. A known primary value
    that differs from the secondary one (trimmed, ignoring case) wins;
    otherwise the secondary value is taken as spelled.
    """
    known = match_key(primary) != F.lit(unknown.upper())
    differs = F.upper(strip_spaces(secondary)) != F.upper(strip_spaces(primary))
    return F.when(secondary_present.isNull() | ~secondary_present, F.lit(unknown)).when(
        known & differs, primary
    ).otherwise(secondary)
