"""Reusable DataFrame operators: deduplication, intervals, keys, checks, sketches."""

from strata.operators.columns import fill_defaults, null_out_of_range, resolve_attribute, trim_columns
from strata.operators.dedup import latest_per_key
from strata.operators.intervals import previous_value, validity_intervals
from strata.operators.neighbors import with_next_value, with_previous_value
from strata.operators.joins import broadcast_if_small
from strata.operators.keys import normalize_key, split_key, surrogate_key
from strata.operators.quality import (
    duplicate_keys,
    inconsistent_amounts,
    invalid_int_dates,
    orphans,
    out_of_order,
    out_of_range,
    repeated_rows,
    untrimmed,
    value_domain,
)

__all__ = [
    "fill_defaults",
    "null_out_of_range",
    "resolve_attribute",
    "trim_columns",
    "latest_per_key",
    "previous_value",
    "with_next_value",
    "with_previous_value",
    "validity_intervals",
    "broadcast_if_small",
    "normalize_key",
    "split_key",
    "surrogate_key",
    "duplicate_keys",
    "inconsistent_amounts",
    "invalid_int_dates",
    "orphans",
    "out_of_order",
    "out_of_range",
    "repeated_rows",
    "untrimmed",
    "value_domain",
]
