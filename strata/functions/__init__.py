"""Column-level rules: text matching, code decoding, date and amount repair."""

from strata.functions.text import (
    has_edge_spaces,
    has_leading_space,
    is_blank,
    match_key,
    strip_spaces,
)
from strata.functions.codes import decode_codes, standardize_values
from strata.functions.dates import month_start, parse_yyyymmdd
from strata.functions.amounts import repaired_amount, repaired_price

__all__ = [
    "has_edge_spaces",
    "has_leading_space",
    "is_blank",
    "match_key",
    "strip_spaces",
    "decode_codes",
    "standardize_values",
    "month_start",
    "parse_yyyymmdd",
    "repaired_amount",
    "repaired_price",
]
