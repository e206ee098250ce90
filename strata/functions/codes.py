"""Decoding of code columns into labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col, match_key, strip_spaces


def decode_codes(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Closed vocabulary: the code, trimmed and upper-cased, picks a label.

    Anything unmapped, blanks and NULL included, becomes ``default``.
    """
    code = F.upper(strip_spaces(c))
    out = None
    for key, label in mapping.items():
        cond = code == F.lit(key.upper())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def standardize_values(
    c: Column | str,
    synonyms: Mapping[str, Sequence[str]],
    blank: str,
    *,
    trim: bool,
) -> Column:
    """Open vocabulary: map synonyms to a label, label blanks, keep the rest.

    ``synonyms`` maps each label to the spellings that mean it; spellings
    match ignoring case and trailing spaces. With ``trim`` the value is
    trimmed of spaces at both ends first, and kept trimmed; without it a
    leading space blocks a match and the value passes unchanged.
    """
    c = _col(c)
    value = strip_spaces(c) if trim else c
    key = match_key(value)
    out = F.when(c.isNull() | (F.rtrim(value) == F.lit("")), F.lit(blank))
    for label, spellings in synonyms.items():
        out = out.when(key.isin([s.upper() for s in spellings]), F.lit(label))
    return out.otherwise(value)
