"""Text comparison rules.

The source system compares text case-insensitively and ignores trailing
spaces. Spark compares exactly, so every join, group and comparison of text
goes through :func:`match_key`, while outputs keep the original spelling.
Only U+0020 counts as a space; tabs and no-break spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Key under which two texts are equal: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))


def strip_spaces(c: Column | str) -> Column:
    """Remove U+0020 spaces at both ends (Spark's ``trim`` strips only those)."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """True for an empty or all-space text, NULL for NULL."""
    return F.rtrim(_col(c)) == F.lit("")


def has_edge_spaces(c: Column | str) -> Column:
    """True when a value has a space at either end; NULL never fires."""
    c = _col(c)
    return F.coalesce(c != F.trim(c), F.lit(False))


def has_leading_space(c: Column | str) -> Column:
    """True when a value starts with a space and holds some other character.

    This is what a comparison that ignores trailing spaces reports for
    ``c <> trim(c)``: trailing padding alone, or a value of only spaces,
    compares equal to its trimmed form.
    """
    c = _col(c)
    return F.coalesce(c.startswith(" ") & (F.trim(c) != F.lit("")), F.lit(False))
