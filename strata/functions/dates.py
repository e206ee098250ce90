"""Date parsing and bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col


def parse_yyyymmdd(c: Column | str) -> Column:
    """Integer ``yyyymmdd`` to a date.

    NULL when the value is NULL or 0, when its decimal text (a minus sign
    included) is not exactly eight characters, or when it names no real day.
    Only positive eight-digit values can name a day, so the text rule is an
    integer range test. The digits are taken apart with integer arithmetic
    and the day is checked against the month's length before ``make_date``
    runs, so invalid values never raise under ANSI mode and no text
    formatting or parsing happens per row.
    """
    c = _col(c)
    year = F.call_function("div", c, F.lit(10000)).cast("int")
    month = (F.call_function("div", c, F.lit(100)) % 100).cast("int")
    day = (c % 100).cast("int")
    valid_month = (c >= 10000000) & (c <= 99999999) & (month >= 1) & (month <= 12) & (day >= 1)
    month_length = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(valid_month, F.when(day <= month_length, F.make_date(year, month, day)))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date; NULL stays NULL."""
    return F.trunc(_col(c), "month")
