"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossdev.sources.schemas import MONEY

# A plain signed decimal: optional '-', ASCII digits, optionally '.' and digits,
# and nothing else. `\z` anchors at the very end, so a trailing line break fails.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# A signed decimal in plain or scientific notation, as a lenient reader takes it.
LENIENT_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(text: str | Column, dtype=MONEY) -> Column:
    """The numeric value of text that is wholly a plain signed decimal, else NULL.

    The cast rounds half away from zero to the scale of ``dtype``; a value too
    large for it is NULL.
    """
    t = col_or(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(dtype))


def lenient_number(text: str | Column) -> Column:
    """The double value of text that reads as a number once surrounding blanks are removed."""
    t = F.regexp_replace(col_or(text), r"^\s+|\s+$", "")
    return F.when(t.rlike(LENIENT_NUMBER), t.try_cast("double"))


def whole_months(start: str | Column, end: str | Column) -> Column:
    """Whole months from ``start`` to ``end``: year and month difference, less one
    when the end's day of month is smaller than the start's."""
    s, e = col_or(start), col_or(end)
    return (
        (F.year(e) - F.year(s)) * 12
        + (F.month(e) - F.month(s))
        - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0)
    ).cast("int")


def months_crossed(start: str | Column, end_date: dt.date) -> Column:
    """Month boundaries crossed from ``start`` up to ``end_date``, days ignored."""
    s = col_or(start)
    return ((F.lit(end_date.year) - F.year(s)) * 12 + (F.lit(end_date.month) - F.month(s))).cast("int")


def md5_bucket(key: str | Column, size: str | Column) -> Column:
    """A stable bucket in [0, size): the first 8 hex digits of MD5(key) as an
    unsigned integer, modulo ``size``."""
    h = F.conv(F.substring(F.md5(col_or(key)), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, col_or(size).cast("bigint")).cast("int")


def key_of_cell(account: str = "account_id", year: str = "accident_year", group: str = "rating_group") -> Column:
    """Key text of a premium or rate cell: ``<account>-<year>-<group>``."""
    return F.concat(F.col(account), F.lit("-"), F.col(year).cast("string"), F.lit("-"), F.col(group))


def plain_text(value: str | Column, scale: int) -> Column:
    """A number as plain decimal text (never scientific), or 'null'."""
    return F.coalesce(col_or(value).cast(f"decimal(38,{scale})").cast("string"), F.lit("null"))


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def year_end(year: str | Column) -> Column:
    return F.make_date(col_or(year), F.lit(12), F.lit(31))


def null_if_any_null(value: Column, *inputs: Column) -> Column:
    """``value`` unless one of ``inputs`` is NULL."""
    cond = None
    for c in inputs:
        cond = c.isNull() if cond is None else (cond | c.isNull())
    return F.when(cond, F.lit(None)).otherwise(value) if cond is not None else value


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is NULL or 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def floor_at(value: Column, floor: Column) -> Column:
    """``max(value, floor)`` that stays NULL when ``value`` is NULL
    (``greatest`` would skip the NULL)."""
    return F.when(value.isNull() | floor.isNull(), F.lit(None)).otherwise(F.greatest(value, floor))
