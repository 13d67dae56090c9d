"""Scalar column functions. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_token(c: str | Column, sep: str = "-") -> Column:
    """Text before the first ``sep``: the whole string when there is none,
    ``''`` when it starts with ``sep``, NULL for NULL."""
    return F.substring_index(_col(c), sep, 1)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double by true division; NULL when either side is
    NULL or the divisor is 0, so it never fails and is never infinite."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def as_text(c: str | Column) -> Column:
    """Decimal text of a number, NULL for NULL."""
    return _col(c).cast("string")


def md5_hex(c: str | Column) -> Column:
    """Lower-case hexadecimal MD5 of the UTF-8 bytes of a key's text."""
    return F.md5(_col(c).cast("string"))


def sale_date(date_id: str | Column) -> Column:
    """Calendar date of a ``DT`` + ``yyyymmdd`` key; NULL for any other shape
    or an impossible date."""
    c = _col(date_id)
    return F.when(c.rlike(r"^DT[0-9]{8}\z"),
                  F.try_to_date(F.substring(c, 3, 8), "yyyyMMdd"))


def quarter_start(load_id: str | Column, first_year: int = 2019) -> Column:
    """First day of the calendar quarter covered by a delivery: delivery 1 is
    the first quarter of ``first_year``, delivery 5 the next year's, and so on."""
    n = _col(load_id) - 1
    year = F.floor(n / 4).cast("int") + F.lit(first_year)
    month = (F.pmod(n, F.lit(4)) * 3 + 1).cast("int")
    return F.make_date(year, month, F.lit(1))
