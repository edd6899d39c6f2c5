"""Scalar column functions shared by the credit-risk and profitability jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_key(col: Column) -> Column:
    """Year times ten plus the quarter, e.g. 20244."""
    return (F.year(col) * 10 + F.quarter(col)).cast("int")


# Product code whose operation numbers carry the code itself inside them.
PREFIXED_PRODUCT = 500101


def strip_product_code(op: Column, product: Column) -> Column:
    """For product 500101 remove every '500101' from the operation number."""
    return F.when(product == PREFIXED_PRODUCT,
                  F.replace(op, F.lit(str(PREFIXED_PRODUCT)), F.lit(""))).otherwise(op)


def key_suffix(col: Column) -> Column:
    """Last character of a key, compared case-sensitively."""
    return F.right(col, F.lit(1))


def safe_percentage(num: Column, den: Column) -> Column:
    """num / den * 100 as a double, NULL when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double")) * F.lit(100.0)


def date_lit(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value)).cast("date")


def last_day_py(value: dt.date) -> dt.date:
    """Month end of a Python date, for literals that Catalyst can push down."""
    nxt = dt.date(value.year + (value.month // 12), value.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def months_back_end(value: dt.date, months: int) -> dt.date:
    """Month end ``months`` months before a Python date."""
    y, m = value.year, value.month - months
    while m <= 0:
        m += 12
        y -= 1
    return last_day_py(dt.date(y, m, 1))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every month end from first to last inclusive, in order."""
    out, cur = [], last_day_py(first)
    while cur <= last:
        out.append(cur)
        cur = last_day_py(cur + dt.timedelta(days=1))
    return out


def utc_day(instant: Column | str) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
