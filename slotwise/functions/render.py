"""Rendering of values as export and message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.schema import MONEY

DATETIME_TEXT = "dd.MM.yyyy HH:mm"
ROUBLE = " ₽"


def local_text(ts: Column, tz: str) -> Column:
    """A UTC timestamp as ``dd.MM.yyyy HH:mm`` wall-clock time in ``tz`` (session clock must be UTC)."""
    return F.date_format(F.from_utc_timestamp(ts, tz), DATETIME_TEXT)


def money_text(amount: Column) -> Column:
    """Two decimals, a period, no grouping and a leading minus; null stays null."""
    return amount.cast(MONEY).cast("string")


def rouble_text(amount: Column) -> Column:
    """Money followed by the rouble sign; null money reads ``0.00 ₽``."""
    return F.concat(F.coalesce(money_text(amount), F.lit("0.00")), F.lit(ROUBLE))


def text_or_empty(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def nonempty(col: Column) -> Column:
    """Null for null or empty text, so ``concat_ws`` leaves the part out."""
    return F.when(col != "", col)
