"""Price text from staff input, read as ``decimal(10,2)`` without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.functions.text import strip_ws
from slotwise.schema import MAX_PRICE, MIN_PRICE, MONEY

# Optional sign, digits, optional point followed by digits, and not even a newline after them.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def cleaned_price_text(col: Column) -> Column:
    """Strip white space, drop every rouble sign and ordinary space, and read ',' as the decimal point."""
    return F.translate(F.regexp_replace(strip_ws(col), "[₽ ]", ""), ",", ".")


def parse_price(col: Column) -> Column:
    """The price as ``decimal(10,2)`` rounded half away from zero, or null when unreadable or too large."""
    text = cleaned_price_text(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(MONEY))


def in_price_range(price: Column) -> Column:
    """Staff dialogs accept prices from 0 to 1,000,000 inclusive."""
    return price.between(F.lit(MIN_PRICE).cast(MONEY), F.lit(MAX_PRICE).cast("decimal(10,0)").cast(MONEY))
