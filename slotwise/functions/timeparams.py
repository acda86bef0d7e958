"""Clock parameters. Jobs never read the wall clock; callers pass instants explicitly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2024-09-01 00:00:00"
DEFAULT_TZ = "Europe/Moscow"


def instant(value) -> Column:
    """A UTC timestamp literal from text (UTC wall clock) or a datetime (naive means UTC)."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(value)))
