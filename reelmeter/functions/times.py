"""Arithmetic on timezone-naive timestamps.

Spark's `date_trunc` and `unix_timestamp` convert a `timestamp_ntz` using the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_week(timestamp: str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.expr(f"trunc(cast({timestamp} as date), 'week')")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate the timestamp to the start of its hour."""
    return F.expr(
        f"cast(cast({timestamp} as date) as timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )


def to_epoch_seconds(timestamp: str) -> Column:
    """Return whole seconds since 1970-01-01, without time zone conversion."""
    return F.expr(f"cast({timestamp} - timestamp_ntz'1970-01-01 00:00:00' as bigint)")


def load_timestamp(load_time: datetime | None = None) -> Column:
    """Return `load_time` (default: the current local time) as a literal truncated to seconds."""
    return F.lit(f"{load_time or datetime.now():%Y-%m-%d %H:%M:%S}").cast(
        "timestamp_ntz"
    )
