"""Event time: epoch seconds to instants, and fixed-width time buckets.

Buckets are computed from epoch microseconds, so they do not depend on the
session time zone; all instants are UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch seconds that a timestamp can hold, in seconds.
MAX_EPOCH_SECONDS = 9_223_372_036
MICROS_PER_SECOND = 1_000_000


def coerce_timestamp(ts: Column) -> Column:
    """Timestamp as a double; null and NaN become null, other values pass."""
    num = ts.try_cast("double")
    return F.when(F.isnan(num), F.lit(None).cast("double")).otherwise(num)


def event_time(ts: Column) -> Column:
    """Epoch seconds to a UTC instant, or null when no instant can hold it.

    Null, NaN, infinite and out-of-range values (beyond +-9,223,372,036 s,
    such as epoch milliseconds) give null.
    """
    num = coerce_timestamp(ts)
    usable = num.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(usable, F.timestamp_seconds(num))


def bucket_start(datetime: Column, width_seconds: int) -> Column:
    """Start of the width-second bucket holding an instant, aligned to the epoch.

    Any width that divides a day is therefore aligned to midnight UTC.
    """
    width = width_seconds * MICROS_PER_SECOND
    micros = F.unix_micros(datetime)
    return F.timestamp_micros(F.floor(micros / F.lit(width)) * F.lit(width))


def bucket_index(datetime: Column, width_seconds: int) -> Column:
    """Whole buckets of width_seconds since the epoch (floor), as a long."""
    width = width_seconds * MICROS_PER_SECOND
    return F.floor(F.unix_micros(datetime) / F.lit(width)).cast("long")


def utc_day(datetime: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(datetime) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))
