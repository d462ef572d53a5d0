"""Time arithmetic that does not depend on the session time zone.

Timestamps are instants.  Calendar values (UTC date, month, hour) are derived
from epoch microseconds, so a report gives the same answer whatever
``spark.sql.session.timeZone`` the caller's session uses.

Elapsed time is kept exact: differences are taken in whole microseconds
(64-bit) and summed as decimals, so no interval overflow can occur and no
fraction is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def _ts(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start, end) -> Column:
    """end minus start in whole microseconds (BIGINT); NULL if either is NULL."""
    return F.unix_micros(_ts(end)) - F.unix_micros(_ts(start))


def micros_to_seconds(micros: Column, precision: int = 36) -> Column:
    """Exact seconds with microseconds, as DECIMAL(precision, 6)."""
    return (micros.cast("decimal(38,0)") / F.lit(MICROS_PER_SECOND).cast("decimal(7,0)")) \
        .cast(f"decimal({precision},6)")


def exact_seconds(start, end, precision: int = 36) -> Column:
    """end minus start in seconds, exact to the microsecond."""
    return micros_to_seconds(elapsed_micros(start, end), precision)


def sum_exact_seconds(start, end, precision: int = 36) -> Column:
    """Aggregate: total elapsed seconds, exact; NULL spans skipped, NULL if all are."""
    return micros_to_seconds(F.sum(elapsed_micros(start, end).cast("decimal(38,0)")),
                             precision)


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of an instant, truncated (floor) to the second."""
    return F.unix_seconds(_ts(ts))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_ts(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(ts_or_date, is_date: bool = False) -> Column:
    """First day of the UTC calendar month."""
    d = ts_or_date if is_date else utc_date(ts_or_date)
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")


def hour_start(ts) -> Column:
    """First instant of the UTC hour holding ``ts``."""
    micros = F.unix_micros(_ts(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
