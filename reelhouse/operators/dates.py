"""Date spines: a table of consecutive calendar dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def check_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Parse a date range; a start after the end is rejected."""
    s, e = parse_date(start), parse_date(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date,
               column: str = "ds") -> DataFrame:
    """One row per calendar date from ``start`` to ``end`` inclusive.

    The dates are generated from a range of day offsets, so the spine is
    spread over partitions like any other range."""
    s, e = check_range(start, end)
    days = (e - s).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(s), F.col("id").cast("int")).alias(column))


def iso_date(c) -> F.Column:
    """A date as zero-padded ``yyyy-MM-dd`` text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM-dd")
