"""Date-partitioned datasets that can be rerun one day at a time.

Every write makes a new version of the days it brings, in files under
``<root>/version=<number>/ds=<date>/``.  A list beside them,
``<root>/current/``, says which version of each day counts.  It is written last, so readers see all days of a rerun at once or none of them,
and a run that fails midway changes nothing.  A day that a rerun has no rows
for just leaves the list.

One job writes a dataset at a time.  Files of replaced versions stay, for
readers that are still at them; remove them by age with the storage's own
rules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.landing.files import last_run, next_number, write_table

CURRENT = "ds date, version long"


def _day(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def current_versions(spark: SparkSession, root: str) -> dict[dt.date, int]:
    """The version that counts of each day that has rows."""
    last = last_run(spark, f"{root}/current")
    if last is None:
        return {}
    return {row.ds: row.version for row in spark.read.schema(CURRENT).parquet(last).collect()}


def _write_version(rows: DataFrame, root: str, days: set[dt.date] | None) -> set[dt.date]:
    """Write a new version of ``days``, or of those that ``rows`` hold, and
    make it count.  Returns the days that have rows."""
    spark, root = rows.sparkSession, root.rstrip("/")
    version = next_number(spark, root, "version")
    # Spark puts small days together and splits large ones among tasks.
    rows.hint("rebalance", "ds").write.partitionBy("ds").parquet(f"{root}/version={version}")
    written = spark.read.schema(rows.schema).parquet(f"{root}/version={version}").select("ds").distinct()
    present = {row.ds for row in written.collect()}
    current = {day: old for day, old in current_versions(spark, root).items() if day not in (present if days is None else days)}
    current.update(dict.fromkeys(present, version))
    write_table(spark.createDataFrame(sorted(current.items()), CURRENT).coalesce(1), f"{root}/current")
    return present


def write_days(df: DataFrame, root: str) -> None:
    """Write all days of ``df``, replacing only the days it holds."""
    _write_version(df, root, None)


def rerun_days(df: DataFrame, root: str, days: Iterable[str | dt.date]) -> list[dt.date]:
    """Replace exactly ``days`` with the rows of ``df`` on those days.

    Rows of ``df`` outside ``days`` are ignored.  Returns the days that were
    emptied."""
    wanted = {_day(d) for d in days}
    if not wanted:
        return []
    return sorted(wanted - _write_version(df.where(F.col("ds").isin(sorted(wanted))), root, wanted))


def read_days(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """All days as they count now.  A dataset never written reads as empty."""
    root, current = root.rstrip("/"), current_versions(spark, root)
    rows = spark.createDataFrame([], schema)
    if not current:
        return rows
    folders = [f"{root}/version={version}/ds={day}" for day, version in sorted(current.items())]
    return spark.read.schema(rows.schema).option("basePath", root).parquet(*folders).select(*rows.columns)
