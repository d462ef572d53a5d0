"""Table snapshot jobs: dated CSV exports of whole tables.

``snapshot_tables`` exports several tables for one date.  Tables are
independent: each export is its own Spark job, submitted concurrently from a
small thread pool, and a failure in one neither stops nor undoes the others.
The tasks that write an export count its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from reelhouse.landing.snapshots import write_snapshot

RESULT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("ds", DateType(), False),
    StructField("row_count", LongType(), True),
    StructField("error", StringType(), True),
])


def snapshot_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                    ds: str | dt.date, source: str | None = None,
                    parallelism: int = 4) -> DataFrame:
    """Export each table under ``<root>[/<source>]/<table>/ds=<ds>/``.

    Returns one row per table: table_name, ds, row_count (NULL when the
    export failed) and error (NULL when it succeeded)."""
    day = ds if isinstance(ds, dt.date) else dt.date.fromisoformat(ds)

    def export(item):
        name, df = item
        try:
            return (name, day, write_snapshot(df, root, name, day, source), None)
        except Exception as err:
            return (name, day, None, f"{type(err).__name__}: {err}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(export, tables.items()))
    return spark.createDataFrame(results, RESULT_SCHEMA)
