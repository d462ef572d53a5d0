"""The raw (bronze) zone: feed documents and table snapshots by source,
dataset and date, with a manifest of what landed.

Layout, on any Hadoop-compatible file system:

* ``<root>/api/<dataset>/ds=<date>/``: feed documents (JSON Lines);
* ``<root>/db/<table>/ds=<date>/``: table snapshots (CSV with a header).

A rerun replaces only the dates it lands.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.jobs.feed import Fetcher, backfill
from reelhouse.jobs.snapshots import snapshot_tables

MANIFEST_COLUMNS = ["source", "dataset", "ds", "fmt", "row_count"]


def land_bronze(spark: SparkSession, root: str, fetch: Fetcher, feed_start, feed_end,
                tables: Mapping[str, DataFrame], snapshot_ds, feed_dataset: str = "out_of_stock") -> DataFrame:
    """Land the feed for ``feed_start``..``feed_end`` (good dates only, each
    on its own) and snapshot ``tables`` for ``snapshot_ds``.

    Returns the manifest: one row per landed (source, dataset, ds) with its
    format and row count (1 per feed date)."""
    root = root.rstrip("/")
    outcome = backfill(spark, fetch, f"{root}/api/{feed_dataset}", feed_start, feed_end, mode="skip")
    feed_rows = (outcome.where(F.col("outcome") == "landed")
                 .select(F.lit("api").alias("source"), F.lit(feed_dataset).alias("dataset"), "ds",
                         F.lit("json").alias("fmt"), F.lit(1).cast("bigint").alias("row_count")))
    snaps = snapshot_tables(spark, tables, f"{root}/db", snapshot_ds)
    failed = [r for r in snaps.collect() if r["error"] is not None]
    if failed:
        raise RuntimeError(f"snapshots failed: {[(r['table_name'], r['error']) for r in failed]}")
    db_rows = snaps.select(F.lit("db").alias("source"), F.col("table_name").alias("dataset"), "ds",
                           F.lit("csv").alias("fmt"), "row_count")
    return feed_rows.unionByName(db_rows)
