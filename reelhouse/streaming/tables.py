"""Keyed tables that change one batch at a time.

A table is a folder.  Each batch adds its newest rows under
``changes/batch=<number>/``, so a small batch never rewrites the table.  Of a
batch that ran again after a failure, the last complete run counts.
Readers take the newest row per key.  ``compact`` merges finished batches into
``merged/upto=<number>/``; readers switch over once that is complete.

Batch numbers come from the one stream or job that writes the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.landing.files import last_before, last_runs, write_table
from reelhouse.tables import latest_per_key


def add_batch(rows: DataFrame, path: str, batch: int, key: str, order_by: Sequence[str] = ()) -> None:
    """Add batch number ``batch``.  With ``order_by``, only the newest row per
    key is stored; without, keys must be unique and later batches win."""
    newest = latest_per_key(rows, key, list(order_by)) if order_by else rows
    write_table(newest, f"{path}/changes/batch={batch}")


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    batches, merged = last_runs(spark, f"{path}/changes", "batch"), last_runs(spark, f"{path}/merged", "upto")
    later = [run for number, run in batches.items() if number > max(merged, default=-1)]
    parts = [spark.read.parquet(last_before(merged))] if merged else []
    if later or not merged:
        rows = spark.read.option("basePath", f"{path}/changes").parquet(*later)
        parts.append(rows.drop("run").withColumn("batch", F.col("batch").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def read_newest(spark: SparkSession, path: str, key: str, order_by: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest ``order_by``, or else the latest batch.
    Column ``batch`` tells which batch brought it."""
    return latest_per_key(_stored_rows(spark, path), key, list(order_by) or ["batch"])


def compact(spark: SparkSession, path: str, key: str, order_by: Sequence[str] = ()) -> int | None:
    """Merge all finished batches, for faster reads; returns the last one's
    number.  Run it beside the stream, one run at a time."""
    last = max(last_runs(spark, f"{path}/changes", "batch"), default=None)
    if last is not None and last not in last_runs(spark, f"{path}/merged", "upto"):
        finished = _stored_rows(spark, path).where(F.col("batch") <= last)
        write_table(latest_per_key(finished, key, list(order_by) or ["batch"]), f"{path}/merged/upto={last}")
    return last
