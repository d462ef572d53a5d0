"""Folders that can be written again without removing what they hold.

Each write goes into a folder of its own, ``<folder>/run=<number>/``, and the
last complete one counts.  A write that fails leaves its predecessor in force,
and readers that are still at an older run are not disturbed.  Older runs stay;
remove them by age with the storage's own rules.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that a glob pattern names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def number_in(path: str, name: str) -> int:
    """The number of the folder ``<name>=<number>`` in a path."""
    return int(re.findall(rf"/{name}=(\d+)(?=/|$)", path)[-1])


def next_number(spark: SparkSession, pattern: str, name: str) -> int:
    """A number that no folder ``<name>=<number>`` has yet, failed writes included."""
    return max((number_in(path, name) for path in matching_paths(spark, f"{pattern}/{name}=*")), default=0) + 1


def next_run(spark: SparkSession, folder: str) -> str:
    """Where the next write of ``folder`` goes."""
    return f"{folder}/run={next_number(spark, folder, 'run')}"


def last_run(spark: SparkSession, folder: str) -> str | None:
    """The last complete write of ``folder``."""
    runs = [number_in(path, "run") for path in matching_paths(spark, f"{folder}/run=*/_SUCCESS")]
    return f"{folder}/run={max(runs)}" if runs else None


def last_runs(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """The last complete write of each folder ``<root>/<name>=<number>``."""
    done = [path.removesuffix("/_SUCCESS") for path in matching_paths(spark, f"{root}/{name}=*/run=*/_SUCCESS")]
    return {number_in(path, name): path for path in sorted(done, key=lambda path: number_in(path, "run"))}


def last_before(runs: dict[int, str], before: float = math.inf) -> str | None:
    """The write with the greatest number less than ``before``."""
    return runs[max(numbers)] if (numbers := [n for n in runs if n < before]) else None


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write a table as a new run of ``folder`` and return it read back."""
    path = next_run(df.sparkSession, folder)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_written(spark: SparkSession, folder: str) -> DataFrame:
    """The table that ``write_table`` last wrote to ``folder``."""
    path = last_run(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no complete table in {folder}")
    return spark.read.parquet(path)
