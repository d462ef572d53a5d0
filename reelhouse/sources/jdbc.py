"""Reading whole database tables in parallel key ranges.

The ranges hold about equally many rows, whatever the keys are like: their
bounds are quantiles of the key column, taken from a sketch of it.  Bounds only
divide the work.  The first range is open below and also takes NULL keys, the
last is open above, so every row lands in exactly one range, rows added after
the sketch included.

``read_jdbc_ranges`` uses one partition, and one connection, per range;
``read_jdbc_snapshot`` reads through a single connection, which sees the table
at one instant.  ``scan_key_ranges`` applies the same split to any DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def even_bounds(keys: DataFrame, column: str, n: int) -> list[int]:
    """Up to ``n`` - 1 values that split a column into ranges of like size."""
    if n < 1:
        raise ValueError("n must be >= 1")
    shares = [i / n for i in range(1, n)]
    found = keys.agg(F.percentile_approx(column, shares, 100 * n)).first()[0] if shares else None
    return sorted({int(value) for value in found or []})


def key_range_predicates(column: str, bounds: list[int]) -> list[str]:
    """SQL predicates that part all values of ``column``, NULL included, at
    ``bounds``."""
    if not bounds:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{column} < {bounds[0]} OR {column} IS NULL", *between, f"{column} >= {bounds[-1]}"]


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, n: int,
                     properties: dict[str, str]) -> DataFrame:
    """A whole table over JDBC in ``n`` key ranges.  The key column alone is
    read once before, to find the bounds."""
    keys = spark.read.jdbc(url, f"(SELECT {column} FROM {table}) k", properties=properties)
    return spark.read.jdbc(url, table, predicates=key_range_predicates(column, even_bounds(keys, column, n)),
                           properties=properties)


def read_jdbc_snapshot(spark: SparkSession, url: str, table: str,
                       properties: dict[str, str]) -> DataFrame:
    """A whole table through one connection (one consistent read)."""
    return spark.read.jdbc(url, table, properties=properties)


def scan_key_ranges(df: DataFrame, column: str, n: int) -> DataFrame:
    """The rows of ``df`` as ``n`` key ranges, one after another."""
    parts = [df.where(p) for p in key_range_predicates(column, even_bounds(df, column, n))]
    return reduce(DataFrame.unionByName, parts)
