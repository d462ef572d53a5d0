"""Dated CSV snapshots of whole tables and the raw-zone layout.

A snapshot of table ``t`` for date ``d`` lives in ``<root>/<t>/ds=<d>/`` as
CSV with a header row, each export in a ``run=<number>`` folder of its own.  The options make it read back unchanged:

* NULL is written as an unquoted empty field and an empty string as ``""``;
  the reader maps only the unquoted empty field to NULL;
* spaces around values are kept, quotes are doubled (RFC 4180), values with
  commas, quotes or line breaks are quoted, and reading is multi-line;
* timestamps carry six fraction digits and their offset.

Readers take the last complete export of a date, so a new one replaces that
date only and removes no file.  The
export is one stage from scan to write on the executors: nothing passes
through the driver and the table is not coalesced into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from reelhouse.landing.counts import rows_written
from reelhouse.landing.files import last_run, next_run

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Read-side marker for NULL: the reader sees it for unquoted empty fields only.
NULL_MARKER = "\u0001null\u0001"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def dated_path(root: str, dataset: str, ds: str | dt.date, source: str | None = None) -> str:
    """``<root>[/<source>]/<dataset>/ds=<yyyy-mm-dd>``."""
    day = ds if isinstance(ds, str) else ds.isoformat()
    dt.date.fromisoformat(day)
    parts = [root.rstrip("/")] + ([source] if source else []) + [dataset, f"ds={day}"]
    return "/".join(parts)


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType))


def _csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text; CSV holds only flat values."""
    return df.select(*[F.to_json(f.name, {"ignoreNullFields": "false"}).alias(f.name) if _is_nested(f) else F.col(f.name)
                       for f in df.schema])


def write_snapshot(df: DataFrame, root: str, table: str, ds: str | dt.date,
                   source: str | None = None) -> int:
    """Export the whole DataFrame as CSV with a header to
    ``<root>[/<source>]/<table>/ds=<ds>/``, replacing that date only.

    Returns the number of rows written, counted by the tasks that write them."""
    spark = df.sparkSession
    path = next_run(spark, dated_path(root, table, ds, source))
    count = rows_written(spark, lambda: _csv_ready(df).write.options(**WRITE_OPTIONS).csv(path))
    return spark.read.options(**READ_OPTIONS).csv(path).count() if count is None else count


def read_snapshot(spark: SparkSession, root: str, table: str, ds: str | dt.date,
                  schema: StructType, source: str | None = None) -> DataFrame:
    """A snapshot read back with the table's declared schema."""
    path = last_run(spark, dated_path(root, table, ds, source))
    if path is None:
        raise FileNotFoundError(f"no complete snapshot in {dated_path(root, table, ds, source)}")
    flat = StructType([StructField(f.name, StringType() if _is_nested(f) else f.dataType) for f in schema])
    rows = spark.read.schema(flat).options(**READ_OPTIONS).csv(path)
    return rows.select(*[F.from_json(f.name, f.dataType).alias(f.name) if _is_nested(f) else F.col(f.name)
                         for f in schema])
