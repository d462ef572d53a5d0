"""Landed feed documents: one JSON Lines record per date under ``ds=<date>/``.

A record holds the answer's body exactly as received (as a JSON string
value, so any text survives), plus the ``fetch_id`` and ``fetched_at`` of
the answer when known.  Each write adds its documents under
``ds=<date>/run=<number>/`` and removes none; the last one of a date counts.
Reads take a declared schema and open only the requested dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, LongType, StringType, StructField, StructType, TimestampType,
)

from reelhouse.landing.files import matching_paths, next_number, number_in

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

DOCUMENT_SCHEMA = StructType([
    StructField("fetch_id", LongType(), True),
    StructField("fetched_at", TimestampType(), True),
    StructField("body", StringType(), True),
    StructField("ds", DateType(), True),
])


def write_documents(docs: DataFrame, root: str) -> None:
    """Land ``(ds, body[, fetch_id, fetched_at])`` rows, one per date.
    They take the place of earlier documents of those dates only."""
    cols = [F.col(c) if c in docs.columns else F.lit(None).cast(DOCUMENT_SCHEMA[c].dataType).alias(c)
            for c in ("fetch_id", "fetched_at", "body")]
    root, spark = root.rstrip("/"), docs.sparkSession
    (docs.select(*cols, F.col("ds").cast("date").alias("ds"), F.lit(next_number(spark, f"{root}/ds=*", "run")).alias("run"))
     .repartition("ds")
     .write.mode("append")
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .option("ignoreNullFields", "false")
     .partitionBy("ds", "run")
     .json(root))


def empty_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DOCUMENT_SCHEMA).select("ds", "fetch_id", "fetched_at", "body")


def _newest_folders(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """The folder of each date's last document."""
    newest = {}
    folders = {path.rsplit("/", 1)[0] for path in matching_paths(spark, f"{root}/ds=*/run=*/*.json")}
    for folder in sorted(folders, key=lambda folder: number_in(folder, "run")):
        newest[dt.date.fromisoformat(folder.split("/ds=")[-1][:10])] = folder
    return newest


def read_documents(spark: SparkSession, root: str, start: str | dt.date | None = None,
                   end: str | dt.date | None = None) -> DataFrame:
    """The last landed document of each date (ds, fetch_id, fetched_at, body),
    optionally only for ``start``..``end``; files of other dates are never
    opened.  A landing that does not exist yet reads as empty."""
    root = root.rstrip("/")
    folders = [folder for day, folder in sorted(_newest_folders(spark, root).items())
               if (start is None or str(day) >= str(start)) and (end is None or str(day) <= str(end))]
    if not folders:
        return empty_documents(spark)
    return (spark.read.schema(DOCUMENT_SCHEMA)
            .option("basePath", root)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST")
            .json(folders)
            .select("ds", "fetch_id", "fetched_at", "body"))


def landed_dates(spark: SparkSession, root: str) -> DataFrame:
    """The dates that hold a landed document, from the file listing only (no
    document is read)."""
    return spark.createDataFrame([(day,) for day in sorted(_newest_folders(spark, root))], "ds date")
