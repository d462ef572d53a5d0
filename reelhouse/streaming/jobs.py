"""Streaming jobs over the rental, payment and feed change streams.

Each job is a Structured Streaming query whose progress lives in its
checkpoint folder; restarting from the checkpoint resumes without losing or
repeating input.  Results are exact whatever the micro-batch boundaries:

* hourly rentals and daily revenue use the engine's own state (streaming
  de-duplication, then an aggregation in update mode); every update carries
  absolute values, so the latest batch wins;
* the rental current state keeps the newest version of each rental, so
  arrival order does not matter; copies out per store are counted from it;
* the feed landing overwrites only the dates that a batch brings anew.

No watermark drops data: rows may arrive months late and still count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelhouse.functions.time import hour_start, utc_date
from reelhouse.landing.days import read_days, rerun_days
from reelhouse.landing.feed import read_documents, write_documents
from reelhouse.plans.feed import classify_answers, parse_items
from reelhouse.session import checkpoint_root
from reelhouse.streaming.tables import add_batch, read_newest
from reelhouse.tables import RENTAL_COLUMNS


def table_stream(spark: SparkSession, folder: str, schema: StructType, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream; ``name`` picks the table
    ``<name>.parquet`` in it, one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Only as a pattern may a stream's path be a single file.
    return reader.parquet(f"{folder}/{name}.parque[t]" if name else folder)


def start_batches(df: DataFrame, checkpoint: str, mode: str,
           batch_fn: Callable[[DataFrame, int], None], available_now: bool) -> StreamingQuery:
    checkpoint_root(df.sparkSession)  # foreachBatch merges checkpoint their inputs
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_fn))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Hourly rentals -------------------------------------------------------------

def start_rental_hourly(rentals: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Rentals started per UTC hour: distinct rental ids per hour, late rows
    and repeats included once."""
    counts = (rentals.select("rental_id", hour_start("rental_date").alias("hour_start"))
              .dropDuplicates(["rental_id", "hour_start"])
              .groupBy("hour_start").agg(F.count(F.lit(1)).alias("rentals")))

    def merge(batch: DataFrame, epoch: int) -> None:
        add_batch(batch, table, epoch, "hour_start")
    return start_batches(counts, checkpoint, "update", merge, available_now)


def read_rental_hourly(spark: SparkSession, table: str) -> DataFrame:
    return read_newest(spark, table, "hour_start").select("hour_start", "rentals")


# Daily revenue ---------------------------------------------------------------

def start_payment_daily_revenue(payments: DataFrame, table: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Revenue and payments per UTC day over distinct payment ids; copies
    arriving later change nothing."""
    daily = (payments.dropDuplicates(["payment_id"])
             .groupBy(utc_date("payment_date").alias("day"))
             .agg(F.sum("amount").cast("decimal(17,2)").alias("revenue"),
                  F.count(F.lit(1)).alias("payments")))

    def merge(batch: DataFrame, epoch: int) -> None:
        add_batch(batch, table, epoch, "day")
    return start_batches(daily, checkpoint, "update", merge, available_now)


def read_payment_daily_revenue(spark: SparkSession, table: str) -> DataFrame:
    return read_newest(spark, table, "day").select("day", "revenue", "payments")


# Rental current state and copies out -----------------------------------------

def start_rental_state_upsert(rentals: DataFrame, table: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Upsert the change stream into a current-state table keyed by
    rental_id; the greatest last_update wins even when it arrives first."""
    def merge(batch: DataFrame, epoch: int) -> None:
        add_batch(batch.select(*RENTAL_COLUMNS), table, epoch, "rental_id", ["last_update"])
    return start_batches(rentals, checkpoint, "append", merge, available_now)


def read_rental_state(spark: SparkSession, table: str) -> DataFrame:
    return read_newest(spark, table, "rental_id", ["last_update"]).select(*RENTAL_COLUMNS)


def read_open_rentals(spark: SparkSession, table: str, inventory: DataFrame) -> DataFrame:
    """Copies out per store, from the current state that
    ``start_rental_state_upsert`` keeps in ``table``.  Stores whose copies are
    all in have a row with 0."""
    return (read_rental_state(spark, table).join(inventory.select("inventory_id", "store_id"), "inventory_id")
            .groupBy("store_id").agg(F.count_if(F.col("return_date").isNull()).cast("bigint").alias("out")))


# Feed landing and items -------------------------------------------------------

def start_feed_landing(answers: DataFrame, landing: str, checkpoint: str,
                       items_table: str | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Each answer is a daily run: a good one overwrites its date's landed
    document when it is newer (greatest fetched_at, then fetch_id), a bad one
    changes nothing.  With ``items_table``, the items of every date that the
    batch has good answers for are replaced by those of the landed document,
    whether this run landed it or one that failed right after."""
    latest = F.max_by(F.struct("fetch_id", "fetched_at", "body"), F.struct("fetched_at", "fetch_id"))

    def merge(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        good = classify_answers(batch).where("good").groupBy("ds").agg(latest.alias("d")).select("ds", "d.*")
        good = good.checkpoint(eager=True)
        days = [r.ds for r in good.select("ds").collect()]
        if not days:
            return
        landed = read_documents(spark, landing).where(F.col("ds").isin(days)).select(
            "ds", F.struct("fetched_at", "fetch_id").alias("landed"))
        newer = good.join(landed, "ds", "left").where(
            F.col("landed").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("landed"))).drop("landed")
        newer = newer.checkpoint(eager=True)
        if newer.count():
            write_documents(newer, landing)
        if items_table:
            documents = read_documents(spark, landing).where(F.col("ds").isin(days))
            rerun_days(parse_items(documents.select("ds", "body")), items_table, days)
    return start_batches(answers, checkpoint, "append", merge, available_now)


def read_feed_items(spark: SparkSession, items_table: str) -> DataFrame:
    return read_days(spark, items_table, "ds date, item_index int, product_id bigint, item_date string")


# The API as a stream of days ---------------------------------------------------

def start_api_landing(answers: DataFrame, landing: str, log: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Land each day of ``answer_stream``: a good answer under its date, while
    a bad or missing one holds up no later date.  Table ``log`` keeps every
    date's status."""
    def merge(batch: DataFrame, epoch: int) -> None:
        fetched = classify_answers(batch).checkpoint(eager=True)  # the API is asked only once
        good = fetched.where("good")
        if not good.isEmpty():
            write_documents(good.select("ds", "body"), landing)
        add_batch(fetched.select("ds", "status"), log, epoch, "ds")
    return start_batches(answers, checkpoint, "append", merge, available_now)


def read_api_days(spark: SparkSession, landing: str, log: str) -> DataFrame:
    """One row per date asked for: ds, status (NULL without an answer) and
    body (NULL when nothing was landed)."""
    return (read_newest(spark, log, "ds").join(read_documents(spark, landing), "ds", "left")
            .select("ds", "status", "body"))
