"""The daily API followed with patience: dates that failed are asked again.

The stream is a calendar.  With each day that comes, every date without a good
answer is asked for once more, side by side with the newest one.  A good answer
is landed and ends the asking.  Answers are fetched by executors, each of which
asks for its dates one after the other.

What has been asked is kept in table ``log``: one row per date, written whole
with every batch under ``batch=<number>/``, so a batch that runs again starts
from the state its predecessor left.  The table grows with the calendar only.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, InputPartition
from pyspark.sql.streaming import StreamingQuery

from reelhouse.landing.feed import read_documents, write_documents
from reelhouse.landing.files import last_before, last_runs, write_table
from reelhouse.sources.rest import DailyApiStreamReader, DatesPartition, DatesReader
from reelhouse.streaming.jobs import start_batches

# Readers and askers run in Python workers, which may lack the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Answers for a date on a day: status and body, or None without an answer.
Ask = Callable[[dt.date, dt.date], tuple[int, str | None] | None]
LOG = "ds date, attempts int, asked_on date, landed_on date"
PARALLEL_REQUESTS = 8


class CalendarReader(DailyApiStreamReader):
    """Days from ``start`` to ``end``, or to the current UTC date."""

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["next"], end["next"]))] if start["next"] < end["next"] else []

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        day, stop = map(dt.date.fromisoformat, partition.value)
        while day < stop:
            yield (day,)
            day += dt.timedelta(days=1)


class CalendarDataSource(DataSource):
    """Format ``calendar``: a stream of days, one row each."""

    @classmethod
    def name(cls) -> str:
        return "calendar"

    def schema(self) -> str:
        return "day date"

    def streamReader(self, schema) -> CalendarReader:
        return CalendarReader(self.options)


def day_stream(spark: SparkSession, start: str, end: str | None = None) -> DataFrame:
    """Each day from ``start`` on, once it has come."""
    spark.dataSource.register(CalendarDataSource)
    options = {"start": start} if end is None else {"start": start, "end": end}
    return spark.readStream.format("calendar").options(**options).load()


def rest_asker(options: dict[str, str], transport_class=None) -> Ask:
    """Asks the REST API that ``options`` describe (see ``sources.rest``).  It
    logs in when the API first refuses a request for want of a token."""
    def ask(ds: dt.date, day: dt.date) -> tuple[int, str | None] | None:
        (_, status, body), = DatesReader(options, transport_class).read(DatesPartition([ds.isoformat()], ""))
        return None if status is None else (status, body)
    return ask


def is_good(answer: tuple[int, str | None] | None) -> bool:
    """Status 200, and a body that is exactly one JSON text."""
    def refuse(name: str) -> None:
        raise ValueError(f"{name} is no JSON")

    if answer is None or answer[0] != 200 or answer[1] is None:
        return False
    try:
        json.loads(answer[1], parse_constant=refuse, parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return False
    return True


def start_patient_landing(days: DataFrame, ask: Ask, landing: str, log: str, checkpoint: str, first: str,
                          last: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Land the dates from ``first`` to ``last``, or without end.

    Each date is asked for on the day after it, and then daily until its answer
    is good.  A batch of several days asks once for each of them, so batch
    boundaries change nothing."""
    one_day = dt.timedelta(days=1)

    def ask_until_good(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for ds, attempts, day, upto in batch.itertuples(index=False):
                answer, landed_on = None, None
                while landed_on is None and day <= upto:
                    answer, attempts = ask(ds, day), attempts + 1
                    landed_on = day if is_good(answer) else None
                    day += one_day
                rows.append((ds, attempts, day - one_day, landed_on, answer[1] if landed_on else None))
            yield pd.DataFrame(rows, columns=["ds", "attempts", "asked_on", "landed_on", "body"], dtype=object)

    def merge(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        start, upto = batch.agg(F.min("day"), F.max("day")).first()
        newest = None if upto is None else min(upto - one_day, dt.date.fromisoformat(last) if last else upto)
        if newest is None or newest < dt.date.fromisoformat(first):
            return
        earlier = read_log(spark, log, before=epoch)
        dates = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(newest))).alias("ds"))
        known = dates.join(earlier, "ds", "left")
        begin = F.greatest(F.date_add("ds", 1), F.date_add("asked_on", 1), F.lit(start))
        waiting = known.where(F.col("landed_on").isNull()).select(
            "ds", F.coalesce("attempts", F.lit(0)).alias("attempts"), begin.alias("day"), F.lit(upto).alias("upto"))
        asked = (waiting.where("day <= upto").repartition(PARALLEL_REQUESTS, "ds")
                 .mapInPandas(ask_until_good, LOG + ", body string").checkpoint(eager=True))  # ask only once
        good = asked.where("landed_on IS NOT NULL")
        if not good.isEmpty():
            write_documents(good.select("ds", "body"), landing)
        settled = earlier.join(asked, "ds", "left_anti")
        write_table(settled.unionByName(asked.drop("body")).coalesce(1), f"{log}/batch={epoch}")

    return start_batches(days, checkpoint, "append", merge, available_now)


def read_log(spark: SparkSession, log: str, before: float = math.inf) -> DataFrame:
    """One row per date asked for, up to the last batch or the last one
    ``before`` a number: ds, attempts, the last day it was asked for, and the
    day it was landed (NULL if it never was)."""
    last = last_before(last_runs(spark, log, "batch"), before)
    return spark.createDataFrame([], LOG) if last is None else spark.read.schema(LOG).parquet(last)


def read_patient_landing(spark: SparkSession, landing: str, log: str) -> DataFrame:
    """One row per date asked for: ds, attempts, landed_on and body."""
    return (read_log(spark, log).join(read_documents(spark, landing), "ds", "left")
            .select("ds", "attempts", "landed_on", F.when(F.col("landed_on").isNotNull(), F.col("body")).alias("body")))
