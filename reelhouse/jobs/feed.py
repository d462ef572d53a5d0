"""Feed ingestion jobs: backfill, daily import and catch-up.

Each job is given a *fetcher*: a function from a list of dates to a
DataFrame of answers ``(ds, status, body[, fetch_id, fetched_at])`` with one
row per requested date (status and body NULL for a date without answer).
``rest_fetcher`` builds one on the ``daily_api`` source; any table of
answers can stand in for the API the same way.  Answers are checkpointed
once fetched, so deciding, landing and reporting do not call the API again.

Outcomes follow the classic daily-job semantics:

* backfill ``mode='stop'``: dates in ascending order, the first bad or
  missing date stops the run and earlier good dates stay landed;
  ``'skip'`` lands every good date; ``'raise'`` lands nothing if any date is
  bad;
* daily import: one date, failing without writing on a bad answer;
* catch-up: every date of a range without a landed document, each on its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from reelhouse.landing.feed import landed_dates, read_documents, write_documents
from reelhouse.operators.dates import check_range, date_spine
from reelhouse.plans.feed import classify_answers
from reelhouse.sources.rest import read_answers

Fetcher = Callable[[list[dt.date]], DataFrame]


class BadAnswer(RuntimeError):
    """A date's answer was missing, not HTTP 200, or not one JSON text."""


def rest_fetcher(spark: SparkSession, options: dict[str, str], transport_class=None) -> Fetcher:
    """Fetch dates from the REST API with the ``daily_api`` source."""
    def fetch(dates: list[dt.date]) -> DataFrame:
        opts = dict(options)
        opts.pop("start", None)
        opts.pop("end", None)
        opts["dates"] = ",".join(d.isoformat() for d in dates)
        return read_answers(spark, opts, transport_class)
    return fetch


def dates_frame(spark: SparkSession, dates: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dates], StructType([StructField("ds", DateType(), False)]))


def _fetch_checked(fetch: Fetcher, dates: list[dt.date]) -> DataFrame:
    """Fetch, classify and materialise once; one row per requested date."""
    answers = fetch(dates)
    for c in ("fetch_id", "fetched_at"):
        if c not in answers.columns:
            answers = answers.withColumn(c, F.lit(None).cast("bigint" if c == "fetch_id" else "timestamp"))
    classified = classify_answers(answers.withColumn(
        "status", F.col("status").cast("int")))
    classified = classified.withColumn(
        "good", F.col("good") & F.col("body").isNotNull())
    return classified.checkpoint(eager=True)


def backfill(spark: SparkSession, fetch: Fetcher, landing_root: str, start, end,
             mode: str = "stop", at_once: int = 8) -> DataFrame:
    """Fetch every date of ``start``..``end`` and land the good answers.

    Returns one row per date: ds, status (NULL when none or not fetched) and
    outcome: 'landed', 'failed' (bad or missing), 'not_fetched' (after the
    stop in 'stop' mode) or 'skipped' (bad, in 'skip' mode).  Dates are
    fetched in parallel, in 'stop' mode ``at_once`` at a time: later groups are
    not requested once a group holds the stopping date."""
    if mode not in ("stop", "skip", "raise"):
        raise ValueError(f"unknown mode {mode!r}")
    s, e = check_range(start, end)
    dates = [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
    group = at_once if mode == "stop" else len(dates)
    answers = None
    for i in range(0, len(dates), group):
        fetched = _fetch_checked(fetch, dates[i:i + group])
        answers = fetched if answers is None else answers.unionByName(fetched)
        if mode == "stop" and fetched.where("good").select("ds").distinct().count() < len(dates[i:i + group]):
            break
    spine = date_spine(spark, s, e)
    per_date = spine.join(answers.select("ds", "status", "good", "body", "fetch_id", "fetched_at"),
                          "ds", "left").withColumn("good", F.coalesce("good", F.lit(False)))
    first_bad = per_date.where(~F.col("good")).agg(F.min("ds")).first()[0]
    if mode == "raise" and first_bad is not None:
        raise BadAnswer(f"bad or missing answer for {first_bad}")
    if mode == "stop" and first_bad is not None:
        landed = per_date.where(F.col("ds") < F.lit(first_bad))
        outcome = (F.when(F.col("ds") < F.lit(first_bad), F.lit("landed"))
                   .when(F.col("ds") == F.lit(first_bad), F.lit("failed"))
                   .otherwise(F.lit("not_fetched")))
        status = F.when(F.col("ds") <= F.lit(first_bad), F.col("status"))
    else:
        landed = per_date.where(F.col("good"))
        outcome = F.when(F.col("good"), F.lit("landed")).otherwise(
            F.lit("failed" if mode == "raise" else "skipped"))
        status = F.col("status")
    if landed.limit(1).count():
        write_documents(landed.select("ds", "fetch_id", "fetched_at", "body"), landing_root)
    return per_date.select("ds", status.cast("int").alias("status"), outcome.alias("outcome"))


def import_day(spark: SparkSession, fetch: Fetcher, landing_root: str, ds) -> DataFrame:
    """Fetch and land one logical date, replacing only that date's document.

    Raises ``BadAnswer`` without writing when the answer is missing, not
    HTTP 200 or not one JSON text.  Returns the landed document read back:
    ds, fetch_id, body."""
    day, _ = check_range(ds, ds)
    answer = _fetch_checked(fetch, [day]).where(F.col("ds") == F.lit(day))
    row = answer.select("good", "status").first()
    if row is None or not row["good"]:
        raise BadAnswer(f"no good answer for {day}: status {None if row is None else row['status']}")
    write_documents(answer.select("ds", "fetch_id", "fetched_at", "body"), landing_root)
    return (read_documents(spark, landing_root, day, day)
            .select("ds", "fetch_id", "body"))


def catch_up(spark: SparkSession, fetch: Fetcher, landing_root: str, start, end) -> DataFrame:
    """Land every date of ``start``..``end`` that has no landed document.

    Landed dates are listed first and neither fetched nor rewritten.  Each
    missing date is independent: a bad answer does not stop the others.
    Returns one row per date fetched: ds, status, landed."""
    s, e = check_range(start, end)
    missing_df = date_spine(spark, s, e).join(landed_dates(spark, landing_root), "ds", "left_anti")
    # The missing dates are a bounded control list (at most one per calendar day).
    missing = sorted(r[0] for r in missing_df.collect())
    if not missing:
        return spark.createDataFrame([], "ds date, status int, landed boolean")
    answers = _fetch_checked(fetch, missing)
    per_date = (dates_frame(spark, missing)
                .join(answers.select("ds", "status", "good", "body", "fetch_id", "fetched_at"), "ds", "left")
                .withColumn("good", F.coalesce("good", F.lit(False))))
    good = per_date.where(F.col("good"))
    if good.limit(1).count():
        write_documents(good.select("ds", "fetch_id", "fetched_at", "body"), landing_root)
    return per_date.select("ds", F.col("status").cast("int").alias("status"),
                           F.col("good").alias("landed"))
