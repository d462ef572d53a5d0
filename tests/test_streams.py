"""Streams give the batch answer whatever the micro-batches, and resume
from their checkpoint without losing or repeating rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelhouse.streaming import jobs
from reelhouse.landing.feed import read_documents
from reelhouse.plans.feed import feed_items, landed_documents
from reelhouse.tables import current_rentals, read_table
from tests.conftest import data_dir


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` single Parquet files, in stored order, so a
    stream reads them in turn; returns their paths."""
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        out = os.path.join(folder, f"part{i:03d}")
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(out)
        src = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        paths.append(os.path.join(out, src))
    return paths


def stream_in_two_runs(spark, tmp_root, table, start, read):
    """Run the stream over the first half of the files, stop, add the rest,
    restart from the same checkpoint; return the final result."""
    source = read_table(spark, data_dir("sf0.001"), table)
    staging = os.path.join(tmp_root, "staging")
    live = os.path.join(tmp_root, "live")
    os.makedirs(live)
    parts = split_into_files(source, staging, 4)
    for i, p in enumerate(parts[:2]):
        os.rename(p, os.path.join(live, f"{i:03d}.parquet"))
    stream = lambda: jobs.table_stream(spark, live, source.schema, max_files_per_trigger=1)
    start(stream(), os.path.join(tmp_root, "ckpt")).awaitTermination()
    for i, p in enumerate(parts[2:], start=2):
        os.rename(p, os.path.join(live, f"{i:03d}.parquet"))
    start(stream(), os.path.join(tmp_root, "ckpt")).awaitTermination()
    return source, read()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rental_state_upsert_equals_latest_state(spark, tmp_root):
    table = os.path.join(tmp_root, "state")
    source, got = stream_in_two_runs(
        spark, tmp_root, "rental", lambda s, c: jobs.start_rental_state_upsert(s, table, c),
        lambda: jobs.read_rental_state(spark, table))
    assert rows(got) == rows(current_rentals(source))


def test_hourly_rentals_count_each_rental_once(spark, tmp_root):
    from reelhouse.functions.time import hour_start
    table = os.path.join(tmp_root, "hourly")
    source, got = stream_in_two_runs(
        spark, tmp_root, "rental", lambda s, c: jobs.start_rental_hourly(s, table, c),
        lambda: jobs.read_rental_hourly(spark, table))
    want = (source.select("rental_id", hour_start("rental_date").alias("hour_start")).distinct()
            .groupBy("hour_start").count())
    assert rows(got) == rows(want)


def test_daily_revenue_counts_copies_once(spark, tmp_root):
    from pyspark.sql import functions as F
    from reelhouse.functions.time import utc_date
    table = os.path.join(tmp_root, "daily")
    source, got = stream_in_two_runs(
        spark, tmp_root, "payment", lambda s, c: jobs.start_payment_daily_revenue(s, table, c),
        lambda: jobs.read_payment_daily_revenue(spark, table))
    want = (source.dropDuplicates(["payment_id"]).groupBy(utc_date("payment_date").alias("day"))
            .agg(F.sum("amount").cast("decimal(17,2)"), F.count("*")))
    assert rows(got) == rows(want)


@pytest.mark.parametrize("with_items", [False, True])
def test_feed_landing_keeps_latest_good_answer(spark, tmp_root, with_items):
    landing = os.path.join(tmp_root, "landing")
    items = os.path.join(tmp_root, "items") if with_items else None
    source, got = stream_in_two_runs(
        spark, tmp_root, "stock_feed",
        lambda s, c: jobs.start_feed_landing(s, landing, c, items_table=items),
        lambda: (jobs.read_feed_items(spark, items) if with_items else
                 read_documents(spark, landing)))
    want = feed_items(source) if with_items else landed_documents(source).select("ds", "fetch_id", "fetched_at", "body")
    assert rows(got) == rows(want)


def test_stream_reads_tables_of_one_file_or_many(spark, tmp_root):
    from reelhouse.streaming.jobs import table_stream

    rows = spark.range(100)
    rows.repartition(4).write.parquet(f"{tmp_root}/many.parquet")
    rows.coalesce(1).write.parquet(f"{tmp_root}/parts")
    import glob
    import shutil
    shutil.copy(glob.glob(f"{tmp_root}/parts/part-*.parquet")[0], f"{tmp_root}/one.parquet")
    for name in ("many", "one"):
        query = (table_stream(spark, tmp_root, rows.schema, name).writeStream.format("memory").queryName(f"read_{name}")
                 .option("checkpointLocation", f"{tmp_root}/ck-{name}").trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"read_{name}").count() == 100


def test_items_survive_a_crash_after_the_landing(spark, tmp_root, monkeypatch):
    source = read_table(spark, data_dir("sf0.001"), "stock_feed")
    landing, items, checkpoint = (f"{tmp_root}/{name}" for name in ("landing", "items", "ckpt"))

    def run():
        stream = jobs.table_stream(spark, data_dir("sf0.001"), source.schema, name="stock_feed")
        jobs.start_feed_landing(stream, landing, checkpoint, items_table=items).awaitTermination()

    def crash(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(jobs, "rerun_days", crash)
        with pytest.raises(Exception, match="made up"):
            run()
    assert read_documents(spark, landing).count() > 0
    run()
    assert rows(jobs.read_feed_items(spark, items)) == rows(feed_items(source))


def test_stored_table_takes_batches_again_and_compacts(spark, tmp_root):
    from reelhouse.streaming.tables import add_batch, compact, read_newest

    def batch(*values):
        return spark.createDataFrame(values, "id long, at long, value string")

    def stored():
        return rows(read_newest(spark, tmp_root, "id", ["at"]).select("id", "at", "value"))

    add_batch(batch((1, 5, "a"), (2, 1, "b"), (2, 3, "c")), tmp_root, 0, "id", ["at"])
    for _ in range(2):
        add_batch(batch((1, 4, "late"), (3, 1, None)), tmp_root, 1, "id", ["at"])
    want = [(1, 5, "a"), (2, 3, "c"), (3, 1, None)]
    assert stored() == want
    assert compact(spark, tmp_root, "id", ["at"]) == 1
    assert stored() == want
    add_batch(batch((2, 9, "d")), tmp_root, 2, "id", ["at"])
    assert stored() == [(1, 5, "a"), (2, 9, "d"), (3, 1, None)]
    assert compact(spark, tmp_root, "id", ["at"]) == 2 and stored()[1] == (2, 9, "d")


def test_category_reports_in_any_order_and_across_restarts(spark, tmp_root):
    from reelhouse.streaming.reports import CATEGORY_REPORTS_SQL, read_category_reports, start_category_reports
    from reelhouse.tables import RentalTables
    from tests.oracle import assert_same, duck

    root, streams = data_dir("sf0.001"), {}
    for name in ("payment", "rental"):
        source = read_table(spark, root, name)
        parts = source.orderBy(F.hash(*source.columns)).repartition(4)  # newer versions may come first
        parts.write.parquet(f"{tmp_root}/late/{name}")
        parts.where("rental_id % 3 = 0").write.parquet(f"{tmp_root}/{name}")
        streams[name] = source.schema

    def run():
        payments, rentals = (jobs.table_stream(spark, f"{tmp_root}/{name}", schema, max_files_per_trigger=2)
                             for name, schema in streams.items())
        start_category_reports(payments, rentals, RentalTables.load(spark, root), f"{tmp_root}/table",
                               f"{tmp_root}/checkpoint").awaitTermination()

    run()
    for name in streams:  # the rest arrives, with copies of what was there
        spark.read.parquet(f"{tmp_root}/late/{name}").write.mode("append").parquet(f"{tmp_root}/{name}")
    run()
    assert_same(read_category_reports(spark, f"{tmp_root}/table"), duck(root), CATEGORY_REPORTS_SQL)


def test_rentals_with_neighbouring_ids_share_one_state(spark, tmp_root):
    from reelhouse.streaming.reports import read_category_reports, start_category_reports
    from reelhouse.tables import RentalTables

    tables = RentalTables(
        inventory=spark.createDataFrame([(1, 1, 1), (2, 2, 1)], "inventory_id long, film_id long, store_id int"),
        film_category=spark.createDataFrame([(1, 1), (2, 2)], "film_id long, category_id long"),
        category=spark.createDataFrame([(1, "Drama"), (2, "Music")], "category_id long, name string"),
        renter=spark.sql("SELECT 1L customer_id, 'A' first_name, 'B' last_name, 'c' email, 1L address_id, true activebool, 1 active"),
        address=spark.createDataFrame([(1, 1)], "address_id long, city_id long"),
        city=spark.createDataFrame([(1, "Aix")], "city_id long, city string"))
    # Ids 1 to 1000; of every tenth, a newer version moves to the other copy.
    versions = spark.range(1, 1001).selectExpr(
        "id rental_id", "timestamp_seconds(0) rental_date", "1L inventory_id", "1L customer_id",
        "timestamp_seconds(60) return_date", "1 staff_id", "timestamp_seconds(60) last_update")
    newer = versions.where("rental_id % 10 = 0").withColumns(
        {"inventory_id": F.lit(2).cast("long"), "last_update": F.timestamp_seconds(F.lit(90))})
    payments = versions.selectExpr("rental_id payment_id", "1L customer_id", "1 staff_id", "rental_id",
                                   "CAST(2.5 AS DECIMAL(5,2)) amount", "rental_date payment_date")
    streams = []
    for name, rows_in in (("payment", payments), ("rental", newer.union(versions))):
        rows_in.write.parquet(f"{tmp_root}/{name}")
        streams.append(jobs.table_stream(spark, f"{tmp_root}/{name}", rows_in.schema))
    query = start_category_reports(*streams, tables, f"{tmp_root}/table", f"{tmp_root}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 4
    assert [(report, name, int(total)) for report, name, total in rows(read_category_reports(spark, f"{tmp_root}/table"))] == [
        ("a%", "Drama", 54000), ("a%", "Music", 6000), ("revenue", "Drama", 2250), ("revenue", "Music", 250)]
