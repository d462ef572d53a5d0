"""The feed: JSON checks, item parsing, the REST source, ingestion jobs and
the landing's write/read round trips."""

from __future__ import annotations

import datetime as dt
import json
import os
import threading

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.json import is_json_text
from reelhouse.jobs.feed import BadAnswer, backfill, catch_up, import_day, rest_fetcher
from reelhouse.landing.days import read_days, rerun_days, write_days
from reelhouse.landing.feed import landed_dates, read_documents, write_documents
from reelhouse.landing.snapshots import read_snapshot, write_snapshot
from reelhouse.plans.feed import parse_items
from reelhouse.sources.rest import read_answers

D = dt.date


def test_json_text_check_is_strict(spark):
    cases = {'[1,2]': True, ' {"a": 1} ': True, '[]': True, '12': True, '"x"': True, 'null': True,
             '{"a":1,"a":2}': True, '': False, '   ': False, '[1] x': False, '{"a":1}{"b":2}': False,
             '[1,': False, 'NaN': False, '[1,]': False, "{'a':1}": False, '01': False, '1, 2': False}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "body string")
    got = {r.body: r.ok for r in df.select("body", is_json_text("body").alias("ok")).collect()}
    assert got.pop(None) is False
    assert got == cases


def test_items_keep_only_object_elements_and_integer_ids(spark):
    body = json.dumps([{"product_id": 1, "date": "2021-01-01"}, {"product_id": "12"},
                       {"product_id": 12.5}, {"product_id": None}, 3,
                       {"product_id": 7, "date": 5, "extra": True}, {"product_id": 1, "date": "2021-01-01"}])
    docs = spark.createDataFrame([(D(2021, 1, 1), body), (D(2021, 1, 2), '{"a": 1}'), (D(2021, 1, 3), "[]")],
                                 "ds date, body string")
    got = sorted(tuple(r) for r in parse_items(docs).collect())
    assert got == [(D(2021, 1, 1), 0, 1, "2021-01-01"), (D(2021, 1, 1), 1, None, None),
                   (D(2021, 1, 1), 2, None, None), (D(2021, 1, 1), 3, None, None),
                   (D(2021, 1, 1), 5, 7, None), (D(2021, 1, 1), 6, 1, "2021-01-01")]


class FakeApi:
    """In-process transport with made-up answers; it checks the protocol and
    counts logins in a folder (executors run in other processes)."""

    def __init__(self, log_dir: str):
        self.log_dir = log_dir

    def send(self, method, url, headers, body):
        payload = json.loads(body)
        if url.endswith("/auth"):
            open(os.path.join(self.log_dir, f"login-{threading.get_ident()}-{os.getpid()}-{os.urandom(4).hex()}"), "w").close()
            assert method == "POST" and payload == {"username": "u", "password": "made-up"}
            return 200, json.dumps({"access_token": "tok"})
        assert method == "GET" and headers["Authorization"] == "JWT tok"
        assert headers["content-type"] == "application/json"
        return FAKE_ANSWERS.get(payload["date"])


# Made-up answers of the fake API, by date.
FAKE_ANSWERS = {
    "2024-01-01": (200, '[{"product_id": 1, "date": "2024-01-01"}]'),
    "2024-01-02": (200, "[]"),
    "2024-01-03": (404, "<html>not found</html>"),
    "2024-01-04": (200, '[{"product_id": 2'),
    "2024-01-05": (200, '{"message": "object, not array"}'),
}


def options(tmp_root, **extra):
    log_dir = os.path.join(tmp_root, "log")
    os.makedirs(log_dir, exist_ok=True)
    opts = {"url": "https://api.example", "username": "u", "password": "made-up",
            "transport": "tests.test_feed_and_landing:FakeApi", "transport.log_dir": log_dir,
            "partitions": "3"}
    opts.update(extra)
    return opts


def test_rest_source_one_row_per_date_and_one_login(spark, tmp_root):
    df = read_answers(spark, options(tmp_root, start="2024-01-01", end="2024-01-06"))
    got = {r.ds: (r.status, r.body) for r in df.collect()}
    assert len(got) == 6
    assert got[D(2024, 1, 3)] == (404, "<html>not found</html>")
    assert got[D(2024, 1, 6)] == (None, None)
    assert len(os.listdir(os.path.join(tmp_root, "log"))) == 1


def test_rest_source_rejects_start_after_end(spark, tmp_root):
    with pytest.raises(ValueError):
        read_answers(spark, options(tmp_root, start="2024-01-02", end="2024-01-01"))


def test_backfill_stop_skip_raise(spark, tmp_root):
    fetch = rest_fetcher(spark, options(tmp_root))
    stop_root = os.path.join(tmp_root, "stop")
    out = {r.ds: (r.status, r.outcome) for r in backfill(spark, fetch, stop_root, "2024-01-01", "2024-01-05").collect()}
    assert out == {D(2024, 1, 1): (200, "landed"), D(2024, 1, 2): (200, "landed"),
                   D(2024, 1, 3): (404, "failed"), D(2024, 1, 4): (None, "not_fetched"),
                   D(2024, 1, 5): (None, "not_fetched")}
    assert sorted(r.ds for r in landed_dates(spark, stop_root).collect()) == [D(2024, 1, 1), D(2024, 1, 2)]
    docs = {r.ds: r.body for r in read_documents(spark, stop_root).collect()}
    assert docs[D(2024, 1, 2)] == "[]"

    asked = []

    def noted(dates):
        asked.extend(dates)
        return fetch(dates)

    backfill(spark, noted, os.path.join(tmp_root, "few"), "2024-01-01", "2024-01-31", at_once=2)
    assert max(asked) == D(2024, 1, 4)

    skip_root = os.path.join(tmp_root, "skip")
    backfill(spark, fetch, skip_root, "2024-01-01", "2024-01-06", mode="skip").collect()
    assert sorted(r.ds for r in landed_dates(spark, skip_root).collect()) == [
        D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 5)]
    with pytest.raises(BadAnswer):
        backfill(spark, fetch, os.path.join(tmp_root, "raise"), "2024-01-01", "2024-01-03", mode="raise")
    assert landed_dates(spark, os.path.join(tmp_root, "raise")).count() == 0


def test_import_day_fails_without_writing_and_catch_up_fetches_missing_only(spark, tmp_root):
    fetch = rest_fetcher(spark, options(tmp_root))
    root = os.path.join(tmp_root, "landing")
    got = import_day(spark, fetch, root, "2024-01-01").collect()
    assert [(r.ds, r.body) for r in got] == [(D(2024, 1, 1), FAKE_ANSWERS["2024-01-01"][1])]
    with pytest.raises(BadAnswer):
        import_day(spark, fetch, root, "2024-01-04")
    assert [r.ds for r in landed_dates(spark, root).collect()] == [D(2024, 1, 1)]
    out = {r.ds: (r.status, r.landed) for r in catch_up(spark, fetch, root, "2024-01-01", "2024-01-06").collect()}
    assert D(2024, 1, 1) not in out
    assert out[D(2024, 1, 2)] == (200, True) and out[D(2024, 1, 3)] == (404, False)
    assert out[D(2024, 1, 6)] == (None, False)
    again = {r.ds for r in catch_up(spark, fetch, root, "2024-01-01", "2024-01-06").collect()}
    assert again == {D(2024, 1, 3), D(2024, 1, 4), D(2024, 1, 6)}


def test_landing_read_prunes_to_requested_dates(spark, tmp_root):
    fetch = rest_fetcher(spark, options(tmp_root))
    root = os.path.join(tmp_root, "landing")
    backfill(spark, fetch, root, "2024-01-01", "2024-01-06", mode="skip").collect()
    df = read_documents(spark, root, "2024-01-02", "2024-01-02")
    assert df.inputFiles() and all("/ds=2024-01-02/" in file for file in df.inputFiles())
    assert [r.ds for r in df.collect()] == [D(2024, 1, 2)]


def test_csv_snapshot_round_trip_keeps_nulls_spaces_and_microseconds(spark, tmp_root):
    ts = dt.datetime(2024, 1, 1, 1, 2, 3, 456789, tzinfo=dt.timezone.utc)
    rows = [(1, None, ts), (2, "", ts), (3, "  padded  ", ts), (4, 'a,b "q" \\ back', None),
            (5, "line\nbreak", ts), (6, "Åsa – ünïcode", ts)]
    df = spark.createDataFrame(rows, "id bigint, text string, at timestamp")
    assert write_snapshot(df, tmp_root, "t", "2024-01-01") == 6
    back = read_snapshot(spark, tmp_root, "t", "2024-01-01", df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    empty = spark.createDataFrame([], df.schema)
    assert write_snapshot(empty, tmp_root, "e", "2024-01-01") == 0
    folder = os.path.join(tmp_root, "e", "ds=2024-01-01", "run=1")
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".csv"))
    assert text.strip() == "id,text,at"


def test_writing_again_removes_no_file(spark, tmp_root):
    def files():
        return {os.path.join(folder, name): os.path.getsize(os.path.join(folder, name))
                for folder, _, names in os.walk(tmp_root) for name in names
                if name.startswith("part-") or name == "own.txt"}

    def document(day, body):
        return spark.createDataFrame([(D(2024, 1, day), body)], "ds date, body string")

    os.makedirs(f"{tmp_root}/t/ds=2024-01-01")
    with open(f"{tmp_root}/t/ds=2024-01-01/own.txt", "w") as own:
        own.write("a file of someone else")
    small, large = spark.range(3).coalesce(1), spark.range(5).coalesce(1)
    write_snapshot(small, tmp_root, "t", "2024-01-01")
    write_documents(document(1, "[1]").union(document(2, "[2]")), f"{tmp_root}/feed")
    before = files()
    write_snapshot(large, tmp_root, "t", "2024-01-01")
    write_documents(document(1, "[3]"), f"{tmp_root}/feed")
    assert before.items() < files().items()
    assert read_snapshot(spark, tmp_root, "t", "2024-01-01", large.schema).count() == 5
    assert {r.ds.day: r.body for r in read_documents(spark, f"{tmp_root}/feed").collect()} == {1: "[3]", 2: "[2]"}


def test_written_rows_are_counted_once_when_tasks_repeat(spark, tmp_root):
    from reelhouse.landing.counts import rows_written

    df = spark.range(1000, numPartitions=7)
    assert rows_written(spark, lambda: df.write.csv(f"{tmp_root}/a")) == 1000
    assert rows_written(spark, lambda: df.repartition(3).limit(10).write.parquet(f"{tmp_root}/b")) == 10
    assert rows_written(spark, lambda: None) is None


def days_of(spark, root):
    return sorted(tuple(r) for r in read_days(spark, root, "ds date, v int").collect())


def test_rerun_days_replaces_only_those_days(spark, tmp_root):
    assert days_of(spark, tmp_root) == []
    df = spark.createDataFrame([(D(2024, 1, d), i) for d in (1, 2, 3) for i in range(3)], "ds date, v int")
    write_days(df, tmp_root)
    rerun = spark.createDataFrame([(D(2024, 1, 2), 99), (D(2024, 1, 1), 98)], "ds date, v int")
    assert rerun_days(rerun, tmp_root, ["2024-01-02", "2024-01-03"]) == [D(2024, 1, 3)]
    assert days_of(spark, tmp_root) == [(D(2024, 1, 1), 0), (D(2024, 1, 1), 1), (D(2024, 1, 1), 2), (D(2024, 1, 2), 99)]
    assert rerun_days(rerun.limit(0), tmp_root, [D(2024, 1, 1), D(2024, 1, 2)]) == [D(2024, 1, 1), D(2024, 1, 2)]
    assert days_of(spark, tmp_root) == []


def test_readers_see_old_days_until_a_rerun_is_complete(spark, tmp_root, monkeypatch):
    from reelhouse.landing import days

    old = spark.createDataFrame([(D(2024, 1, d), 0) for d in (1, 2)], "ds date, v int")
    new = spark.createDataFrame([(D(2024, 1, d), 1) for d in (1, 2)], "ds date, v int")
    write_days(old, tmp_root)
    during = read_days(spark, tmp_root, "ds date, v int")

    def crash(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(days, "current_versions", crash)  # new files are written, but don't count yet
        with pytest.raises(RuntimeError, match="made up"):
            write_days(new, tmp_root)
    assert days_of(spark, tmp_root) == [(D(2024, 1, 1), 0), (D(2024, 1, 2), 0)]
    write_days(new, tmp_root)
    assert days_of(spark, tmp_root) == [(D(2024, 1, 1), 1), (D(2024, 1, 2), 1)]
    assert sorted(r.v for r in during.collect()) == [0, 0]


def test_a_large_day_is_written_by_many_tasks(spark, tmp_root):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        write_days(spark.range(200_000).selectExpr("date'2024-01-01' AS ds", "id AS v"), tmp_root)
    finally:
        spark.conf.set(size, before)
    files = os.listdir(os.path.join(tmp_root, "version=1", "ds=2024-01-01"))
    assert sum(f.endswith(".parquet") for f in files) > 1


def test_key_ranges_are_even_whatever_the_keys(spark):
    from reelhouse.sources.jdbc import even_bounds, key_range_predicates

    # Half the keys are below 1000, one is far out, some are missing.
    keys = spark.range(1000).union(spark.range(10**6, 10**9, 10**6)).union(spark.sql("SELECT 9000000000000000000L")).union(
        spark.sql("SELECT cast(NULL AS long) FROM range(5)"))
    ranges = [keys.where(p).count() for p in key_range_predicates("id", even_bounds(keys, "id", 8))]
    assert sum(ranges) == keys.count() and len(ranges) == 8
    assert max(ranges) <= 2 * keys.count() / 8
    assert even_bounds(keys.limit(0), "id", 8) == [] and key_range_predicates("id", []) == ["1 = 1"]
    assert even_bounds(spark.sql("SELECT 7L AS id FROM range(50)"), "id", 8) == [7]


def test_repeated_keys_and_long_numbers_are_json(spark):
    """The bodies are made up for the test."""
    from reelhouse.functions.json import json_array_elements

    body = '[{"product_id": 1, "product_id": 2}, {"product_id": 3}]'
    df = spark.createDataFrame([(body,), ("9" * 5000,), ("[1] [2]",), ('1,"x"',)], "body string")
    assert [r.ok for r in df.select(is_json_text("body").alias("ok")).collect()] == [True, True, False, False]
    assert df.limit(1).select(F.size(json_array_elements("body"))).first()[0] == 2


def test_dead_connections_are_missing_answers(monkeypatch):
    from reelhouse.sources import rest

    def refuse(*_, **__):
        raise TimeoutError("made up for the test")

    monkeypatch.setattr(rest.urllib.request, "urlopen", refuse)
    assert rest.HttpTransport().send("GET", "https://api.example", {}, None) is None


class ImpatientApi:
    """Made up for the test: a token lasts for three requests, and every
    fourth request of a reader comes too fast."""

    def __init__(self):
        self.tokens, self.uses, self.requests = 0, 0, 0

    def send(self, method, url, headers, body):
        if method == "POST":
            self.tokens, self.uses = self.tokens + 1, 0
            return 200, '{"access_token": "t"}'
        self.requests, self.uses = self.requests + 1, self.uses + 1
        if self.requests % 4 == 0:
            return 429, "slow down"
        return (401, "expired") if self.uses > 3 else (200, body.decode())


def test_expired_tokens_and_rate_limits_cost_no_date(spark):
    from reelhouse.sources.rest import read_answers

    options = {"url": "https://api.example", "start": "2024-01-01", "end": "2024-03-31", "partitions": "2", "pause_seconds": "0"}
    found = read_answers(spark, options, ImpatientApi).collect()
    assert len(found) == 91 and all(row.status == 200 and row.ds.isoformat() in row.body for row in found)
    refused = read_answers(spark, options | {"logins": "0", "pauses": "0"}, ImpatientApi).collect()
    assert len(refused) == 91 and {row.status for row in refused} == {200, 401, 429}


def test_database_dump_reads_back_with_its_types(spark, tmp_root):
    from reelhouse.jobs.database import DumpFailed, dump_database
    from reelhouse.tables import read_table
    from tests.conftest import data_dir

    def read(name):
        if name == "city":
            raise OSError("made up for the test")
        return read_table(spark, data_dir("odd"), {"customer": "renter"}.get(name, name))

    with pytest.raises(DumpFailed, match="city"):
        dump_database(spark, read, tmp_root, "2024-01-01")
    manifest = spark.read.parquet(f"{tmp_root}/manifest/ds=2024-01-01")
    assert manifest.select("table_name").distinct().count() == 10
    for name in ("film", "customer", "rental"):
        source = read(name)
        back = read_snapshot(spark, tmp_root, name, "2024-01-01", source.schema, source="db")
        assert back.exceptAll(source).isEmpty() and source.exceptAll(back).isEmpty()


def test_database_tables_are_read_over_jdbc(monkeypatch):
    from types import SimpleNamespace
    from reelhouse.jobs.database import jdbc_reader

    seen = []
    spark = SimpleNamespace(read=SimpleNamespace(jdbc=lambda url, table, **more: seen.append((url, table, more))))
    jdbc_reader(spark, "jdbc:x", {"user": "u"})("customer")
    assert seen == [("jdbc:x", "customer", {"properties": {"user": "u"}})]


def test_changes_between_dumps(spark):
    from reelhouse.plans.changes import apply_changes, dump_changes

    schema = "id long, a string, b string, at timestamp"
    at = dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    old = spark.createDataFrame([(1, "x", None, at), (2, None, "x", at), (3, "", "x", None), (4, "same", "same", at)], schema)
    new = spark.createDataFrame([(1, None, "x", at), (3, None, "x ", None), (4, "same", "same", at), (5, None, None, None)], schema)
    changes = dump_changes(old, new, "id")
    assert {(r.id, r.change, tuple(r.changed_columns), r.a, r.b) for r in changes.collect()} == {
        (1, "changed", ("a", "b"), None, "x"), (2, "deleted", (), None, None), (3, "changed", ("a", "b"), None, "x "),
        (5, "inserted", (), None, None)}
    back = apply_changes(old, changes, "id")
    assert back.exceptAll(new).isEmpty() and new.exceptAll(back).isEmpty()
    assert dump_changes(new, new, "id").isEmpty()
