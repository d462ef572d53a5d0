"""The daily REST feed as a Spark data source.

The out-of-stock API answers one logical date per request:

* log in once: POST ``{"username": ..., "password": ...}`` as JSON to the
  login endpoint; the answer's ``access_token`` is reused for every date;
* per date: a GET to the data endpoint whose JSON *body* is
  ``{"date": "YYYY-MM-DD"}``, with headers ``content-type:
  application/json`` and ``Authorization: JWT <token>``;
* no paging: one request per date, repeated only when the API asks for it:
  after a new login where the token has expired (401), and after a pause that
  doubles each time where requests came too fast (429).  What the API still
  answers then is the date's answer.

``DailyApiDataSource`` (format ``daily_api``) turns a date range into one row
per date, ``(ds DATE, status INT, body STRING)``, good or bad, unparsed.
Dates are split into input partitions that executors fetch in parallel; the
number of partitions caps the load put on the API.  Login happens once, when
the read is planned, and the token travels with the partitions.

The wire is a *transport*: any class with ``send(method, url, headers,
body) -> (status, text)``, or ``None`` when no answer came back, named by import path in the ``transport`` option
and built on each executor from the options prefixed ``transport.``.  The
default speaks HTTP(S) with the standard library.
"""

from __future__ import annotations

import datetime as dt
import http.client
import importlib
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

# The reader runs in Python worker processes; ship this module by value so
# they need not be able to import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "daily_api"
ANSWER_SCHEMA = StructType([
    StructField("ds", DateType(), False),
    StructField("status", IntegerType(), True),
    StructField("body", StringType(), True),
])


class ApiError(RuntimeError):
    """The API refused a request that has no per-date answer (the login)."""


class HttpTransport:
    """HTTP(S) with the standard library; a GET may carry a body."""

    def __init__(self, timeout: str | float = 60):
        self.timeout = float(timeout)

    def send(self, method: str, url: str, headers: dict[str, str],
             body: bytes | None) -> tuple[int, str] | None:
        request = urllib.request.Request(url, data=body, headers=headers, method=method)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException):  # refused, timed out or cut off
            return None


def load_transport(options: dict[str, str], transport_class=None):
    """Build the transport: ``transport_class`` when given, else the class
    named in ``options['transport']`` (``package.module:Class``), else HTTP;
    its arguments are the ``transport.*`` options."""
    kwargs = {k[len("transport."):]: v for k, v in options.items() if k.startswith("transport.")}
    if transport_class is not None:
        return transport_class(**kwargs)
    spec = options.get("transport", "")
    if not spec:
        return HttpTransport(**kwargs)
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)(**kwargs)


def join_url(base: str, endpoint: str) -> str:
    return base.rstrip("/") + "/" + endpoint.lstrip("/")


def login(transport, options: dict[str, str]) -> str:
    payload = json.dumps({"username": options.get("username", ""),
                          "password": options.get("password", "")}).encode("utf-8")
    answer = transport.send("POST", join_url(options["url"], options.get("login_endpoint", "/auth")),
                            {"content-type": "application/json"}, payload)
    if answer is None:
        raise ApiError("no answer to the login")
    status, text = answer
    if status != 200:
        raise ApiError(f"login failed with status {status}")
    return json.loads(text)["access_token"]


def fetch_date(transport, options: dict[str, str], token: str, day: dt.date) -> tuple[int, str] | None:
    payload = json.dumps({"date": day.isoformat()}).encode("utf-8")
    headers = {"content-type": "application/json", "Authorization": f"JWT {token}"}
    return transport.send("GET", join_url(options["url"], options.get("endpoint", "/out_of_stock")),
                          headers, payload)


def requested_dates(options: dict[str, str]) -> list[dt.date]:
    """The dates to fetch: ``dates`` (comma-separated) or ``start``..``end``
    inclusive; a start after the end is rejected."""
    if options.get("dates") is not None:
        text = options["dates"].strip()
        return sorted({dt.date.fromisoformat(d.strip()) for d in text.split(",") if d.strip()})
    start = dt.date.fromisoformat(options["start"])
    end = dt.date.fromisoformat(options["end"])
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


class DatesPartition(InputPartition):
    def __init__(self, dates: list[str], token: str):
        super().__init__(dates)
        self.dates = dates
        self.token = token


class DatesReader:
    """What batch and stream readers share: dealing out dates, and fetching."""

    def __init__(self, options: dict[str, str], transport_class=None):
        self.options = dict(options)
        self.transport_class = transport_class

    def deal(self, dates: list[dt.date]) -> list[DatesPartition]:
        if not dates:
            return []
        token = login(load_transport(self.options, self.transport_class), self.options)
        n = max(1, min(int(self.options.get("partitions", 8)), len(dates)))
        return [DatesPartition([d.isoformat() for d in dates[i::n]], token) for i in range(n)]

    def read(self, partition: DatesPartition) -> Iterator[tuple]:
        transport, token = load_transport(self.options, self.transport_class), partition.token
        for text in partition.dates:
            day = dt.date.fromisoformat(text)
            answer = fetch_date(transport, self.options, token, day)
            logins, pauses = int(self.options.get("logins", 1)), int(self.options.get("pauses", 6))
            pause = float(self.options.get("pause_seconds", 1))
            while answer is not None and (answer[0] == 401 and logins > 0 or answer[0] == 429 and pauses > 0):
                if answer[0] == 401:
                    logins, token = logins - 1, login(transport, self.options)
                else:
                    time.sleep(pause)
                    pauses, pause = pauses - 1, 2 * pause
                answer = fetch_date(transport, self.options, token, day)
            if answer is None:
                yield (day, None, None)
            else:
                yield (day, int(answer[0]), answer[1])


class DailyApiReader(DatesReader, DataSourceReader):
    def partitions(self) -> list[DatesPartition]:
        return self.deal(requested_dates(self.options))


class DailyApiStreamReader(DatesReader, DataSourceStreamReader):
    """The API as a stream of days.  Its offset is the next date to ask for,
    from ``start`` to ``end``, or to the current UTC date without ``end``."""

    def initialOffset(self) -> dict:
        return {"next": self.options["start"]}

    def latestOffset(self) -> dict:
        start, today = dt.date.fromisoformat(self.options["start"]), dt.datetime.now(dt.timezone.utc).date()
        last = min(today, dt.date.fromisoformat(self.options.get("end", today.isoformat())))
        return {"next": max(start, last + dt.timedelta(days=1)).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[DatesPartition]:
        first, stop = dt.date.fromisoformat(start["next"]), dt.date.fromisoformat(end["next"])
        return self.deal([first + dt.timedelta(days=i) for i in range((stop - first).days)])


class DailyApiDataSource(DataSource):
    """``daily_api`` for ``spark.read`` and ``spark.readStream``: one row per date.

    Options: ``url``, ``endpoint`` (default ``/out_of_stock``),
    ``login_endpoint`` (default ``/auth``), ``username``, ``password``,
    ``start`` and ``end`` or ``dates``, ``partitions`` (parallel requests,
    default 8), ``logins`` (new ones per date, default 1), ``pauses`` (per date,
    default 6), ``pause_seconds`` (the first one, default 1), ``transport`` and
    ``transport.*``."""

    transport_class = None

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return ANSWER_SCHEMA

    def reader(self, schema: StructType) -> DailyApiReader:
        return DailyApiReader(self.options, self.transport_class)

    def streamReader(self, schema: StructType) -> DailyApiStreamReader:
        return DailyApiStreamReader(self.options, self.transport_class)


def register(spark, transport_class=None) -> None:
    """Register the ``daily_api`` format, optionally bound to a transport
    class (which then travels with the reader, by value)."""
    if transport_class is None:
        spark.dataSource.register(DailyApiDataSource)
        return

    class BoundDailyApiDataSource(DailyApiDataSource):
        pass
    BoundDailyApiDataSource.transport_class = transport_class
    spark.dataSource.register(BoundDailyApiDataSource)


def read_answers(spark, options: dict[str, str], transport_class=None):
    """Answers for the requested dates as a DataFrame (ds, status, body).

    Every action on the result calls the API again; callers that use the
    answers more than once checkpoint them first."""
    requested_dates(options)
    register(spark, transport_class)
    return spark.read.format(FORMAT).options(**options).load()


def answer_stream(spark, options: dict[str, str], transport_class=None):
    """Answers as a stream of days, each requested once it has come."""
    register(spark, transport_class)
    return spark.readStream.format(FORMAT).options(**options).load()
