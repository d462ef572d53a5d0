"""The out-of-stock feed: answer checks, landed documents and their items.

An *answer* is one response of the out-of-stock API for a logical date
``ds``: ``(fetch_id, ds, status, body, fetched_at)``.  It is *good* when the
status is 200 and the body is exactly one JSON text.  A date's *landed
document* is the body of its latest good answer (greatest ``fetched_at``,
then greatest ``fetch_id``), which is what a daily import that reruns until
it succeeds leaves behind.  Items are the object elements of a landed JSON
array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.json import (
    integer_field, is_json_text, is_object, json_array_elements, json_type, json_value, object_fields, string_field,
)
from reelhouse.functions.time import month_start
from reelhouse.operators.ranking import first_per_group

GOOD, HTTP_ERROR, BAD_JSON = "ok", "http_error", "bad_json"


def classify_answers(answers: DataFrame) -> DataFrame:
    """Adds ``good`` and ``reason``: 'http_error' for any status but 200,
    'bad_json' for a 200 whose body is not one JSON text, else 'ok'."""
    reason = (F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit(HTTP_ERROR))
              .when(~is_json_text("body"), F.lit(BAD_JSON))
              .otherwise(F.lit(GOOD)))
    return (answers.withColumn("reason", reason)
            .withColumn("good", F.col("reason") == F.lit(GOOD)))


def latest_answer_per_date(answers: DataFrame) -> DataFrame:
    """Per ds, the answer the API gives now: greatest fetched_at, then fetch_id."""
    cols = [c for c in ("fetch_id", "status", "body", "fetched_at") if c in answers.columns]
    packed = F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("a")
    return answers.groupBy("ds").agg(packed).select("ds", *[F.col(f"a.{c}").alias(c) for c in cols])


def landed_documents(answers: DataFrame) -> DataFrame:
    """Per ds with a good answer: its latest good answer (ds, fetch_id,
    fetched_at, body)."""
    good = classify_answers(answers).where(F.col("good"))
    return latest_answer_per_date(good.select("fetch_id", "ds", "status", "body", "fetched_at")) \
        .select("ds", "fetch_id", "fetched_at", "body")


def parse_items(documents: DataFrame) -> DataFrame:
    """One row per object element of each JSON-array document: ds,
    item_index (0-based), product_id (JSON integer else NULL), item_date
    (JSON string else NULL)."""
    exploded = documents.select(
        "ds", F.posexplode(json_array_elements("body")).alias("item_index", "e"))
    return (exploded.where(is_object(F.col("e")))
            .select("ds", F.col("item_index").cast("int").alias("item_index"),
                    integer_field(F.col("e"), "$.product_id").alias("product_id"),
                    string_field(F.col("e"), "$.date").alias("item_date")))


def feed_items(answers: DataFrame) -> DataFrame:
    return parse_items(landed_documents(answers).select("ds", "body"))


def field_profile(documents: DataFrame) -> DataFrame:
    """The fields and value types that landed documents hold: level
    ('document' for a document that is an object, 'item' for the objects of an
    array), field, json_type, objects that have it, first_ds and last_ds."""
    whole = json_value("body")
    elements = F.coalesce(json_array_elements("body"), F.array())
    found = F.when(is_object(whole), F.array(F.struct(F.lit("document").alias("level"), whole.alias("value")))).otherwise(
        F.transform(elements, lambda e: F.struct(F.lit("item").alias("level"), e.alias("value"))))
    objects = documents.select("ds", F.explode(found).alias("o")).where(is_object(F.col("o.value")))
    fields = objects.select("ds", "o.level", F.explode(object_fields(F.col("o.value"))).alias("field", "value"))
    return (fields.groupBy("level", "field", json_type(F.col("value")).alias("json_type"))
            .agg(F.count("*").alias("objects"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")))


def _product_days(items: DataFrame) -> DataFrame:
    return items.where(F.col("product_id").isNotNull()).select("product_id", "ds").distinct()


def out_of_stock_days_per_product(items: DataFrame) -> DataFrame:
    """Per product: distinct landed dates it was out, first and last."""
    return (_product_days(items).groupBy("product_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("days_out"),
                 F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")))


def out_of_stock_streaks(items: DataFrame) -> DataFrame:
    """Per product, its longest run of consecutive dates out of stock; ties
    to the earliest start.

    Runs are found as islands: within a product, consecutive dates minus
    their position are constant.  After the distinct step a product has at
    most one row per date, so each product's window is bounded by the
    calendar, not by the data volume."""
    days = _product_days(items)
    pos = F.row_number().over(Window.partitionBy("product_id").orderBy("ds"))
    runs = (days.withColumn("island", F.date_sub(F.col("ds"), pos))
            .groupBy("product_id", "island")
            .agg(F.min("ds").alias("streak_start"), F.max("ds").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("streak_days")))
    best = first_per_group(runs, ["product_id"], "streak_days", tie_break=["streak_start"])
    return best.select("product_id", "streak_start", "streak_end", "streak_days")


def fetch_health(answers: DataFrame) -> DataFrame:
    """Per month of ds: fetches, good, http_errors, bad_json, dates_landed."""
    c = classify_answers(answers)
    return (c.groupBy(month_start("ds", is_date=True).alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("fetches"),
                 F.count_if(F.col("reason") == GOOD).cast("bigint").alias("good"),
                 F.count_if(F.col("reason") == HTTP_ERROR).cast("bigint").alias("http_errors"),
                 F.count_if(F.col("reason") == BAD_JSON).cast("bigint").alias("bad_json"),
                 F.count_distinct(F.when(F.col("good"), F.col("ds"))).cast("bigint")
                 .alias("dates_landed")))


def approx_distinct_products_per_month(items: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct products out of stock per month of ds.

    A theta sketch per month: exact while a month has fewer distinct products
    than its nominal size (2**lg_nom_entries), about 0.8 % standard error
    beyond.  Sketches merge across tasks, so no month is gathered in one place."""
    return (items.where(F.col("product_id").isNotNull())
            .groupBy(month_start("ds", is_date=True).alias("month"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("product_id", lg_nom_entries))
                 .cast("bigint").alias("products_est")))


# Reference SQL (DuckDB).  Validity of a JSON text is a host function there:
# json_valid(body) accepts exactly one JSON value.

_CLASSIFIED = """(SELECT *, CASE WHEN status IS NULL OR status <> 200 THEN 'http_error'
                        WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json'
                        ELSE 'ok' END AS reason FROM stock_feed)"""

_LANDED = f"""(SELECT ds, fetch_id, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY ds ORDER BY fetched_at DESC, fetch_id DESC) AS pos
    FROM {_CLASSIFIED} WHERE reason = 'ok') WHERE pos = 1)"""

_ITEMS = f"""(SELECT ds, CAST(i - 1 AS INTEGER) AS item_index,
       CASE WHEN json_type(e, '$.product_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(e, '$.product_id') AS BIGINT) END AS product_id,
       CASE WHEN json_type(e, '$.date') = 'VARCHAR' THEN json_extract_string(e, '$.date') END AS item_date
  FROM (SELECT ds, unnest(CAST(body AS JSON[])) AS e, generate_subscripts(CAST(body AS JSON[]), 1) AS i
        FROM {_LANDED} WHERE json_type(CAST(body AS JSON)) = 'ARRAY')
  WHERE json_type(e) = 'OBJECT')"""

STOCK_OUTAGE_SALES_SQL = f"""
WITH o AS (SELECT DISTINCT product_id, ds FROM {_ITEMS}
           WHERE product_id IS NOT NULL AND ds BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'),
d AS (SELECT product_id, count(*) AS days_out FROM o GROUP BY 1),
s AS (SELECT l_partkey AS product_id, CAST(CAST(o_orderdate AS DATE) + INTERVAL 24 YEAR AS DATE) AS ds,
             coalesce(l_extendedprice * (1 - l_discount), 0) AS revenue
      FROM lineitem JOIN orders ON l_orderkey = o_orderkey),
t AS (SELECT s.product_id, sum(revenue) FILTER (WHERE o.ds IS NOT NULL) AS revenue_out,
             sum(revenue) FILTER (WHERE o.ds IS NULL) AS revenue_in
      FROM s LEFT JOIN o ON s.product_id = o.product_id AND s.ds = o.ds
      WHERE s.ds BETWEEN DATE '2021-01-01' AND DATE '2022-12-31' GROUP BY 1)
SELECT p_partkey AS product_id, p_name AS name, days_out, CAST(coalesce(revenue_out, 0) AS DOUBLE) AS revenue_out,
       CASE WHEN days_out < 730 THEN CAST(coalesce(revenue_in, 0) AS DOUBLE) / (730 - days_out) * days_out END AS expected_revenue
FROM part JOIN d ON p_partkey = d.product_id LEFT JOIN t ON p_partkey = t.product_id
"""

FEED_STATUS_GATE_SQL = f"""
SELECT fetch_id, ds, status, reason = 'ok' AS good, reason FROM {_CLASSIFIED}
"""

FEED_ITEMS_SQL = f"SELECT * FROM {_ITEMS}"

OUT_OF_STOCK_DAYS_PER_PRODUCT_SQL = f"""
SELECT product_id, CAST(count(DISTINCT ds) AS BIGINT) AS days_out, min(ds) AS first_ds, max(ds) AS last_ds
FROM {_ITEMS} WHERE product_id IS NOT NULL GROUP BY 1
"""

OUT_OF_STOCK_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT product_id, ds FROM {_ITEMS} WHERE product_id IS NOT NULL),
i AS (SELECT product_id, ds, ds - CAST(row_number() OVER (PARTITION BY product_id ORDER BY ds) AS INTEGER) AS island FROM d),
r AS (SELECT product_id, min(ds) AS streak_start, max(ds) AS streak_end,
             CAST(count(*) AS INTEGER) AS streak_days FROM i GROUP BY product_id, island)
SELECT product_id, streak_start, streak_end, streak_days FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY streak_days DESC, streak_start) AS pos FROM r)
WHERE pos = 1
"""

FEED_FETCH_HEALTH_SQL = f"""
SELECT CAST(date_trunc('month', ds) AS DATE) AS month, CAST(count(*) AS BIGINT) AS fetches,
       CAST(count(*) FILTER (WHERE reason = 'ok') AS BIGINT) AS good,
       CAST(count(*) FILTER (WHERE reason = 'http_error') AS BIGINT) AS http_errors,
       CAST(count(*) FILTER (WHERE reason = 'bad_json') AS BIGINT) AS bad_json,
       CAST(count(DISTINCT ds) FILTER (WHERE reason = 'ok') AS BIGINT) AS dates_landed
FROM {_CLASSIFIED} GROUP BY 1
"""

FEED_STREAM_SQL = f"SELECT * FROM {_LANDED}"

LANDED_FEED_READ_SQL = f"""
SELECT ds, body FROM {_LANDED} WHERE ds BETWEEN DATE '2022-06-01' AND DATE '2022-06-30'
"""

FEED_SQL = {
    "stock_outage_sales": STOCK_OUTAGE_SALES_SQL,
    "feed_stream": FEED_STREAM_SQL,
    "feed_items_stream": FEED_ITEMS_SQL,
    "feed_status_gate": FEED_STATUS_GATE_SQL,
    "feed_items": FEED_ITEMS_SQL,
    "out_of_stock_days_per_product": OUT_OF_STOCK_DAYS_PER_PRODUCT_SQL,
    "out_of_stock_streaks": OUT_OF_STOCK_STREAKS_SQL,
    "feed_fetch_health": FEED_FETCH_HEALTH_SQL,
}
