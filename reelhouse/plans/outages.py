"""What out-of-stock products cost in sales, and which will run out next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.json import json_array_elements
from reelhouse.plans.feed import feed_items, landed_documents, parse_items

ORDER_YEARS_LATER = 24
START, END = dt.date(2021, 1, 1), dt.date(2022, 12, 31)
LAST_KNOWN = dt.date(2022, 6, 30)


def stock_outage_sales(answers: DataFrame, part: DataFrame, orders: DataFrame, lineitem: DataFrame,
                       start: dt.date = START, end: dt.date = END, years_later: int = ORDER_YEARS_LATER) -> DataFrame:
    """One row per product that was out of stock between ``start`` and ``end``:
    product_id, name, days_out, revenue_out (its sales on those days) and
    expected_revenue, its mean sales per day in stock times ``days_out``, NULL
    if it never was in stock.

    Order dates are moved ``years_later``.  Sales are summed per product and day
    before they meet the outages, so a best-seller is spread over its days."""
    within = F.col("ds").between(F.lit(start), F.lit(end))
    out = feed_items(answers).where(within & F.col("product_id").isNotNull()).select("product_id", "ds").distinct()
    days = out.groupBy("product_id").agg(F.count("*").alias("days_out"))
    dates = orders.select(F.col("o_orderkey").alias("l_orderkey"),
                          F.add_months(F.col("o_orderdate").cast("date"), 12 * years_later).alias("ds")).where(within)
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    sales = (lineitem.join(days.select(F.col("product_id").alias("l_partkey")), "l_partkey", "left_semi").join(dates, "l_orderkey")
             .groupBy(F.col("l_partkey").alias("product_id"), "ds").agg(F.sum(F.coalesce(revenue, F.lit(0))).alias("revenue")))
    per_product = (sales.join(out.withColumn("is_out", F.lit(True)), ["product_id", "ds"], "left").groupBy("product_id")
                   .agg(F.sum(F.when(F.col("is_out"), F.col("revenue"))).alias("revenue_out"),
                        F.sum(F.when(F.col("is_out").isNull(), F.col("revenue"))).alias("revenue_in")))
    days_in = F.lit((end - start).days + 1) - F.col("days_out")
    zero = F.lit(0.0)
    return (part.select(F.col("p_partkey").alias("product_id"), F.col("p_name").alias("name")).join(days, "product_id")
            .join(per_product, "product_id", "left").select(
        "product_id", "name", "days_out", F.coalesce(F.col("revenue_out").cast("double"), zero).alias("revenue_out"),
        F.when(days_in > 0, F.coalesce(F.col("revenue_in").cast("double"), zero) / days_in * F.col("days_out"))
        .alias("expected_revenue")))


def product_outage_chances(answers: DataFrame, last_known: dt.date = LAST_KNOWN) -> DataFrame:
    """How likely each product is to be out of stock on a later date: product_id
    and ``chance``, for products that were out by ``last_known``.

    A product's share of past documents is drawn towards the mean share of all,
    the more so the fewer documents there are and the less products differ
    beyond what chance alone would give.  Later documents are not read."""
    documents = landed_documents(answers.where(F.col("ds") <= F.lit(last_known))).select("ds", "body").where(
        json_array_elements("body").isNotNull())
    n = documents.count()
    days = (parse_items(documents).where("product_id IS NOT NULL").groupBy("product_id")
            .agg(F.count_distinct("ds").alias("days")))
    share = F.col("days") / F.lit(float(max(n, 1)))
    mean, spread = days.agg(F.avg(share), F.var_pop(share)).first()
    if mean is None:
        return days.select("product_id", share.alias("chance"))
    by_chance = (mean * (1 - mean) - spread) / max(n - 1, 1)  # mean variance of a share around its product's chance
    own = max(0.0, 1 - by_chance / spread) if spread > 0 else 0.0
    return days.select("product_id", (F.lit(mean) + own * (share - F.lit(mean))).alias("chance"))
