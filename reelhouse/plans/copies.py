"""Reports about physical copies: do they pay, and are there enough?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.time import month_start, utc_date
from reelhouse.tables import RentalTables


def film_revenue_per_copy(t: RentalTables) -> DataFrame:
    """Revenue per copy and month, and whether the copy has paid for its
    film's replacement by then.  Payments without a known copy drop."""
    copies = t.inventory.select("inventory_id", "film_id")
    monthly = (t.payments_by_rental().join(t.current_rentals().select("rental_id", "inventory_id"), "rental_id")
               .groupBy("inventory_id", month_start("payment_date").alias("month"))
               .agg(F.sum("amount").cast("decimal(17,2)").alias("revenue")))
    to_date = F.sum("revenue").over(Window.partitionBy("inventory_id").orderBy("month")).cast("decimal(17,2)")
    return (monthly.join(copies, "inventory_id").withColumn("revenue_to_date", to_date)
            .join(t.film.select("film_id", "replacement_cost"), "film_id", "left")
            .select("inventory_id", "month", "film_id", "revenue", "revenue_to_date", "replacement_cost",
                    (F.col("revenue_to_date") >= F.col("replacement_cost")).alias("paid_off")))


def film_peak_demand(t: RentalTables) -> DataFrame:
    """Per film in stock: its copies, the most rentals out at one instant, and
    the first such instant.

    Every rental adds one at its start and takes one off at its end.  Running
    totals are built per film and day on top of the totals of earlier days, so
    even a film with very many rentals is spread over tasks by day."""
    changes = F.explode(F.array(F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("change")),
                                F.struct(F.col("return_date").alias("at"), F.lit(-1).alias("change"))))
    ever_out = F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date"))
    steps = (t.current_rentals().where(ever_out).join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
             .select("film_id", changes.alias("c")).where("c.at IS NOT NULL")
             .groupBy("film_id", "c.at").agg(F.sum("c.change").alias("change"))
             .withColumn("day", utc_date("at")))
    earlier = Window.partitionBy("film_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (steps.groupBy("film_id", "day").agg(F.sum("change").alias("total"))
            .select("film_id", "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")))
    today = F.sum("change").over(Window.partitionBy("film_id", "day").orderBy("at"))
    peaks = (steps.withColumn("today", today).join(days, ["film_id", "day"])
             .groupBy("film_id").agg(F.max(F.struct((F.col("before") + F.col("today")).alias("out"),
                                                    (-F.unix_micros("at")).alias("earliest"))).alias("peak")))
    return (t.inventory.groupBy("film_id").agg(F.count("*").alias("copies")).join(peaks, "film_id", "left")
            .select("film_id", "copies", F.coalesce("peak.out", F.lit(0)).cast("bigint").alias("peak_out"),
                    F.when(F.col("peak.out") > 0, F.timestamp_micros(-F.col("peak.earliest"))).alias("peak_at")))


# Reference SQL (DuckDB) over views named after the tables.

FILM_REVENUE_PER_COPY_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment),
     r AS (SELECT DISTINCT ON (rental_id) * FROM rental ORDER BY rental_id, last_update DESC),
     m AS (SELECT i.inventory_id, i.film_id, CAST(date_trunc('month', payment_date AT TIME ZONE 'UTC') AS DATE) AS month,
                  sum(amount) AS revenue
           FROM p JOIN r USING (rental_id) JOIN inventory i USING (inventory_id) GROUP BY ALL),
     s AS (SELECT *, sum(revenue) OVER (PARTITION BY inventory_id ORDER BY month) AS revenue_to_date FROM m)
SELECT inventory_id, month, s.film_id, revenue, revenue_to_date, replacement_cost,
       revenue_to_date >= replacement_cost AS paid_off
FROM s LEFT JOIN film USING (film_id)
"""

FILM_PEAK_DEMAND_SQL = """
WITH r AS (SELECT DISTINCT ON (rental_id) * FROM rental ORDER BY rental_id, last_update DESC),
     o AS (SELECT film_id, rental_date, return_date FROM r JOIN inventory USING (inventory_id)
           WHERE return_date IS NULL OR return_date > rental_date),
     e AS (SELECT film_id, rental_date AS t, 1 AS c FROM o
           UNION ALL SELECT film_id, return_date, -1 FROM o WHERE return_date IS NOT NULL),
     s AS (SELECT film_id, t, sum(sum(c)) OVER (PARTITION BY film_id ORDER BY t) AS n FROM e GROUP BY film_id, t),
     b AS (SELECT DISTINCT ON (film_id) film_id, n, t FROM s WHERE n > 0 ORDER BY film_id, n DESC, t)
SELECT i.film_id, count(*) AS copies, CAST(coalesce(any_value(b.n), 0) AS BIGINT) AS peak_out, any_value(b.t) AS peak_at
FROM inventory i LEFT JOIN b USING (film_id) GROUP BY i.film_id
"""

COPIES_SQL = {
    "film_revenue_per_copy": FILM_REVENUE_PER_COPY_SQL,
    "film_peak_demand": FILM_PEAK_DEMAND_SQL,
}
