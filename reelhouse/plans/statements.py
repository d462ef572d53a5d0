"""Account statements: what customers were charged and paid, in order of time.

A balance needs all earlier entries of its customer, and one customer may have
a great share of all entries.  So the entries of each day are added up first,
then the days of each customer, and last the entries within a day.  No task
has to sort more than a customer's day, or a customer's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelhouse.functions.time import utc_date
from reelhouse.tables import RentalTables

BALANCE = "decimal(17,2)"


def _entries(tables: RentalTables) -> DataFrame:
    rates = tables.inventory.select("inventory_id", "film_id").join(tables.film.select("film_id", "rental_rate"), "film_id")
    charges = tables.current_rentals().where("customer_id IS NOT NULL").join(rates, "inventory_id").select(
        "customer_id", F.lit("charge").alias("entry"), F.col("rental_id").alias("entry_id"), F.col("rental_date").alias("entry_at"),
        F.col("rental_rate").cast("decimal(7,2)").alias("amount"))
    payments = tables.unique_payments().where("customer_id IS NOT NULL AND rental_id IS NOT NULL").select(
        "customer_id", F.lit("payment").alias("entry"), F.col("payment_id").alias("entry_id"),
        F.col("payment_date").alias("entry_at"), "amount")
    return charges.unionByName(payments)


def renter_statements(tables: RentalTables) -> DataFrame:
    """One row per charge or payment: customer_id, entry ('charge' or
    'payment'), entry_id, entry_at, amount and balance, the customer's charges
    less payments up to and including this entry.

    Rentals of unknown films and fees, which nothing charges, are left out.
    Charges stand before payments of the same instant."""
    entries = _entries(tables).withColumns({
        "day": utc_date("entry_at"), "owed": F.when(F.col("entry") == "charge", F.col("amount")).otherwise(-F.col("amount"))})
    earlier = W.partitionBy("customer_id").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    days = (entries.groupBy("customer_id", "day").agg(F.sum("owed").alias("owed"))
            .select("customer_id", "day", F.coalesce(F.sum("owed").over(earlier), F.lit(0)).alias("carried")))
    within = W.partitionBy("customer_id", "day").orderBy("entry_at", "entry", "entry_id").rowsBetween(W.unboundedPreceding, 0)
    return entries.withColumn("so_far", F.sum("owed").over(within)).join(days, ["customer_id", "day"]).select(
        "customer_id", "entry", "entry_id", "entry_at", "amount", (F.col("carried") + F.col("so_far")).cast(BALANCE).alias("balance"))


RENTER_STATEMENTS_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS pos FROM rental) WHERE pos = 1),
e AS (SELECT customer_id, 'charge' AS entry, rental_id AS entry_id, rental_date AS entry_at, CAST(rental_rate AS DECIMAL(7,2)) AS amount
      FROM r JOIN inventory USING (inventory_id) JOIN film USING (film_id) WHERE customer_id IS NOT NULL
      UNION ALL
      SELECT DISTINCT customer_id, 'payment', payment_id, payment_date, amount FROM payment
      WHERE customer_id IS NOT NULL AND rental_id IS NOT NULL)
SELECT *, CAST(sum(CASE entry WHEN 'charge' THEN amount ELSE -amount END)
               OVER (PARTITION BY customer_id ORDER BY entry_at, entry, entry_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(17,2)) AS balance
FROM e
"""
