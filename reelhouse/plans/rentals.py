"""Rental analytics: revenue, customer value, copies, time and cohorts.

Every report reads the current state (``RentalTables.current_rentals``,
``unique_payments``, distinct bridge pairs).  The plans share one shape:
facts are aggregated at the finest key they carry (rental, copy, customer),
which shrinks them and collapses hot keys in map-side partial aggregation;
only then are the smaller dimension maps (copy to film to category, customer
to address to city) joined, and the result aggregated again.  Calendar values
are UTC regardless of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import email_norm
from reelhouse.functions.time import (
    MICROS_PER_DAY, elapsed_micros, micros_to_seconds, month_start, utc_date,
)
from reelhouse.operators.dates import date_spine
from reelhouse.operators.ranking import top_k, top_n_with_ties
from reelhouse.tables import RentalTables


def _copy_film(t: RentalTables) -> DataFrame:
    return t.inventory.select("inventory_id", "film_id")


def _film_categories(t: RentalTables) -> DataFrame:
    """(film_id, category_id, name) for categories present in category."""
    return (t.film_category_pairs()
            .join(t.category.select("category_id", "name"), "category_id"))


def _customer_city(t: RentalTables) -> DataFrame:
    """(customer_id, city_id, city) through the renter's address."""
    return (t.renter.select("customer_id", "address_id")
            .join(t.address.select("address_id", "city_id"), "address_id")
            .join(t.city.select("city_id", "city"), "city_id")
            .select("customer_id", "city_id", "city"))


def _instant(value: str | dt.datetime) -> F.Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


# Revenue ---------------------------------------------------------------------

def revenue_by_category_month(t: RentalTables) -> DataFrame:
    """Revenue and payment count per (category_id, UTC month of payment)."""
    per_rental = (t.payments_by_rental()
                  .groupBy("rental_id", month_start("payment_date").alias("month"))
                  .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")))
    rentals = t.current_rentals().select("rental_id", "inventory_id")
    per_film = (per_rental.join(rentals, "rental_id")
                .join(_copy_film(t), "inventory_id")
                .groupBy("film_id", "month")
                .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments")))
    return (per_film.join(_film_categories(t), "film_id")
            .groupBy("category_id", "month", "name")
            .agg(F.sum("revenue").cast("decimal(17,2)").alias("revenue"),
                 F.sum("payments").cast("bigint").alias("payments"))
            .select("category_id", "month", "name", "revenue", "payments"))


def revenue_by_city(t: RentalTables) -> DataFrame:
    """Revenue, payments and paying customers per city id, by the paying
    customer's address; fees without a rental count too."""
    per_customer = (t.unique_payments()
                    .where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")))
    return (per_customer.join(_customer_city(t), "customer_id")
            .groupBy("city_id", "city")
            .agg(F.sum("revenue").cast("decimal(17,2)").alias("revenue"),
                 F.sum("payments").cast("bigint").alias("payments"),
                 F.count("customer_id").cast("bigint").alias("customers"))
            .select("city_id", "city", "revenue", "payments", "customers"))


def customer_lifetime_value(t: RentalTables) -> DataFrame:
    """Per renter: rentals, total paid (0.00 when none), first and last rental."""
    rentals = (t.current_rentals()
               .where(F.col("customer_id").isNotNull())
               .groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("rentals"),
                    F.min("rental_date").alias("first_rental"),
                    F.max("rental_date").alias("last_rental")))
    paid = (t.unique_payments()
            .where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.sum("amount").alias("paid")))
    return (t.renter.select("customer_id")
            .join(rentals, "customer_id", "left")
            .join(paid, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce("paid", F.lit(0)).cast("decimal(17,2)").alias("paid"),
                    "first_rental", "last_rental"))


def top_customers_by_spend(t: RentalTables, k: int = 10) -> DataFrame:
    """The ``k`` customers who paid the most, ties to the smaller id; names
    from renter, NULL for ids that are not renters."""
    paid = (t.unique_payments()
            .where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.sum("amount").cast("decimal(17,2)").alias("paid")))
    best = top_k(paid, "paid", k, tie_break=["customer_id"])
    return (best.join(t.renter.select("customer_id", "first_name", "last_name"),
                      "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "paid"))


# Films and copies ------------------------------------------------------------

def top_films_by_rentals(t: RentalTables, n: int = 10) -> DataFrame:
    """Films by number of distinct rentals (any version), top ``n`` dense
    ranks with every tie kept."""
    rental_copy = t.rental.select("rental_id", "inventory_id").distinct()
    per_film = (rental_copy.join(_copy_film(t), "inventory_id")
                .select("rental_id", "film_id").distinct()
                .groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals")))
    films = per_film.join(t.film.select("film_id", "title"), "film_id")
    ranked = top_n_with_ties(films, "rentals", n, method="dense")
    return ranked.select("film_id", "title", F.col("rentals").cast("bigint").alias("rentals"),
                         F.col("rank").cast("int").alias("rank"))


def films_never_rented(t: RentalTables) -> DataFrame:
    """Films with copies in stock none of which was ever rented."""
    copies = _copy_film(t).groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    rented_films = (t.rental.select("inventory_id").distinct()
                    .join(_copy_film(t), "inventory_id").select("film_id"))
    return (copies.join(rented_films, "film_id", "left_anti")
            .join(t.film.select("film_id", "title"), "film_id")
            .select("film_id", "title", F.col("copies").cast("bigint").alias("copies")))


def _returned_with_duration(t: RentalTables) -> DataFrame:
    """Returned current rentals with their film and its allowed period."""
    return (t.current_rentals()
            .where(F.col("return_date").isNotNull())
            .select("rental_id", "customer_id", "inventory_id",
                    elapsed_micros("rental_date", "return_date").alias("micros"))
            .join(_copy_film(t), "inventory_id")
            .join(t.film.select("film_id", "rental_duration")
                  .where(F.col("rental_duration").isNotNull()), "film_id"))


def overdue_rentals(t: RentalTables) -> DataFrame:
    """Returned rentals kept longer than the film's allowed period, with the
    excess in exact seconds."""
    allowed = F.col("rental_duration").cast("bigint") * F.lit(MICROS_PER_DAY)
    return (_returned_with_duration(t)
            .where(F.col("micros") > allowed)
            .select("rental_id", "customer_id", "film_id",
                    micros_to_seconds(F.col("micros") - allowed, 20).alias("over_seconds")))


def open_rentals_as_of(t: RentalTables, at: str | dt.datetime = "2023-07-01T00:00:00") -> DataFrame:
    """Rentals out at the instant ``at`` (UTC when no zone is given)."""
    instant = _instant(at)
    return (t.current_rentals()
            .where((F.col("rental_date") < instant)
                   & (F.col("return_date").isNull() | (F.col("return_date") >= instant)))
            .select("rental_id", "customer_id", "inventory_id", "rental_date"))


def inventory_utilization(t: RentalTables) -> DataFrame:
    """Per copy, rented or not: number of rentals and total rented seconds
    (returned rentals, exact, 0 when none)."""
    per_copy = (t.current_rentals()
                .groupBy("inventory_id")
                .agg(F.count(F.lit(1)).alias("rentals"),
                     F.sum(elapsed_micros("rental_date", "return_date")
                           .cast("decimal(38,0)")).alias("micros")))
    return (t.inventory.select("inventory_id", "film_id", "store_id")
            .join(per_copy, "inventory_id", "left")
            .select("inventory_id", "film_id", "store_id",
                    F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    micros_to_seconds(F.coalesce("micros", F.lit(0))).alias("rented_seconds")))


def store_monthly_rentals(t: RentalTables) -> DataFrame:
    """Rentals and distinct renting customers per (store, UTC month)."""
    per_customer = (t.current_rentals()
                    .join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
                    .groupBy("store_id", month_start("rental_date").alias("month"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_customer.groupBy("store_id", "month")
            .agg(F.sum("n").cast("bigint").alias("rentals"),
                 F.count("customer_id").cast("bigint").alias("customers")))


def category_rank_per_city(t: RentalTables, n: int = 3) -> DataFrame:
    """Per city id, its ``n`` most rented categories by dense rank, ties kept."""
    copy_category = (_copy_film(t).join(_film_categories(t), "film_id")
                     .select("inventory_id", "category_id"))
    per_customer = (t.current_rentals().select("customer_id", "inventory_id")
                    .join(copy_category, "inventory_id")
                    .groupBy("customer_id", "category_id").agg(F.count(F.lit(1)).alias("rentals")))
    counts = (per_customer.join(_customer_city(t).select("customer_id", "city_id"), "customer_id")
              .groupBy("city_id", "category_id").agg(F.sum("rentals").alias("rentals")))
    ranked = top_n_with_ties(counts, "rentals", n, method="dense", partition_by=["city_id"])
    return ranked.select("city_id", "category_id", "rentals", F.col("rank").cast("int").alias("rank"))


def daily_rental_activity(t: RentalTables, start: str = "2020-01-01",
                          end: str = "2023-12-31") -> DataFrame:
    """Rentals started and copies returned on every UTC day of the span,
    zero days included."""
    spark = t.rental.sparkSession
    events = (t.current_rentals()
              .select(F.explode(F.array(
                  F.struct(F.lit(0).alias("kind"), utc_date("rental_date").alias("ds")),
                  F.struct(F.lit(1).alias("kind"), utc_date("return_date").alias("ds"))))
                  .alias("e"))
              .select("e.kind", "e.ds")
              .where(F.col("ds").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    per_day = events.groupBy("ds").agg(
        F.count_if(F.col("kind") == 0).cast("bigint").alias("started"),
        F.count_if(F.col("kind") == 1).cast("bigint").alias("returned"))
    return (date_spine(spark, start, end).join(per_day, "ds", "left")
            .select("ds", F.coalesce("started", F.lit(0)).alias("started"),
                    F.coalesce("returned", F.lit(0)).alias("returned")))


def actor_category_breadth(t: RentalTables) -> DataFrame:
    """Per actor: distinct films and distinct categories of those films."""
    fa = t.film_actor_pairs()
    films = fa.groupBy("actor_id").agg(F.count(F.lit(1)).alias("films"))
    categories = (fa.join(t.film_category_pairs(), "film_id")
                  .select("actor_id", "category_id").distinct()
                  .groupBy("actor_id").agg(F.count(F.lit(1)).alias("categories")))
    return (t.actor.select("actor_id")
            .join(films, "actor_id", "left").join(categories, "actor_id", "left")
            .select("actor_id", F.coalesce("films", F.lit(0)).cast("bigint").alias("films"),
                    F.coalesce("categories", F.lit(0)).cast("bigint").alias("categories")))


def rental_duration_by_category(t: RentalTables) -> DataFrame:
    """Per category: returned rentals, total and mean rental time in seconds."""
    per_copy = (t.current_rentals()
                .where(F.col("return_date").isNotNull())
                .groupBy("inventory_id")
                .agg(F.count(F.lit(1)).alias("returned"),
                     F.sum(elapsed_micros("rental_date", "return_date")
                           .cast("decimal(38,0)")).alias("micros")))
    per_cat = (per_copy.join(_copy_film(t), "inventory_id")
               .join(_film_categories(t), "film_id")
               .groupBy("category_id", "name")
               .agg(F.sum("returned").cast("bigint").alias("returned"),
                    micros_to_seconds(F.sum("micros")).alias("total_seconds")))
    return per_cat.select("category_id", "name", "returned", "total_seconds",
                          (F.col("total_seconds").cast("double") / F.col("returned"))
                          .alias("mean_seconds"))


def late_return_rate_by_category(t: RentalTables) -> DataFrame:
    """Per category: returned rentals with a known allowed period, how many
    were late, and the late share."""
    allowed = F.col("rental_duration").cast("bigint") * F.lit(MICROS_PER_DAY)
    per_film = (_returned_with_duration(t)
                .groupBy("film_id")
                .agg(F.count(F.lit(1)).alias("returned"),
                     F.count_if(F.col("micros") > allowed).alias("late")))
    per_cat = (per_film.join(_film_categories(t), "film_id")
               .groupBy("category_id")
               .agg(F.sum("returned").cast("bigint").alias("returned"),
                    F.sum("late").cast("bigint").alias("late")))
    return per_cat.withColumn("late_share", F.col("late").cast("double") / F.col("returned"))


# Customers -------------------------------------------------------------------

def monthly_active_customers(t: RentalTables) -> DataFrame:
    """Distinct customers renting in each UTC month (exact); a month with
    only anonymous rentals gives 0."""
    return (t.current_rentals()
            .select(month_start("rental_date").alias("month"), "customer_id").distinct()
            .groupBy("month").agg(F.count("customer_id").cast("bigint").alias("customers")))


def unpaid_rentals(t: RentalTables) -> DataFrame:
    """Returned rentals with no payment row at all."""
    paid = t.payment.select("rental_id").where(F.col("rental_id").isNotNull())
    return (t.current_rentals()
            .where(F.col("return_date").isNotNull())
            .join(paid, "rental_id", "left_anti")
            .select("rental_id", "customer_id", "return_date"))


def duplicate_renter_emails(t: RentalTables) -> DataFrame:
    """Normalised e-mail addresses held by two or more renters, with the ids."""
    return (t.renter.select("customer_id", email_norm("email").alias("email_norm"))
            .where(F.col("email_norm").isNotNull())
            .groupBy("email_norm")
            .agg(F.count(F.lit(1)).cast("bigint").alias("renters"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("renters") >= 2))


def renter_cohort_retention(t: RentalTables) -> DataFrame:
    """Customers by month of first rental, counted in each month they rented
    (offset 0 is the cohort month)."""
    active = (t.current_rentals()
              .where(F.col("customer_id").isNotNull())
              .select("customer_id", month_start("rental_date").alias("month")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    offset = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    return (active.join(cohorts, "customer_id")
            .groupBy("cohort_month", offset.alias("month_offset"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))


# Reference SQL (DuckDB, session time zone UTC) over views named after the
# tables; each states what the report of the same name returns.

_RENTAL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id
              ORDER BY last_update DESC) AS rn__ FROM rental) WHERE rn__ = 1)"""
_PAYMENT = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id) AS pn__
               FROM payment) WHERE pn__ = 1)"""
_FC = "(SELECT DISTINCT film_id, category_id FROM film_category)"
_SECONDS = "CAST(CAST({x} AS DECIMAL(38,0)) / 1000000 AS DECIMAL({p},6))"

REVENUE_BY_CATEGORY_MONTH_SQL = f"""
SELECT c.category_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month, c.name,
       CAST(sum(p.amount) AS DECIMAL(17,2)) AS revenue, CAST(count(*) AS BIGINT) AS payments
FROM {_PAYMENT} p JOIN {_RENTAL} r ON p.rental_id = r.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN {_FC} fc ON fc.film_id = i.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY 1, 2, 3
"""

REVENUE_BY_CITY_SQL = f"""
SELECT ci.city_id, ci.city, CAST(sum(p.amount) AS DECIMAL(17,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT p.customer_id) AS BIGINT) AS customers
FROM {_PAYMENT} p JOIN renter cu ON cu.customer_id = p.customer_id
JOIN address a ON a.address_id = cu.address_id JOIN city ci ON ci.city_id = a.city_id
GROUP BY 1, 2
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT cu.customer_id,
       CAST((SELECT count(*) FROM {_RENTAL} r WHERE r.customer_id = cu.customer_id) AS BIGINT) AS rentals,
       CAST(coalesce((SELECT sum(amount) FROM {_PAYMENT} p WHERE p.customer_id = cu.customer_id), 0)
            AS DECIMAL(17,2)) AS paid,
       (SELECT min(rental_date) FROM {_RENTAL} r WHERE r.customer_id = cu.customer_id) AS first_rental,
       (SELECT max(rental_date) FROM {_RENTAL} r WHERE r.customer_id = cu.customer_id) AS last_rental
FROM renter cu
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT s.customer_id, cu.first_name, cu.last_name, s.paid
FROM (SELECT customer_id, CAST(sum(amount) AS DECIMAL(17,2)) AS paid FROM {_PAYMENT}
      WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY paid DESC, customer_id LIMIT 10) s
LEFT JOIN renter cu ON cu.customer_id = s.customer_id
"""

TOP_FILMS_BY_RENTALS_SQL = """
SELECT film_id, title, rentals, rank FROM (
  SELECT f.film_id, f.title, CAST(count(DISTINCT r.rental_id) AS BIGINT) AS rentals,
         CAST(dense_rank() OVER (ORDER BY count(DISTINCT r.rental_id) DESC) AS INTEGER) AS rank
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  GROUP BY f.film_id, f.title) WHERE rank <= 10
"""

FILMS_NEVER_RENTED_SQL = """
SELECT f.film_id, f.title, CAST(count(*) AS BIGINT) AS copies
FROM film f JOIN inventory i ON i.film_id = f.film_id
WHERE NOT EXISTS (SELECT 1 FROM rental r JOIN inventory i2 ON i2.inventory_id = r.inventory_id
                  WHERE i2.film_id = f.film_id)
GROUP BY 1, 2
"""

OVERDUE_RENTALS_SQL = f"""
SELECT r.rental_id, r.customer_id, f.film_id,
       {_SECONDS.format(x="epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * 86400000000", p=20)} AS over_seconds
FROM {_RENTAL} r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
WHERE r.return_date IS NOT NULL AND f.rental_duration IS NOT NULL
  AND epoch_us(r.return_date) - epoch_us(r.rental_date) > f.rental_duration * 86400000000
"""

OPEN_RENTALS_AS_OF_SQL = f"""
SELECT rental_id, customer_id, inventory_id, rental_date FROM {_RENTAL}
WHERE rental_date < TIMESTAMPTZ '2023-07-01 00:00:00+00'
  AND (return_date IS NULL OR return_date >= TIMESTAMPTZ '2023-07-01 00:00:00+00')
"""

INVENTORY_UTILIZATION_SQL = f"""
SELECT i.inventory_id, i.film_id, i.store_id, CAST(count(r.rental_id) AS BIGINT) AS rentals,
       {_SECONDS.format(x="coalesce(sum(epoch_us(r.return_date) - epoch_us(r.rental_date)), 0)", p=36)} AS rented_seconds
FROM inventory i LEFT JOIN {_RENTAL} r ON r.inventory_id = i.inventory_id
GROUP BY 1, 2, 3
"""

STORE_MONTHLY_RENTALS_SQL = f"""
SELECT i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS rentals, CAST(count(DISTINCT r.customer_id) AS BIGINT) AS customers
FROM {_RENTAL} r JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2
"""

CATEGORY_RANK_PER_CITY_SQL = f"""
SELECT city_id, category_id, rentals, rank FROM (
  SELECT ci.city_id, c.category_id, CAST(count(*) AS BIGINT) AS rentals,
         CAST(dense_rank() OVER (PARTITION BY ci.city_id ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM {_RENTAL} r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN {_FC} fc ON fc.film_id = i.film_id JOIN category c ON c.category_id = fc.category_id
  JOIN renter cu ON cu.customer_id = r.customer_id JOIN address a ON a.address_id = cu.address_id
  JOIN city ci ON ci.city_id = a.city_id
  GROUP BY 1, 2) WHERE rank <= 3
"""

DAILY_RENTAL_ACTIVITY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS ds FROM range(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)),
r AS {_RENTAL}
SELECT days.ds,
  CAST((SELECT count(*) FROM r WHERE CAST(r.rental_date AS DATE) = days.ds) AS BIGINT) AS started,
  CAST((SELECT count(*) FROM r WHERE CAST(r.return_date AS DATE) = days.ds) AS BIGINT) AS returned
FROM days
"""

ACTOR_CATEGORY_BREADTH_SQL = f"""
SELECT a.actor_id,
  CAST((SELECT count(DISTINCT fa.film_id) FROM film_actor fa WHERE fa.actor_id = a.actor_id) AS BIGINT) AS films,
  CAST((SELECT count(DISTINCT fc.category_id) FROM film_actor fa JOIN film_category fc ON fc.film_id = fa.film_id
        WHERE fa.actor_id = a.actor_id) AS BIGINT) AS categories
FROM actor a
"""

RENTAL_DURATION_BY_CATEGORY_SQL = f"""
SELECT category_id, name, returned, total_seconds, CAST(total_seconds AS DOUBLE) / returned AS mean_seconds
FROM (SELECT c.category_id, c.name, CAST(count(*) AS BIGINT) AS returned,
        {_SECONDS.format(x="sum(epoch_us(r.return_date) - epoch_us(r.rental_date))", p=36)} AS total_seconds
      FROM {_RENTAL} r JOIN inventory i ON i.inventory_id = r.inventory_id
      JOIN {_FC} fc ON fc.film_id = i.film_id JOIN category c ON c.category_id = fc.category_id
      WHERE r.return_date IS NOT NULL GROUP BY 1, 2)
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM {_RENTAL} GROUP BY 1
"""

UNPAID_RENTALS_SQL = f"""
SELECT r.rental_id, r.customer_id, r.return_date FROM {_RENTAL} r
WHERE r.return_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""

DUPLICATE_RENTER_EMAILS_SQL = """
SELECT email_norm, CAST(count(*) AS BIGINT) AS renters, list_sort(list(customer_id)) AS customer_ids
FROM (SELECT customer_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm FROM renter)
WHERE email_norm IS NOT NULL AND email_norm <> ''
GROUP BY 1 HAVING count(*) >= 2
"""

LATE_RETURN_RATE_BY_CATEGORY_SQL = f"""
SELECT category_id, returned, late, CAST(late AS DOUBLE) / returned AS late_share FROM (
  SELECT fc.category_id, CAST(count(*) AS BIGINT) AS returned,
         CAST(sum(CASE WHEN epoch_us(r.return_date) - epoch_us(r.rental_date) > f.rental_duration * 86400000000
                  THEN 1 ELSE 0 END) AS BIGINT) AS late
  FROM {_RENTAL} r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  JOIN {_FC} fc ON fc.film_id = i.film_id JOIN category c ON c.category_id = fc.category_id
  WHERE r.return_date IS NOT NULL AND f.rental_duration IS NOT NULL
  GROUP BY 1)
"""

RENTER_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month
           FROM {_RENTAL} WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
       CAST(count(*) AS BIGINT) AS customers
FROM m JOIN c USING (customer_id) GROUP BY 1, 2
"""

RENTAL_STREAM_HOURLY_SQL = """
SELECT date_trunc('hour', rental_date) AS hour_start, CAST(count(DISTINCT rental_id) AS BIGINT) AS rentals
FROM rental GROUP BY 1
"""

PAYMENT_STREAM_DAILY_REVENUE_SQL = f"""
SELECT CAST(payment_date AS DATE) AS day, CAST(sum(amount) AS DECIMAL(17,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS payments
FROM {_PAYMENT} GROUP BY 1
"""

RENTAL_LATEST_STATE_SQL = f"""
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM {_RENTAL}
"""

OPEN_RENTALS_STREAM_SQL = f"""
SELECT i.store_id, CAST(count(*) FILTER (WHERE r.return_date IS NULL) AS BIGINT) AS out
FROM {_RENTAL} r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1
"""

RENTAL_SQL = {
    "rental_stream_hourly": RENTAL_STREAM_HOURLY_SQL,
    "payment_stream_daily_revenue": PAYMENT_STREAM_DAILY_REVENUE_SQL,
    "rental_state_stream_upsert": RENTAL_LATEST_STATE_SQL,
    "rental_latest_state": RENTAL_LATEST_STATE_SQL,
    "open_rentals_stream": OPEN_RENTALS_STREAM_SQL,
    "revenue_by_category_month": REVENUE_BY_CATEGORY_MONTH_SQL,
    "revenue_by_city": REVENUE_BY_CITY_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "top_customers_by_spend": TOP_CUSTOMERS_BY_SPEND_SQL,
    "top_films_by_rentals": TOP_FILMS_BY_RENTALS_SQL,
    "films_never_rented": FILMS_NEVER_RENTED_SQL,
    "overdue_rentals": OVERDUE_RENTALS_SQL,
    "open_rentals_as_of": OPEN_RENTALS_AS_OF_SQL,
    "inventory_utilization": INVENTORY_UTILIZATION_SQL,
    "store_monthly_rentals": STORE_MONTHLY_RENTALS_SQL,
    "category_rank_per_city": CATEGORY_RANK_PER_CITY_SQL,
    "daily_rental_activity": DAILY_RENTAL_ACTIVITY_SQL,
    "actor_category_breadth": ACTOR_CATEGORY_BREADTH_SQL,
    "rental_duration_by_category": RENTAL_DURATION_BY_CATEGORY_SQL,
    "monthly_active_customers": MONTHLY_ACTIVE_CUSTOMERS_SQL,
    "unpaid_rentals": UNPAID_RENTALS_SQL,
    "duplicate_renter_emails": DUPLICATE_RENTER_EMAILS_SQL,
    "late_return_rate_by_category": LATE_RETURN_RATE_BY_CATEGORY_SQL,
    "renter_cohort_retention": RENTER_COHORT_RETENTION_SQL,
}
