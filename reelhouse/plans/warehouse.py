"""Tables for analysts: rental history, a star schema, and dated reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.landing.files import write_table
from reelhouse.landing.snapshots import dated_path
from reelhouse.plans.reports import REPORTS
from reelhouse.tables import RentalTables


def rental_version_history(t: RentalTables, path: str) -> DataFrame:
    """Every version of every rental with the period in which it held
    (``valid_from`` inclusive, ``valid_to`` exclusive, NULL while it holds),
    written to ``path``.  At any instant one version of a rental is valid."""
    versions = t.rental.dropDuplicates(["rental_id", "last_update"])
    following = F.lead("last_update").over(Window.partitionBy("rental_id").orderBy("last_update"))
    return write_table(versions.select(
        "rental_id", F.col("last_update").alias("valid_from"), following.alias("valid_to"), "rental_date",
        "inventory_id", "customer_id", "return_date", "staff_id"), path)


def rental_star_schema(t: RentalTables, root: str) -> DataFrame:
    """Write the reporting schema under ``root`` and return its fact table.

    ``fact_rental`` has one row per rental with its payments added up.  Its ids
    always name a row of ``dim_customer``, ``dim_copy``, ``dim_film`` or the
    city table; ids that name nothing are NULL.  ``film_category`` lists each
    film's categories apart, so sums over the facts count nothing twice."""
    cities = t.city.select("city_id", "city")
    homes = t.address.select("address_id", "city_id").join(cities, "city_id")
    customers = write_table(t.renter.join(homes, "address_id", "left"), f"{root}/dim_customer")
    films = write_table(t.film, f"{root}/dim_film")
    known_films = films.select("film_id", F.col("film_id").alias("known"))
    copies = write_table(t.inventory.join(known_films, "film_id", "left").select(
        "inventory_id", "store_id", F.col("known").alias("film_id")), f"{root}/dim_copy")
    write_table(t.category, f"{root}/dim_category")
    write_table(t.film_category_pairs(), f"{root}/film_category")

    paid = t.payments_by_rental().groupBy("rental_id").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("paid"))
    customer = customers.select(F.col("customer_id").alias("renter_id"), "city_id")
    copy = copies.select(F.col("inventory_id").alias("copy_id"), "store_id", "film_id")
    facts = (t.current_rentals().join(paid, "rental_id", "left")
             .join(customer, F.col("customer_id") == F.col("renter_id"), "left")
             .join(copy, F.col("inventory_id") == F.col("copy_id"), "left"))
    return write_table(facts.select(
        "rental_id", "rental_date", "return_date", F.col("renter_id").alias("customer_id"), "city_id",
        F.col("copy_id").alias("inventory_id"), "store_id", "film_id", F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("paid", F.lit(0)).cast("decimal(17,2)").alias("paid")), f"{root}/fact_rental")


def land_reports(t: RentalTables, root: str, ds: str) -> DataFrame:
    """Write each rental report as a table of its own under
    ``<root>/reports/<report>/ds=<ds>/``, replacing that date only.  Returns
    one row per report: report, ds, and row_count as read back."""
    counts = []
    for name, report in REPORTS.items():
        landed = write_table(report(t), dated_path(root, name, ds, "reports"))
        counts.append((name, dt.date.fromisoformat(ds), landed.count()))
    return t.rental.sparkSession.createDataFrame(counts, "report string, ds date, row_count bigint")


# Reference SQL (DuckDB) over views named after the tables.

RENTAL_VERSION_HISTORY_SQL = """
SELECT rental_id, last_update AS valid_from,
       lead(last_update) OVER (PARTITION BY rental_id ORDER BY last_update) AS valid_to,
       rental_date, inventory_id, customer_id, return_date, staff_id
FROM (SELECT DISTINCT ON (rental_id, last_update) * FROM rental)
"""

RENTAL_STAR_SCHEMA_SQL = """
WITH r AS (SELECT DISTINCT ON (rental_id) * FROM rental ORDER BY rental_id, last_update DESC),
     p AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid
           FROM (SELECT DISTINCT ON (payment_id) * FROM payment) GROUP BY rental_id)
SELECT r.rental_id, r.rental_date, r.return_date, c.customer_id, city.city_id, i.inventory_id, i.store_id, f.film_id,
       coalesce(p.payments, 0) AS payments, CAST(coalesce(p.paid, 0) AS DECIMAL(17,2)) AS paid
FROM r LEFT JOIN p USING (rental_id)
LEFT JOIN renter c ON c.customer_id = r.customer_id
LEFT JOIN address a ON a.address_id = c.address_id
LEFT JOIN city ON city.city_id = a.city_id
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id
"""

WAREHOUSE_SQL = {
    "rental_version_history": RENTAL_VERSION_HISTORY_SQL,
    "rental_star_schema": RENTAL_STAR_SCHEMA_SQL,
}
