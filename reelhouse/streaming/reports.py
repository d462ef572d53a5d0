"""Category reports that stay current while payments and rentals stream in.

A rental counts by its newest version.  What it adds to the reports is kept as
state in the stream's checkpoint.  When a newer version or a payment arrives,
the rental gives out the difference: what it adds now, less what it added
before.  Each batch adds its differences to the stored totals, which are a few
rows per category.

Rentals with neighbouring ids share one state, since Spark calls Python once
per state.  A batch reads and writes only the states of the rentals it touches.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelhouse.landing.files import last_before, last_runs, write_table
from reelhouse.streaming.jobs import start_batches
from reelhouse.tables import RentalTables

REVENUE = "revenue"
PATTERNS = {"a%": "city ILIKE 'a%'", "%-%": "city LIKE '%-%'"}
FIGURES = ("rows", "filled", "micros")
#: Rentals that share a state have ids that are equal but for so many low bits.
SHARED_BITS = 8
EVENT = ("rental_id", "payment_id", "version", "categories", "reports", "amount", "filled")
SUMS = ("payments", "paid", "rentals", "returned", "micros")


def _categories_of_copies(tables: RentalTables) -> DataFrame:
    """The category names of each copy's film, one for each of its categories."""
    return (tables.inventory.select("inventory_id", "film_id").join(tables.film_category_pairs(), "film_id")
            .join(tables.category.select("category_id", "name"), "category_id")
            .groupBy("inventory_id").agg(F.collect_list("name").alias("categories")))


def _reports_of_customers(tables: RentalTables) -> DataFrame:
    """The patterns that each customer's city matches."""
    matched = F.array_compact(F.array(*[F.when(F.expr(test), F.lit(name)) for name, test in PATTERNS.items()]))
    return (tables.renter.select("customer_id", "address_id").join(tables.address.select("address_id", "city_id"), "address_id")
            .join(tables.city.select("city_id", "city"), "city_id").groupBy("customer_id")
            .agg(F.flatten(F.collect_list(matched)).alias("reports")))


def _events(payments: DataFrame, rentals: DataFrame, tables: RentalTables) -> DataFrame:
    """Versions and payments alike: ``amount`` is the rental time or the sum
    paid, in millionths, and ``filled`` tells whether there is one."""
    def names(column: str) -> Column:
        return F.coalesce(F.to_json(column), F.lit("[]"))

    micros = F.unix_micros("return_date") - F.unix_micros("rental_date")
    versions = (rentals.join(_categories_of_copies(tables), "inventory_id", "left")
                .join(_reports_of_customers(tables), "customer_id", "left")
                .select("rental_id", F.lit(None).cast("string").alias("payment_id"), F.unix_micros("last_update").alias("version"),
                        names("categories").alias("categories"), names("reports").alias("reports"),
                        F.coalesce(micros, F.lit(0)).alias("amount"), micros.isNotNull().alias("filled")))
    paid = payments.where("rental_id IS NOT NULL").select(
        "rental_id", F.col("payment_id").cast("string").alias("payment_id"), F.lit(0).cast("long").alias("version"),
        F.lit("[]").alias("categories"), F.lit("[]").alias("reports"),
        (F.col("amount") * 1_000_000).cast("long").alias("amount"), F.lit(True).alias("filled"))
    return versions.unionByName(paid).withColumn("shared", F.shiftright("rental_id", SHARED_BITS))


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The difference that new versions and payments make, summed over rentals
    of the same categories and reports.  The state holds for each rental its
    newest version, if any, and its payments."""
    rentals = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
    sums = defaultdict(lambda: [0] * len(SUMS))

    def count(rental: str, sign: int) -> None:
        newest, payments = rentals[rental]
        if newest:
            _, categories, reports, micros, returned = newest
            found = sums[categories, reports]
            for i, n in enumerate((len(payments), sum(payments.values()), 1, int(returned), micros)):
                found[i] += sign * n

    touched = set()
    for batch in batches:
        for number, payment, version, categories, reports, amount, filled in zip(*(batch[c].tolist() for c in EVENT)):
            rental = str(number)
            if rental not in touched:
                touched.add(rental)
                rentals.setdefault(rental, [None, {}])
                count(rental, -1)
            newest, payments = rentals[rental]
            if payment is not None:
                payments[payment] = amount
            elif newest is None or version > newest[0]:
                rentals[rental][0] = [version, categories, reports, amount, filled]
    for rental in touched:
        count(rental, 1)
    state.update((zlib.compress(json.dumps(rentals, separators=(",", ":")).encode(), 1),))
    yield pd.DataFrame([(*names, *found) for names, found in sums.items() if any(found)],
                       columns=["categories", "reports", *SUMS])


def _differences(changes: DataFrame) -> DataFrame:
    """``report``, ``category_name`` and the figures that ``changes`` add."""
    def figures(report: Column, *columns: str) -> Column:
        return F.struct(report.alias("report"), *[F.col(c).cast("decimal(28,0)").alias(f) for c, f in zip(columns, FIGURES)])

    reports = F.concat(F.array(figures(F.lit(REVENUE), "payments", "payments", "paid")), F.transform(
        F.from_json("reports", "array<string>"), lambda report: figures(report, "rentals", "returned", "micros")))
    return (changes.withColumn("category_name", F.explode(F.from_json("categories", "array<string>")))
            .select("category_name", F.inline(reports)).select("report", "category_name", *FIGURES))


def start_category_reports(payments: DataFrame, rentals: DataFrame, tables: RentalTables, table: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the reports in ``table`` current from the streams ``payments`` and
    ``rentals``, in whatever order they bring their rows.  Copies, older
    versions and batches that run again change nothing."""
    changes = _events(payments, rentals, tables).groupBy("shared").applyInPandasWithState(
        _changes, "categories string, reports string, " + ", ".join(f"{name} long" for name in SUMS), "rentals binary",
        "append", GroupStateTimeout.NoTimeout)

    def add(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        differences = _differences(batch)
        last = last_before(last_runs(spark, table, "upto"), epoch)  # a batch that runs again starts from the same totals
        if last is not None:
            differences = differences.unionByName(spark.read.parquet(last))
        write_table(differences.groupBy("report", "category_name").agg(
            *[F.sum(f).cast("decimal(28,0)").alias(f) for f in FIGURES]), f"{table}/upto={epoch}")
    return start_batches(changes, checkpoint, "append", add, available_now)


def read_category_reports(spark: SparkSession, table: str) -> DataFrame:
    """``report``, ``category_name`` and ``total``: revenue, and for each city
    pattern the rental time in seconds of customers who live there, NULL while
    nothing was returned."""
    sums = spark.read.parquet(last_before(last_runs(spark, table, "upto")))
    total = F.when(F.col("filled") > 0, F.col("micros") * F.lit("0.000001").cast("decimal(6,6)"))
    return sums.where("rows > 0").select("report", "category_name", total.cast("decimal(36,6)").alias("total"))


CATEGORY_REPORTS_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS pos FROM rental) WHERE pos = 1),
p AS (SELECT DISTINCT payment_id, rental_id, amount FROM payment),
c AS (SELECT r.*, category.name FROM r JOIN inventory USING (inventory_id)
      JOIN (SELECT DISTINCT film_id, category_id FROM film_category) USING (film_id) JOIN category USING (category_id)),
l AS (SELECT c.name, city.city, epoch_us(return_date) - epoch_us(rental_date) AS micros
      FROM c JOIN renter USING (customer_id) JOIN address USING (address_id) JOIN city USING (city_id))
SELECT 'revenue' AS report, name AS category_name, CAST(sum(amount) AS DECIMAL(36,6)) AS total FROM c JOIN p USING (rental_id) GROUP BY 2
UNION ALL SELECT 'a%', name, CAST(sum(CAST(micros AS DECIMAL(30,0))) * 0.000001 AS DECIMAL(36,6)) FROM l WHERE city ILIKE 'a%' GROUP BY 2
UNION ALL SELECT '%-%', name, CAST(sum(CAST(micros AS DECIMAL(30,0))) * 0.000001 AS DECIMAL(36,6)) FROM l WHERE city LIKE '%-%' GROUP BY 2
"""
