"""Approximate answers with stated error bounds, and reproducible samples.

* distinct customers per month: theta sketches, exact below the sketch's
  nominal size and about 0.8 % standard error beyond (``lg_nom_entries=14``);
* rental-length quantiles per category: ``percentile_approx`` with accuracy
  10 000, so each returned value is an actual length whose rank is within
  n / 10 000 of the target;
* heavy-hitter films: per-film counts are additive, so they are computed
  exactly with map-side partial aggregation (error 0, within any bound) and
  filtered against the total;
* sample: a Bernoulli draw decided by a hash of (seed, rental_id), so every
  version of a rental agrees and a rerun returns the same rows.  The draw is
  applied before de-duplication, which then only shuffles the sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.time import elapsed_micros, month_start
from reelhouse.tables import RENTAL_COLUMNS, RentalTables, current_rentals

HASH_SPACE = 1 << 53


def approx_monthly_active_customers(t: RentalTables, lg_nom_entries: int = 14) -> DataFrame:
    rentals = t.current_rentals()
    return (rentals.groupBy(month_start("rental_date").alias("month"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_nom_entries))
                 .cast("bigint").alias("customers_est")))


def approx_rental_length_quantiles(t: RentalTables, accuracy: int = 10_000) -> DataFrame:
    per_copy = (t.current_rentals().where(F.col("return_date").isNotNull())
                .select("inventory_id",
                        (elapsed_micros("rental_date", "return_date") / F.lit(1e6)).alias("length")))
    lengths = (per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
               .join(t.film_category_pairs(), "film_id")
               .join(t.category.select("category_id"), "category_id"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (lengths.groupBy("category_id").agg(q.alias("q"))
            .select("category_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def film_rental_counts(t: RentalTables) -> DataFrame:
    """Distinct rentals per film, each rental counted once for the film of
    its current copy."""
    return (t.current_rentals().select("rental_id", "inventory_id")
            .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals")))


def approx_top_films(t: RentalTables, min_share: float = 0.001) -> DataFrame:
    """Films with at least ``min_share`` of all counted rentals."""
    counts = film_rental_counts(t)
    # One scalar (the total) is read back to set the threshold.
    total = counts.agg(F.sum("rentals")).first()[0] or 0
    return (counts.where(F.col("rentals") >= F.lit(min_share * total))
            .select("film_id", F.col("rentals").cast("bigint").alias("rentals_est")))


def keep_by_hash(key: str, fraction: float, seed: int) -> F.Column:
    """True for about ``fraction`` of keys, decided by the key and seed alone."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(HASH_SPACE))
    return h < F.lit(int(fraction * HASH_SPACE))


def sampled_rentals(rental: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of current rentals, one row each."""
    return current_rentals(rental.where(keep_by_hash("rental_id", fraction, seed))).select(*RENTAL_COLUMNS)
