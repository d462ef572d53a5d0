"""The learned reports keep what they promise."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.plans import models
from reelhouse.tables import RentalTables
from tests.conftest import data_dir


def test_everyone_gets_ten_films_not_rented_yet(spark):
    tables = RentalTables.load(spark, data_dir("sf0.01"))
    rented = models.customer_film_counts(tables).checkpoint()
    found = models.film_recommendations(tables).checkpoint()
    assert found.join(rented, ["customer_id", "film_id"]).count() == 0
    films = rented.select("film_id").distinct().count()
    want = rented.groupBy("customer_id").agg(F.least(F.lit(10), films - F.count("*")).alias("want")).where("want > 0")
    got = found.groupBy("customer_id").agg(F.count_distinct("film_id").alias("n"), F.max("rank").alias("last"))
    assert want.join(got, "customer_id", "left").where("NOT (n <=> want AND last <=> want)").count() == 0


def test_numbers_follow_the_order(spark):
    rows = models.numbered(spark.range(1000).select((-F.col("id")).alias("id")).repartition(7), "id").collect()
    assert sorted((r.id, r.number) for r in rows) == [(i - 999, i + 1) for i in range(1000)]


def test_forecast_covers_28_days_per_store(spark):
    tables = RentalTables.load(spark, data_dir("sf0.01"))
    found = models.rental_demand_forecast(tables).checkpoint()
    last = models.daily_store_rentals(tables).agg(F.max("ds")).first()[0]
    per_store = found.groupBy("store_id").agg(F.count_distinct("ds").alias("days"), F.min("ds").alias("first"), F.count("*").alias("n"))
    assert {((r.first - last).days, r.days, r.n) for r in per_store.collect()} == {(1, 28, 28)}
    assert found.where("forecast IS NULL OR forecast < 0").count() == 0


def test_every_renter_gets_a_score_and_a_segment(spark):
    tables = RentalTables.load(spark, data_dir("sf0.01"))
    renters = sorted(r.customer_id for r in tables.renter.select("customer_id").collect())
    scores = models.renter_activity_model(tables).collect()
    segments = models.renter_segments(tables).collect()
    assert sorted(r.customer_id for r in scores) == renters == sorted(r.customer_id for r in segments)
    assert all(0 <= r.p_active <= 1 for r in scores) and {r.segment for r in segments} <= set(range(5))
