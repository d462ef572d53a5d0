"""Learned reports: recommendations, demand forecast, activity score, segments.

All four train with Spark ML on features aggregated by Spark from the
rental tables, so training data is spread over the cluster like any other
aggregate:

* ``film_recommendations``: implicit-feedback ALS on (customer, film,
  rentals); customers of like taste share one ranking of the films, and each
  gets its best films not rented yet;
* ``rental_demand_forecast``: a linear model of daily rentals per store
  (trend, weekday, month and store effects), projected 28 days past the
  last rental day;
* ``renter_activity_model``: logistic regression of the ``active`` flag on
  rental and payment behaviour, trained on renters flagged 0 or 1 and
  applied to every renter;
* ``renter_segments``: k-means on standardised frequency, spend, lateness
  and category-mix features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.time import MICROS_PER_DAY, elapsed_micros, utc_date
from reelhouse.tables import RentalTables


def customer_film_counts(t: RentalTables) -> DataFrame:
    """(customer_id, film_id, rentals) from current rentals."""
    return (t.current_rentals().where(F.col("customer_id").isNotNull())
            .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("rentals")))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number``, counting from 1 in ascending ``order``.  Each
    task counts its own range; only the ranges' sizes come together."""
    dealt = rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    starts = dealt.groupBy("part").count().select("part", before.alias("before"))
    own = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (dealt.withColumn("own", own).join(F.broadcast(starts), "part")
            .withColumn("number", F.col("own") + F.col("before")).drop("part", "own", "before"))


def film_recommendations(t: RentalTables, k: int = 10, segments: int = 50, rank: int = 16,
                         max_iter: int = 10, seed: int = 42) -> DataFrame:
    """The ``k`` best films per customer among those the customer has not
    rented: customer_id, film_id, rank, score.

    Customers are grouped into ``segments`` by their ALS factors, and all films
    are ranked once per segment.  Of a customer who rented s films, the k best
    others lie within the first s + k of that ranking, so the work grows with
    the rentals.  Only a customer who rented nearly all films gets fewer."""
    counts = customer_film_counts(t).checkpoint(eager=True)
    if counts.isEmpty():
        return counts.selectExpr("customer_id", "film_id", "1 AS rank", "0D AS score")
    # ALS takes ids up to 2^31 only.
    customers = numbered(counts.groupBy("customer_id").agg(F.count("*").alias("rented")), "customer_id").checkpoint()
    films = numbered(counts.select("film_id").distinct(), "film_id").checkpoint()
    ratings = (counts.join(customers.select("customer_id", F.col("number").cast("int").alias("user")), "customer_id")
               .join(films.select("film_id", F.col("number").cast("int").alias("item")), "film_id"))
    model = ALS(userCol="user", itemCol="item", ratingCol="rentals", implicitPrefs=True, rank=rank,
                maxIter=max_iter, regParam=0.05, alpha=10.0, seed=seed, nonnegative=True).fit(
        ratings.select("user", "item", F.col("rentals").cast("float").alias("rentals")))
    tastes = model.userFactors.select("id", array_to_vector("features").alias("features")).checkpoint()
    clusters = KMeans(k=segments, seed=seed, predictionCol="segment").fit(tastes)
    member = (clusters.transform(tastes).join(customers, F.col("id") == F.col("number"))
              .select("customer_id", "segment", "rented"))

    def score(centre):
        weighted = F.zip_with("features", F.array(*[F.lit(float(x)) for x in centre]), lambda a, b: a * b)
        return F.aggregate(weighted, F.lit(0.0), lambda total, x: total + x)

    scored = (model.itemFactors.select("id", F.posexplode(F.array(*map(score, clusters.clusterCenters())))
                                       .alias("segment", "score"))
              .join(films, F.col("id") == F.col("number"))
              .select("segment", (-F.col("score")).alias("cost"), "film_id"))
    ranked = numbered(scored, "segment", "cost", "film_id")
    ranking = ranked.select("segment", "film_id", "cost", (F.col("number") - F.col("segment") * films.count()).alias("place"))
    places = member.select("customer_id", "segment", F.explode(F.sequence(F.lit(1), F.col("rented") + k)).alias("place"))
    unseen = places.join(ranking, ["segment", "place"]).join(counts, ["customer_id", "film_id"], "left_anti")
    best = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return unseen.withColumn("rank", best).where(F.col("rank") <= k).select(
        "customer_id", "film_id", "rank", (-F.col("cost")).alias("score"))


def daily_store_rentals(t: RentalTables) -> DataFrame:
    """Rentals per (store_id, UTC day), zero days included between each
    store's first and the overall last day."""
    daily = (t.current_rentals()
             .join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
             .groupBy("store_id", utc_date("rental_date").alias("ds"))
             .agg(F.count(F.lit(1)).alias("rentals")))
    span = daily.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi")).first()
    if span["lo"] is None:
        return daily
    grid = daily.select("store_id").distinct().select(
        "store_id", F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]))).alias("ds"))
    return (grid.join(daily, ["store_id", "ds"], "left")
            .select("store_id", "ds", F.coalesce("rentals", F.lit(0)).cast("double").alias("rentals")))


def _calendar_features(df: DataFrame, origin) -> DataFrame:
    return (df.withColumn("t", F.datediff(F.col("ds"), F.lit(origin)).cast("double"))
            .withColumn("weekday", (F.dayofweek("ds") - 1).cast("double"))
            .withColumn("month_of_year", (F.month("ds") - 1).cast("double"))
            .withColumn("store_ix", F.col("store_id").cast("double")))


def rental_demand_forecast(t: RentalTables, horizon: int = 28) -> DataFrame:
    """Forecast rentals per store for the ``horizon`` days after the last
    rental day: store_id, ds, forecast (never negative)."""
    history = daily_store_rentals(t).checkpoint(eager=True)
    span = history.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi")).first()
    first = F.date_add(F.lit(span["hi"]), 1)
    future = history.select("store_id").distinct().select(
        "store_id", F.explode(F.sequence(first, F.date_add(first, horizon - 1))).alias("ds"))
    encoder = OneHotEncoder(inputCols=["weekday", "month_of_year", "store_ix"],
                            outputCols=["weekday_v", "month_v", "store_v"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["t", "weekday_v", "month_v", "store_v"], outputCol="features")
    model = Pipeline(stages=[encoder, assembler, LinearRegression(
        featuresCol="features", labelCol="rentals", regParam=0.01)]).fit(
        _calendar_features(history, span["lo"]))
    scored = model.transform(_calendar_features(future, span["lo"]))
    return scored.select("store_id", "ds", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast"))


def renter_features(t: RentalTables) -> DataFrame:
    """Per renter: rentals, spend, days since last rental (to the data's last
    day), mean rental days and late share; zeros for inactive renters."""
    rentals = t.current_rentals().where(F.col("customer_id").isNotNull())
    last_day = rentals.agg(F.max(utc_date("rental_date"))).first()[0]
    with_film = (rentals.join(t.inventory.select("inventory_id", "film_id"), "inventory_id", "left")
                 .join(t.film.select("film_id", "rental_duration"), "film_id", "left"))
    micros = elapsed_micros("rental_date", "return_date")
    late = micros > F.col("rental_duration").cast("bigint") * F.lit(MICROS_PER_DAY)
    per_customer = with_film.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("rentals"),
        F.max(utc_date("rental_date")).alias("last_day"),
        F.avg(micros / F.lit(MICROS_PER_DAY)).alias("mean_days"),
        F.avg(F.when(late, 1.0).otherwise(0.0)).alias("late_share"))
    spend = (t.unique_payments().where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.sum("amount").cast("double").alias("spend"),
                                         F.count(F.lit(1)).cast("double").alias("payments")))
    out = (t.renter.select("customer_id", "active")
           .join(per_customer, "customer_id", "left").join(spend, "customer_id", "left"))
    recency = F.datediff(F.lit(last_day), F.col("last_day")).cast("double") if last_day else F.lit(None)
    return out.select(
        "customer_id", "active",
        F.coalesce("rentals", F.lit(0.0)).alias("rentals"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("payments", F.lit(0.0)).alias("payments"),
        F.coalesce(recency, F.lit(10_000.0)).alias("recency_days"),
        F.coalesce("mean_days", F.lit(0.0)).alias("mean_days"),
        F.coalesce("late_share", F.lit(0.0)).alias("late_share"))


FEATURES = ["rentals", "spend", "payments", "recency_days", "mean_days", "late_share"]


def renter_activity_model(t: RentalTables, seed: int = 42) -> DataFrame:
    """Probability that each renter is active: customer_id, active (the
    flag as stored), p_active.  Trained on renters flagged 0 or 1."""
    features = renter_features(t).checkpoint(eager=True)
    train = features.where(F.col("active").isin(0, 1)).withColumn("label", F.col("active").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)])
    model = pipeline.fit(train)
    scored = model.transform(features)
    return scored.select("customer_id", "active",
                         F.element_at(_vector_to_array("probability"), 2).alias("p_active"))


def _vector_to_array(c: str):
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(c))


def category_mix(t: RentalTables) -> DataFrame:
    """Per customer, the share of its rentals in each category (one column
    per category id, the category table being small and fixed)."""
    rentals = (t.current_rentals().where(F.col("customer_id").isNotNull())
               .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
               .join(t.film_category_pairs(), "film_id"))
    ids = sorted(r[0] for r in t.category.select("category_id").distinct().collect())
    counts = rentals.groupBy("customer_id").pivot("category_id", ids).agg(F.count(F.lit(1)))
    total = sum(F.coalesce(F.col(str(i)), F.lit(0)) for i in ids) if ids else F.lit(0)
    return counts.select("customer_id", *[
        (F.coalesce(F.col(str(i)), F.lit(0)) / F.greatest(total, F.lit(1))).cast("double").alias(f"cat_{i}")
        for i in ids])


def renter_segments(t: RentalTables, k: int = 5, seed: int = 42) -> DataFrame:
    """Behaviour segment of each renter: customer_id, segment (0..k-1)."""
    base = renter_features(t)
    mix = category_mix(t)
    data = base.join(mix, "customer_id", "left").na.fill(0.0).checkpoint(eager=True)
    cols = FEATURES + [c for c in mix.columns if c.startswith("cat_")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)])
    model = pipeline.fit(data)
    return model.transform(data).select("customer_id", F.col("segment").cast("int").alias("segment"))
