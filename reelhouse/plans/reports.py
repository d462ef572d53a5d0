"""The seven rental reports, in both editions.

The SQL edition (the default) and the DataFrame edition disagree on several
points; where they do, both are offered under names that say what they
compute:

* films per category, top actors by allowed rental period, top category by
  revenue, films without inventory (with id, or titles only);
* actors with the most films in a category (dense rank, descending) and the
  actors with the fewest (rank with gaps, ascending);
* active and inactive customers per city name;
* per city-name pattern, the category with the longest total rental time:
  case-insensitive, by name, exact to the microsecond; or case-sensitive, by
  category id, in whole epoch seconds, unlabelled.

Reports read the current state of the change-log tables (latest version of a
rental, one row per payment, distinct bridge pairs).  Aggregations are done at
the finest useful key before joining dimensions, so wide fact tables are
shuffled once and hot keys collapse in map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.time import elapsed_micros, epoch_seconds, micros_to_seconds
from reelhouse.operators.ranking import first_per_group, top_k, top_n_with_ties
from reelhouse.operators.patterns import tag_patterns
from reelhouse.tables import RentalTables

DEFAULT_CATEGORY = "Children"
DEFAULT_PATTERNS = ("a%", "%-%")


def films_per_category(t: RentalTables) -> DataFrame:
    """Film count per category id, largest first; empty categories drop out."""
    pairs = t.film_category_pairs()
    counts = pairs.groupBy("category_id").agg(F.count("film_id").alias("films_count"))
    return (t.category.select("category_id", "name")
            .join(counts, "category_id")
            .select("category_id", "name", "films_count")
            .orderBy(F.desc("films_count")))


def top_actors_by_rental_duration(t: RentalTables, k: int = 10) -> DataFrame:
    """The ``k`` actors whose films have the largest total allowed rental
    period (a film attribute, not rentals); ties to the smaller actor id."""
    per_actor = (t.film_actor_pairs()
                 .join(t.film.select("film_id", "rental_duration"), "film_id")
                 .groupBy("actor_id")
                 .agg(F.sum("rental_duration").cast("bigint").alias("films_rental_duration")))
    joined = t.actor.select("actor_id", "first_name", "last_name").join(per_actor, "actor_id")
    return top_k(joined, "films_rental_duration", k, tie_break=["actor_id"]).select(
        "actor_id", "first_name", "last_name", "films_rental_duration")


def revenue_per_film(t: RentalTables) -> DataFrame:
    """Sum of payments per film, through the rental and its copy.

    Payments are de-duplicated and summed per rental in the partitioning the
    current rentals already have, so that join needs no further shuffle; the
    sum per film comes before the bridge, which then sees one row per film."""
    per_rental = (t.payments_by_rental()
                  .groupBy("rental_id").agg(F.sum("amount").alias("amount")))
    rentals = t.current_rentals().select("rental_id", "inventory_id")
    return (per_rental.join(rentals, "rental_id")
            .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("amount").alias("amount")))


def top_category_by_revenue(t: RentalTables, k: int = 1) -> DataFrame:
    """The category name with the largest sum of payments; namesakes merge,
    a film in two categories gives its payments to both."""
    by_name = (revenue_per_film(t)
               .join(t.film_category_pairs(), "film_id")
               .join(t.category.select("category_id", "name"), "category_id")
               .groupBy("name")
               .agg(F.sum("amount").cast("decimal(17,2)").alias("sum_payment")))
    return top_k(by_name, "sum_payment", k, tie_break=["name"])


def films_not_in_inventory(t: RentalTables) -> DataFrame:
    """Films with no inventory row: id and title."""
    return (t.film.select("film_id", "title")
            .join(t.inventory.select("film_id"), "film_id", "left_anti"))


def titles_not_in_inventory(t: RentalTables) -> DataFrame:
    """Titles of films with no inventory row, repeated titles kept."""
    return films_not_in_inventory(t).select("title")


def actor_film_counts_in_category(t: RentalTables, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Films per actor name in the category with exactly this name; namesakes
    merge, each actor's films counted once per distinct pair."""
    films = (t.film_category_pairs()
             .join(t.category.where(F.col("name") == F.lit(category)).select("category_id"),
                   "category_id")
             .select("film_id"))
    per_actor = (t.film_actor_pairs().join(films, "film_id")
                 .groupBy("actor_id").agg(F.count(F.lit(1)).alias("films_count")))
    return (t.actor.select("actor_id", "first_name", "last_name")
            .join(per_actor, "actor_id")
            .groupBy("first_name", "last_name")
            .agg(F.sum("films_count").cast("bigint").alias("films_count")))


def top_actors_in_category(t: RentalTables, category: str = DEFAULT_CATEGORY,
                           n: int = 3) -> DataFrame:
    """Actor names with the ``n`` highest film counts in a category, by dense
    rank, every tie kept."""
    counts = actor_film_counts_in_category(t, category)
    ranked = top_n_with_ties(counts, "films_count", n, method="dense")
    return ranked.select("first_name", "last_name", "films_count",
                         F.col("rank").cast("int").alias("rank")).orderBy("rank")


def bottom_actors_in_category(t: RentalTables, category: str = DEFAULT_CATEGORY,
                              n: int = 3) -> DataFrame:
    """Actor names with the fewest films (at least one) in a category, by
    ascending rank with gaps; every name tied at the cut-off is kept."""
    counts = actor_film_counts_in_category(t, category)
    ranked = top_n_with_ties(counts, "films_count", n, method="rank", ascending=True)
    return ranked.orderBy("rank").select("first_name", "last_name")


def customer_activity_by_city(t: RentalTables) -> DataFrame:
    """Active (1) and inactive (0) customers per city name, most inactive
    first; other values of ``active`` count on neither side."""
    joined = (t.city.select("city_id", "city")
              .join(t.address.select("address_id", "city_id"), "city_id")
              .join(t.renter.select("address_id", "active"), "address_id"))
    return (joined.groupBy("city")
            .agg(F.count_if(F.col("active") == 1).cast("bigint").alias("active_count"),
                 F.count_if(F.col("active") == 0).cast("bigint").alias("non_active_count"))
            .orderBy(F.desc("non_active_count")))


def _customer_patterns(t: RentalTables, patterns: Sequence[str], ignore_case: bool) -> DataFrame:
    """(customer_id, city_filter) for customers living in a city whose name
    matches a pattern; a city matching two patterns gives two rows."""
    cities = tag_patterns(t.city.select("city_id", "city"), "city", patterns,
                          ignore_case=ignore_case, out="city_filter")
    return (cities.join(t.address.select("address_id", "city_id"), "city_id")
            .join(t.renter.select("customer_id", "address_id"), "address_id")
            .select("customer_id", "city_filter"))


def _copy_categories(t: RentalTables) -> DataFrame:
    """(inventory_id, category_id, name) for every category of each copy's
    film; only categories present in the category table."""
    return (t.inventory.select("inventory_id", "film_id")
            .join(t.film_category_pairs(), "film_id")
            .join(t.category.select("category_id", "name"), "category_id")
            .select("inventory_id", "category_id", "name"))


def _rental_spans_by_pattern(t: RentalTables, patterns: Sequence[str], ignore_case: bool,
                             measure) -> DataFrame:
    """(customer_id, category_id, name, span, city_filter): the span of all
    current rentals of a customer in a category, for every pattern that the
    customer's city matches.

    Rentals are added up before customers are joined, so a customer with very
    many rentals brings one row per category to that join."""
    return (t.current_rentals()
            .select("customer_id", "inventory_id", measure.alias("span"))
            .join(_copy_categories(t), "inventory_id")
            .groupBy("customer_id", "category_id", "name").agg(F.sum("span").alias("span"))
            .join(_customer_patterns(t, patterns, ignore_case), "customer_id"))


def top_category_by_city_pattern(t: RentalTables, patterns: Sequence[str] = DEFAULT_PATTERNS,
                                 nulls_first: bool = False) -> DataFrame:
    """Per case-insensitive city pattern, the category name rented for the
    longest total time, exact to the microsecond (DECIMAL(36,6) seconds).

    NULL totals (no returned rental) rank lowest; ``nulls_first=True`` ranks
    them highest instead, as a database sorting NULLs first would."""
    micros = elapsed_micros("rental_date", "return_date").cast("decimal(38,0)")
    by_name = (_rental_spans_by_pattern(t, patterns, True, micros)
               .groupBy("city_filter", F.col("name").alias("category_name"))
               .agg(micros_to_seconds(F.sum("span")).alias("rent_duration")))
    best = first_per_group(by_name, ["city_filter"], "rent_duration",
                           tie_break=["category_name"], nulls_first=nulls_first)
    return best.select("city_filter", "category_name", "rent_duration")


def top_category_id_by_city_pattern(t: RentalTables,
                                    patterns: Sequence[str] = DEFAULT_PATTERNS) -> DataFrame:
    """DataFrame edition: case-sensitive patterns, category ids, whole epoch
    seconds (each end truncated first), no pattern column; equal rows stay."""
    seconds = (epoch_seconds("return_date") - epoch_seconds("rental_date")).cast("bigint")
    per_id = (_rental_spans_by_pattern(t, patterns, False, seconds)
              .groupBy("city_filter", "category_id")
              .agg(F.sum("span").alias("rent_duration")))
    best = first_per_group(per_id, ["city_filter"], "rent_duration", tie_break=["category_id"])
    return best.select("category_id", F.col("rent_duration").cast("bigint").alias("rent_duration"))


REPORTS = {
    "films_per_category": films_per_category,
    "top_actors_by_rental_duration": top_actors_by_rental_duration,
    "top_category_by_revenue": top_category_by_revenue,
    "films_not_in_inventory": films_not_in_inventory,
    "titles_not_in_inventory": titles_not_in_inventory,
    "top_actors_in_category": top_actors_in_category,
    "bottom_actors_in_category": bottom_actors_in_category,
    "customer_activity_by_city": customer_activity_by_city,
    "top_category_by_city_pattern": top_category_by_city_pattern,
    "top_category_id_by_city_pattern": top_category_id_by_city_pattern,
}


def rental_reports(t: RentalTables) -> DataFrame:
    """All reports of both editions in one run, as one DataFrame:
    ``report``, ``position`` (ascending in the report's order, with gaps) and
    ``row`` (the report's row as JSON, NULL fields kept)."""
    parts = []
    for name, report in REPORTS.items():
        df = report(t)
        encoded = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                            {"ignoreNullFields": "false"})
        parts.append(df.select(F.lit(name).alias("report"), F.monotonically_increasing_id().alias("position"),
                               encoded.alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB or Spark SQL over views named after the tables); each
# states what the report of the same name returns.

FILMS_PER_CATEGORY_SQL = """
SELECT c.category_id, c.name, CAST(count(fc.film_id) AS BIGINT) AS films_count
FROM category c
JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc
  ON c.category_id = fc.category_id
GROUP BY c.category_id, c.name
"""

TOP_ACTORS_BY_RENTAL_DURATION_SQL = """
SELECT a.actor_id, a.first_name, a.last_name,
       CAST(sum(f.rental_duration) AS BIGINT) AS films_rental_duration
FROM actor a
JOIN (SELECT DISTINCT actor_id, film_id FROM film_actor) fa ON a.actor_id = fa.actor_id
JOIN film f ON f.film_id = fa.film_id
GROUP BY a.actor_id, a.first_name, a.last_name
ORDER BY films_rental_duration DESC NULLS LAST, a.actor_id
LIMIT 10
"""

CURRENT_RENTAL_SQL = """
(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn__
                FROM rental) WHERE rn__ = 1)
"""

UNIQUE_PAYMENT_SQL = """
(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id) AS pn__
                FROM payment) WHERE pn__ = 1)
"""

TOP_CATEGORY_BY_REVENUE_SQL = f"""
SELECT c.name, CAST(sum(p.amount) AS DECIMAL(17,2)) AS sum_payment
FROM {UNIQUE_PAYMENT_SQL} p
JOIN {CURRENT_RENTAL_SQL} r ON p.rental_id = r.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY c.name
ORDER BY sum_payment DESC, c.name
LIMIT 1
"""

FILMS_NOT_IN_INVENTORY_SQL = """
SELECT f.film_id, f.title FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""

TITLES_NOT_IN_INVENTORY_SQL = """
SELECT f.title FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""

_ACTOR_COUNTS_SQL = """
SELECT a.first_name, a.last_name, CAST(count(*) AS BIGINT) AS films_count
FROM actor a
JOIN (SELECT DISTINCT actor_id, film_id FROM film_actor) fa ON a.actor_id = fa.actor_id
JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = fa.film_id
JOIN category c ON c.category_id = fc.category_id
WHERE c.name = 'Children'
GROUP BY a.first_name, a.last_name
"""

TOP_ACTORS_IN_CATEGORY_SQL = f"""
SELECT first_name, last_name, films_count, rank FROM (
  SELECT *, CAST(dense_rank() OVER (ORDER BY films_count DESC) AS INTEGER) AS rank
  FROM ({_ACTOR_COUNTS_SQL}) x) y
WHERE rank <= 3
"""

BOTTOM_ACTORS_IN_CATEGORY_SQL = f"""
SELECT first_name, last_name FROM (
  SELECT *, rank() OVER (ORDER BY films_count ASC) AS rk
  FROM ({_ACTOR_COUNTS_SQL}) x) y
WHERE rk <= 3
"""

CUSTOMER_ACTIVITY_BY_CITY_SQL = """
SELECT ci.city,
       CAST(sum(CASE WHEN r.active = 1 THEN 1 ELSE 0 END) AS BIGINT) AS active_count,
       CAST(sum(CASE WHEN r.active = 0 THEN 1 ELSE 0 END) AS BIGINT) AS non_active_count
FROM city ci
JOIN address a ON a.city_id = ci.city_id
JOIN renter r ON r.address_id = a.address_id
GROUP BY ci.city
"""

_PATTERN_RENTALS_SQL = f"""
WITH pats AS (SELECT 'a%' AS city_filter UNION ALL SELECT '%-%'),
r AS {CURRENT_RENTAL_SQL},
base AS (
  SELECT pats.city_filter, c.category_id, c.name, r.rental_date, r.return_date
  FROM r
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id
  JOIN category c ON c.category_id = fc.category_id
  JOIN renter cu ON cu.customer_id = r.customer_id
  JOIN address a ON a.address_id = cu.address_id
  JOIN city ci ON ci.city_id = a.city_id
  JOIN pats ON {{match}})
"""

TOP_CATEGORY_BY_CITY_PATTERN_SQL = _PATTERN_RENTALS_SQL.format(
    match="ci.city ILIKE pats.city_filter") + """
, agg AS (
  SELECT city_filter, name AS category_name,
         CAST(CAST(sum(epoch_us(return_date) - epoch_us(rental_date)) AS DECIMAL(38,0))
              / 1000000 AS DECIMAL(36,6)) AS rent_duration
  FROM base GROUP BY city_filter, name)
SELECT city_filter, category_name, rent_duration FROM (
  SELECT *, row_number() OVER (PARTITION BY city_filter
                               ORDER BY rent_duration DESC NULLS LAST, category_name) AS pos
  FROM agg) WHERE pos = 1
"""

TOP_CATEGORY_ID_BY_CITY_PATTERN_SQL = _PATTERN_RENTALS_SQL.format(
    match="ci.city LIKE pats.city_filter") + """
, agg AS (
  SELECT city_filter, category_id,
         CAST(sum(epoch(date_trunc('second', return_date))
                  - epoch(date_trunc('second', rental_date))) AS BIGINT) AS rent_duration
  FROM base GROUP BY city_filter, category_id)
SELECT category_id, rent_duration FROM (
  SELECT *, row_number() OVER (PARTITION BY city_filter
                               ORDER BY rent_duration DESC NULLS LAST, category_id) AS pos
  FROM agg) WHERE pos = 1
"""

REPORT_SQL = {
    "films_per_category": FILMS_PER_CATEGORY_SQL,
    "top_actors_by_rental_duration": TOP_ACTORS_BY_RENTAL_DURATION_SQL,
    "top_category_by_revenue": TOP_CATEGORY_BY_REVENUE_SQL,
    "films_not_in_inventory": FILMS_NOT_IN_INVENTORY_SQL,
    "titles_not_in_inventory": TITLES_NOT_IN_INVENTORY_SQL,
    "top_actors_in_category": TOP_ACTORS_IN_CATEGORY_SQL,
    "bottom_actors_in_category": BOTTOM_ACTORS_IN_CATEGORY_SQL,
    "customer_activity_by_city": CUSTOMER_ACTIVITY_BY_CITY_SQL,
    "top_category_by_city_pattern": TOP_CATEGORY_BY_CITY_PATTERN_SQL,
    "top_category_id_by_city_pattern": TOP_CATEGORY_ID_BY_CITY_PATTERN_SQL,
}
