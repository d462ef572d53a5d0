"""The building blocks of the reports, one query each.

Each function runs one operator the reports rely on (projection, a filter,
a join kind, an aggregate, a rank, a sort, a union, a scalar function) over
the rental tables, as the fragment of a report where it is used.  They make
each operator's semantics visible and testable on its own: NULL handling,
case sensitivity, tie order, duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.json import to_json_keep_nulls
from reelhouse.functions.time import (
    elapsed_micros, epoch_seconds, micros_to_seconds, sum_exact_seconds, utc_date,
)
from reelhouse.operators.dates import date_spine, iso_date
from reelhouse.operators.ranking import ranked_overall, top_n_with_ties
from reelhouse.plans import reports
from reelhouse.tables import RentalTables

# Projections and filters ------------------------------------------------------


def project_alias(t: RentalTables) -> DataFrame:
    """Picks and renames columns: category id and name as category_name."""
    return t.category.select("category_id", F.col("name").alias("category_name"))


def derived_column(t: RentalTables) -> DataFrame:
    """Adds a constant label and a computed column to each rental version."""
    return t.rental.select("rental_id", F.lit("rental").alias("kind"),
                           (F.col("rental_id") * 2).alias("rental_id_times_two"))


def filter_equals(t: RentalTables) -> DataFrame:
    """Case-sensitive equality with a literal: the category named Children."""
    return t.category.where(F.col("name") == F.lit("Children")).select("category_id", "name")


def filter_at_most(t: RentalTables) -> DataFrame:
    """Inclusive upper bound: films allowed at most 3 days."""
    return t.film.where(F.col("rental_duration") <= 3).select("film_id", "title", "rental_duration")


def filter_is_null(t: RentalTables) -> DataFrame:
    """NULL test: rental versions without a return date."""
    return t.rental.where(F.col("return_date").isNull()).select("rental_id", "last_update")


def filter_like(t: RentalTables) -> DataFrame:
    """Case-sensitive prefix and substring patterns on city names."""
    return t.city.where(F.col("city").like("a%") | F.col("city").like("%-%")).select("city_id", "city")


def filter_ilike(t: RentalTables) -> DataFrame:
    """Case-insensitive prefix and substring patterns on city names."""
    return t.city.where(F.col("city").ilike("a%") | F.col("city").ilike("%-%")).select("city_id", "city")


def derived_table(t: RentalTables) -> DataFrame:
    """A subquery in FROM with star expansion: per-name film counts in the
    Children category, selected as t.*."""
    inner = reports.actor_film_counts_in_category(t).alias("t")
    return inner.select("t.*")


# Joins -------------------------------------------------------------------------

def join_inner_on(t: RentalTables) -> DataFrame:
    """Inner join keeping both key columns."""
    c, fc = t.category.alias("c"), t.film_category.alias("fc")
    return c.join(fc, F.col("c.category_id") == F.col("fc.category_id"), "inner").select(
        F.col("c.category_id").alias("category_id"), "c.name",
        F.col("fc.category_id").alias("bridge_category_id"), "fc.film_id")


def join_inner_using(t: RentalTables) -> DataFrame:
    """Inner join on a shared column name, keeping one key column."""
    return t.film_category.select("film_id", "category_id").join(
        t.category.select("category_id", "name"), "category_id", "inner")


def join_bridge(t: RentalTables) -> DataFrame:
    """Many-to-many join through a bridge, copies of bridge rows kept."""
    return (t.actor.select("actor_id", "first_name", "last_name")
            .join(t.film_actor.select("actor_id", "film_id"), "actor_id")
            .join(t.film.select("film_id", "title"), "film_id"))


def join_chain(t: RentalTables) -> DataFrame:
    """The five-table chain payment, rental, copy, bridge, category (raw rows)."""
    return (t.payment.select("payment_id", "rental_id", "amount")
            .join(t.rental.select("rental_id", "inventory_id", "last_update"), "rental_id")
            .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(t.film_category.select("film_id", "category_id"), "film_id")
            .join(t.category.select("category_id", "name"), "category_id"))


def join_left_outer(t: RentalTables) -> DataFrame:
    """Left outer joins: every city, with its addresses and renters or NULLs."""
    return (t.city.select("city_id", "city")
            .join(t.address.select("address_id", "city_id"), "city_id", "left")
            .join(t.renter.select("customer_id", "address_id"), "address_id", "left"))


def join_anti(t: RentalTables) -> DataFrame:
    """Rows without a match: films with no inventory copy."""
    return reports.films_not_in_inventory(t)


# Aggregations --------------------------------------------------------------------

def agg_count_rows(t: RentalTables) -> DataFrame:
    """Rows per group: bridge rows per category id."""
    return t.film_category.groupBy("category_id").agg(F.count(F.lit(1)).alias("count"))


def agg_count_column(t: RentalTables) -> DataFrame:
    """Non-NULL values per group: renters with an e-mail per store."""
    return t.renter.groupBy("store_id").agg(F.count("email").alias("emails"))


def agg_sum_integer(t: RentalTables) -> DataFrame:
    """Integer sum over a composite key: allowed days per actor and name."""
    return (t.actor.join(t.film_actor_pairs(), "actor_id").join(t.film, "film_id")
            .groupBy("actor_id", "first_name", "last_name")
            .agg(F.sum("rental_duration").alias("films_rental_duration")))


def agg_sum_money(t: RentalTables) -> DataFrame:
    """Decimal sum: amount paid per customer id (unique payments)."""
    return t.unique_payments().groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(17,2)").alias("paid"))


def agg_conditional_counts(t: RentalTables) -> DataFrame:
    """Several conditional counts in one pass, 0 when nothing matches."""
    return t.renter.groupBy("store_id").agg(
        F.count_if(F.col("active") == 1).cast("bigint").alias("active_count"),
        F.count_if(F.col("active") == 0).cast("bigint").alias("non_active_count"))


def agg_sum_duration(t: RentalTables) -> DataFrame:
    """Exact elapsed time summed per customer; NULL ends skipped, NULL when
    all are NULL."""
    return t.current_rentals().groupBy("customer_id").agg(
        sum_exact_seconds("rental_date", "return_date").alias("rent_seconds"))


def agg_sum_epoch_seconds(t: RentalTables) -> DataFrame:
    """Whole epoch seconds (each end truncated) summed per customer."""
    return t.current_rentals().groupBy("customer_id").agg(
        F.sum(epoch_seconds("return_date") - epoch_seconds("rental_date")).alias("rent_seconds"))


# Windows, sorts and limits -----------------------------------------------------------

def window_dense_rank(t: RentalTables) -> DataFrame:
    """Dense rank, descending, over per-name film counts in Children."""
    counts = reports.actor_film_counts_in_category(t)
    return ranked_overall(counts, "films_count").withColumn("rank", F.col("rank").cast("int"))


def window_rank(t: RentalTables) -> DataFrame:
    """Rank with gaps, ascending, over per-name film counts in Children."""
    counts = reports.actor_film_counts_in_category(t)
    return ranked_overall(counts, "films_count", "rank", ascending=True).withColumn("rank", F.col("rank").cast("int"))


def top_n_with_ties_query(t: RentalTables) -> DataFrame:
    """Every name ranked 3 or better (dense, descending)."""
    counts = reports.actor_film_counts_in_category(t)
    return top_n_with_ties(counts, "films_count", 3).withColumn("rank", F.col("rank").cast("int"))


def sort_descending(t: RentalTables) -> DataFrame:
    """Total order by a measure, largest first."""
    return reports.films_per_category(t)


def sort_ascending(t: RentalTables) -> DataFrame:
    """Ordered by rank, applied last so the order holds."""
    return window_dense_rank(t).orderBy("rank", "first_name", "last_name")


def top_k_query(t: RentalTables) -> DataFrame:
    """The 10 largest groups; ties cut by the group key."""
    return reports.top_actors_by_rental_duration(t, k=10)


def top_one(t: RentalTables) -> DataFrame:
    """The single group with the largest measure."""
    return reports.top_category_by_revenue(t, k=1)


# Set operations ----------------------------------------------------------------------

def _pattern_top(t: RentalTables, pattern: str) -> DataFrame:
    return reports.top_category_by_city_pattern(t, patterns=(pattern,)).select("category_name")


def union_distinct(t: RentalTables) -> DataFrame:
    """Union by position dropping duplicates: the winning category names of
    the two city patterns, each branch with its own top-1."""
    return _pattern_top(t, "a%").union(_pattern_top(t, "%-%")).distinct()


def union_by_name(t: RentalTables) -> DataFrame:
    """Union by column name keeping duplicates: the unlabelled rows of the
    case-sensitive pattern report."""
    a = reports.top_category_id_by_city_pattern(t, patterns=("a%",))
    b = reports.top_category_id_by_city_pattern(t, patterns=("%-%",))
    return a.unionByName(b)


# Scalar functions ----------------------------------------------------------------------

def case_simple(t: RentalTables) -> DataFrame:
    """Maps a value by equality; NULL takes the else branch."""
    label = F.when(F.col("active") == 1, F.lit("active")).when(F.col("active") == 0, F.lit("inactive")) \
        .otherwise(F.lit("other"))
    return t.renter.select("customer_id", label.alias("status"))


def case_searched(t: RentalTables) -> DataFrame:
    """Picks a value by a condition: 1 for active renters, else 0."""
    return t.renter.select("customer_id", F.when(F.col("active") == 1, 1).otherwise(0).alias("is_active"))


def timestamp_difference(t: RentalTables) -> DataFrame:
    """Exact elapsed seconds of each current rental (NULL while out)."""
    return t.current_rentals().select(
        "rental_id", micros_to_seconds(elapsed_micros("rental_date", "return_date"), 20).alias("seconds"))


def epoch_seconds_query(t: RentalTables) -> DataFrame:
    """Whole epoch seconds of each current rental's start and end."""
    return t.current_rentals().select("rental_id", epoch_seconds("rental_date").alias("start_seconds"),
                                      epoch_seconds("return_date").alias("end_seconds"))


def date_spine_query(t: RentalTables) -> DataFrame:
    """Every UTC date from the first to the last rental, as a date and as
    zero-padded ISO text."""
    span = t.rental.agg(F.min(utc_date("rental_date")), F.max(utc_date("rental_date"))).first()
    spark = t.rental.sparkSession
    if span[0] is None:
        return spark.createDataFrame([], "ds date, ds_text string")
    return date_spine(spark, span[0], span[1]).select("ds", iso_date("ds").alias("ds_text"))


def json_encode(t: RentalTables) -> DataFrame:
    """Each renter as one JSON object, NULL fields written as null."""
    cols = ["customer_id", "first_name", "last_name", "email", "active"]
    return t.renter.select("customer_id", to_json_keep_nulls(*[F.col(c) for c in cols]).alias("json"))


# Reference SQL (DuckDB, time zone UTC) over views named after the tables.

_CURRENT = reports.CURRENT_RENTAL_SQL
_SECONDS = "CAST(CAST({x} AS DECIMAL(38,0)) / 1000000 AS DECIMAL({p},6))"
_COUNTS = reports._ACTOR_COUNTS_SQL

FRAGMENT_SQL = {
    "project_alias": "SELECT category_id, name AS category_name FROM category",
    "derived_column": "SELECT rental_id, 'rental' AS kind, rental_id * 2 AS rental_id_times_two FROM rental",
    "filter_equals": "SELECT category_id, name FROM category WHERE name = 'Children'",
    "filter_at_most": "SELECT film_id, title, rental_duration FROM film WHERE rental_duration <= 3",
    "filter_is_null": "SELECT rental_id, last_update FROM rental WHERE return_date IS NULL",
    "filter_like": "SELECT city_id, city FROM city WHERE city LIKE 'a%' OR city LIKE '%-%'",
    "filter_ilike": "SELECT city_id, city FROM city WHERE city ILIKE 'a%' OR city ILIKE '%-%'",
    "derived_table": f"SELECT t.* FROM ({_COUNTS}) AS t",
    "join_inner_on": """SELECT c.category_id, c.name, fc.category_id AS bridge_category_id, fc.film_id
        FROM category c JOIN film_category fc ON c.category_id = fc.category_id""",
    "join_inner_using": """SELECT fc.category_id, fc.film_id, c.name
        FROM film_category fc JOIN category c ON c.category_id = fc.category_id""",
    "join_bridge": """SELECT f.film_id, a.actor_id, a.first_name, a.last_name, f.title
        FROM actor a JOIN film_actor fa ON fa.actor_id = a.actor_id JOIN film f ON f.film_id = fa.film_id""",
    "join_chain": """SELECT c.category_id, fc.film_id, i.inventory_id, r.rental_id, p.payment_id, p.amount,
               r.last_update, c.name
        FROM payment p JOIN rental r ON r.rental_id = p.rental_id
        JOIN inventory i ON i.inventory_id = r.inventory_id
        JOIN film_category fc ON fc.film_id = i.film_id
        JOIN category c ON c.category_id = fc.category_id""",
    "join_left_outer": """SELECT a.address_id, ci.city_id, ci.city, cu.customer_id
        FROM city ci LEFT JOIN address a ON a.city_id = ci.city_id
        LEFT JOIN renter cu ON cu.address_id = a.address_id""",
    "join_anti": reports.FILMS_NOT_IN_INVENTORY_SQL,
    "agg_count_rows": "SELECT category_id, count(*) AS count FROM film_category GROUP BY 1",
    "agg_count_column": "SELECT store_id, count(email) AS emails FROM renter GROUP BY 1",
    "agg_sum_integer": """SELECT a.actor_id, a.first_name, a.last_name,
               CAST(sum(f.rental_duration) AS BIGINT) AS films_rental_duration
        FROM actor a JOIN (SELECT DISTINCT actor_id, film_id FROM film_actor) fa ON fa.actor_id = a.actor_id
        JOIN film f ON f.film_id = fa.film_id GROUP BY 1, 2, 3""",
    "agg_sum_money": f"""SELECT customer_id, CAST(sum(amount) AS DECIMAL(17,2)) AS paid
        FROM {reports.UNIQUE_PAYMENT_SQL} GROUP BY 1""",
    "agg_conditional_counts": """SELECT store_id,
               CAST(count(*) FILTER (WHERE active = 1) AS BIGINT) AS active_count,
               CAST(count(*) FILTER (WHERE active = 0) AS BIGINT) AS non_active_count
        FROM renter GROUP BY 1""",
    "agg_sum_duration": f"""SELECT customer_id,
               {_SECONDS.format(x="sum(epoch_us(return_date) - epoch_us(rental_date))", p=36)} AS rent_seconds
        FROM {_CURRENT} GROUP BY 1""",
    "agg_sum_epoch_seconds": f"""SELECT customer_id,
               CAST(sum(epoch(date_trunc('second', return_date)) - epoch(date_trunc('second', rental_date)))
                    AS BIGINT) AS rent_seconds
        FROM {_CURRENT} GROUP BY 1""",
    "window_dense_rank": f"""SELECT *, CAST(dense_rank() OVER (ORDER BY films_count DESC) AS INTEGER) AS rank
        FROM ({_COUNTS})""",
    "window_rank": f"""SELECT *, CAST(rank() OVER (ORDER BY films_count ASC) AS INTEGER) AS rank
        FROM ({_COUNTS})""",
    "top_n_with_ties": reports.TOP_ACTORS_IN_CATEGORY_SQL,
    "sort_descending": reports.FILMS_PER_CATEGORY_SQL,
    "sort_ascending": f"""SELECT *, CAST(dense_rank() OVER (ORDER BY films_count DESC) AS INTEGER) AS rank
        FROM ({_COUNTS})""",
    "top_k": reports.TOP_ACTORS_BY_RENTAL_DURATION_SQL,
    "top_one": reports.TOP_CATEGORY_BY_REVENUE_SQL,
    "union_distinct": f"SELECT DISTINCT category_name FROM ({reports.TOP_CATEGORY_BY_CITY_PATTERN_SQL})",
    "union_by_name": reports.TOP_CATEGORY_ID_BY_CITY_PATTERN_SQL,
    "case_simple": """SELECT customer_id, CASE active WHEN 1 THEN 'active' WHEN 0 THEN 'inactive'
        ELSE 'other' END AS status FROM renter""",
    "case_searched": "SELECT customer_id, CASE WHEN active = 1 THEN 1 ELSE 0 END AS is_active FROM renter",
    "timestamp_difference": f"""SELECT rental_id,
               {_SECONDS.format(x="epoch_us(return_date) - epoch_us(rental_date)", p=20)} AS seconds
        FROM {_CURRENT}""",
    "epoch_seconds": f"""SELECT rental_id, CAST(epoch(date_trunc('second', rental_date)) AS BIGINT) AS start_seconds,
               CAST(epoch(date_trunc('second', return_date)) AS BIGINT) AS end_seconds FROM {_CURRENT}""",
    "date_spine": """SELECT CAST(d AS DATE) AS ds, strftime(CAST(d AS DATE), '%Y-%m-%d') AS ds_text
        FROM (SELECT unnest(generate_series(min(CAST(rental_date AS DATE)), max(CAST(rental_date AS DATE)),
                                            INTERVAL 1 DAY)) AS d FROM rental)""",
}
