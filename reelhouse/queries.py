"""Named queries over a folder of tables: each takes (spark, root) and
returns a DataFrame.

``root`` holds one ``<table>.parquet`` per table.  These are the functions a
scheduler or notebook calls; the logic lives in ``reelhouse.plans`` and the
other subpackages, which take DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from reelhouse.jobs.snapshots import snapshot_tables
from reelhouse.landing.feed import read_documents
from reelhouse.landing.snapshots import read_snapshot, write_snapshot
from reelhouse.plans import (approx, copies, current, feed, fragments, graphs, models, outages, quality, rentals, reports,
                             statements, warehouse)
from reelhouse.sources.jdbc import scan_key_ranges
from reelhouse.session import new_work_dir
from reelhouse.streaming import jobs as streams
from reelhouse.streaming import reports as category_reports
from reelhouse.tables import RentalTables, read_table


def _tables(spark: SparkSession, root: str) -> RentalTables:
    return RentalTables.load(spark, root)


def over_tables(plan: Callable[[RentalTables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A plan over the rental tables as a query over their folder."""
    @wraps(plan)
    def query(spark: SparkSession, root: str) -> DataFrame:
        return plan(_tables(spark, root))
    return query


# Reports -------------------------------------------------------------------

rental_reports = over_tables(reports.rental_reports)
films_per_category = over_tables(reports.films_per_category)
top_actors_by_rental_duration = over_tables(reports.top_actors_by_rental_duration)
top_category_by_revenue = over_tables(reports.top_category_by_revenue)
films_not_in_inventory = over_tables(reports.films_not_in_inventory)
titles_not_in_inventory = over_tables(reports.titles_not_in_inventory)
top_actors_in_category = over_tables(reports.top_actors_in_category)
bottom_actors_in_category = over_tables(reports.bottom_actors_in_category)
customer_activity_by_city = over_tables(reports.customer_activity_by_city)
top_category_by_city_pattern = over_tables(reports.top_category_by_city_pattern)
top_category_id_by_city_pattern = over_tables(reports.top_category_id_by_city_pattern)


# Rental analytics ----------------------------------------------------------

revenue_by_category_month = over_tables(rentals.revenue_by_category_month)
revenue_by_city = over_tables(rentals.revenue_by_city)
customer_lifetime_value = over_tables(rentals.customer_lifetime_value)
top_customers_by_spend = over_tables(rentals.top_customers_by_spend)
top_films_by_rentals = over_tables(rentals.top_films_by_rentals)
films_never_rented = over_tables(rentals.films_never_rented)
overdue_rentals = over_tables(rentals.overdue_rentals)
open_rentals_as_of = over_tables(rentals.open_rentals_as_of)
inventory_utilization = over_tables(rentals.inventory_utilization)
store_monthly_rentals = over_tables(rentals.store_monthly_rentals)
category_rank_per_city = over_tables(rentals.category_rank_per_city)
daily_rental_activity = over_tables(rentals.daily_rental_activity)
actor_category_breadth = over_tables(rentals.actor_category_breadth)
rental_duration_by_category = over_tables(rentals.rental_duration_by_category)
monthly_active_customers = over_tables(rentals.monthly_active_customers)
unpaid_rentals = over_tables(rentals.unpaid_rentals)
duplicate_renter_emails = over_tables(rentals.duplicate_renter_emails)
late_return_rate_by_category = over_tables(rentals.late_return_rate_by_category)
renter_cohort_retention = over_tables(rentals.renter_cohort_retention)
film_revenue_per_copy = over_tables(copies.film_revenue_per_copy)
film_peak_demand = over_tables(copies.film_peak_demand)

renter_statements = over_tables(statements.renter_statements)


# Tables for analysts ---------------------------------------------------------

def rental_version_history(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.rental_version_history(_tables(spark, root), new_work_dir(spark, "rental_history"))


def rental_star_schema(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.rental_star_schema(_tables(spark, root), new_work_dir(spark, "star"))


def stored_rental_reports(spark: SparkSession, root: str) -> DataFrame:
    """All rental reports from a current state that is stored once, in buckets
    of ``rental_id``."""
    folder = new_work_dir(spark, "rental_state")
    current.store_current_state(_tables(spark, root), folder)
    return reports.rental_reports(current.StoredTables(_tables(spark, root), folder))


def rental_reports_landed(spark: SparkSession, root: str) -> DataFrame:
    """Every rental report as its own dated table."""
    return warehouse.land_reports(_tables(spark, root), new_work_dir(spark, "raw_zone"), SNAPSHOT_DS)


# Out-of-stock feed -----------------------------------------------------------

def _answers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_feed")


def feed_status_gate(spark: SparkSession, root: str) -> DataFrame:
    """Classifies every answer; bad ones are written with their reason to a
    quarantine table in a fresh folder under the checkpoint root."""
    classified = feed.classify_answers(_answers(spark, root))
    (classified.where(~classified.good)
     .select("fetch_id", "ds", "status", "reason", "body", "fetched_at")
     .write.mode("error").partitionBy("reason")
     .parquet(new_work_dir(spark, "feed_quarantine")))
    return classified.select("fetch_id", "ds", "status", "good", "reason")


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields and value types of the landed documents."""
    return feed.field_profile(feed.landed_documents(_answers(spark, root)))


def feed_items(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_items(_answers(spark, root))


def out_of_stock_days_per_product(spark: SparkSession, root: str) -> DataFrame:
    return feed.out_of_stock_days_per_product(feed.feed_items(_answers(spark, root)))


def out_of_stock_streaks(spark: SparkSession, root: str) -> DataFrame:
    return feed.out_of_stock_streaks(feed.feed_items(_answers(spark, root)))


def feed_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    return feed.fetch_health(_answers(spark, root))


def approx_distinct_out_of_stock_products(spark: SparkSession, root: str) -> DataFrame:
    return feed.approx_distinct_products_per_month(feed.feed_items(_answers(spark, root)))


def stock_outage_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales of out-of-stock products on those days, against other days."""
    return outages.stock_outage_sales(_answers(spark, root), *[
        read_table(spark, root, name) for name in ("part", "orders", "lineitem")])


def product_outage_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How likely each product is to run out in the half-year after June 2022."""
    return outages.product_outage_chances(_answers(spark, root))


# Table snapshots -------------------------------------------------------------

SNAPSHOT_DS = "2022-02-07"


def csv_table_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot of address as dated CSV, read back with address's schema."""
    address = read_table(spark, root, "address")
    out = new_work_dir(spark, "snapshots")
    write_snapshot(address, out, "address", SNAPSHOT_DS)
    return read_snapshot(spark, out, "address", SNAPSHOT_DS, address.schema)


def multi_table_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Dated CSV snapshots of five tables, with the rows written per table."""
    names = ["category", "city", "address", "renter", "inventory"]
    result = snapshot_tables(spark, {n: read_table(spark, root, n) for n in names},
                             new_work_dir(spark, "snapshots"), SNAPSHOT_DS)
    return result.select("table_name", "ds", "row_count")


# Streams ---------------------------------------------------------------------

def _run_stream(start) -> None:
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _stream_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = read_table(spark, root, name).schema
    return streams.table_stream(spark, root, schema, name=name)


def rental_stream_hourly(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "rental_hourly")
    _run_stream(lambda: streams.start_rental_hourly(
        _stream_of(spark, root, "rental"), f"{work}/table", f"{work}/checkpoint"))
    return streams.read_rental_hourly(spark, f"{work}/table")


def payment_stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "payment_daily")
    _run_stream(lambda: streams.start_payment_daily_revenue(
        _stream_of(spark, root, "payment"), f"{work}/table", f"{work}/checkpoint"))
    return streams.read_payment_daily_revenue(spark, f"{work}/table")


def rental_state_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "rental_state")
    _run_stream(lambda: streams.start_rental_state_upsert(
        _stream_of(spark, root, "rental"), f"{work}/table", f"{work}/checkpoint"))
    return streams.read_rental_state(spark, f"{work}/table")


def open_rentals_stream(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "open_rentals")
    _run_stream(lambda: streams.start_rental_state_upsert(
        _stream_of(spark, root, "rental"), f"{work}/state", f"{work}/checkpoint"))
    return streams.read_open_rentals(spark, f"{work}/state", read_table(spark, root, "inventory"))


def feed_stream(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "feed_stream")
    _run_stream(lambda: streams.start_feed_landing(
        _stream_of(spark, root, "stock_feed"), f"{work}/landing", f"{work}/checkpoint"))
    return read_documents(spark, f"{work}/landing").select("ds", "fetch_id", "fetched_at", "body")


def feed_items_stream(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "feed_items_stream")
    _run_stream(lambda: streams.start_feed_landing(
        _stream_of(spark, root, "stock_feed"), f"{work}/landing", f"{work}/checkpoint",
        items_table=f"{work}/items"))
    return streams.read_feed_items(spark, f"{work}/items")


def rental_reports_stream(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and rental time per category, kept current from both streams."""
    work = new_work_dir(spark, "category_reports")
    _run_stream(lambda: category_reports.start_category_reports(
        _stream_of(spark, root, "payment"), _stream_of(spark, root, "rental"), _tables(spark, root),
        f"{work}/table", f"{work}/checkpoint"))
    return category_reports.read_category_reports(spark, f"{work}/table")


# Current state and quality ---------------------------------------------------

def rental_latest_state(spark: SparkSession, root: str) -> DataFrame:
    return quality.rental_latest_state(_tables(spark, root), new_work_dir(spark, "rental_current"))


def payment_dedup(spark: SparkSession, root: str) -> DataFrame:
    return quality.payment_dedup(_tables(spark, root), new_work_dir(spark, "payment_unique"))


def rental_tables_validate(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per table and check; violating rows are written to a
    quarantine folder per check."""
    return quality.validate(_tables(spark, root), quarantine_root=new_work_dir(spark, "quarantine"))


def database_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The rental table read as 16 parallel key ranges of rental_id."""
    return scan_key_ranges(read_table(spark, root, "rental"), "rental_id", 16)


# Approximate answers and samples ---------------------------------------------

approx_monthly_active_customers = over_tables(approx.approx_monthly_active_customers)
approx_rental_length_quantiles = over_tables(approx.approx_rental_length_quantiles)
approx_top_films = over_tables(approx.approx_top_films)


def sampled_rentals(spark: SparkSession, root: str) -> DataFrame:
    return approx.sampled_rentals(read_table(spark, root, "rental"), 0.01, 42)


# Graphs ----------------------------------------------------------------------

actor_costar_components = over_tables(graphs.actor_costar_components)
actor_costar_distance = over_tables(graphs.actor_costar_distance)
renter_household_groups = over_tables(graphs.renter_household_groups)


# Learned reports --------------------------------------------------------------

film_recommendations = over_tables(models.film_recommendations)
rental_demand_forecast = over_tables(models.rental_demand_forecast)
renter_activity_model = over_tables(models.renter_activity_model)
renter_segments = over_tables(models.renter_segments)


# Building blocks, one operator each --------------------------------------------

project_alias = over_tables(fragments.project_alias)
derived_column = over_tables(fragments.derived_column)
filter_equals = over_tables(fragments.filter_equals)
filter_at_most = over_tables(fragments.filter_at_most)
filter_is_null = over_tables(fragments.filter_is_null)
filter_like = over_tables(fragments.filter_like)
filter_ilike = over_tables(fragments.filter_ilike)
derived_table = over_tables(fragments.derived_table)
join_inner_on = over_tables(fragments.join_inner_on)
join_inner_using = over_tables(fragments.join_inner_using)
join_bridge = over_tables(fragments.join_bridge)
join_chain = over_tables(fragments.join_chain)
join_left_outer = over_tables(fragments.join_left_outer)
join_anti = over_tables(fragments.join_anti)
agg_count_rows = over_tables(fragments.agg_count_rows)
agg_count_column = over_tables(fragments.agg_count_column)
agg_sum_integer = over_tables(fragments.agg_sum_integer)
agg_sum_money = over_tables(fragments.agg_sum_money)
agg_conditional_counts = over_tables(fragments.agg_conditional_counts)
agg_sum_duration = over_tables(fragments.agg_sum_duration)
agg_sum_epoch_seconds = over_tables(fragments.agg_sum_epoch_seconds)
window_dense_rank = over_tables(fragments.window_dense_rank)
window_rank = over_tables(fragments.window_rank)
top_n_with_ties = over_tables(fragments.top_n_with_ties_query)
sort_descending = over_tables(fragments.sort_descending)
sort_ascending = over_tables(fragments.sort_ascending)
top_k = over_tables(fragments.top_k_query)
top_one = over_tables(fragments.top_one)
union_distinct = over_tables(fragments.union_distinct)
union_by_name = over_tables(fragments.union_by_name)
case_simple = over_tables(fragments.case_simple)
case_searched = over_tables(fragments.case_searched)
timestamp_difference = over_tables(fragments.timestamp_difference)
epoch_seconds = over_tables(fragments.epoch_seconds_query)
date_spine = over_tables(fragments.date_spine_query)
json_encode = over_tables(fragments.json_encode)


def jdbc_scan(spark: SparkSession, root: str) -> DataFrame:
    """A whole table read in parallel key ranges (rental, by rental_id)."""
    return scan_key_ranges(read_table(spark, root, "rental"), "rental_id", 16)


def json_daily_sink(spark: SparkSession, root: str) -> DataFrame:
    """Each date's latest good answer written under ds=<date> as JSON Lines,
    many dates in one write, and read back."""
    from reelhouse.landing.feed import write_documents
    landing = new_work_dir(spark, "feed_landing")
    write_documents(feed.landed_documents(_answers(spark, root)), landing)
    return read_documents(spark, landing).select("ds", "fetch_id", "fetched_at", "body")


def json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Answer bodies decoded into one row per listed item."""
    return feed.feed_items(_answers(spark, root))


CSV_TABLE_SNAPSHOT_SQL = "SELECT * FROM address"

MULTI_TABLE_SNAPSHOT_SQL = """
SELECT 'category' AS table_name, DATE '2022-02-07' AS ds, count(*) AS row_count FROM category
UNION ALL SELECT 'city', DATE '2022-02-07', count(*) FROM city
UNION ALL SELECT 'address', DATE '2022-02-07', count(*) FROM address
UNION ALL SELECT 'renter', DATE '2022-02-07', count(*) FROM renter
UNION ALL SELECT 'inventory', DATE '2022-02-07', count(*) FROM inventory
"""


REFERENCE_SQL: dict[str, str] = {
    **reports.REPORT_SQL,
    **rentals.RENTAL_SQL,
    **copies.COPIES_SQL,
    **warehouse.WAREHOUSE_SQL,
    **feed.FEED_SQL,
    "renter_statements": statements.RENTER_STATEMENTS_SQL,
    **quality.QUALITY_SQL,
    **graphs.GRAPH_SQL,
    **fragments.FRAGMENT_SQL,
    "rental_reports_stream": category_reports.CATEGORY_REPORTS_SQL,
    "jdbc_scan": "SELECT * FROM rental",
    "json_daily_sink": feed.FEED_STREAM_SQL,
    "json_decode": feed.FEED_ITEMS_SQL,
    "database_table_scan": "SELECT * FROM rental",
    "csv_table_snapshot": CSV_TABLE_SNAPSHOT_SQL,
    "multi_table_snapshot": MULTI_TABLE_SNAPSHOT_SQL,
}
