"""Reports over a small hand-built schema whose answers are worked out by
hand: ties, NULLs, namesakes, fan-out through bridges, exact time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reelhouse.plans import reports
from reelhouse.tables import RentalTables

UTC = dt.timezone.utc


def ts(h, m=0, s=0, us=0):
    return dt.datetime(2024, 1, 1, h, m, s, us, tzinfo=UTC)


@pytest.fixture(scope="module")
def edge(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)
    return RentalTables(
        category=df([(1, "Children"), (2, "Drama"), (3, "Empty"), (4, "Open")],
                    "category_id bigint, name string"),
        film_category=df([(1, 1), (2, 1), (3, 1), (4, 1), (1, 2), (5, 2), (6, 4), (6, 4)],
                         "film_id bigint, category_id bigint"),
        film=df([(1, "F1", 3), (2, "F2", 5), (3, "F3", 7), (4, "F4", 4), (5, "F5", 6), (6, "F6", 2),
                 (7, "Twin", 1), (8, "Twin", 1)], "film_id bigint, title string, rental_duration int"),
        actor=df([(1, "Ann", "Lee"), (2, "Ann", "Lee"), (3, "Bo", "Ray"), (4, "Cy", "Fox"),
                  (5, "Di", "Orr"), (6, "Ed", "Poe")], "actor_id bigint, first_name string, last_name string"),
        film_actor=df([(1, 1), (1, 2), (2, 3), (2, 4), (3, 1), (3, 2), (3, 3), (4, 2), (4, 3), (4, 4),
                       (5, 1), (5, 4), (6, 1), (6, 5), (6, 6), (6, 6)], "actor_id bigint, film_id bigint"),
        inventory=df([(1, 1, 1), (2, 2, 1), (3, 5, 1), (4, 6, 2), (5, 3, 2), (6, 4, 2), (7, 1, 1)],
                     "inventory_id bigint, film_id bigint, store_id int"),
        rental=df([(1, 1, 2, ts(0, 0, 0, 900000), ts(1, 0, 0, 100000), ts(2)),
                   (2, 2, 2, ts(0), ts(2), ts(2)),
                   (3, 3, 1, ts(0), None, ts(1)),
                   (3, 3, 1, ts(0), ts(10), ts(11)),
                   (4, 4, 3, ts(0), None, ts(0))],
                  "rental_id bigint, inventory_id bigint, customer_id bigint, rental_date timestamp, "
                  "return_date timestamp, last_update timestamp"),
        payment=df([(1, 2, 1, Decimal("2.99"), ts(3)), (2, 2, 2, Decimal("0.99"), ts(3)),
                    (3, 1, 3, Decimal("4.99"), ts(3)), (4, 1, 3, Decimal("1.00"), ts(3)),
                    (4, 1, 3, Decimal("1.00"), ts(3)), (5, 3, 4, Decimal("0.50"), ts(3))],
                   "payment_id bigint, customer_id bigint, rental_id bigint, amount decimal(7,2), "
                   "payment_date timestamp"),
        renter=df([(1, 1, 1, "a@x"), (2, 2, 1, None), (3, 3, 0, None), (4, 2, None, None)],
                  "customer_id bigint, address_id bigint, active int, email string"),
        address=df([(1, 1), (2, 2), (3, 3)], "address_id bigint, city_id bigint"),
        city=df([(1, "Avon"), (2, "al-Bar"), (3, "Avon"), (4, "Nowhere")], "city_id bigint, city string"),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_films_per_category_order_and_empty_category(edge):
    assert rows(reports.films_per_category(edge)) == [(1, "Children", 4), (2, "Drama", 2), (4, "Open", 1)]


def test_top_actors_keeps_namesakes_apart_and_breaks_ties_by_id(edge):
    got = rows(reports.top_actors_by_rental_duration(edge, k=3))
    assert got == [(4, "Cy", "Fox", 16), (3, "Bo", "Ray", 15), (2, "Ann", "Lee", 11)]


def test_top_category_by_revenue_counts_bridge_fan_out_and_copies_once(edge):
    # Rental 3's latest version still points at copy 3 (film 5, Drama);
    # film 1 is in Children and Drama and gives its payments to both.
    assert rows(reports.top_category_by_revenue(edge)) == [("Drama", Decimal("8.98"))]


def test_films_not_in_inventory_keep_repeated_titles(edge):
    assert sorted(rows(reports.films_not_in_inventory(edge))) == [(7, "Twin"), (8, "Twin")]
    assert rows(reports.titles_not_in_inventory(edge)) == [("Twin",), ("Twin",)]


def test_top_actors_in_category_merges_namesakes_dense_rank(edge):
    got = rows(reports.top_actors_in_category(edge))
    assert sorted(got, key=lambda r: (r[3], r[0])) == [
        ("Ann", "Lee", 4, 1), ("Bo", "Ray", 3, 2), ("Cy", "Fox", 3, 2), ("Di", "Orr", 2, 3)]


def test_bottom_actors_in_category_rank_with_gaps(edge):
    got = sorted(rows(reports.bottom_actors_in_category(edge)))
    # Counts: Ed Poe 1 (rank 1), Di Orr 2 (rank 2), Bo Ray and Cy Fox 3 (both
    # rank 3, kept at the cut-off), Ann Lee 4 (rank 5, out).
    assert got == [("Bo", "Ray"), ("Cy", "Fox"), ("Di", "Orr"), ("Ed", "Poe")]


def test_customer_activity_merges_city_names_and_ignores_null_flag(edge):
    got = sorted(rows(reports.customer_activity_by_city(edge)))
    assert got == [("Avon", 1, 1), ("al-Bar", 1, 0)]


def test_top_category_by_city_pattern_exact_microseconds(edge):
    got = sorted(rows(reports.top_category_by_city_pattern(edge)))
    assert got == [("%-%", "Children", Decimal("10799.200000")), ("a%", "Drama", Decimal("39599.200000"))]


def test_top_category_by_city_pattern_nulls_first(edge):
    got = sorted(rows(reports.top_category_by_city_pattern(edge, nulls_first=True)))
    assert got == [("%-%", "Children", Decimal("10799.200000")), ("a%", "Open", None)]


def test_top_category_id_by_city_pattern_truncates_and_keeps_equal_rows(edge):
    # Only 'al-Bar' matches case-sensitively: 'a%' and '%-%' both give category 1.
    assert rows(reports.top_category_id_by_city_pattern(edge)) == [(1, 10800), (1, 10800)]


def test_rental_reports_bundle_has_every_report(edge):
    names = {r[0] for r in reports.rental_reports(edge).select("report").distinct().collect()}
    assert names == set(reports.REPORTS)
