"""Graph operators against brute force; sketches and samples against exact
answers and their stated bounds; results independent of the session zone."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse import queries as q
from reelhouse.operators.graph import bfs_hops, connected_components
from reelhouse.plans import approx, rentals
from reelhouse.tables import RentalTables, read_table
from tests.conftest import data_dir

# A small membership graph: groups g1..g4 join vertices; 7 and 8 are alone,
# 99 is a membership of an unknown vertex and must be ignored.
MEMBERS = [(1, "g1"), (2, "g1"), (2, "g2"), (3, "g2"), (4, "g3"), (5, "g3"), (5, "g3"),
           (6, "g4"), (3, "g4"), (99, "g1"), (7, None)]
VERTICES = [1, 2, 3, 4, 5, 6, 7, 8]


def brute_components():
    groups = defaultdict(set)
    for v, g in MEMBERS:
        if g is not None and v in VERTICES:
            groups[g].add(v)
    parent = {v: v for v in VERTICES}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for members in groups.values():
        ms = sorted(members)
        for m in ms[1:]:
            a, b = find(ms[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comp = {v: find(v) for v in VERTICES}
    return {v: min(u for u in VERTICES if comp[u] == comp[v]) for v in VERTICES}


def test_connected_components_match_union_find(spark):
    v = spark.createDataFrame([(x,) for x in VERTICES], "id bigint")
    m = spark.createDataFrame(MEMBERS, "id bigint, grp string")
    got = {r.id: r.component for r in connected_components(v, m).collect()}
    assert got == brute_components()


def test_bfs_hops_through_groups(spark):
    v = spark.createDataFrame([(x,) for x in VERTICES], "id bigint")
    m = spark.createDataFrame(MEMBERS, "id bigint, grp string")
    got = {r.id: r.hops for r in bfs_hops(v, m, 1).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 6: 3}


@pytest.fixture(scope="module")
def tables(spark):
    return RentalTables.load(spark, data_dir("sf0.01"))


def test_approx_distinct_customers_within_bounds(tables):
    exact = {r.month: r.customers for r in rentals.monthly_active_customers(tables).collect()}
    est = {r.month: r.customers_est for r in approx.approx_monthly_active_customers(tables).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        if n <= 100:
            assert est[month] == n
        else:
            assert abs(est[month] - n) <= 0.05 * n


def test_quantiles_are_actual_lengths_with_bounded_rank_error(tables):
    lengths = (tables.current_rentals().where(F.col("return_date").isNotNull())
               .join(tables.inventory, "inventory_id").join(tables.film_category_pairs(), "film_id")
               .join(tables.category.select("category_id"), "category_id")
               .select("category_id", ((F.unix_micros("return_date") - F.unix_micros("rental_date")) / 1e6)
                       .alias("len")))
    by_cat = defaultdict(list)
    for r in lengths.collect():
        by_cat[r.category_id].append(r.len)
    got = {r.category_id: r for r in approx.approx_rental_length_quantiles(tables).collect()}
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        for qv, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[cat], name)
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-12, abs_tol=1e-9)]
            assert ranks, (cat, name, v)
            assert min(abs(rk - qv * n) for rk in ranks) <= 0.01 * n + 1


def test_heavy_hitter_films(tables):
    counts = {r.film_id: r.rentals for r in approx.film_rental_counts(tables).collect()}
    total = sum(counts.values())
    got = {r.film_id: r.rentals_est for r in approx.approx_top_films(tables).collect()}
    for film, c in counts.items():
        if c >= 0.001 * total:
            assert film in got
        if c < 0.0005 * total:
            assert film not in got
    for film, est in got.items():
        assert abs(est - counts[film]) <= 0.0005 * total


def test_sample_is_reproducible_and_sized(spark):
    rental = read_table(spark, data_dir("sf0.1"), "rental")
    a = approx.sampled_rentals(rental, 0.01, 42)
    b = approx.sampled_rentals(rental, 0.01, 42)
    ids_a = sorted(r.rental_id for r in a.collect())
    assert ids_a == sorted(r.rental_id for r in b.collect())
    assert len(ids_a) == len(set(ids_a))
    n = rental.select("rental_id").distinct().count()
    assert abs(len(ids_a) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_reports_do_not_depend_on_session_time_zone(spark):
    root = data_dir("sf0.01")
    names = ["monthly_active_customers", "daily_rental_activity", "top_category_id_by_city_pattern",
             "open_rentals_as_of"]
    before = {n: sorted(map(tuple, getattr(q, n)(spark, root).collect())) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = {n: sorted(map(tuple, getattr(q, n)(spark, root).collect())) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_report_plans_have_no_cartesian_product_or_python(spark):
    root = data_dir("sf0.001")
    for name in ["top_category_by_revenue", "top_category_by_city_pattern", "category_rank_per_city",
                 "revenue_by_category_month", "renter_cohort_retention"]:
        plan = getattr(q, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scans_read_only_needed_columns(spark):
    plan = q.customer_activity_by_city(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<address_id:bigint,active:int>" in plan or \
        "struct<address_id:bigint,active:int>" in plan
