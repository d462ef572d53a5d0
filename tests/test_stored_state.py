"""Reports from the stored current state: same results, and no shuffle between
rentals and their payments."""

from __future__ import annotations

import pytest

from reelhouse.plans import current, rentals, reports
from reelhouse.tables import RentalTables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, tmp_path_factory):
    folder, tables = str(tmp_path_factory.mktemp("state")), RentalTables.load(spark, data_dir(request.param))
    current.store_current_state(tables, folder, buckets=4)
    return request.param, folder, tables


@pytest.mark.parametrize("report, sql", [
    (reports.top_category_by_revenue, reports.TOP_CATEGORY_BY_REVENUE_SQL),
    (reports.top_category_by_city_pattern, reports.TOP_CATEGORY_BY_CITY_PATTERN_SQL),
    (rentals.revenue_by_category_month, rentals.REVENUE_BY_CATEGORY_MONTH_SQL)])
def test_reports_equal_reference_sql(stored, report, sql):
    scale, folder, tables = stored
    assert_same(report(current.StoredTables(tables, folder)), duck(data_dir(scale)), sql)


def test_rentals_meet_their_payments_without_a_shuffle(spark, stored):
    _, folder, tables = stored
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = current.StoredTables(tables, folder)
        paid = t.payments_by_rental().groupBy("rental_id").sum("amount").join(t.current_rentals(), "rental_id")
        plan = paid._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_a_refresh_counts_once_both_tables_are_written(spark, tmp_root, monkeypatch):
    def crash(*_):
        raise RuntimeError("made up for the test")

    def tables(version):
        return RentalTables(
            rental=spark.sql(f"SELECT 1L AS rental_id, timestamp'2024-01-01' AS rental_date, {version}L AS inventory_id, "
                             "1L AS customer_id, timestamp'2024-01-02' AS return_date, timestamp'2024-01-03' AS last_update"),
            payment=spark.sql(f"SELECT 1L AS payment_id, 1L AS customer_id, 1L AS rental_id, {version}.50BD AS amount, "
                              "timestamp'2024-01-02' AS payment_date"))

    def state():
        t = current.StoredTables(tables(0), tmp_root)
        return t.current_rentals().first().inventory_id, float(t.payments_by_rental().first().amount)

    with pytest.raises(FileNotFoundError):
        state()
    current.store_current_state(tables(1), tmp_root, 2)
    with monkeypatch.context() as broken:
        broken.setattr(current, "payments_by_rental", crash)
        with pytest.raises(RuntimeError, match="made up"):
            current.store_current_state(tables(2), tmp_root, 2)
    assert state() == (1, 1.5)
    current.store_current_state(tables(3), tmp_root, 2)
    assert state() == (3, 3.5)
