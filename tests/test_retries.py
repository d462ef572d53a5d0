"""Dates that the API failed for are asked for again, and only those."""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.streaming import retries
from reelhouse.plans.outages import product_outage_chances

DAY = dt.timedelta(days=1)
FIRST = dt.date(2022, 3, 1)


def answer(ds, day):
    """A made-up API: each date fails in its own way for (day of month % 4) days."""
    if ds.day == 7:
        return None
    if (day - ds).days > ds.day % 4:
        return 200, f'["{ds}", "{day}"]'
    return [None, (500, "[]"), (200, '{"cut off'), (200, None)][(day - ds).days % 4]


def expected(last, upto):
    rows = []
    for ds in (FIRST + i * DAY for i in range((last - FIRST).days + 1)):
        days = [ds + i * DAY for i in range(1, (upto - ds).days + 1)]
        good = next((day for day in days if retries.is_good(answer(ds, day))), None)
        rows.append((ds, days.index(good) + 1 if good else len(days), good, answer(ds, good)[1] if good else None))
    return rows


def test_failed_dates_are_asked_for_daily_until_they_land(spark, tmp_root, monkeypatch):
    def follow(upto):
        retries.start_patient_landing(
            retries.day_stream(spark, "2022-03-02", upto), answer, f"{tmp_root}/landing", f"{tmp_root}/log",
            f"{tmp_root}/checkpoint", "2022-03-01", "2022-03-12").awaitTermination()

    def found():
        return sorted(map(tuple, retries.read_patient_landing(spark, f"{tmp_root}/landing", f"{tmp_root}/log").collect()))

    def crash(*_):
        raise RuntimeError("made up for the test")

    follow("2022-03-05")
    assert found() == expected(FIRST + 3 * DAY, dt.date(2022, 3, 5))
    with monkeypatch.context() as broken:  # nothing is lost or counted twice when a batch fails
        broken.setattr(retries, "write_documents", crash)
        with pytest.raises(Exception, match="made up"):
            follow("2022-03-07")
    follow("2022-03-07")
    follow("2022-03-20")
    assert found() == expected(FIRST + 11 * DAY, dt.date(2022, 3, 20))


@pytest.mark.parametrize("body, good", [("[]", True), (' {"a": 1e5} ', True), ("1" * 5000, True), ("[] []", False), ("", False),
                                        ("NaN", False), ("[1,]", False), (None, False)])
def test_only_one_whole_json_text_is_good(body, good):
    assert retries.is_good((200, body)) == good
    assert not retries.is_good((404, body))


def test_outage_chances_beat_one_chance_for_all(spark):
    import random
    rng = random.Random(2)
    chance = {product: rng.random() ** 2 for product in range(40)}
    first = dt.date(2022, 6, 1)
    out = {first + i * DAY: [p for p in chance if rng.random() < chance[p]] for i in range(60)}
    answers = spark.createDataFrame(
        [(i, ds, 200, str([{"product_id": p} for p in products]).replace("'", '"'), dt.datetime(2022, 9, 1))
         for i, (ds, products) in enumerate(out.items())], "fetch_id long, ds date, status int, body string, fetched_at timestamp")
    found = {r.product_id: r.chance for r in product_outage_chances(answers).collect()}
    past, later = ([ds for ds in out if (ds.month == 6) == june] for june in (True, False))
    assert found.keys() == {p for ds in past for p in out[ds]} and all(0 <= c <= 1 for c in found.values())
    mean = sum(p in out[ds] for p in found for ds in past) / len(found) / len(past)

    def error(guess):
        return sum((guess(p) - (p in out[ds])) ** 2 for p in found for ds in later)

    assert error(found.get) < 0.9 * error(lambda p: mean)
    assert product_outage_chances(answers.limit(0)).count() == 0
