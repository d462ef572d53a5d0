"""Building blocks without reference SQL, checked by exact round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.plans import fragments
from reelhouse.tables import RentalTables
from tests.conftest import data_dir


def test_json_encode_round_trips_every_renter(spark):
    t = RentalTables.load(spark, data_dir("odd"))
    schema = "customer_id bigint, first_name string, last_name string, email string, active int"
    decoded = fragments.json_encode(t).select(F.from_json("json", schema).alias("r")).select("r.*")
    original = t.renter.select("customer_id", "first_name", "last_name", "email", "active")
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, original.collect()))
    assert fragments.json_encode(t).where(F.col("json").contains('"email":null')).count() == \
        t.renter.where(F.col("email").isNull()).count()
