"""Validation writes violating rows per check and can fail the run."""

from __future__ import annotations

import os

import pytest

from reelhouse.plans.quality import ValidationFailed, validate
from reelhouse.tables import RentalTables
from tests.conftest import data_dir


def test_quarantine_holds_violating_rows_and_fail_switch(spark, tmp_root):
    t = RentalTables.load(spark, data_dir("odd"))
    counts = {(r.table_name, r.check): r.violations for r in validate(t, quarantine_root=tmp_root).collect()}
    null_customers = spark.read.parquet(os.path.join(tmp_root, "rental")).where("check = 'null_customer_id'")
    assert null_customers.count() == counts[("rental", "null_customer_id")]
    assert null_customers.where("customer_id IS NOT NULL").count() == 0
    dangling = spark.read.parquet(os.path.join(tmp_root, "payment")).where("check = 'dangling_rental_id'")
    assert dangling.count() == counts[("payment", "dangling_rental_id")]
    if any(v > 0 for v in counts.values()):
        with pytest.raises(ValidationFailed):
            validate(t, fail_on_violation=True)
