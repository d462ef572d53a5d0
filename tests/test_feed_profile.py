"""Fields of landed documents, counted by hand."""

from __future__ import annotations

import datetime as dt

from reelhouse.plans.feed import field_profile

# Bodies made up for the test.
BODIES = ['[{"a": 1, "A": "x"}, {"a": null, "b\\u0041": [1]}, 3, {"a": 1}]', '{"a": {"z": 1}, "t": true, "t": 1.5e300}',
          '[{"a": 2}]', '"text"', "[]", "{}"]


def test_fields_and_types(spark):
    rows = [(dt.date(2024, 1, i + 1), body) for i, body in enumerate(BODIES)]
    found = field_profile(spark.createDataFrame(rows, "ds date, body string")).collect()
    assert sorted((r.level, r.field, r.json_type, r.objects, r.first_ds.day, r.last_ds.day) for r in found) == [
        ("document", "a", "object", 1, 2, 2), ("document", "t", "number", 1, 2, 2), ("item", "A", "string", 1, 1, 1),
        ("item", "a", "null", 1, 1, 1), ("item", "a", "number", 3, 1, 3), ("item", "bA", "array", 1, 1, 1)]
