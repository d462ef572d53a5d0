"""Every query with reference SQL equals DuckDB over the same tables.

Run over sf0.01 and over the odd tables (nulls, copies, repeated keys)."""

from __future__ import annotations

import pytest

from reelhouse import queries as q
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

# Queries whose reference SQL lives next to their code in the library.
NAMES = sorted(q.REFERENCE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_equals_reference_sql(spark, name, scale):
    root = data_dir(scale)
    df = getattr(q, name)(spark, root)
    assert_same(df, duck(root), q.REFERENCE_SQL[name])
