"""Each query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from riskloom.operators.reference_sql import ORACLES
from riskloom.plans import queries
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    got = getattr(queries, name)(spark, root).toPandas()
    assert_same_rows(got, duckdb_result(root, ORACLES[name]))
