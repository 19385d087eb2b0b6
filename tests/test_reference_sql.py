"""Every query with reference SQL returns what DuckDB returns over the same tables."""

from __future__ import annotations

import pytest
from compare import compare, data_dir

from eventmarts import jobs, oracle


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", oracle.names())
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    ok, message = compare(getattr(jobs, name)(spark, folder), folder, oracle.sql(name))
    assert ok, message
