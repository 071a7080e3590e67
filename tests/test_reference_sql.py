"""Every query with reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import pytest

from scalehouse import jobs
from scalehouse.plans.sql import REFERENCE_SQL

from .compare import diff, duck_rows, duckdb_over, spark_rows
from .conftest import AS_OF, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    result = getattr(jobs, name)(spark, folder)
    columns, expected = duck_rows(duckdb_over(folder, AS_OF), REFERENCE_SQL[name])
    assert result.columns == columns
    actual = spark_rows(result)
    assert actual == expected, diff(actual, expected)
