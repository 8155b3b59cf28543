"""Each analytic job equals its reference SQL, evaluated by DuckDB on the same tables."""

import os

import pytest

from shoplens.plans import analytics
from shoplens.plans.sql import reference_sql
from tests.compare import assert_same_rows

SQL = reference_sql()
JOBS = sorted(name for name in SQL if hasattr(analytics, name))


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(analytics, name)(spark, sf001)
    assert_same_rows(df, sf001, SQL[name])


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_on_odd_rows(spark, name):
    """The odd folder carries NULLs, repeated rows and repeated keys in every table."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder")
    df = getattr(analytics, name)(spark, folder)
    assert_same_rows(df, folder, SQL[name])
