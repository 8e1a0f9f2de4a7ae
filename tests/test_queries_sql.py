"""Every query with reference SQL gives the same rows as the SQL."""

from __future__ import annotations

import os

import pytest

from rowaudit.plans.catalog import QUERIES
from rowaudit.plans.oracle import reference_sql
from tests.conftest import assert_same_rows

SQL = reference_sql()
CHECKED = sorted(n for n in SQL if n in QUERIES)


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_sql(spark, sf01, name):
    assert_same_rows(QUERIES[name](spark, sf01), SQL[name], sf01)


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_sql_on_odd_tables(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(QUERIES[name](spark, odd), SQL[name], odd)


@pytest.mark.parametrize("name", CHECKED)
def test_query_independent_of_session_zone(spark, sf001, name):
    # A zone with a half-hour offset catches hour, day and month cuts taken in the session zone.
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = QUERIES[name](spark, sf001)
        assert_same_rows(df, SQL[name], sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_every_sql_has_a_query():
    assert set(SQL) <= set(QUERIES)
