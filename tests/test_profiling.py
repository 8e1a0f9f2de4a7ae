"""Profiles and missing-value checks against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from rowaudit.operators.profile import profile_table
from rowaudit.plans import profiling
from rowaudit.plans.oracle import reference_sql
from tests.conftest import assert_same_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", ["profile_all_tables", "null_token_census", "flag_parse_audit"])
def test_matches_sql(spark, sf01, name):
    assert_same_rows(getattr(profiling, name)(spark, sf01), SQL[name], sf01)


def test_approx_profile_close_to_exact(spark, sf01):
    exact = {(r.table_name, r.column_name): r for r in profiling.profile_all_tables(spark, sf01).collect()}
    approx = profiling.approx_profile(spark, sf01).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        for c in ("data_type", "row_count", "null_count", "null_percentage", "min_value", "max_value"):
            assert r[c] == e[c], (r, e)
        if e.distinct_value_count < 100:
            assert r.distinct_value_count == e.distinct_value_count
        else:
            assert abs(r.distinct_value_count - e.distinct_value_count) <= 0.05 * e.distinct_value_count
        samples = r.sample_values.split(" | ") if r.sample_values else []
        assert len(samples) == len(set(samples)) == min(3, e.distinct_value_count)


def test_profile_edge_cases(spark):
    empty = spark.createDataFrame([], "a int, b string")
    rows = {r.column_name: r for r in profile_table(empty, "t").collect()}
    assert rows["a"].null_percentage == 0.0 and rows["a"].distinct_value_count == 0
    assert rows["b"].sample_values == "" and rows["a"].min_value == ""
    df = spark.createDataFrame(
        [Row(a=2, b=None, c=float("nan")), Row(a=10, b=" null ", c=1.5), Row(a=None, b="x", c=None)],
        "a int, b string, c double",
    )
    rows = {r.column_name: r for r in profile_table(df, "t").collect()}
    # Text order would put "10" first; min and max are taken on the typed values.
    assert (rows["a"].min_value, rows["a"].max_value) == ("2", "10")
    assert rows["a"].sample_values == "10 | 2"
    assert rows["b"].null_count == 2 and rows["b"].distinct_value_count == 1
    assert rows["c"].null_count == 2 and rows["c"].min_value == "1.5"
    assert rows["a"].null_percentage == 33.33


def test_profile_reads_its_table_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    df = spark.range(1000).selectExpr("id", "id % 7 AS week_day", "string(id) AS name").mapInPandas(
        count_rows, "id long, week_day long, name string"
    )
    rows = {r.column_name: r.distinct_value_count for r in profile_table(df, "t").collect()}
    assert rows == {"id": 1000, "week_day": 7, "name": 1000}
    assert read.value == 1000


def test_range_of_wall_clock_times_ignores_the_session_zone(spark):
    """New York skips the hour from 02:00 on this day."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = "VALUES TIMESTAMP_NTZ '2024-03-10 02:30:00', TIMESTAMP_NTZ '2024-03-10 03:00:00' AS t(at)"
        row = profile_table(spark.sql(f"SELECT at FROM {times}"), "t").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.min_value, row.max_value) == ("2024-03-10 02:30:00", "2024-03-10 03:00:00")
