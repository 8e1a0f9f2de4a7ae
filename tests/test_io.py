"""Loaders and sinks: missing tables, CSV round trips, profile folders."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.errors import AnalysisException

from rowaudit.plans import profiling, referrals
from rowaudit.sources import load_tables, read_csv, write_csv_folder, write_report
from rowaudit.sources.tables import REFERRAL_TABLES, SCHEMAS


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="rowaudit-test-")


def _copy_tables(src, dst, skip=()):
    os.makedirs(dst, exist_ok=True)
    for t in REFERRAL_TABLES:
        if t not in skip:
            shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))


def test_missing_table_stops_the_audit_but_not_profiling(spark, sf001, scratch):
    src = os.path.join(scratch, "tables")
    _copy_tables(sf001, src, skip=("lead_log",))
    with pytest.raises(AnalysisException):
        referrals.referral_audit(spark, src)
    prof = profiling.profile_all_tables(spark, src)
    names = {r.table_name for r in prof.select("table_name").distinct().collect()}
    assert names == set(REFERRAL_TABLES) - {"lead_log"}
    assert set(load_tables(spark, src, on_missing="skip")) == set(REFERRAL_TABLES) - {"lead_log"}


def test_csv_round_trip_keeps_nulls_quotes_and_fractions(spark, scratch):
    rows = [
        ("a", 'say "hi", then go', dt.datetime(2024, 5, 1, 2, 54, 3, 250000), None),
        ("p", "  padded ", dt.datetime(2024, 5, 1, 2, 54, 3, 1), 1),
        ("b", "", dt.datetime(2024, 5, 1, 2, 54, 3), 7),
        (None, "line\nbreak", None, 0),
    ]
    df = spark.createDataFrame(rows, "k string, s string, t timestamp_ntz, n int")
    path = os.path.join(scratch, "out")
    write_csv_folder(df, path)
    back = spark.read.schema(df.schema).option("header", True).option("multiLine", True).csv(path)
    # Spark reads an empty string back as NULL; the file itself keeps it quoted.
    want = [("b", None, *r[2:]) if r[0] == "b" else r for r in rows]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)
    text = "".join(open(os.path.join(path, p)).read() for p in os.listdir(path) if p.startswith("part-"))
    assert 'b,"",2024-05-01 02:54:03.000000,7' in text


def test_csv_source_with_declared_schema(spark, scratch):
    path = os.path.join(scratch, "refs.csv")
    with open(path, "w") as f:
        # Made-up rows for the test.
        f.write(",".join(x.name for x in SCHEMAS["referral_rewards"].fields) + "\n")
        f.write("1,10 days,2024-03-24T00:11:04Z,1\n2,null,2024-04-10T05:17:14.5Z,\n")
    df = read_csv(spark, path, SCHEMAS["referral_rewards"])
    got = sorted(df.collect())
    assert got[0].reward_value == "10 days" and got[1].reward_value == "null" and got[1].reward_type is None
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["id"] == "int"


def test_report_written_in_id_order(spark, sf001, scratch):
    rep = referrals.referral_audit(spark, sf001)
    out = os.path.join(scratch, "report")
    write_report(rep, out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    ids = []
    for p in parts:
        with open(os.path.join(out, p)) as f:
            lines = f.read().splitlines()[1:]
        ids += [int(line.split(",", 1)[0]) for line in lines]
    assert ids == list(range(1, len(ids) + 1)) and len(ids) == rep.count()


def test_profiles_written_per_table_and_combined(spark, sf001, scratch):
    out = os.path.join(scratch, "profiles")
    profiling.run_profiling(spark, sf001, out)
    tables = sorted(d for d in os.listdir(os.path.join(out, "by_table")) if d.startswith("_table="))
    assert tables == sorted(f"_table={t}" for t in REFERRAL_TABLES)
    combined = spark.read.option("header", True).csv(os.path.join(out, "all_tables"))
    assert combined.count() == 44


def test_csv_exports_give_the_same_audit(spark, sf001, scratch):
    folder = os.path.join(scratch, "csv")
    for t in REFERRAL_TABLES:
        df = spark.read.parquet(os.path.join(sf001, f"{t}.parquet"))
        (
            df.write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("emptyValue", "")
            .csv(os.path.join(folder, f"{t}.csv"))
        )
    from_csv = referrals.referral_audit(spark, folder, fmt="csv")
    from_parquet = referrals.referral_audit(spark, sf001)
    assert from_csv.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_csv).count() == 0
    prof = {(r.table_name, r.column_name): r for r in profiling.profile_all_tables(spark, folder, fmt="csv").collect()}
    ref = {(r.table_name, r.column_name): r for r in profiling.profile_all_tables(spark, sf001).collect()}
    assert set(prof) == set(ref)
    for k, r in ref.items():
        # CSV cannot tell an empty string from NULL; everything else survives.
        assert (prof[k].row_count, prof[k].min_value, prof[k].max_value) == (r.row_count, r.min_value, r.max_value)
        assert prof[k].distinct_value_count == r.distinct_value_count
