"""The replayed verdicts against the audit of tables cut off at chosen instants, and rows set
aside before the audit."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from rowaudit.plans.exports import export_quarantine
from rowaudit.plans.history import verdict_history
from rowaudit.plans.oracle import reference_sql
from rowaudit.sources.tables import REFERRAL_TABLES, load_raw
from tests.conftest import norm

CUTS = {
    "user_referrals": "SELECT * FROM {t} WHERE updated_at <= $at QUALIFY rank() OVER (PARTITION BY referral_id ORDER BY updated_at DESC) = 1",
    "paid_transactions": "SELECT * FROM {t} WHERE transaction_at <= $at",
    "user_referral_logs": "SELECT * FROM {t} WHERE created_at <= $at",
}


def verdicts_at(source_dir, at):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in REFERRAL_TABLES:
        source = f"read_parquet('{source_dir}/{name}.parquet')"
        sql = CUTS.get(name, "SELECT * FROM {t}").format(t=source).replace("$at", f"TIMESTAMPTZ '{at}+00'")
        con.execute(f"CREATE TABLE {name} AS {sql}")
    reasons = {}
    for referral_id, _, _, valid, reason in con.sql(reference_sql()["referral_verdicts"]).fetchall():
        reasons.setdefault(referral_id, set()).add((valid, reason))
    return reasons


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_exported_row_lands_once(spark, tmp_path, name):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], name)
    counts = export_quarantine(spark, source_dir, str(tmp_path)).collect()
    assert len({(r.table_name, r.row_id, r.problem) for r in counts}) == len(counts)
    for table in REFERRAL_TABLES:
        raw = load_raw(spark, source_dir, table)
        clean = spark.read.parquet(f"{tmp_path}/clean/{table}")
        aside = spark.read.parquet(f"{tmp_path}/quarantine/{table}")
        assert clean.dtypes == raw.dtypes
        rows = [tuple(r) for df in (clean, aside.drop("problems")) for r in df.collect()]
        assert Counter(rows) == Counter(tuple(r) for r in raw.collect())
        assert sum(r.rows for r in counts if r.table_name == table) == sum(len(r.problems) for r in aside.collect())
        ids = Counter(r[0] for r in raw.collect()) if table == "paid_transactions" else {}
        repeated = {r.row_id: r.rows for r in counts if r.problem == "repeated_payment" and r.table_name == table}
        assert repeated == {k: n for k, n in ids.items() if n > 1 and (k or "").strip(" ") not in ("", "null", "NULL", "Null", "NaN", "nan")}
