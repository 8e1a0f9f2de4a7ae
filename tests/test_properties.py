"""Properties: cleaning steps are idempotent, and results do not depend on the order
or partitioning of the input rows."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from rowaudit.functions.nulls import normalize_nulls
from rowaudit.plans import referrals
from rowaudit.plans.catalog import QUERIES
from rowaudit.sources.tables import REFERRAL_TABLES, load_raw, load_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_normalize_nulls_idempotent(spark, sf01):
    once = load_table(spark, sf01, "user_referrals")
    _same(normalize_nulls(once), once)


def test_member_dedup_idempotent(spark, sf01):
    members = referrals.member_current(load_table(spark, sf01, "user_logs"))
    again = referrals.member_current(members.withColumn("is_deleted", F.col("is_deleted").cast("string")))
    _same(again, members)


def test_results_ignore_input_order(spark, sf001):
    # Rewrite every table with its rows shuffled into several files.
    folder = tempfile.mkdtemp(prefix="rowaudit-shuffled-")
    for t in REFERRAL_TABLES:
        out = os.path.join(folder, "parts", t)
        load_raw(spark, sf001, t).orderBy(F.rand(seed=5)).repartition(3).write.parquet(out)
        os.makedirs(os.path.join(folder, "tables"), exist_ok=True)
        shutil.copytree(out, os.path.join(folder, "tables", f"{t}.parquet"))
    shuffled = os.path.join(folder, "tables")
    for name in ["referral_audit", "profile_all_tables", "referral_bursts", "late_log_rows", "status_transitions",
                 "grant_latency_stats", "referral_graph_components", "member_snapshot_changes"]:
        _same(QUERIES[name](spark, shuffled), QUERIES[name](spark, sf001))
