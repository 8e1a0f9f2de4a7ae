"""Streaming and incremental jobs against their batch definitions, with several
micro-batches, out-of-order arrivals and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from rowaudit.plans import referrals, state
from rowaudit.streaming import hourly, jobs


def _split(source_dir, name, parts, order=None, reverse=False):
    """Write a table as several files, oldest first, into a fresh folder."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    if order:
        table = table.sort_by([(order, "descending" if reverse else "ascending")])
    folder = tempfile.mkdtemp(prefix="rowaudit-stream-")
    n = table.num_rows
    for i in range(parts):
        path = os.path.join(folder, f"{i:03d}.parquet")
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        os.utime(path, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))
    return folder


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reward_rollup_in_micro_batches(spark, sf01):
    folder = _split(sf01, "user_referral_logs", 3, order="id")
    work = tempfile.mkdtemp(prefix="rowaudit-work-")
    got = jobs.stream_reward_rollup(spark, sf01, work_dir=work, table_dir=folder)
    _same(got, referrals.reward_log_rollup_query(spark, sf01))
    # A restart on the same checkpoint finds nothing new and changes nothing.
    again = jobs.stream_reward_rollup(spark, sf01, work_dir=work, table_dir=folder)
    _same(again, got)


def test_latest_state_from_newest_first_batches(spark, sf01):
    folder = _split(sf01, "user_referrals", 4, order="updated_at", reverse=True)
    got = jobs.stream_latest_referral_state(spark, sf01, table_dir=folder)
    _same(got, state.latest_referral_state(spark, sf01))


def test_member_dimension_restart_does_not_double(spark, sf01):
    work = tempfile.mkdtemp(prefix="rowaudit-work-")
    state.member_dimension_upsert(spark, sf01, work_dir=work)
    again = state.member_dimension_upsert(spark, sf01, work_dir=work)
    _same(again, referrals.member_current_query(spark, sf01))


def test_kept_member_table_takes_new_snapshots(spark, sf001):
    """The second export holds more members than the first."""
    work, smaller = tempfile.mkdtemp(prefix="rowaudit-work-"), tempfile.mkdtemp(prefix="rowaudit-export-")
    logs = pq.read_table(os.path.join(sf001, "user_logs.parquet"))
    pq.write_table(logs.slice(0, logs.num_rows // 2), os.path.join(smaller, "user_logs.parquet"))
    state.member_dimension_upsert(spark, smaller, work_dir=work)
    _same(state.member_dimension_upsert(spark, sf001, work_dir=work), referrals.member_current_query(spark, sf001))


def test_hourly_grants_in_micro_batches(spark, sf01):
    folder = _split(sf01, "user_referral_logs", 5, order="id")
    got = hourly.stream_hourly_grants(spark, sf01, table_dir=folder, max_files_per_trigger=1)
    _same(got, hourly.hourly_grants_with_lateness(spark, sf01))


def test_hourly_lateness_drops_rows(spark, sf01):
    counted = hourly.hourly_grants_with_lateness(spark, sf01).agg({"events": "sum"}).first()[0]
    table = pq.read_table(os.path.join(sf01, "user_referral_logs.parquet"))
    distinct_ids = len(pc.unique(table["id"]))
    assert 0 < counted <= distinct_ids
