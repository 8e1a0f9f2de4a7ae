"""Grants matched to payments and alarms for overdue rewards, against their SQL, with files that
arrive in two waves and a restart in between."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest

from rowaudit.plans.oracle import reference_sql
from rowaudit.streaming import grants
from tests.conftest import assert_same_rows
from tests.test_streaming import _split


def _waves(source_dir, name, order, arriving):
    """Split a table into six files in order; the first four arrive at once.  Returns a function
    that lets the others arrive."""
    parts = _split(source_dir, name, 6, order=order)
    files = sorted(os.listdir(parts))

    def arrive(names):
        for f in names:
            shutil.copy2(os.path.join(parts, f), os.path.join(arriving, f))

    arriving.mkdir()
    arrive(files[:4])
    return lambda: arrive(files[4:])


@pytest.mark.parametrize("first_ahead", ["paid_transactions", "user_referral_logs"])
def test_matches_after_a_restart(spark, sf001, tmp_path, first_ahead):
    """One stream is complete before the rest of the other arrives."""
    dirs = {n: tmp_path / n for n in ("paid_transactions", "user_referral_logs")}
    rest = {
        "paid_transactions": _waves(sf001, "paid_transactions", "transaction_at", dirs["paid_transactions"]),
        "user_referral_logs": _waves(sf001, "user_referral_logs", "id", dirs["user_referral_logs"]),
    }
    rest.pop(first_ahead)()
    args = (spark, sf001, str(tmp_path / "work"), {n: str(d) for n, d in dirs.items()}, 2)
    early = Counter(map(tuple, grants.stream_payment_grants(*args).collect()))
    for arrive in rest.values():
        arrive()
    late = grants.stream_payment_grants(*args)
    assert not early - Counter(map(tuple, late.collect()))
    assert_same_rows(late, reference_sql()["stream_payment_grants"], sf001)
