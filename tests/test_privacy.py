"""Erasing deleted members keeps every other cell and every verdict."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest

from rowaudit.plans.privacy import ERASED_COLUMNS, erase_deleted_members
from rowaudit.plans.referrals import referral_verdicts
from rowaudit.sources.tables import REFERRAL_TABLES, load_raw


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_only_names_and_phones_go(spark, tmp_path, name):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], name)
    output = str(tmp_path / "erased")
    counts = {(r.table_name, r.column_name): r.erased for r in erase_deleted_members(spark, source_dir, output).collect()}
    assert len(counts) == 4 and counts["user_logs", "name"] > 0
    for table, columns in ERASED_COLUMNS.items():
        before, after = load_raw(spark, source_dir, table), load_raw(spark, output, table)
        assert Counter(map(tuple, before.drop(*columns).collect())) == Counter(map(tuple, after.drop(*columns).collect()))
        for c in columns:
            gone = Counter(r[0] for r in before.select(c).collect()) - Counter(r[0] for r in after.select(c).collect())
            values = {v: n for v, n in gone.items() if (v or "").strip(" ") not in ("", "null", "NULL", "Null", "NaN", "nan")}
            assert sum(values.values()) == counts[table, c]
    for table in set(REFERRAL_TABLES) - set(ERASED_COLUMNS):
        shutil.copy(os.path.join(source_dir, f"{table}.parquet"), output)
    verdicts = [Counter(map(tuple, referral_verdicts(spark, d).collect())) for d in (source_dir, output)]
    assert verdicts[0] == verdicts[1]
    again = erase_deleted_members(spark, output, str(tmp_path / "again")).collect()
    assert len(again) == 4 and not any(r.erased for r in again)
