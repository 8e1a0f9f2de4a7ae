"""Distinct referees per referrer on made-up referrals."""

from __future__ import annotations

from rowaudit.plans import reporting


def test_only_referrers_with_many_rows_are_sketched(spark, tmp_path, monkeypatch):
    """One referrer with few rows, one with many rows of few phones, one with many phones."""
    rows = [("few", f"p{i}") for i in range(50)]
    rows += [("same", f"p{i % 90}") for i in range(400)]
    rows += [("many", f"p{i}") for i in range(1000)]
    spark.createDataFrame(rows, "referrer_id string, referee_phone string").write.parquet(
        str(tmp_path / "user_referrals.parquet")
    )
    sketch, sketched = reporting.sketched_referees, []

    def recorded(refs, referrers):
        sketched.append(sketch(refs, referrers))
        return sketched[-1]

    monkeypatch.setattr(reporting, "sketched_referees", recorded)
    got = {r.referrer_id: tuple(r)[1:] for r in reporting.approx_distinct_referees(spark, str(tmp_path)).collect()}
    assert {r.referrer_id for r in sketched[0].collect()} == {"same", "many"}
    assert got["few"] == (50, 50) and got["same"] == (400, 90)
    assert got["many"][0] == 1000 and abs(got["many"][1] - 1000) <= 50
