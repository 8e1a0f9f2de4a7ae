"""Queries without reference SQL, checked against plain-Python versions on the tables."""

from __future__ import annotations

import collections
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowaudit.functions.nulls import NULL_TOKENS
from rowaudit.operators.sessions import gap_runs
from rowaudit.plans import network, reporting
from rowaudit.plans.catalog import QUERIES
from rowaudit.plans.referrals import referral_audit
from rowaudit.sources.tables import load_table


def _table(source_dir, name):
    rows = pq.read_table(os.path.join(source_dir, f"{name}.parquet")).to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, str) and v.strip(" ") in NULL_TOKENS:
                r[k] = None
    return rows


def _graph(source_dir):
    members = {}
    for r in sorted(_table(source_dir, "user_logs"), key=lambda r: r["id"]):
        members.setdefault(r["user_id"], r)
    by_phone = collections.defaultdict(set)
    for u, r in members.items():
        if r["phone_number"] is not None:
            by_phone[r["phone_number"]].add(u)
    edges = set()
    for r in _table(source_dir, "user_referrals"):
        if r["referrer_id"] in members and r["referee_phone"] is not None:
            for v in by_phone.get(r["referee_phone"], ()):
                edges.add((r["referrer_id"], v))
    return set(members), edges


def test_components(spark, sf01):
    nodes, edges = _graph(sf01)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = collections.defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    want = {n: (min(c), len(c)) for c in comp.values() for n in c}
    got = {r.user_id: (r.component, r.size) for r in network.referral_graph_components(spark, sf01).collect()}
    assert got == want


def test_generations(spark, sf01):
    nodes, edges = _graph(sf01)
    edges = {(a, b) for a, b in edges if a != b}
    out = collections.defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    level = {n: 0 for n in nodes if not any(b == n for _, b in edges)}
    frontier = list(level)
    while frontier:
        nxt = []
        for u in frontier:
            for v in out[u]:
                if v not in level:
                    level[v] = level[u] + 1
                    nxt.append(v)
        frontier = nxt
    got = {r.user_id: r.generation for r in network.referral_generations(spark, sf01).collect()}
    assert got == {n: level.get(n) for n in nodes}


def test_pagerank(spark, sf001):
    nodes, edges = _graph(sf001)
    edges = {(a, b) for a, b in edges if a != b}
    n = len(nodes)
    outdeg = collections.Counter(a for a, _ in edges)
    rank = {v: 1 / n for v in nodes}
    for _ in range(20):
        d = sum(rank[v] for v in nodes if outdeg[v] == 0)
        inc = collections.defaultdict(float)
        for a, b in edges:
            inc[b] += rank[a] / outdeg[a]
        rank = {v: 0.15 / n + 0.85 * (inc[v] + d / n) for v in nodes}
    got = {r.user_id: r.rank for r in network.referrer_influence_rank(spark, sf001).collect()}
    assert set(got) == nodes
    assert all(math.isclose(got[v], rank[v], rel_tol=1e-9, abs_tol=1e-15) for v in nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_heavy_hitters(spark, sf01):
    refs = [r["referrer_id"] for r in _table(sf01, "user_referrals") if r["referrer_id"] is not None]
    n = len(refs)
    counts = collections.Counter(refs)
    got = {r.referrer_id: r.est_rows for r in reporting.heavy_hitter_referrers(spark, sf01).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert counts[k] >= 0.009 * n and abs(est - counts[k]) <= 0.001 * n


def test_approx_distinct_referees(spark, sf01):
    phones = collections.defaultdict(set)
    rows = collections.Counter()
    for r in _table(sf01, "user_referrals"):
        if r["referrer_id"] is None:
            continue
        rows[r["referrer_id"]] += 1
        if r["referee_phone"] is not None:
            phones[r["referrer_id"]].add(r["referee_phone"])
    got = {r.referrer_id: r for r in reporting.approx_distinct_referees(spark, sf01).collect()}
    assert set(got) == set(rows)
    for k, r in got.items():
        exact = len(phones[k])
        assert r.referral_rows == rows[k]
        assert r.approx_referees == exact if exact < 100 else abs(r.approx_referees - exact) <= 0.05 * exact


def test_approx_latency_quantiles_close_to_exact(spark, sf01):
    exact = {r.club: r for r in reporting.grant_latency_stats(spark, sf01).collect()}
    got = reporting.approx_grant_latency_quantiles(spark, sf01).collect()
    assert {r.club for r in got} == set(exact)
    for r in got:
        assert r.n == exact[r.club].n
        assert exact[r.club].min_hours <= r.p50 <= r.p90 <= r.p99 <= exact[r.club].max_hours


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_every_query_runs_on_odd_tables(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = QUERIES[name](spark, odd)
    df.write.format("noop").mode("overwrite").save()


def test_trend_forecast_matches_least_squares(spark):
    import datetime as dt

    import numpy as np

    from rowaudit.plans.insights import trend_forecast

    # Made up: gaps, a single month, and a club that stopped granting.
    series = {"a": {1: 10, 2: 14, 3: 15, 5: 30, 8: 41}, "b": {8: 7}, "c": {2: 50, 3: 20}}
    rows = [(g, dt.date(2024, m, 1), float(v)) for g, months in series.items() for m, v in months.items()]
    got = trend_forecast(spark.createDataFrame(rows, "club string, month date, days double"), "club", "days").collect()
    for r in got:
        x = np.arange(min(series[r.club]), 9)
        y = [series[r.club].get(m, 0) for m in x]
        want = max(0.0, np.polyval(np.polyfit(x, y, 1), 9)) if len(x) > 1 else y[0]
        assert r.month == dt.date(2024, 9, 1) and r.history_months == len(x)
        assert math.isclose(r.forecast_days, want, rel_tol=1e-9, abs_tol=1e-9)
    assert len(got) == 3


def test_heavy_hitter_spread_unevenly(spark, tmp_path):
    """A referrer with just over 1% of the rows, most of them in one of ten files."""
    schema = load_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "user_referrals").schema
    for i in range(10):
        mine = 900 if i == 0 else 12
        ids = F.when(F.col("id") < mine, "hot").otherwise(F.concat(F.lit(f"r{i}-"), (F.col("id") % 5000).cast("string")))
        columns = [
            (ids if f.name == "referrer_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
        ]
        spark.range(10_000).select(*columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/user_referrals.parquet")
    got = reporting.heavy_hitter_referrers(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [("hot", 900 + 9 * 12)]


def test_equal_times_stay_in_one_run(spark):
    rows = [("k", 1000 * (i // 7), i) for i in range(700)]
    df = spark.createDataFrame(rows, "k string, s long, i long").withColumn("ts", F.timestamp_seconds("s"))
    runs = collections.Counter(r.run for r in gap_runs(df, "k", "ts", 60).collect())
    assert runs == {i + 1: 7 for i in range(100)}


def test_report_shows_a_replaced_source_table(spark, sf001, tmp_path):
    """Between two reports in one session the reward log is replaced by an empty one."""
    for f in os.listdir(sf001):
        os.symlink(os.path.join(sf001, f), tmp_path / f)
    assert referral_audit(spark, str(tmp_path)).filter("reward_granted_at IS NOT NULL").count() > 0
    log = tmp_path / "user_referral_logs.parquet"
    empty = spark.read.parquet(str(log)).limit(0)
    empty.write.parquet(str(tmp_path / "empty"))
    os.unlink(log)
    os.symlink(tmp_path / "empty", log)
    assert referral_audit(spark, str(tmp_path)).filter("reward_granted_at IS NOT NULL").count() == 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_anomaly_score_is_largest_robust_z(spark, sf01):
    from rowaudit.plans.insights import ANOMALY_FEATURES, referrer_anomaly_score, referrer_features

    feats = referrer_features(spark, sf01).collect()
    scores = {r.referrer_id: r.anomaly_score for r in referrer_anomaly_score(spark, sf01).collect()}
    assert set(scores) == {r.referrer_id for r in feats}

    def lower_median(xs):
        xs = sorted(xs)
        return xs[math.ceil(len(xs) / 2) - 1]

    stats = {}
    for c in ANOMALY_FEATURES:
        xs = [float(r[c]) for r in feats]
        m = lower_median(xs)
        dev = [abs(x - m) for x in xs]
        stats[c] = (m, max(lower_median(dev) * 1.4826, sum(dev) / len(dev) * 1.2533, 1e-9))
    for r in feats:
        want = max(abs(float(r[c]) - stats[c][0]) / stats[c][1] for c in ANOMALY_FEATURES)
        assert math.isclose(scores[r.referrer_id], want, rel_tol=1e-6, abs_tol=1e-9)
