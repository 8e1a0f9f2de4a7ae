"""Column helpers and operators on small hand-written rows, odd values included."""

from __future__ import annotations

import datetime as dt


from rowaudit.functions import first_integer, lenient_bool, local_wallclock, normalize_nulls, strict_true, title_case
from rowaudit.operators.dedup import keep_latest, keep_lowest_id
from rowaudit.operators.rollup import grant_rollup
from rowaudit.operators.sessions import gap_runs


def test_null_tokens(spark):
    values = ["null", "NULL", "Null", "", "NaN", "nan", " null ", "nULL", "N/A", " x ", "\tnull", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.s for r in normalize_nulls(df).collect()]
    assert got == [None] * 7 + ["nULL", "N/A", " x ", "\tnull", None]


def test_flag_readings(spark):
    df = spark.createDataFrame([(v,) for v in ["yes", "1", "True", "maybe", None, " TRUE ", "f"]], "s string")
    rows = df.select(lenient_bool("s").alias("l"), strict_true("s").alias("s")).collect()
    assert [r.l for r in rows] == [True, True, True, None, None, True, False]
    assert [r.s for r in rows] == [False, False, True, False, None, False, False]


def test_first_integer_and_title_case(spark):
    df = spark.createDataFrame(
        [("7 days",), ("-5 days",), ("1.5 days",), ("none",), ("99999999999 days",), (None,)], "s string"
    )
    assert [r[0] for r in df.select(first_integer("s")).collect()] == [7, 5, 1, None, None, None]
    names = spark.createDataFrame([("mary-jane o'NEIL",), ("  PAID",), ("tidak berhasil",)], "s string")
    assert [r[0] for r in names.select(title_case("s")).collect()] == ["Mary-jane O'neil", "  Paid", "Tidak Berhasil"]


def test_local_time_daylight_saving(spark):
    # Sydney leaves daylight saving at 2024-04-07 03:00 local (16:00 UTC the day before).
    df = spark.createDataFrame(
        [(dt.datetime(2024, 4, 6, 15, 30), "Australia/Sydney"), (dt.datetime(2024, 4, 6, 16, 30), "Australia/Sydney"),
         (dt.datetime(2024, 4, 6, 16, 30), None)],
        "ts timestamp, z string",
    )
    rows = df.select(local_wallclock("ts", "z", "Asia/Jakarta").alias("a"), local_wallclock("ts", "z").alias("b")).collect()
    assert rows[0].a == dt.datetime(2024, 4, 7, 2, 30) and rows[1].a == dt.datetime(2024, 4, 7, 2, 30)
    assert rows[2].a == dt.datetime(2024, 4, 6, 23, 30) and rows[2].b is None


def test_keep_lowest_id_not_latest(spark):
    df = spark.createDataFrame(
        [("u", 2, dt.datetime(2024, 1, 1)), ("u", 1, dt.datetime(2025, 1, 1)), ("u", 1, dt.datetime(2025, 1, 1)),
         (None, 5, None), (None, 4, None)],
        "k string, id long, t timestamp",
    )
    got = {r.k: r.id for r in keep_lowest_id(df, "k").collect()}
    assert got == {"u": 1, None: 4}
    latest = {r.k: r.id for r in keep_latest(df, "k", "t").collect()}
    assert latest["u"] == 1


def test_grant_rollup_independent_maxima(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = spark.createDataFrame(
        [("r", t1, "z", "TRUE"), ("r", t2, "a", "true"), ("r", dt.datetime(2024, 3, 1), None, "FALSE"),
         ("q", t1, None, None), ("p", t1, "x", "1")],
        "k string, t timestamp, ref string, g string",
    )
    rows = {r.k: r for r in grant_rollup(df, "k", strict_true("g"), "t", "ref").collect()}
    assert (rows["r"].is_reward_granted, rows["r"].reward_granted_at, rows["r"].source_transaction_id) == (True, t2, "z")
    assert rows["q"].is_reward_granted is None and rows["p"].is_reward_granted is False


def test_gap_runs_matches_brute_force(spark):
    base = dt.datetime(2024, 1, 1, 23, 0)
    minutes = [0, 10, 40, 41, 100, 130, 131, 131, 1500, 1529, 1560]
    df = spark.createDataFrame(
        [("a", base + dt.timedelta(minutes=m)) for m in minutes] + [("b", base)], "k string, ts timestamp"
    )
    got = sorted((r.k, r.ts, r.run) for r in gap_runs(df, "k", "ts", 30 * 60).collect())
    run, prev, want = 0, None, []
    for m in minutes:
        run += 1 if prev is None or m - prev > 30 else 0
        want.append(("a", base + dt.timedelta(minutes=m), run))
        prev = m
    assert got == sorted(want + [("b", base, 1)])


def test_value_at_rank_matches_sorting(spark):
    import random

    from rowaudit.operators.quantiles import value_at_rank

    rnd = random.Random(3)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 57), ("d", 400)]:
        for _ in range(n):
            rows.append((g, rnd.choice([rnd.randint(-10**13, 10**13), rnd.randint(-5, 5), 7_200_000_123])))
    df = spark.createDataFrame(rows, "g string, v long")
    for q in (0.5, 0.9, 1.0):
        import math

        ks = {g: max(1, math.ceil(q * sum(1 for x, _ in rows if x == g))) for g in "abcd"}
        ranked = df.join(spark.createDataFrame(list(ks.items()), "g string, k long"), "g")
        got = {r.g: r.v for r in value_at_rank(ranked, ["g"], "v", "k").collect()}
        want = {g: sorted(v for x, v in rows if x == g)[ks[g] - 1] for g in "abcd"}
        assert got == want


def test_text_helpers_match_a_python_model(spark):
    import random

    from rowaudit.functions.nulls import NULL_TOKENS

    rnd = random.Random(11)
    alphabet = ["a", "B", " ", "-", "'", "\t", "1", "9", ".", "x", "Y", "é"]
    words = NULL_TOKENS + ["TRUE", "true", " yes ", "No", "maybe", "0", "1", "T", "f"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(300)]
    texts += [rnd.choice(words) + rnd.choice(["", " ", "  "]) for _ in range(100)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(
        "s",
        title_case("s").alias("tc"),
        first_integer("s").alias("fi"),
        lenient_bool("s").alias("lb"),
        strict_true("s").alias("st"),
    ).collect()
    normalized = [r.s for r in normalize_nulls(df).collect()]

    def title(s):
        return " ".join(w[:1].upper() + w[1:].lower() for w in s.split(" "))

    def first_int(s):
        import re

        m = re.search(r"[0-9]+", s)
        return int(m.group(0)) if m and int(m.group(0)) < 2**31 else None

    def lenient(s):
        t = s.strip(" \t\n\r\f\v").lower()
        return True if t in ("true", "t", "yes", "y", "1") else False if t in ("false", "f", "no", "n", "0") else None

    for r, nn in zip(got, normalized):
        s = r.s
        assert r.tc == title(s), s
        assert r.fi == first_int(s), s
        assert r.lb == lenient(s), s
        assert r.st == (s.upper() == "TRUE"), s
        assert nn == (None if s.strip(" ") in NULL_TOKENS else s), s
