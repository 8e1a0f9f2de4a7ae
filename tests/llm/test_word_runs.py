"""Runs of words against a search over all periods.  All texts are made up for the test."""

import random

from rowaudit.llm.word_runs import repeated_runs

SCHEMA = "doc_id long, text string"


def all_runs(words):
    """(start, length, period) by comparing words every possible period apart."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if length >= max(6, 4 * period):
                found.setdefault((i, length), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def by_period(runs):
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_a_search_over_all_periods(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(1500):
        letters = "abcdeF"[: rng.choice([1, 2, 2, 3, 6])]
        words = [rng.choice(letters) for _ in range(rng.randrange(70))]
        if words and rng.random() < 0.6:
            a = rng.randrange(len(words))
            p = 1 + (len(words) - a) // (3 + rng.randrange(8))
            words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        texts.append(words)
    texts += [["x"] * 3000, ["x", "y"] * 700, list("abaab") * 90 + ["x"] + list("abaab") * 7]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(w)) for i, w in enumerate(texts)]
    got = repeated_runs(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows)
    for r in got:
        words = texts[r.doc_id]
        expected = by_period(all_runs(words))
        assert [tuple(x) for x in r.runs] == expected
        assert r.n_words == len(words) and r.collapsed == collapse(words, expected)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "a a a a a a"), (4, "A a A a A a a a"), (5, "Z z z z z z"), (5, "Z z z z z z")]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'kept out' AS runs", "1 AS n_words", "2 AS id")
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_runs(df).collect())
    assert got == [
        ("1", 0, [], ""),
        ("2", 0, [], ""),
        ("3", 0, [], ""),
        ("4", 7, [], "A a A a A a a a"),
        ("5", 6, [], "Z z z z z z"),
        ("5", 6, [], "Z z z z z z"),
        ("None", 6, [(0, 6, 1)], "a"),
    ]
    assert repeated_runs(df.limit(0)).collect() == []
