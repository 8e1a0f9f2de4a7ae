"""Groups found by minhash against comparing every pair of shingle sets."""

import random

import numpy as np

from rowaudit.llm.minhash_groups import BANDS, minhash_groups, tensored_keys
from tests.llm.test_near_duplicates import brute_force, edited, made_up_rows


def test_same_groups_as_all_pairs(spark, made_up_rows):
    df = spark.createDataFrame(made_up_rows, "doc_id long, text string").selectExpr("*", "1 AS component", "'x' AS kept")
    got = sorted(tuple(r) for r in minhash_groups(df).collect())
    assert got == [(d, n, c, d == c) for d, n, c in brute_force(made_up_rows, 85)]


def test_many_variants_of_one_text(spark):
    """Invented: edits of one text, some of which only link through other edits."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(250)]
    rows = [(i, " ".join(edited(rng, base, 0.009))) for i in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(tuple(r)[:3] for r in minhash_groups(df).collect()) == brute_force(rows, 85)


def test_odd_rows(spark):
    odd = spark.createDataFrame([(None, "a b c"), (9, "a b c"), (None, None), (7, "")], "doc_id long, text string")
    got = sorted((tuple(r) for r in minhash_groups(odd).collect()), key=str)
    assert got == [(7, 0, 7, True), (9, 1, 9, True), (None, 0, None, False), (None, 1, 9, False)]
    assert minhash_groups(odd.limit(0)).collect() == []


def test_share_of_equal_keys_follows_the_similarity():
    """Tables agree as often as six independent minhashes would."""
    rng = np.random.default_rng(4)
    for similarity in (0.5, 0.8):
        hits = []
        for _ in range(150):
            both, ones = rng.integers(0, 1 << 48, int(600 * similarity)), rng.integers(0, 1 << 48, 600 - int(600 * similarity))
            half = len(ones) // 2
            sets = [np.unique(np.r_[both, part]).astype(np.uint64) for part in (ones[:half], ones[half:])]
            keys, own = tensored_keys(np.concatenate(sets), np.r_[0, np.cumsum([len(s) for s in sets])], None)
            hits.append((keys[own == 0] == keys[own == 1]).mean())
        assert len(keys) == 2 * BANDS**2
        assert abs(np.mean(hits) - similarity**6) < 0.04
