"""Likeness of fingerprints against the exact generalised Jaccard similarity."""

import random
from collections import Counter

from pyspark.sql import functions as F

from rowaudit.llm.fingerprints import add_fingerprint, likeness


def exact(a, b):
    a, b = (Counter(zip([None, *t.split()], t.split(), strict=False)) for t in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_estimates_the_similarity(spark):
    rng = random.Random(12)  # invented words
    rows = []
    for i in range(200):
        words = [f"w{rng.randrange(60)}" for _ in range(400)]
        cut = rng.randrange(400)
        rows.append((i, " ".join(words), " ".join(words[:cut] + [f"v{rng.randrange(60)}" for _ in range(400 - cut)])))
    df = spark.createDataFrame(rows, "i long, a string, b string").repartition(3)
    df = add_fingerprint(add_fingerprint(df, "a", "fa"), "b", "fb").withColumn("near", likeness("fa", "fb"))
    got = df.collect()
    errors = [r.near - exact(r.a, r.b) for r in got]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert sum(e * e for e in errors) / len(errors) < 2 * 0.25 / 64


def test_long_unrelated_texts_are_not_alike(spark):
    rng = random.Random(13)  # invented words
    a, b, c = (" ".join(f"{name}{rng.randrange(10**6)}" for _ in range(60_000)) for name in "abc")
    df = spark.createDataFrame([(a, b), (a, c), (a + " " + b, a + " " + c)], "a string, b string")
    df = add_fingerprint(add_fingerprint(df, "a", "fa"), "b", "fb").withColumn("near", likeness("fa", "fb"))
    near = [r.near for r in df.select("near").collect()]
    assert max(near[:2]) < 0.05 and abs(near[2] - 1 / 3) < 0.2


def test_odd_texts(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a  b"), (6, "x " * 20_000)], "i long, t string")
    got = {r.i: r.f for r in add_fingerprint(df, "t", "f").collect()}
    assert got[1] == got[2] == got[3] == "0" * 256 and got[4] == got[5] and len(set(got.values())) == 3
    assert add_fingerprint(df.limit(0), "t", "f").withColumn("n", likeness("f", "f")).agg(F.max("n")).first()[0] is None
