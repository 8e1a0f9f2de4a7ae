"""Source targets against step-by-step water-filling, and the words taken against the targets."""

import random
from collections import defaultdict

from rowaudit.llm.mixing import mixed_documents, mixture


def water_filling(sizes):
    """Clamp at three times the size and share the excess by weight, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    target = {s: sum(sizes.values()) * w / sum(weight.values()) for s, w in weight.items()}
    capped = set()
    while over := [s for s in order if s not in capped and target[s] > 3 * sizes[s] * (1 + 1e-12)]:
        capped.update(over)
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = [s for s in order if s not in capped]
        target = {s: 3.0 * sizes[s] if s in capped else left * weight[s] / sum(weight[f] for f in free) for s in order}
    return target


def made_up_docs():
    rng = random.Random(8)
    docs = [(i, "w " * rng.choice([0, 1, 5, 50, 400]), rng.choice("aaaaaabbcdeé")) for i in range(600)]
    docs += [(1000, None, "a"), (1001, "x\ty", None), (1002, "one", "zz"), (1003, None, "empty"), (1002, "one", "zz")]
    return docs


def test_targets_and_words_taken(spark):
    docs = made_up_docs()
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(3)
    got = mixture(df).join(df.select("doc_id", "source").distinct(), "doc_id").collect()
    assert len(got) == len(docs)
    sizes, taken = defaultdict(int), defaultdict(int)
    for d, text, source in docs:
        sizes[source] += len((text or "").split())
    want = water_filling(sizes)
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 * (1 + r.target)
        assert r.source_size == sizes[r.source] and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in want), (taken, want)
    again = mixture(df.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)


def test_documents_keep_their_columns(spark):
    df = spark.createDataFrame([(1, "a b", "s", 5), (2, None, None, 6)], "doc_id long, text string, source string, size int")
    out = mixed_documents(df.drop("size"))
    assert out.columns == ["doc_id", "text", "source", "size", "source_size", "target", "taken"]
    assert out.count() == 2 and mixture(df.limit(0)).count() == 0
