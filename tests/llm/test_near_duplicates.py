"""Near-duplicate groups against comparing every pair of shingle sets."""

import random
import re

import pytest

from rowaudit.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if not w:
        return frozenset()
    return frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) or frozenset([tuple(w)])


def brute_force(rows, percent=80):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    smallest = {}
    for i, (d, _) in enumerate(rows):
        smallest[find(i)] = min(d, smallest.get(find(i), d))
    return sorted((d, len(sets[i]), smallest[find(i)]) for i, (d, _) in enumerate(rows))


def edited(rng, words, share):
    return [rng.choice(["new", "other", "word"]) + str(rng.random()) if rng.random() < share else w for w in words]


@pytest.fixture(scope="module")
def made_up_rows():
    """Invented texts: chains of edits of many strengths, copies, shared passages, odd rows."""
    rng = random.Random(5)
    passage = [f"common{i}" for i in range(60)]
    rows = [(1, None), (2, ""), (3, " \n "), (4, "one two"), (5, "One  two"), (6, "one two three"), (6, "one two three")]
    for i in range(60):
        n = rng.choice([5, 8, 12, 20, 40, 64, 70, 130, 257, 600])
        base = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        for _ in range(rng.choice([1, 2, 6])):
            base = edited(rng, base, rng.choice([0, 0.01, 0.02, 0.03, 0.05]))
            extra = passage if rng.random() < 0.3 else []
            rows.append((1000 - len(rows), " ".join(base + extra)))
    rows.append((2000, "spam " * 4000))
    rows.append((2001, "ham " + "spam " * 3000))
    return rows


def test_same_groups_as_all_pairs(spark, made_up_rows):
    df = spark.createDataFrame(made_up_rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in near_duplicate_groups(df).collect())
    want = brute_force(made_up_rows)
    assert got == want
    assert len({r[2] for r in want}) < len({r[0] for r in want})


def test_many_variants_of_one_text(spark):
    """Invented: every variant is near some others, none of the pairs is listed anywhere."""
    rng = random.Random(6)
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(edited(rng, base, 0.012))) for i in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(tuple(r) for r in near_duplicate_groups(df).collect()) == brute_force(rows)


def test_no_rows_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(none).collect() == []
    odd = spark.createDataFrame([(None, "a b c"), (9, "a b c"), (None, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicate_groups(odd).collect()), key=str)
    assert got == [(9, 1, 9), (None, 0, None), (None, 1, 9)]
