"""Benchmark hits against a search for every window in every document."""

import random
import re

from rowaudit.llm.decontamination import benchmark_hits, drop_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(doc, items):
    w = words(doc)
    hit, found = set(), set()
    for item, text in items:
        v = words(text)
        size = min(13, len(v))
        windows = {tuple(v[i : i + size]) for i in range(len(v) - size + 1)} if v else set()
        for i in range(len(w) - size + 1):
            if tuple(w[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(w), len(hit), sorted(found)


def made_up_tables():
    """Invented words; documents quote whole items, parts around the window length, and noise."""
    rng = random.Random(3)

    def word():
        return rng.choice("abcdefgh") + str(rng.randrange(3))

    items = [(i, " ".join(word() for _ in range(rng.choice([1, 2, 5, 12, 13, 14, 30, 60])))) for i in range(2, 40)]
    items += [(100, None), (101, ""), (2, items[0][1]), (102, items[5][1]), (103, "é ß ñ x y z q r s t u v w a b")]
    docs = [(0, None), (1, ""), (2, "Only, OTHER words!")]
    for i in range(3, 150):
        text = [f"n{rng.randrange(10**6)}" for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            v = words(rng.choice(items)[1])
            cut = rng.randrange(len(v)) if v and rng.random() < 0.5 else 0
            at = rng.randrange(len(text) + 1)
            text[at:at] = v[cut : cut + rng.choice([12, 13, 20, 99])]
        docs.append((i, rng.choice([" ", "\n", ", "]).join(text).upper() if i % 3 else " ".join(text)))
    docs.append(docs[50])
    docs.append((7, "a1 " * 5000))
    return docs, items


def test_same_hits_as_a_full_search(spark):
    docs, items = made_up_tables()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = benchmark_hits(df, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in got.collect())
    assert got == sorted((d, *brute_force(t, items)) for d, t in docs)
    assert sum(r[2] > 0 for r in got) > 30


def test_contaminated_rows_go_and_columns_stay(spark):
    leaked = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame(
        [(1, leaked, "x"), (2, leaked + " other" * 1000, "y"), (3, None, None)], "doc_id long, text string, row_id string"
    )
    items = spark.createDataFrame([(1, leaked)], "item_id long, text string")
    assert sorted(tuple(r)[::2] for r in drop_contaminated(docs, items).collect()) == [(2, "y"), (3, None)]
    assert drop_contaminated(docs, items.limit(0)).count() == 3
