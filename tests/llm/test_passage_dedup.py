"""Repeated lines against a search through all documents in order."""

import random
import re

import numpy as np

from rowaudit.llm import passage_dedup
from rowaudit.llm.hashfilter import bits_for, build_filter, passes
from rowaudit.llm.passage_dedup import drop_repeated_passages


def words_with_places(text):
    return [(m.group().lower(), m.span()) for m in re.finditer(r"\S+", text or "")]


def test_no_run_is_left_twice_and_nothing_else_goes(spark):
    rng = random.Random(4)  # invented lines
    least = 5
    lines = [" ".join(f"w{rng.randrange(50)}" for _ in range(rng.choice([2, 5, 6, 9]))) for _ in range(60)] + ["", "  "]
    docs = [(i, "\n".join(rng.choice(lines).title() for _ in range(rng.randrange(6)))) for i in range(200)]
    docs += [(1000, None), (1001, "é é é é é\nÉ é  é é é"), (1002, "É É É É É")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in drop_repeated_passages(df, least_words=least).collect()}
    first, first_left = {}, {}
    for d, text in docs:
        words, repeated = words_with_places(text), set()
        kept = [not any(b <= at < e for b, e in got[d].removed) for _, (at, _) in words]
        assert [w for w, _ in words_with_places(got[d].text)] == [w for (w, _), k in zip(words, kept, strict=True) if k]
        for i in range(len(words) - least + 1):
            run = tuple(w for w, _ in words[i : i + least])
            doc, at = first.setdefault(run, (d, i))
            if doc != d or i >= at + least:
                repeated.update(range(i, i + least))
            if all(kept[i : i + least]):
                doc, at = first_left.setdefault(run, (d, i))
                assert doc == d and i < at + least
        assert all(k or i in repeated for i, k in enumerate(kept))
    assert got[1000].text is None and got[1002].text == ""
    assert sum(bool(r.removed) for r in got.values()) > 100


def test_run_over_a_short_and_a_long_line(spark):
    """Invented words: 19 on one line and 21 on the next, with other words around them."""
    short, long = (" ".join(f"{x}{i}" for i in range(n)) for x, n in (("s", 19), ("l", 21)))
    docs = [(1, f"one\n{short}\n{long} two"), (2, f"three {short}\n{long}\nfour")]
    got = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[1] == docs[0][1] and got[2].split() == ["three", "four"]


def test_no_rows_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a b c")] * 2 + [(None, "a b c")], "doc_id long, text string")
    assert drop_repeated_passages(df.limit(0)).collect() == []
    got = drop_repeated_passages(df, least_words=3).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == [(1, "a b c"), (1, "a b c"), (None, "")]


def test_passages_inside_lines_and_over_short_lines(spark):
    def some(name, n):
        return " ".join(f"{name}{i}" for i in range(n))  # invented words

    shared, short = some("s", 22), "\n".join(some(f"t{i}x", 6) for i in range(5))
    docs = [
        (1, f"{some('a', 9)} {shared} {some('b', 9)}\n{short}"),
        (2, f"{some('c', 7)}  {shared.upper()} {some('d', 30)}"),
        (3, f"{some('e', 30)} {shared}\nheading\n{short}\n{some('f', 3)}"),
        (4, "x " * 25 + "y"),
    ]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in drop_repeated_passages(df).collect()}
    assert got[1].text == docs[0][1] and got[4].text == docs[3][1]
    assert got[2].text == f"{some('c', 7)}  {some('d', 30)}"
    assert got[3].text == f"{some('e', 30)}\nheading\n{some('f', 3)}"
    begin, end = got[2].removed[0]
    assert docs[1][1][begin:end] == shared.upper() + " " and len(got[2].removed) == 1


def test_common_and_rare_passages_are_cut_alike(spark, monkeypatch):
    rng = random.Random(8)  # invented lines
    runs = [" ".join(f"w{rng.randrange(900)}" for _ in range(12)) for _ in range(30)]
    docs = [(i % 90, " ".join([f"own{i}", *rng.choices(runs, k=3), f"end{i}"])) for i in range(100)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = []
    for common in (2, 10, 10**6):
        monkeypatch.setattr(passage_dedup, "COMMON", common)
        got.append(sorted((r.doc_id, r.text, str(r.removed)) for r in drop_repeated_passages(df, least_words=8).collect()))
    assert got[0] == got[1] == got[2] and sum(r[2] != "[]" for r in got[0]) > 60


def test_filter_grows_with_its_hashes(spark):
    """A filter that fills up lets passages through that occur once."""
    n = 2_000_000
    held = build_filter(spark.range(n).selectExpr("xxhash64(id) AS hash"), "hash", bits_for(n)).value
    others = np.random.default_rng(5).integers(0, 2**64 - 1, 100_000, dtype=np.uint64)
    assert passes(held, others).mean() < 0.02
    own = [r.hash for r in spark.range(1000).selectExpr("xxhash64(id) AS hash").collect()]
    assert passes(held, np.array(own, np.int64).view(np.uint64)).all()
