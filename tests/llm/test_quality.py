"""Quality votes: held-out accuracy on invented texts, and rows with little to go by."""

import random

import pytest

from rowaudit.llm.quality import quality_scores


def made_up_text(rng, good):
    """Invented: plain sentences, or shouting with symbols and repeated words."""
    words = [rng.choice("the river town people walked slowly over an old bridge near green hills".split()) for _ in range(60)]
    return " ".join(words) if good else " ".join(f"{w.upper()}!!$ {w.upper()}!!$" for w in words[:30])


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(3)
    return spark.createDataFrame([(made_up_text(rng, i % 2), i % 2) for i in range(80)], "text string, label int")


def test_unseen_texts_get_their_label(spark, training):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, i % 2)) for i in range(40)]
    scored = quality_scores(spark.createDataFrame(rows, "doc_id long, text string"), training, ["doc_id"])
    assert {r.doc_id: r.score >= 0.5 for r in scored.collect()} == {i: bool(i % 2) for i, _ in rows}


def test_odd_rows(spark, training):
    rows = [(1, None, "x"), (2, "", "x"), (None, "a", None), (3, " \n", "x"), (4, "word " * 300_000, "x"), (4, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    scored = quality_scores(docs, training, ["doc_id", "label"]).collect()
    assert len(scored) == len(rows)
    assert all(0 <= r.score <= 1 for r in scored)
    assert [r.score for r in scored if r.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert quality_scores(docs.limit(0), training, ["doc_id"]).collect() == []


def test_nothing_to_learn_from(spark, training):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    scored = quality_scores(docs, training.limit(0), ["doc_id"]).collect()
    assert {r.doc_id: r.score for r in scored} == {1: 0.5, 2: 0.0}
    one = quality_scores(docs, training.limit(1), ["doc_id"]).collect()
    assert all(0 <= r.score <= 1 for r in one)
