"""Word marginals against all state sequences, and learning on made-up labelled texts."""

import itertools
import random

import numpy as np

from rowaudit.llm.toxicity import TokenField, toxic_marginals, toxic_scores, train


def test_marginals_equal_the_sum_over_all_state_sequences():
    rng = np.random.default_rng(4)
    field = TokenField(np.arange(3), np.r_[rng.normal(size=3) * 2, 0], -0.7, rng.normal(size=(2, 2)))
    texts = [[-1, 0, -1, -1, 2], [1], [-1, -1], [0, 1, 1, -1], [], [-1, -1, -1, 2]]
    want = []
    for words in texts:
        odds = np.zeros((len(words), 2))
        for states in itertools.product((0, 1), repeat=len(words)):
            score = sum(s * (field.weights[w] + field.bias) for s, w in zip(states, words, strict=True))
            score += sum(field.transition[a, b] for a, b in itertools.pairwise(states))
            for i, s in enumerate(states):
                odds[i, s] += np.exp(score)
        want += [o[1] / o.sum() for o, w in zip(odds, words, strict=True) if w >= 0]
    at = np.array([i for words in texts for i, w in enumerate(words) if w >= 0])
    places = np.array([[w] for words in texts for w in words if w >= 0])
    first = np.r_[0, np.cumsum([sum(w >= 0 for w in words) for words in texts])]
    got = toxic_marginals(field, places, at, first, np.array([len(w) for w in texts]))
    np.testing.assert_allclose(got, want, rtol=1e-9)


def test_learns_words_and_stems_and_gives_their_offsets(spark):
    """The insults and texts are made up for the test."""
    rng = random.Random(1)

    def text(toxic):
        words = [f"wé{rng.randrange(300)}" for _ in range(rng.choice([5, 40, 90]))]
        for _ in range(rng.randrange(1, 4) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["Meanie", "grumbl" + rng.choice("abcdefgh") * 3]))
        return " ".join(words)

    rows = [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    field = train(spark.createDataFrame(rows, "text string, label int"))
    odd = [(1, "Öl, MEANIE! and grumblzzz"), (2, "wé1 wé2"), (3, None), (4, ""), (5, "wé3 " * 9000 + "meanie")]
    fresh = [(100 + i, text(i % 2 == 0)) for i in range(60)]
    df = spark.createDataFrame(odd + fresh, "doc_id long, text string")
    got = {r.doc_id: r for r in toxic_scores(df, field, ["doc_id"]).collect()}
    assert [tuple(s) for s in got[1].toxic_spans] == [(4, 10), (16, 25)]
    assert got[3].score == got[4].score == 0 and got[2].score < 0.1 and got[5].score > 0.5
    assert all((got[100 + i].score >= 0.5) == (i % 2 == 0) for i in range(60))


def test_without_both_labels_nothing_is_toxic(spark):
    df = spark.createDataFrame([("a b", 0), (None, 0)], "text string, label int")
    for training in (df, df.limit(0)):
        assert toxic_scores(df, train(training), ["label"]).filter("score > 0").count() == 0
