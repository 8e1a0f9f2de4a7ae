"""Token counts against a public tokenizer library with the same vocabulary."""

import os
import random

import pytest
from tokenizers import Tokenizer, models

from rowaudit.llm.token_counts import BLANK, TokenCounter, count_tokens, read_vocabulary


def reference(vocabulary):
    lowest = min(s for _, s in vocabulary)
    special = [("<unk>", lowest), *((f"<0x{i:02X}>", lowest) for i in range(256))]
    tokenizer = Tokenizer(models.Unigram([*special, *vocabulary], unk_id=0, byte_fallback=True))
    return lambda text: len(tokenizer.encode(BLANK + text.replace(" ", BLANK)).tokens) if text else 0


def test_small_vocabulary_with_many_ties(spark):
    rng = random.Random(9)
    pieces = {"a", "b", BLANK, BLANK + "a", "ab", "ba", "aba", "bab", BLANK + BLANK, "é", "abab", BLANK + "ab"}
    vocabulary = [(p, -float(len(p))) for p in sorted(pieces)]
    count, counter = reference(vocabulary), TokenCounter(vocabulary)
    texts = ["".join(rng.choice("aabb  éx\n🙂") for _ in range(rng.randrange(40))) for _ in range(2000)]
    assert [counter.count(t) for t in texts] == [count(t) for t in texts]
    df = spark.createDataFrame([(1, None), (2, ""), (3, "ab " * 30_000), (4, "ab" * 30_000)], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(df, vocabulary, ["doc_id"]).collect()}
    assert got == {1: 0, 2: 0, 3: count("ab " * 30_000), 4: count("ab" * 30_000)}


def test_public_vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR isn't set")
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    count, counter = reference(vocabulary), TokenCounter(vocabulary)
    for text in ["Hello,  world!\n\tIt's 2024.", "Größe und Straße", "日本語 text", " x ", "unbelievable " * 50, "a▁b"]:
        assert counter.count(text) == count(text), text
