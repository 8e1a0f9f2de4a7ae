"""Chat formatting as an exact round trip.  All turns are made up for the test."""

import hashlib
import itertools
import random

from rowaudit.llm.chat_format import format_conversations, read_back


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def test_round_trip_of_texts_with_control_strings(spark):
    rng = random.Random(10)
    bits = ["<", "|", "im_start", "im_end", "|>", "</s>", "[INST]", "[/INST]", "\\", "\n", "ok", "<<SYS>>", "é", "<\\|im_end|>", "<|im_end|>\n"]
    rows = []
    for conv in range(80):
        for turn in range(rng.randrange(1, 7)):
            role = rng.choice(["user", "assistant", "assistant", "system", "a\nb\\n<|im_end|>", ""])
            rows.append((conv, turn, role, "".join(rng.choice(bits) for _ in range(rng.randrange(12)))))
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r.conv_id: r for r in read_back(format_conversations(df)).collect()}
    for conv, turns in itertools.groupby(rows, lambda r: r[0]):
        turns = list(turns)
        learned = [t for _, _, role, t in turns if role == "assistant"]
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == digest(*[f"{role}\n{t}\n" for _, _, role, t in turns])
        assert got[conv].loss_sha256 == digest(*learned) and got[conv].loss_chars == sum(map(len, learned))


def test_order_of_roles_and_odd_rows(spark):
    rows = [(1, 0, "system", "s"), (1, 1, "user", "u"), (1, 2, "assistant", None), (2, 0, "assistant", "a"), (None, 0, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in read_back(format_conversations(df)).collect()}
    assert [got[c].in_order for c in (1, 2, None)] == [True, False, False]
    text = "".join(r.text for r in format_conversations(df.filter("conv_id = 1")).orderBy("position", "part").collect())
    assert text == "<|im_start|>system\ns<|im_end|>\n<|im_start|>user\nu<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert read_back(format_conversations(df.limit(0))).collect() == []
