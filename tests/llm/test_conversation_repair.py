"""Conversation repair against a search over all edits.  All turns are made up for the test."""

import itertools
import random
import re
from heapq import heappop, heappush

from rowaudit.llm.conversation_repair import cheapest_repair, repair_plan, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def search(kinds):
    """Cheapest (cost, letters) by trying edits in order of cost, then letters."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, roles = heappop(heap)
        if at == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if (at, roles[-1:], letters) in done or not re.match("(s?(ua)*u?)$", roles):
            continue
        done.add((at, roles[-1:], letters))
        for given in "ua":
            heappush(heap, (cost + 3, letters + "I", at, roles + given))
        if at < len(kinds):
            kind, extra = kinds[at], 3 * kinds[at].isupper()
            heappush(heap, (cost + 4, letters + "D", at + 1, roles))
            if kind != "-":
                heappush(heap, (cost + extra, letters + "K", at + 1, roles + kind.lower()))
                for given in "ua":
                    heappush(heap, (cost + 3 + extra, letters + "R", at + 1, roles + given))


def test_cheapest_repair_equals_a_search_over_all_edits():
    for n in range(4):
        for kinds in itertools.product("suaxSUA-", repeat=n):
            assert cheapest_repair("".join(kinds)) == search("".join(kinds))
    rng = random.Random(12)
    for _ in range(60):
        kinds = "".join(rng.choice("suauauxSUA-") for _ in range(rng.randrange(4, 8)))
        assert cheapest_repair(kinds) == search(kinds)


def test_long_conversation_costs_what_its_parts_cost():
    cost, letters = cheapest_repair("s" + "ua" * 5000 + "u" + "ua" * 3000)
    assert (cost, letters.count("K"), len(letters)) == (3, 16002, 16003)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Is it open?"),
        (1, 1, "assistant", "Yes."),
        (1, 1, "assistant", "Yes."),
        (1, 4, "user", "Until"),
        (1, 5, "user", " \n"),
        (2, None, None, "Who?"),
        (2, None, "assistant", None),
        (3, 7, "system", ""),
        (None, 1, "assistant", "Hello. \n"),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS cost", "'x' AS audit", "2 AS position").repartition(3)
    plan = repair_plan(df).checkpoint()
    got = {r.conv_id: tuple(r)[1:] for r in plan.collect()}
    # Conversation 1: gaps, blank, duplicate, truncated, illegal, cost, letters
    assert got[1] == (2, 1, 1, 1, 2, 12, "KKDDD")
    assert got[2] == (0, 1, 0, 0, 1, 8, "DD")
    assert got[3] == (0, 1, 0, 0, 0, 4, "D")
    assert got[None] == (0, 0, 0, 0, 0, 3, "IK")
    turns = {}
    for r in repaired_turns(df, plan).collect():
        turns.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert turns == {
        1: [(1, "user", "Is it open?"), (2, "assistant", "Yes.")],
        None: [(1, "user", ""), (2, "assistant", "Hello. \n")],
    }
    assert repair_plan(df.limit(0)).collect() == []
    assert repaired_turns(df.limit(0), plan.limit(0)).collect() == []
