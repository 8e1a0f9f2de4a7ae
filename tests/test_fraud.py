"""Networks, rings and dense groups against plain-Python versions, on made-up graphs and on
the tables."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from rowaudit.operators.graph import core_numbers, linked_enough, strong_components
from rowaudit.plans import fraud, network, quality, referrals
from rowaudit.sources.tables import load_table

TABLES = ["sf0.001", "odd"]


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def rings(links):
    """node -> smallest node of its ring."""
    after = defaultdict(set)
    for a, b in links:
        after[a].add(b)

    def reach(start):
        seen, todo = set(), [start]
        while todo:
            for n in after[todo.pop()] - seen:
                seen.add(n)
                todo.append(n)
        return seen

    reached = {n: reach(n) for n in list(after)}
    ring = {n: [m for m in there if m != n and n in reached.get(m, ())] for n, there in reached.items()}
    return {n: min(n, *others) for n, others in ring.items() if others}


def cores(links):
    """node -> (core, linked nodes whose core is no smaller), by peeling."""
    near = defaultdict(set)
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    left, core, k = {n: set(m) for n, m in near.items()}, {}, 0
    while left:
        n = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[n]))
        core[n] = k
        for m in left.pop(n):
            left[m].discard(n)
    return {n: (c, sum(core[m] >= c for m in near[n])) for n, c in core.items() if c >= 2}


GRAPHS = [
    [],
    [(1, 1), (1, 2), (2, 3)],
    [(i, i + 1) for i in range(1, 7)] + [(7, 1)],
    [(2, 1), (3, 2), (1, 3), (9, 1), (3, 5), (5, 6), (6, 5)],
    *[[(r.randrange(40), r.randrange(40)) for _ in range(n)] for r, n in ((random.Random(n), n) for n in (45, 150))],
]


@pytest.mark.parametrize("links", GRAPHS)
def test_rings_and_cores_of_made_up_graphs(spark, links):
    edges = spark.createDataFrame(links + links[:2], "src long, dst long")
    assert {r.node: r.component for r in strong_components(edges).collect()} == rings(links)
    assert {r.node: (r.core, r.links) for r in core_numbers(edges).collect()} == cores(links)


def test_core_rounds_read_only_the_dense_part(spark):
    """A triangle with a tail, and a star: made up."""
    one_way = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), *((9, n) for n in range(10, 40))]
    links = spark.createDataFrame(one_way + [(b, a) for a, b in one_way], "src long, dst long")
    left = {(r.src, r.dst) for r in linked_enough(links, 2).collect()}
    assert left == {(a, b) for a in (1, 2, 3) for b in (1, 2, 3) if a != b}


@pytest.mark.parametrize("name", TABLES)
def test_member_rings(spark, name):
    nodes, edges = network.referral_links(spark, folder(name))
    members = {r.node for r in nodes.collect()}
    links = {(r.src, r.dst) for r in edges.collect()}
    links |= {(r.inviter_id, r.user_id) for r in load_table(spark, folder(name), "member_joins").collect()}
    links = {(a, b) for a, b in links if a != b and {a, b} <= members}
    ring = rings(links)
    size, brought = defaultdict(int), defaultdict(int)
    for r in ring.values():
        size[r] += 1
    for a, b in links:
        brought[a] += a in ring and ring[a] == ring.get(b)
    got = fraud.referral_rings(spark, folder(name)).collect()
    assert sorted(map(tuple, got)) == sorted((n, r, size[r], brought[n]) for n, r in ring.items())


@pytest.mark.parametrize("name", TABLES)
def test_phone_cores(spark, name):
    rows = load_table(spark, folder(name), "user_referrals").collect()
    links = {(("referrer", r.referrer_id), ("phone", r.referee_phone)) for r in rows if r.referrer_id and r.referee_phone}
    got = {(r.kind, r.node): (r.core, r.links) for r in fraud.referral_phone_cores(spark, folder(name)).collect()}
    assert got == cores(links)


@pytest.mark.parametrize("name", TABLES)
def test_network_cases(spark, name):
    at = folder(name)
    network_of, members = {}, defaultdict(int)
    for r in network.referral_graph_components(spark, at).collect():
        network_of[r.user_id] = r.component
        members[r.component] += 1
    valid, days = defaultdict(bool), defaultdict(int)
    for r in referrals.referral_verdicts(spark, at).collect():
        valid[r.referral_id] |= r.is_business_logic_valid
    for r in referrals.referral_rule_flags(spark, at).collect():
        days[r.referral_id] = max(days[r.referral_id], r.reward_days)
    granted = {r.user_referral_id for r in referrals.reward_log_rollup_query(spark, at).collect() if r.is_reward_granted}
    own = {r.referral_id for r in quality.self_referrals(spark, at).collect()}
    brought = defaultdict(set)
    for r in load_table(spark, at, "user_referrals").collect():
        brought[network_of.get(r.referrer_id)].add(r.referral_id)
    want = []
    for component, n in members.items():
        ids = brought[component]
        bad = {i for i in ids if not valid[i]}
        if n >= 2:
            want.append((component, n, len(ids), len(bad), len(ids & own), sum(days[i] for i in bad & granted)))
    want.sort(key=lambda c: (-c[5], -c[3], c[0]))
    got = sorted(fraud.fraud_network_cases(spark, at).collect(), key=lambda r: r.priority)
    assert [tuple(r) for r in got] == [(*c, i) for i, c in enumerate(want, 1)]
    assert got


def test_rings_send_no_table_through_the_driver(spark, capsys):
    fraud.referral_rings(spark, folder("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
