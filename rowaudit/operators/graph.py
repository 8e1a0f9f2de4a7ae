"""Iterative graph computations on edge DataFrames.

Each algorithm is a loop of joins and aggregates; the loop runs on Spark, and only a
count per round (to decide whether to stop) or a single total reaches the Spark driver.  Lineage is cut with
reliable checkpoints every few rounds so that long loops neither re-compute from the
source nor grow an unbounded plan, and a lost executor only costs the last rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowaudit.session import ensure_checkpoint_dir, scratch_dir

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, round_no: int, every: int = CHECKPOINT_EVERY) -> DataFrame:
    return df.checkpoint(eager=True) if round_no % every == 0 else df


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another: component is the smallest
    node id that links reach.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): every
    round rewires each node's links toward the smallest id it can see, so the edge set
    becomes a star around each component's minimum in a logarithmic number of rounds.
    Every step is a partial aggregate (minimum per node) plus a per-edge projection, so
    a node with very many links never gathers them in one place.  The loop ends when a
    round leaves the count and the hash sum of the distinct edges unchanged.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).filter(F.col("u") != F.col("v"))
    e = e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint(eager=True)
    mark = _edge_mark(e)
    while mark[0]:
        # Large star: link each larger neighbour of u to the minimum of u's neighbourhood.
        both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (
            both.filter(F.col("v") > F.col("u"))
            .join(m, "u")
            .select(F.least("v", "m").alias("u"), F.greatest("v", "m").alias("v"))
            .filter(F.col("u") != F.col("v"))
            .distinct()
        )
        # Small star: link u and its smaller neighbours to the smallest of them.
        m2 = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (
            large.join(m2, "v")
            .select(F.col("u").alias("a"), "m")
            .unionByName(m2.select(F.col("v").alias("a"), "m"))
            .select(F.least("a", "m").alias("u"), F.greatest("a", "m").alias("v"))
            .filter(F.col("u") != F.col("v"))
            .distinct()
        )
        e = small.checkpoint(eager=True)
        before, mark = mark, _edge_mark(e)
        if mark == before:
            break
    members = e.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("component"))
    return members.unionByName(e.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())


def _edge_mark(edges: DataFrame) -> tuple:
    """Count and hash sum of distinct edges: equal marks mean an unchanged edge set."""
    h = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h)).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, size): component is the smallest node id of its connected
    component, links taken as undirected; a node without links is its own component."""
    out = nodes.select("node").join(component_labels(edges), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    sizes = out.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return out.join(sizes, "component").select("node", "component", "size")


def bfs_levels(nodes: DataFrame, edges: DataFrame, roots: DataFrame) -> DataFrame:
    """(node, level): length of the shortest directed path from any root, NULL when no
    root reaches the node.  One join per level; the frontier shrinks to nothing."""
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    visited = roots.select(F.col("node"), F.lit(0).alias("level")).distinct().checkpoint(eager=True)
    frontier = visited
    for level in count(1):
        step = (
            frontier.join(e, frontier["node"] == e["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
            .withColumn("level", F.lit(level))
        ).checkpoint(eager=True)
        if step.limit(1).count() == 0:
            break
        visited = _cut(visited.unionByName(step), level, 1)
        frontier = step
    return nodes.select("node").join(visited, "node", "left")


def pagerank(nodes: DataFrame, edges: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """(node, rank) after ``rounds`` synchronous PageRank updates.

    Links are directed and counted once; self-links are dropped.  The rank of nodes
    without outgoing links is spread evenly over all nodes, so ranks keep summing to 1.
    Each round's ranks are checkpointed, and that round's dangling total, a single
    number, is read back to the Spark driver and enters the next round as a literal.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    v = nodes.select("node").distinct()
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    outdeg = e.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out"))
    base = v.join(outdeg, "node", "left").withColumn("out", F.coalesce("out", F.lit(0))).checkpoint(eager=True)
    n = base.count()
    links = (
        e.join(outdeg.withColumnRenamed("node", "src"), "src")
        .select("src", "dst", (F.lit(1.0) / F.col("out")).alias("w"))
        .checkpoint(eager=True)
    )
    ranks = base.withColumn("rank", F.lit(1.0 / n))
    for _ in range(rounds):
        dangling = ranks.filter(F.col("out") == 0).agg(F.sum("rank")).first()[0] or 0.0
        contrib = (
            ranks.select(F.col("node").alias("src"), "rank")
            .join(links, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("_in"))
        )
        ranks = (
            ranks.select("node", "out")
            .join(contrib, "node", "left")
            .select(
                "node",
                "out",
                (
                    F.lit((1 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + F.lit(dangling / n))
                ).alias("rank"),
            )
            .checkpoint(eager=True)
        )
    return ranks.select("node", "rank")


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again.  Unlike a checkpoint, the
    table doesn't hand on what the optimizer inferred, which grows with every self-join."""
    path = scratch_dir(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _least_reaching(edges: DataFrame) -> DataFrame:
    """(node, least) for every node of the directed ``edges``: the smallest node id with a
    path to it, its own included.

    Each round takes the least id over incoming links, then that id's own least id, since
    whatever reaches a node's predecessor reaches the node.  So a path of n links takes far
    fewer than n rounds when ids ascend along it, and n at worst.
    """
    own = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    least = _stored(own.withColumn("least", F.col("node")).withColumn("moved", F.lit(True)))
    while least.filter("moved").limit(1).count():
        offered = (
            edges.join(least.filter("moved").select(F.col("node").alias("src"), "least").hint("merge"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("least").alias("offer"))
        )
        nearer = least.join(offered.hint("merge"), "node", "left").select(
            "node", F.col("least").alias("before"), F.least("least", "offer").alias("least")
        )
        known = least.select(F.col("node").alias("least"), F.col("least").alias("further"))
        least = _stored(
            nearer.join(known.hint("merge"), "least")
            .select("node", F.least("least", "further").alias("least"), "before")
            .select("node", "least", (F.col("least") < F.col("before")).alias("moved"))
        )
    return least.select("node", "least")


def _on_the_way(edges: DataFrame) -> DataFrame:
    """The links left once those that start at a node without incoming links, or end at one
    without outgoing links, are taken away again and again: no cycle loses a link."""
    left = edges.count()
    while left:
        edges = _stored(
            edges.join(edges.select(F.col("dst").alias("src")).distinct().hint("merge"), "src", "left_semi")
            .join(edges.select(F.col("src").alias("dst")).distinct().hint("merge"), "dst", "left_semi")
            .select("src", "dst")
        )
        before, left = left, edges.count()
        # The rest is left to the labels, which cross long paths in fewer rounds.
        if left > 0.9 * before:
            break
    return edges


def strong_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on a directed cycle with another node: component is
    the smallest id of the nodes that it reaches and that reach it.

    Per round every node learns the smallest id that reaches it.  Nodes of one component agree
    on it, so links between nodes that differ are dropped; a node that in turn reaches its
    smallest id, along the links left, is in that id's component.  The others go on.

    There are many rounds, so the joins are merge joins: broadcasts would pass through the
    Spark driver in each.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = _stored(edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct())
    found = e.select(F.col("src").alias("node"), F.col("src").alias("component")).limit(0)
    while True:
        e = _on_the_way(e)
        if not e.limit(1).count():
            break
        source = _least_reaching(e)
        e = _stored(_within(e, source))
        target = _least_reaching(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        both = _stored(source.join(target.withColumnRenamed("least", "target").hint("merge"), "node"))
        settled = F.col("least") == F.col("target")
        found = found.unionByName(both.filter(settled).select("node", F.col("least").alias("component")))
        labels = both.filter(~settled).select("node", F.struct("least", "target").alias("least"))
        e = _stored(_within(e, labels))
    # A node that only itself leads back to isn't on a cycle.
    shared = found.filter(F.col("node") != F.col("component")).select("component").distinct()
    return found.join(shared.hint("merge"), "component", "left_semi").select("node", "component")


def _within(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Links between nodes with the same label (``least``)."""
    return (
        edges.join(labels.select(F.col("node").alias("src"), F.col("least").alias("_from")).hint("merge"), "src")
        .join(labels.select(F.col("node").alias("dst"), F.col("least").alias("_to")).hint("merge"), "dst")
        .filter(F.col("_from") == F.col("_to"))
        .select("src", "dst")
    )


def linked_enough(links: DataFrame, least: int) -> DataFrame:
    """The links left once nodes with fewer than ``least`` of them are taken away again and
    again.  ``links`` holds each link in both directions."""
    ensure_checkpoint_dir(links.sparkSession)
    left = links.count()
    while left:
        nodes = links.groupBy("src").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least).select("src")
        links = (
            links.join(nodes, "src", "left_semi")
            .join(nodes.withColumnRenamed("src", "dst"), "dst", "left_semi")
            .select("src", "dst")
            .checkpoint(eager=True)
        )
        before, left = left, links.count()
        # The rest is left to the claims, which lower many nodes at once.
        if left > 0.9 * before:
            break
    return links


def core_numbers(edges: DataFrame, least: int = 2) -> DataFrame:
    """(node, core, links) for every node whose core is at least ``least``: the greatest k for
    which some set of nodes holds it and links each of its nodes to at least k others in it.
    ``links`` counts its linked nodes whose core is no smaller.

    Every node starts with its number of links and lowers it, round by round, to the greatest
    k for which k linked nodes still claim k or more (Montresor et al., 2013).  Linked nodes
    are counted per claim first, so a node with very many links is never gathered in one place.
    Nodes with fewer than ``least`` links leave first, with their links, so the rounds read only
    the dense part.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    one_way = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    links = one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    links = linked_enough(links.checkpoint(eager=True), least)
    claims = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("core"))
    claims = claims.filter(F.col("core") >= least).checkpoint(eager=True)
    mark = None
    while True:
        before, mark = mark, tuple(claims.agg(F.count(F.lit(1)), F.sum("core")).first())
        seen = links.join(claims.select(F.col("node").alias("dst"), F.col("core").alias("claim")), "dst")
        counted = seen.groupBy(F.col("src").alias("node"), "claim").agg(F.count(F.lit(1)).alias("n"))
        if mark == before:
            break
        # One row per node and distinct claim.
        downwards = Window.partitionBy("node").orderBy(F.desc("claim"))
        claims = (
            counted.withColumn("n", F.sum("n").over(downwards))
            .groupBy("node")
            .agg(F.max(F.least("claim", "n")).alias("core"))
            .filter(F.col("core") >= least)
            .checkpoint(eager=True)
        )
    return (
        claims.join(counted, "node")
        .filter(F.col("claim") >= F.col("core"))
        .groupBy("node", "core")
        .agg(F.sum("n").alias("links"))
    )
