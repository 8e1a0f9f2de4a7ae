"""The referral network: members linked to the members they referred.

A referral row links its referrer to every member whose phone number equals the
referred person's phone, when both are members (rows of ``member_current``).  The
network exposes referral rings (connected groups), referral depth and influence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.operators.graph import bfs_levels, connected_components, pagerank
from rowaudit.plans.referrals import member_current
from rowaudit.sources.tables import load_table


def referral_links(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): member ids, and distinct referrer -> referred-member links."""
    members = member_current(load_table(spark, source_dir, "user_logs")).select("user_id", "phone_number")
    nodes = members.select(F.col("user_id").alias("node"))
    pairs = (
        load_table(spark, source_dir, "user_referrals")
        .select("referrer_id", "referee_phone")
        .filter(F.col("referrer_id").isNotNull() & F.col("referee_phone").isNotNull())
        .distinct()
    )
    referred = members.filter(F.col("phone_number").isNotNull()).select(
        F.col("user_id").alias("dst"), F.col("phone_number").alias("referee_phone")
    )
    edges = (
        pairs.join(referred.hint("merge"), "referee_phone")
        .join(nodes.hint("merge"), F.col("referrer_id") == F.col("node"), "left_semi")
        .select(F.col("referrer_id").alias("src"), "dst")
        .distinct()
    )
    return nodes, edges


def referral_graph_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's connected referral network: its smallest member id and size."""
    nodes, edges = referral_links(spark, source_dir)
    cc = connected_components(nodes, edges)
    return cc.select(F.col("node").alias("user_id"), "component", "size")


def referral_generations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hops from the nearest member nobody referred (NULL inside closed cycles)."""
    nodes, edges = referral_links(spark, source_dir)
    inner = edges.filter(F.col("src") != F.col("dst"))
    roots = nodes.join(inner.select(F.col("dst").alias("node")), "node", "left_anti")
    levels = bfs_levels(nodes, inner, roots)
    return levels.select(F.col("node").alias("user_id"), F.col("level").cast("int").alias("generation"))


def referrer_influence_rank(spark: SparkSession, source_dir: str, rounds: int = 20) -> DataFrame:
    """PageRank (damping 0.85, 20 rounds) of members over referral links."""
    nodes, edges = referral_links(spark, source_dir)
    return pagerank(nodes, edges, rounds=rounds).select(F.col("node").alias("user_id"), "rank")
