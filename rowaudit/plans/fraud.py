"""Fraud that shows only between members: networks to investigate, members who bring each
other in, and groups of referrers who farm the same phones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.operators.graph import core_numbers, strong_components
from rowaudit.operators.numbering import sequential_id
from rowaudit.plans.network import referral_graph_components, referral_links
from rowaudit.plans.referrals import clean_tables, join_referrals, judge, with_defaults
from rowaudit.session import ensure_checkpoint_dir
from rowaudit.sources.tables import REFERRAL_TABLES, load_table, load_tables


def fraud_network_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected referral networks as cases, the most reward days paid for invalid referrals
    first.

    A referral is invalid if none of its rows is valid, and counts in each network that one of
    its referrers belongs to.
    """
    ensure_checkpoint_dir(spark)
    joined = join_referrals(clean_tables(load_tables(spark, source_dir, REFERRAL_TABLES)))
    own_phone = F.coalesce(F.col("referee_phone") == F.col("referrer_phone_number"), F.lit(False))
    referrals = (
        judge(with_defaults(joined.withColumn("own_phone", own_phone)))
        .groupBy("referral_id")
        .agg(
            F.max("is_business_logic_valid").alias("valid"),
            F.max("own_phone").alias("own_phone"),
            F.max(F.when(F.col("is_reward_granted"), F.col("num_reward_days"))).cast("long").alias("days"),
        )
    )
    networks = referral_graph_components(spark, source_dir).filter("size >= 2")
    named = load_table(spark, source_dir, "user_referrals").select("referral_id", F.col("referrer_id").alias("user_id"))
    brought = named.distinct().join(networks, "user_id").select("component", "referral_id").distinct()
    totals = (
        brought.join(referrals, "referral_id")
        .groupBy("component")
        .agg(
            F.count(F.lit(1)).alias("referrals"),
            F.count_if(~F.col("valid")).alias("invalid_referrals"),
            F.count_if("own_phone").alias("self_referrals"),
            F.sum(F.when(~F.col("valid"), F.col("days"))).alias("undue_days"),
        )
    )
    counts = ["referrals", "invalid_referrals", "self_referrals", "undue_days"]
    cases = (
        networks.groupBy("component")
        .agg(F.max("size").alias("members"))
        .join(totals, "component", "left")
        .select("component", "members", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
        # The greatest come first in an ascending order of their negatives.
        .withColumns({"_days": -F.col("undue_days"), "_invalid": -F.col("invalid_referrals")})
        .checkpoint(eager=True)
    )
    ranked = sequential_id(cases, "_days", "priority", tie_breakers=["_invalid", "component"], split_depth=3)
    return ranked.select("component", "members", *counts, "priority")


def referral_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members in closed rings, where everyone is brought in by someone else of the ring.

    A member brings in those whose phone they refer and those who name them as inviter.
    ``brought`` counts the ring's members that one brings in directly.
    """
    members, referred = referral_links(spark, source_dir)
    invited = (
        load_table(spark, source_dir, "member_joins")
        .select(F.col("inviter_id").alias("src"), F.col("user_id").alias("dst"))
        .join(members.select(F.col("node").alias("src")).hint("merge"), "src", "left_semi")
        .join(members.select(F.col("node").alias("dst")).hint("merge"), "dst", "left_semi")
    )
    ensure_checkpoint_dir(spark)
    links = referred.unionByName(invited).filter("src != dst").distinct().checkpoint(eager=True)
    rings = strong_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("ring"))
    sizes = rings.groupBy("ring").agg(F.count(F.lit(1)).alias("members"))
    brought = (
        links.join(rings.select(F.col("user_id").alias("src"), "ring").hint("merge"), "src")
        .join(rings.select(F.col("user_id").alias("dst"), "ring").hint("merge"), ["dst", "ring"])
        .groupBy(F.col("src").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("brought"))
    )
    return rings.join(sizes.hint("merge"), "ring").join(brought.hint("merge"), "user_id").select("user_id", "ring", "members", "brought")


def referral_phone_cores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referrers and phones in dense groups, where each has at least ``core`` partners that are
    as densely linked."""
    pairs = load_table(spark, source_dir, "user_referrals").select(
        F.concat(F.lit("r"), "referrer_id").alias("src"), F.concat(F.lit("p"), "referee_phone").alias("dst")
    )
    cores = core_numbers(pairs.dropna())
    return cores.select(
        F.when(F.col("node").startswith("r"), "referrer").otherwise("phone").alias("kind"),
        F.expr("substring(node, 2)").alias("node"),
        F.col("core").cast("int").alias("core"),
        "links",
    )
