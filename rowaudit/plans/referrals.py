"""The referral-reward audit.

Seven exported tables are cleaned, joined into one row per referral row, shown in local
time and judged: is the reward valid, and if not, why.  The steps are exposed one by one
so that reports and checks can start from any of them:

    load -> clean (member_current, lead_current, reward_log_rollup, reward_days)
         -> referral_details (six left joins, source category, local times, case, defaults)
         -> judge (rule flags, verdict, reason)
         -> report (gap-free id in referral_id order, 23 columns)
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.functions.flags import lenient_bool, strict_true
from rowaudit.functions.text import first_integer, title_case, whole_number
from rowaudit.functions.time import DEFAULT_ZONE, local_wallclock, same_utc_month, utc_date
from rowaudit.operators.dedup import keep_lowest_id
from rowaudit.operators.lookup import Lookup, enrich
from rowaudit.operators.numbering import sequential_id
from rowaudit.operators.rollup import grant_rollup
from rowaudit.operators.rules import Rule, first_code, first_reason, holds, verdict
from rowaudit.sources.files import write_report
from rowaudit.session import scratch_dir
from rowaudit.sources.tables import REFERRAL_TABLES, load_table, load_tables

# Status descriptions of the scheme (Indonesian): pending, successful, failed.
PENDING, SUCCESSFUL, FAILED = "Menunggu", "Berhasil", "Tidak Berhasil"

# Reasons given to invalid referrals, in the order they are tried.
REASON_TXN_BEFORE_REFERRAL = "Transaction occurred before the referral was created"
REASON_REWARD_NO_TXN = "Reward value assigned but referral has no transaction ID"
REASON_REWARD_NOT_SUCCESSFUL = "Reward value assigned but referral status is not Berhasil"
REASON_SUCCESS_NO_REWARD = "Referral status is Berhasil but reward value is null/zero"
REASON_PAID_NO_REWARD = "No reward assigned but a paid transaction exists after referral"
REASON_FALLBACK = "Does not satisfy any known valid pattern"

# Referral source -> category; None means "take the joined lead's own category".
SOURCE_CATEGORIES = {"User Sign Up": "Online", "Draft Transaction": "Offline", "Lead": None}

# Placeholders for descriptive values that are missing after the joins.
UNKNOWN, NO_TRANSACTION = "Unknown", "No Transaction"
TEXT_DEFAULTS = {
    "referee_name": UNKNOWN,
    "referrer_name": UNKNOWN,
    "referrer_homeclub": UNKNOWN,
    "referrer_phone_number": UNKNOWN,
    "transaction_status": NO_TRANSACTION,
    "transaction_type": NO_TRANSACTION,
    "transaction_location": UNKNOWN,
    "referral_status": UNKNOWN,
    "referral_source_category": UNKNOWN,
}

# Columns shown in title case; club and location names keep their spelling.
TITLE_CASED = [
    "referral_source",
    "referral_source_category",
    "referral_status",
    "referee_name",
    "referrer_name",
    "transaction_status",
    "transaction_type",
]

# Identity of a referral row in the derived tables (the fact has no unique key).
ROW_KEY = ["referral_id", "updated_at", "transaction_id"]


# --------------------------------------------------------------------------- cleaning


def member_current(user_logs: DataFrame) -> DataFrame:
    """One row per member: the snapshot with the lowest id, deleted flag read leniently."""
    first = keep_lowest_id(user_logs, "user_id")
    return first.select(
        "user_id",
        "id",
        "name",
        "phone_number",
        "homeclub",
        "timezone_homeclub",
        "membership_expired_date",
        lenient_bool("is_deleted").alias("is_deleted"),
    )


def lead_current(lead_log: DataFrame) -> DataFrame:
    """One row per lead: the snapshot with the lowest id, columns as stored."""
    first = keep_lowest_id(lead_log, "lead_id")
    return first.select(
        "lead_id", "id", "source_category", "created_at", "preferred_location", "timezone_location", "current_status"
    )


def granted_flag() -> Column:
    """A reward-log row grants when its flag text, upper-cased, is exactly TRUE."""
    return strict_true("is_reward_granted")


def reward_log_rollup(logs: DataFrame) -> DataFrame:
    """One row per referral id of the log: ever granted, last grant time, greatest
    granting transaction id."""
    return grant_rollup(logs, "user_referral_id", granted_flag(), "created_at", "source_transaction_id")


def reward_days(rewards: DataFrame) -> DataFrame:
    """Reward text to a number of days: the first run of digits (``2 weeks`` -> 2)."""
    return rewards.select("id", "reward_value", first_integer("reward_value").alias("num_reward_days"))


def source_category(source: Column, lead_category: Column) -> Column:
    """Category from the raw, case-sensitive source; a lead referral takes its lead's."""
    expr = None
    for src, cat in SOURCE_CATEGORIES.items():
        value = lead_category if cat is None else F.lit(cat)
        expr = F.when(source == src, value) if expr is None else expr.when(source == src, value)
    return expr.otherwise(F.lit(None).cast("string"))


def clean_tables(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The cleaned inputs of the audit (the raw ones stay untouched)."""
    return {
        "referrals": t["user_referrals"],
        "members": member_current(t["user_logs"]),
        "leads": lead_current(t["lead_log"]),
        "statuses": t["user_referral_statuses"],
        "rewards": reward_days(t["referral_rewards"]),
        "transactions": t["paid_transactions"],
        "rollup": reward_log_rollup(t["user_referral_logs"]),
    }


# --------------------------------------------------------------------------- enrichment


def join_referrals(c: dict[str, DataFrame]) -> DataFrame:
    """The six left joins, in the audit's order, with no case folding or defaults."""
    return enrich(
        c["referrals"],
        [
            Lookup(
                c["members"],
                "referrer_id",
                "user_id",
                {
                    "name": "referrer_name",
                    "phone_number": "referrer_phone_number",
                    "homeclub": "referrer_homeclub",
                    "timezone_homeclub": "referrer_timezone",
                    "membership_expired_date": "referrer_membership_expired_date",
                    "is_deleted": "referrer_is_deleted",
                },
                spread_by="referral_id",
            ),
            Lookup(c["leads"], "referee_id", "lead_id", {"source_category": "lead_source_category"}),
            # Code tables of a handful of rows.
            Lookup(c["statuses"], "user_referral_status_id", "id", {"description": "referral_status"}),
            Lookup(
                c["rewards"],
                whole_number("referral_reward_id"),
                "id",
                {"num_reward_days": "num_reward_days"},
            ),
            Lookup(
                c["transactions"],
                "transaction_id",
                "transaction_id",
                {
                    "transaction_status": "transaction_status",
                    "transaction_at": "transaction_at",
                    "transaction_location": "transaction_location",
                    "timezone_transaction": "timezone_transaction",
                    "transaction_type": "transaction_type",
                },
                spread_by="referral_id",
            ),
            Lookup(
                c["rollup"],
                "referral_id",
                "user_referral_id",
                {"is_reward_granted": "is_reward_granted", "reward_granted_at": "reward_granted_at"},
            ),
        ],
    )


def details_from_tables(t: dict[str, DataFrame]) -> DataFrame:
    """Wide enriched referral rows: joins, source category, local times, title case,
    defaults.  UTC times are kept next to the local ones because the rules use UTC."""
    return with_defaults(join_referrals(clean_tables(t)))


def with_defaults(df: DataFrame) -> DataFrame:
    """Joined referral rows with source category, local times, title case and defaults."""
    df = df.withColumn(
        "referral_source_category", source_category(F.col("referral_source"), F.col("lead_source_category"))
    )
    zone = F.col("referrer_timezone")
    df = df.withColumns(
        {
            "referral_at_local": local_wallclock("referral_at", zone, DEFAULT_ZONE),
            "updated_at_local": local_wallclock("updated_at", zone, DEFAULT_ZONE),
            "reward_granted_at_local": local_wallclock("reward_granted_at", zone, DEFAULT_ZONE),
            "transaction_at_local": local_wallclock("transaction_at", "timezone_transaction"),
        }
    )
    df = df.withColumns({c: title_case(c) for c in TITLE_CASED})
    df = df.withColumns(
        {
            **{c: F.coalesce(F.col(c), F.lit(v)) for c, v in TEXT_DEFAULTS.items()},
            "num_reward_days": F.coalesce(F.col("num_reward_days"), F.lit(0)),
            "is_reward_granted": F.coalesce(F.col("is_reward_granted"), F.lit(False)),
        }
    )
    return df.drop("lead_source_category")


# --------------------------------------------------------------------------- rules


def reward_terms() -> dict[str, Column]:
    """The ten conditions of a valid reward, by name.  All have to hold."""
    c = F.col
    return {
        "rewarded": c("num_reward_days") > 0,
        "successful": c("referral_status") == SUCCESSFUL,
        "has_transaction": c("transaction_id").isNotNull(),
        "paid": c("transaction_status") == "Paid",
        "new": c("transaction_type") == "New",
        "after_referral": c("transaction_at") > c("referral_at"),
        "same_month": same_utc_month("transaction_at", "referral_at"),
        "not_expired": c("referrer_membership_expired_date") >= utc_date("transaction_at"),
        "not_deleted": c("referrer_is_deleted") == F.lit(False),
        "granted": c("is_reward_granted") == F.lit(True),
    }


def reward_rules() -> tuple[list[Rule], list[Rule]]:
    """The two valid patterns and the five invalid ones, in reason order."""
    terms = reward_terms()
    rewarded, successful, has_txn = terms["rewarded"], terms["successful"], terms["has_transaction"]
    unrewarded = ~rewarded
    before = F.col("transaction_at") < F.col("referral_at")
    valid = [
        Rule("V1", reduce(and_, terms.values())),
        Rule("V2", F.col("referral_status").isin(PENDING, FAILED) & unrewarded),
    ]
    invalid = [
        Rule("I5", F.col("transaction_at").isNotNull() & before, REASON_TXN_BEFORE_REFERRAL),
        Rule("I2", rewarded & ~has_txn, REASON_REWARD_NO_TXN),
        Rule("I1", rewarded & ~successful, REASON_REWARD_NOT_SUCCESSFUL),
        Rule("I4", successful & unrewarded, REASON_SUCCESS_NO_REWARD),
        Rule("I3", unrewarded & has_txn & terms["paid"] & terms["after_referral"], REASON_PAID_NO_REWARD),
    ]
    return valid, invalid


def judge(details: DataFrame) -> DataFrame:
    """Add the rule flags (v1, v2, i5, i2, i1, i4, i3; unknown is false), the verdict
    ``is_business_logic_valid`` and the first matching ``fraud_reason``."""
    valid, invalid = reward_rules()
    flags = {r.code.lower(): holds(r.condition) for r in valid + invalid}
    df = details.withColumns(flags)
    df = df.withColumn("is_business_logic_valid", verdict([Rule(r.code, F.col(r.code.lower())) for r in valid]))
    df = df.withColumn(
        "fraud_reason",
        first_reason(
            F.col("is_business_logic_valid"),
            [Rule(r.code, F.col(r.code.lower()), r.message) for r in invalid],
            REASON_FALLBACK,
        ),
    )
    order = [Rule(r.code, F.col(r.code.lower())) for r in valid + invalid]
    return df.withColumn("outcome", first_code(order, "FALLBACK"))


REPORT_COLUMNS = [
    "referral_details_id",
    "referral_id",
    "referral_source",
    "referral_source_category",
    ("referral_at_local", "referral_at"),
    "referrer_id",
    "referrer_name",
    "referrer_phone_number",
    "referrer_homeclub",
    "referee_id",
    "referee_name",
    "referee_phone",
    "referral_status",
    "num_reward_days",
    "transaction_id",
    "transaction_status",
    ("transaction_at_local", "transaction_at"),
    "transaction_location",
    "transaction_type",
    ("updated_at_local", "updated_at"),
    ("reward_granted_at_local", "reward_granted_at"),
    "is_business_logic_valid",
    "fraud_reason",
]


# Rows of one referral id differ in their exported state or in a repeated payment; these
# columns order them so that numbering is reproducible.  The UTC update time comes first:
# ranges of the numbering are cut on (referral_id, update time), so even one referral
# with very many rows is spread over several tasks.
REPORT_TIE_BREAKERS = [
    "_updated_utc",
    "transaction_status",
    "transaction_at_local",
    "transaction_location",
    "transaction_type",
]


def report(judged: DataFrame) -> DataFrame:
    """The 23-column report: a gap-free id in referral_id order, local times under the
    UTC names.  Numbering reads the rows more than once, so pass a stored table."""
    numbered = sequential_id(
        judged.select(*_judged_columns(), F.col("updated_at").alias("_updated_utc")),
        "referral_id",
        "referral_details_id",
        tie_breakers=REPORT_TIE_BREAKERS,
        split_depth=2,
    )
    return numbered.select(*[F.col(c) if isinstance(c, str) else F.col(c[0]).alias(c[1]) for c in REPORT_COLUMNS])


def _judged_columns() -> list[str]:
    return [c if isinstance(c, str) else c[0] for c in REPORT_COLUMNS if c != "referral_details_id"]


# --------------------------------------------------------------------------- queries


def _load(spark: SparkSession, source_dir: str, names=REFERRAL_TABLES, fmt: str = "parquet") -> dict[str, DataFrame]:
    return load_tables(spark, source_dir, names, fmt=fmt, on_missing="error")


def judged_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every referral row with its details, rule flags, verdict and reason."""
    return judge(details_from_tables(_load(spark, source_dir)))


def normalized_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The referral fact table with text null tokens turned into NULL."""
    return load_table(spark, source_dir, "user_referrals")


def member_current_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per member: its lowest-id snapshot, deleted flag read leniently."""
    return member_current(load_table(spark, source_dir, "user_logs"))


def lead_current_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per lead: its lowest-id snapshot as stored."""
    return lead_current(load_table(spark, source_dir, "lead_log"))


def reward_log_rollup_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per referral id of the reward log: ever granted, last grant, greatest
    granting transaction id."""
    return reward_log_rollup(load_table(spark, source_dir, "user_referral_logs"))


def reward_days_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reward's text value as a number of days (first run of digits)."""
    return reward_days(load_table(spark, source_dir, "referral_rewards"))


def referral_source_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online, Offline or the lead's own category per referral row."""
    t = _load(spark, source_dir, ["user_referrals", "lead_log"])
    df = enrich(
        t["user_referrals"],
        [Lookup(lead_current(t["lead_log"]), "referee_id", "lead_id", {"source_category": "lead_source_category"})],
    )
    cat = title_case(source_category(F.col("referral_source"), F.col("lead_source_category")))
    return df.select(
        "referral_id",
        "updated_at",
        title_case("referral_source").alias("referral_source"),
        F.coalesce(cat, F.lit(UNKNOWN)).alias("referral_source_category"),
    )


def referral_local_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referrer-side times in the referrer's club zone (Jakarta when unknown), the
    payment time in the payment's own zone."""
    t = _load(spark, source_dir, ["user_referrals", "user_logs", "paid_transactions", "user_referral_logs"])
    df = enrich(
        t["user_referrals"],
        [
            Lookup(member_current(t["user_logs"]), "referrer_id", "user_id", {"timezone_homeclub": "zone"}),
            Lookup(
                t["paid_transactions"],
                "transaction_id",
                "transaction_id",
                {"transaction_at": "transaction_at", "timezone_transaction": "timezone_transaction"},
            ),
            Lookup(
                reward_log_rollup(t["user_referral_logs"]),
                "referral_id",
                "user_referral_id",
                {"reward_granted_at": "reward_granted_at"},
            ),
        ],
    )
    return df.select(
        "referral_id",
        "updated_at",
        "transaction_id",
        local_wallclock("referral_at", "zone", DEFAULT_ZONE).alias("referral_at_local"),
        local_wallclock("updated_at", "zone", DEFAULT_ZONE).alias("updated_at_local"),
        local_wallclock("reward_granted_at", "zone", DEFAULT_ZONE).alias("reward_granted_at_local"),
        local_wallclock("transaction_at", "timezone_transaction").alias("transaction_at_local"),
    )


def referral_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide enriched table before judging (kept as an intermediate table)."""
    return details_from_tables(_load(spark, source_dir))


FLAG_COLUMNS = ["v1", "v2", "i5", "i2", "i1", "i4", "i3"]


def referral_rule_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven rule flags per referral row, with reward days and status."""
    j = judged_referrals(spark, source_dir)
    return j.select(*ROW_KEY, F.col("num_reward_days").alias("reward_days"), "referral_status", *FLAG_COLUMNS)


def referral_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict and reason per referral row."""
    return judged_referrals(spark, source_dir).select(*ROW_KEY, "is_business_logic_valid", "fraud_reason")


def rule_outcome_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per deciding rule: V1, V2, I5, I2, I1, I4, I3 or FALLBACK."""
    j = judged_referrals(spark, source_dir)
    return j.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))


def referral_audit(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """The flagship report: one row per referral row, 23 columns, gap-free id.  The judged rows
    are stored before they are numbered, so the joins run once.
    ``fmt="csv"`` reads headed CSV exports with the same declared schemas."""
    path = scratch_dir(spark, "judged-referrals")
    judged = judge(details_from_tables(_load(spark, source_dir, fmt=fmt)))
    judged.select(*_judged_columns(), "updated_at").write.parquet(path)
    return report(spark.read.parquet(path))


def run_referral_audit(spark: SparkSession, source_dir: str, output_dir: str, fmt: str = "parquet") -> DataFrame:
    """Build the report and write it as a headed CSV folder ordered by its id."""
    rep = referral_audit(spark, source_dir, fmt)
    write_report(rep, output_dir)
    return rep
