"""The seven tables of the member-referral scheme, with declared schemas.

Declaring the schemas avoids an inference scan per file and fixes the column types the
audit relies on.  ``load_tables`` reads a folder holding one file (or one folder of
parts) per table, ``<dir>/<name>.<format>``, and turns text null tokens into NULL.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rowaudit.functions.nulls import normalize_nulls

log = logging.getLogger(__name__)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


S, I, L, T, D = StringType(), IntegerType(), LongType(), TimestampType(), DateType()

SCHEMAS: dict[str, StructType] = {
    "user_referrals": _schema(
        ("referral_at", T),
        ("referral_id", S),
        ("referee_id", S),
        ("referee_name", S),
        ("referee_phone", S),
        ("referral_reward_id", S),
        ("referral_source", S),
        ("referrer_id", S),
        ("transaction_id", S),
        ("updated_at", T),
        ("user_referral_status_id", I),
    ),
    "user_logs": _schema(
        ("id", L),
        ("user_id", S),
        ("name", S),
        ("phone_number", S),
        ("homeclub", S),
        ("timezone_homeclub", S),
        ("membership_expired_date", D),
        ("is_deleted", S),
    ),
    "lead_log": _schema(
        ("id", L),
        ("lead_id", S),
        ("source_category", S),
        ("created_at", T),
        ("preferred_location", S),
        ("timezone_location", S),
        ("current_status", S),
    ),
    "paid_transactions": _schema(
        ("transaction_id", S),
        ("transaction_status", S),
        ("transaction_at", T),
        ("transaction_location", S),
        ("timezone_transaction", S),
        ("transaction_type", S),
    ),
    "user_referral_logs": _schema(
        ("id", L),
        ("user_referral_id", S),
        ("source_transaction_id", S),
        ("created_at", T),
        ("is_reward_granted", S),
    ),
    "user_referral_statuses": _schema(
        ("id", I),
        ("description", S),
        ("created_at", T),
    ),
    "referral_rewards": _schema(
        ("id", I),
        ("reward_value", S),
        ("created_at", T),
        ("reward_type", I),
    ),
}

REFERRAL_TABLES = list(SCHEMAS)

# Who invited whom into the club: not part of the audit, read by the network jobs.
SCHEMAS["member_joins"] = _schema(
    ("join_id", L),
    ("user_id", S),
    ("inviter_id", S),
    ("joined_at", T),
    ("join_type", S),
)


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def load_raw(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table as stored, with its declared schema (null tokens untouched)."""
    reader = spark.read.schema(SCHEMAS[name])
    path = table_path(source_dir, name, fmt)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    return reader.format(fmt).load(path)


def load_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema and null tokens turned into NULL."""
    return normalize_nulls(load_raw(spark, source_dir, name, fmt))


def load_tables(
    spark: SparkSession,
    source_dir: str,
    names: Iterable[str] = REFERRAL_TABLES,
    fmt: str = "parquet",
    on_missing: str = "error",
    raw: bool = False,
) -> dict[str, DataFrame]:
    """Load a set of tables.

    ``on_missing="error"`` stops at the first missing table (the audit needs all of
    them); ``on_missing="skip"`` logs a warning and leaves it out (profiling).
    """
    out: dict[str, DataFrame] = {}
    for name in names:
        try:
            out[name] = (load_raw if raw else load_table)(spark, source_dir, name, fmt)
        except AnalysisException as exc:
            if on_missing == "skip" and "PATH_NOT_FOUND" in str(exc):
                log.warning("skipping missing table %s: %s", name, table_path(source_dir, name, fmt))
                continue
            raise
    return out
