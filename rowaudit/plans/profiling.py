"""Profiling and missing-value checks over the seven source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowaudit.functions.flags import lenient_bool, strict_true
from rowaudit.functions.nulls import is_null_token, null_token_kind
from rowaudit.operators.profile import (
    PROFILE_COLUMNS,
    approx_profile_tables,
    profile_tables,
)
from rowaudit.sources.files import write_profiles
from rowaudit.sources.tables import REFERRAL_TABLES, load_tables


def profile_all_tables(spark: SparkSession, source_dir: str, tables=REFERRAL_TABLES, fmt: str = "parquet") -> DataFrame:
    """Exact profile of every column of every table present (missing tables are skipped
    with a warning).  ``fmt="csv"`` reads headed CSV exports."""
    raw = load_tables(spark, source_dir, tables, fmt=fmt, on_missing="skip", raw=True)
    return profile_tables(raw).select(*PROFILE_COLUMNS)


def run_profiling(spark: SparkSession, source_dir: str, output_dir: str, fmt: str = "parquet") -> DataFrame:
    """Profile the tables and write per-table and combined profiles as CSV folders."""
    prof = profile_all_tables(spark, source_dir, fmt=fmt)
    write_profiles(prof, output_dir)
    return prof


def approx_profile(spark: SparkSession, source_dir: str, tables=REFERRAL_TABLES) -> DataFrame:
    """The profile with sketched distinct counts, for loads too large to count exactly."""
    raw = load_tables(spark, source_dir, tables, on_missing="skip", raw=True)
    return approx_profile_tables(raw).select(*PROFILE_COLUMNS)


def null_token_census(spark: SparkSession, source_dir: str, tables=REFERRAL_TABLES) -> DataFrame:
    """How missing values arrive: per table and string column, rows that are SQL NULL
    or each text token (EMPTY for the empty string)."""
    raw = load_tables(spark, source_dir, tables, on_missing="skip", raw=True)
    parts = []
    for name, df in raw.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not cols:
            continue
        kinds = df.select(
            F.inline(
                F.array(*[F.struct(F.lit(c).alias("column_name"), null_token_kind(c).alias("kind")) for c in cols])
            )
        ).filter(F.col("kind").isNotNull())
        parts.append(
            kinds.groupBy("column_name", "kind")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "column_name", "kind", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


# The raw yes/no flags of the source tables.
FLAG_COLUMNS = [("user_logs", "is_deleted"), ("user_referral_logs", "is_reward_granted")]


def flag_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per distinct raw spelling of each flag: rows, and the lenient and strict readings."""
    raw = load_tables(spark, source_dir, [t for t, _ in FLAG_COLUMNS], raw=True)
    parts = []
    for table, column in FLAG_COLUMNS:
        counts = raw[table].groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        value = F.when(~is_null_token("raw_value"), F.col("raw_value"))
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "raw_value",
                lenient_bool(value).alias("lenient"),
                strict_true(value).alias("strict"),
                "rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)
