"""Checks of the exported tables before and between audits: rows to set aside, and columns
whose values drift from month to month."""

from __future__ import annotations

from functools import reduce
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowaudit.functions.flags import lenient_bool
from rowaudit.functions.nulls import normalize_nulls
from rowaudit.functions.time import month_start
from rowaudit.session import scratch_dir
from rowaudit.sources.tables import REFERRAL_TABLES, load_raw, load_table

ROW_IDS = {"user_referrals": "referral_id", "paid_transactions": "transaction_id"}


def _unknown_zone(zone: str) -> Column:
    return F.col(zone).isNotNull() & ~F.col(zone).isin(*sorted(available_timezones()))


def _unknown_code(column: str, codes: DataFrame) -> Column:
    """The text isn't the decimal text of an id in a code table, which has a handful of rows."""
    ids = [str(r[0]) for r in codes.select("id").collect()]
    return F.col(column).isNotNull() & ~F.trim(F.col(column).cast("string")).isin(*ids)


def row_problems(spark: SparkSession, source_dir: str) -> dict[str, dict[str, Column]]:
    """Per table the named problems of its rows, as conditions on columns without null tokens."""
    statuses, rewards = (load_table(spark, source_dir, n) for n in ("user_referral_statuses", "referral_rewards"))
    flag = F.col("is_reward_granted")
    return {
        "user_referrals": {
            "unknown_status": _unknown_code("user_referral_status_id", statuses),
            "unknown_reward": _unknown_code("referral_reward_id", rewards),
        },
        "user_logs": {
            "unknown_zone": _unknown_zone("timezone_homeclub"),
            "unread_flag": F.col("is_deleted").isNotNull() & lenient_bool("is_deleted").isNull(),
        },
        "lead_log": {"unknown_zone": _unknown_zone("timezone_location")},
        "paid_transactions": {
            "unknown_zone": _unknown_zone("timezone_transaction"),
            "repeated_payment": F.col("_copies") > 1,
        },
        "user_referral_logs": {"unread_flag": flag.isNotNull() & ~F.upper(flag).isin("TRUE", "FALSE")},
        "user_referral_statuses": {},
        "referral_rewards": {},
    }


def set_bad_rows_aside(spark: SparkSession, source_dir: str, output_dir: str) -> None:
    """Write every exported row once: rows with problems to ``quarantine/TABLE`` with a list of
    them, all others to ``clean/TABLE``.  Values stay as exported."""
    for name, problems in row_problems(spark, source_dir).items():
        exported = load_raw(spark, source_dir, name)
        read = normalize_nulls(exported.select(F.struct("*").alias("_row"), "*"))
        if name == "paid_transactions":
            # Few ids repeat; counting them first keeps the payments where they are.
            copies = read.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1")
            read = read.join(copies, "transaction_id", "left")
        found = F.array_compact(F.array(*[F.when(c, F.lit(p)) for p, c in problems.items()]).cast("array<string>"))
        checked = read.select("_row.*", found.alias("problems"))
        checked.filter(F.size("problems") > 0).write.parquet(f"{output_dir}/quarantine/{name}")
        checked.filter(F.size("problems") == 0).drop("problems").write.parquet(f"{output_dir}/clean/{name}")


def export_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Number of rows set aside per table, row id and problem."""
    output_dir = output_dir or scratch_dir(spark, "quarantine")
    set_bad_rows_aside(spark, source_dir, output_dir)
    counts = []
    for name in REFERRAL_TABLES:
        row_id = F.col(ROW_IDS.get(name, "id")).cast("string")
        rows = spark.read.parquet(f"{output_dir}/quarantine/{name}")
        rows = rows.select(F.lit(name).alias("table_name"), row_id.alias("row_id"), F.explode("problems").alias("problem"))
        counts.append(rows.groupBy("table_name", "row_id", "problem").agg(F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, counts)


EVENT_TIMES = {
    "user_referrals": "referral_at",
    "lead_log": "created_at",
    "paid_transactions": "transaction_at",
    "user_referral_logs": "created_at",
}


def column_drift(table: DataFrame, event_time: str) -> DataFrame:
    """Per column and month: rows, share of NULLs, values never seen before, and how far the
    distribution of values moved from the month before, between 0 and 1.

    Rows are counted per column, value and month first.  From there on a value has one row per
    month, however often it occurs.
    """
    columns = [c for c, kind in table.dtypes if not kind.startswith("timestamp")]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = (
        table.select(month_start(event_time).alias("month"), F.explode(cells).alias("cell"))
        .groupBy("cell.column_name", "cell.value", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rows = table.groupBy(month_start(event_time).alias("month")).agg(F.count(F.lit(1)).alias("rows"))  # one per month
    before = rows.select(F.add_months("month", 1).alias("month"), F.col("rows").alias("rows_before"))
    months = F.broadcast(rows.join(before, "month", "left"))
    by_month = Window.partitionBy("column_name", "value").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    share, share_before = F.col("n") / F.col("rows"), F.col("n_before") / F.col("rows_before")
    moved = F.sum(F.abs(share - share_before)) + 1 - F.sum(share_before)  # values that are gone count whole
    return (
        counts.withColumns(
            {
                "n_before": F.when(follows, F.lag("n").over(by_month)).otherwise(0),
                "is_new": F.lag("month").over(by_month).isNull() & F.col("value").isNotNull(),
            }
        )
        .join(months, "month")
        .groupBy("column_name", "month", "rows")
        .agg(
            (F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)) / F.col("rows")).alias("null_share"),
            F.count_if("is_new").alias("new_values"),
            F.least(F.greatest(moved / 2, F.lit(0.0)), F.lit(1.0)).alias("drift"),
            F.first("rows_before").alias("rows_before"),
        )
        .withColumn("drift", F.when(F.col("rows_before").isNotNull(), F.col("drift")))
        .drop("rows_before")
    )


def column_drift_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly drift of every column of the four tables that grow with time."""
    parts = [
        column_drift(load_table(spark, source_dir, name), at).withColumn("table_name", F.lit(name))
        for name, at in EVENT_TIMES.items()
    ]
    columns = ("table_name", "column_name", "month", "rows", "null_share", "new_values", "drift")
    return reduce(DataFrame.unionByName, parts).select(*columns)
