"""Personal data of deleted members, erased from the stored exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowaudit.functions.nulls import is_null_token
from rowaudit.plans.referrals import member_current
from rowaudit.session import scratch_dir
from rowaudit.sources.tables import load_raw, load_table

ERASED_COLUMNS = {"user_logs": ["name", "phone_number"], "user_referrals": ["referee_name", "referee_phone"]}


def _has_value(column: str) -> Column:
    return F.col(column).isNotNull() & ~is_null_token(column)


def write_erased(exported: DataFrame, key: str, erased_keys: DataFrame, columns: list[str], path: str) -> dict[str, int]:
    """Write all rows to ``path``, with NULL in ``columns`` where ``key`` is one of
    ``erased_keys`` (distinct, in a column of the same name).

    Returns per column how many values this erased, counted while the rows are written.
    """
    marked = exported.join(erased_keys.withColumn("_erase", F.lit(True)), key, "left").withColumn(
        "_erase", F.coalesce("_erase", F.lit(False))
    )
    counts = Observation()
    counted = marked.observe(counts, *[F.count_if(F.col("_erase") & _has_value(c)).alias(c) for c in columns])
    kept = {c: F.when(~F.col("_erase"), F.col(c)) for c in columns}
    counted.withColumns(kept).select(*exported.columns).write.parquet(path)
    return counts.get


def erase_deleted_members(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write both tables anew without the names and phones of deleted members; return how many
    values were erased per column.

    Members count as deleted by their first snapshot, as in the audit, and lose their data in all
    snapshots.  Referrals lose the referee's name and phone where the phone is one that a deleted
    member ever had.  All other values stay as exported, and so do the source tables.
    """
    output_dir = output_dir or scratch_dir(spark, "erased")
    members = load_table(spark, source_dir, "user_logs")
    deleted = member_current(members).filter("is_deleted AND user_id IS NOT NULL").select("user_id")
    phones = members.join(deleted, "user_id", "left_semi").filter("phone_number IS NOT NULL")
    keys = {
        "user_logs": ("user_id", deleted),
        "user_referrals": ("referee_phone", phones.select(F.col("phone_number").alias("referee_phone")).distinct()),
    }
    erased = []
    for table, (key, erased_keys) in keys.items():
        columns = ERASED_COLUMNS[table]
        counts = write_erased(load_raw(spark, source_dir, table), key, erased_keys, columns, f"{output_dir}/{table}.parquet")
        erased += [(table, c, counts[c]) for c in columns]
    return spark.createDataFrame(erased, "table_name string, column_name string, erased long")
