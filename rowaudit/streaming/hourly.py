"""Hourly event and grant counts over the streamed reward log, with bounded lateness.

A row is dropped when its event time is more than the allowed lateness before the
greatest event time among rows that arrived before it (smaller ids).  Spark's watermark
only advances between micro-batches, so the rule is applied exactly inside each
micro-batch instead: the greatest event time so far is carried from batch to batch, and
within a batch it comes from a range-wise scan in id order.

Rows that survive wait in an open-hours state table.  An hour is appended to the output
as soon as it can no longer change, i.e. once the greatest event time so far is at least
the lateness past the hour's end; anything that could still land in it would be dropped.
State and output are written per batch number, so replaying a batch after a restart
rewrites the same folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.operators.merge import KeyedTable
from rowaudit.operators.ordered import prior_max
from rowaudit.plans.activity import hour_start, hourly_counts
from rowaudit.session import scratch_dir
from rowaudit.streaming.sources import read_stream

LATENESS = dt.timedelta(days=14)
LOG_COLUMNS = ["id", "user_referral_id", "created_at", "is_reward_granted"]


def drop_late(rows: DataFrame, lateness: dt.timedelta, seen_before=None) -> DataFrame:
    """Rows not dropped by the lateness rule; ``seen_before`` is the greatest event time
    of earlier batches in microseconds since 1970 (None for the first)."""
    scanned = prior_max(rows, "id", "created_at", "_prior")
    prior = F.col("_prior") if seen_before is None else F.greatest("_prior", F.timestamp_micros(F.lit(seen_before)))
    # Counted in microseconds, since intervals of whole days follow the session zone.
    oldest = F.unix_micros(prior) - lateness // dt.timedelta(microseconds=1)
    keep = prior.isNull() | (F.unix_micros("created_at") >= oldest)
    return scanned.filter(keep).drop("_prior")


def hourly_counts_with_lateness(logs: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """The batch definition: hourly counts over the rows the lateness rule keeps."""
    return hourly_counts(drop_late(logs.select(*LOG_COLUMNS), lateness))


class _HourlyState:
    def __init__(self, spark: SparkSession, work: str, lateness: dt.timedelta):
        self.spark, self.work, self.lateness = spark, work, lateness
        self.out = KeyedTable(f"{work}/hours", "window_start")

    def _read(self, kind: str, batch_id: int) -> DataFrame | None:
        if batch_id < 0:
            return None
        try:
            return self.spark.read.parquet(f"{self.work}/{kind}/v={batch_id}")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def process(self, batch: DataFrame, batch_id: int) -> None:
        meta = self._read("meta", batch_id - 1)
        seen = meta.first()["max_seen"] if meta is not None else None
        rows = batch.select(*LOG_COLUMNS)
        batch_max = rows.agg(F.max(F.unix_micros("created_at"))).first()[0]
        new_max = max((x for x in (seen, batch_max) if x is not None), default=None)
        kept = drop_late(rows, self.lateness, seen).withColumn("window_start", hour_start("created_at"))
        prev = self._read("open", batch_id - 1)
        open_rows = (kept if prev is None else prev.unionByName(kept)).dropDuplicates(["id"])
        if new_max is not None:
            final = F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.timestamp_micros(
                F.lit(new_max - self.lateness // dt.timedelta(microseconds=1))
            )
        else:
            final = F.lit(False)
        open_rows = open_rows.withColumn("_final", final).checkpoint(eager=True)
        closed = open_rows.filter("_final").drop("_final", "window_start")
        self.out.upsert(hourly_counts(closed), batch_id)
        open_rows.filter(~F.col("_final")).drop("_final").write.mode("overwrite").parquet(f"{self.work}/open/v={batch_id}")
        self.spark.createDataFrame([(new_max,)], "max_seen long").write.mode("overwrite").parquet(
            f"{self.work}/meta/v={batch_id}"
        )

    def result(self) -> DataFrame:
        """Appended hours plus the hours still open at the end of the input."""
        try:
            # One row per processed batch.
            last = self.spark.read.parquet(f"{self.work}/meta").agg(F.max("v")).first()[0]
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            last = None
        last = -1 if last is None else last
        appended = self.out.read(self.spark)
        still_open = self._read("open", last)
        parts = [p for p in (appended, hourly_counts(still_open) if still_open is not None else None) if p is not None]
        out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return out.select("window_start", "events", "grants", "referrals")


def stream_hourly_grants(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    table_dir: str | None = None,
    lateness: dt.timedelta = LATENESS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the reward log in id order and keep hourly counts with bounded lateness."""
    work = work_dir or scratch_dir(spark, "hourly-grants")
    state = _HourlyState(spark, work, lateness)
    logs = read_stream(spark, source_dir, "user_referral_logs", table_dir, max_files_per_trigger)
    q = (
        logs.writeStream.foreachBatch(state.process)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return state.result()


def hourly_grants_with_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch counterpart of :func:`stream_hourly_grants` over the whole log."""
    from rowaudit.sources.tables import load_table

    return hourly_counts_with_lateness(load_table(spark, source_dir, "user_referral_logs"))
