"""Joins between a corpus and tables derived from it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.session import ensure_checkpoint_dir

#: Rows of a few numbers each, so at most tens of megabytes.
BROADCAST_ROWS = 500_000


#: Texts handed to Python at once; Spark's own default is 10,000 rows, made for narrow ones.
TEXTS_PER_BATCH = 1000


def prepare_session(spark: SparkSession) -> None:
    """Name the checkpoint folder, and keep batches of whole texts small.

    A session that sets its own spark.sql.execution.arrow.maxRecordsPerBatch keeps it.
    """
    ensure_checkpoint_dir(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(TEXTS_PER_BATCH))


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Remove shuffle files as soon as a query inside has ended, not when the driver collects garbage.

    For chains of checkpoints, which read no shuffle twice.  Spark writes lost ones again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def broadcast_if_small(narrow: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most BROADCAST_ROWS.

    A larger one is joined by a shuffle, with the same result.
    """
    return F.broadcast(narrow) if narrow.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else narrow


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Names a row by its id and text, so that rows that repeat an id stay apart."""
    return F.xxhash64(F.col(id_col), F.col(text_col))
