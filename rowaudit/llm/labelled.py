"""The labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowaudit.llm.joins import prepare_session


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the ids, fixed by their CRC-32, never used for learning; not a NULL id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of about ``most`` labelled documents, or all if there are fewer.

    Chosen by a hash of the id among the rows that aren't held out, so that reruns learn the
    same.  An id labelled twice counts with its highest label; NULL labels don't count.
    """
    prepare_session(docs.sparkSession)
    known = (
        labels.filter(~held_out() & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    n = known.count()
    if n > most:
        known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * most // n)
    # A bounded number of narrow rows, so the documents needn't move to meet them.
    return docs.join(F.broadcast(known), "doc_id").select(F.col("text"), "label")
