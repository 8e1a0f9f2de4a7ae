"""Mix the sources of a corpus to target weights, by capped water-filling.

Every source gets its weight's share of all words, but at most ``epochs`` times its own
words.  What a capped source can't take is shared among the rest by weight, until no source
is above its cap: then one water level stands over all the others, target = level * weight.

A source's target is met by whole repetitions of all its documents, and a fraction of one
more: documents in a seeded random order until the target's words are reached, the last of
them in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowaudit.llm.joins import broadcast_if_small, prepare_session, row_key

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
EPOCHS = 3
#: Parts that each source's random order is cut into, so that no task sorts a whole source.
PARTS = 4096


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = EPOCHS) -> DataFrame:
    """Add weight and target to (source, source_size): one row per source, so the windows
    over the whole table are small.

    Weights repeat over the sources in code-point order, NULL last.  Sources without words
    have target 0.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int") + 1)
    caps = totals.withColumn("weight", weight).withColumn("cap", F.lit(float(epochs)) * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    # The level if the sources before this one are capped and no other is.  Where that keeps
    # this one under its cap it holds, and the highest such level caps no source needlessly.
    level = (F.sum("source_size").over(everything) - before) / open_weight
    return (
        caps.withColumn("level", level)
        .withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")))
        .select("source", "source_size", "weight", "target")
    )


def mixture(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 1):
    """(id, row_id, size, source_size, target, taken) per row of ``docs``: its words, its
    source's words and target, and how many words the mix takes of it, repeats counted.

    Reruns with one seed agree.  NULL and empty texts have no words and are never taken.
    """
    prepare_session(docs.sparkSession)
    draw = F.xxhash64(F.lit(seed), row_key(id_col, text_col))
    sized = docs.select(
        F.col(id_col).alias("id"),
        row_key(id_col, text_col).alias("row_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        draw.alias("draw"),
        F.pmod(draw, F.lit(PARTS)).cast("int").alias("part"),
    ).checkpoint()
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size")).checkpoint()
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before_part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    parts = (
        parts.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .select(
            F.col("source").alias("_source"),
            F.col("part").alias("_part"),
            "before_part",
            "source_size",
            "target",
            whole.alias("whole"),
            F.round(F.col("target") - whole * F.col("source_size")).cast("long").alias("rest"),
        )
    ).checkpoint()
    inside = Window.partitionBy("source", "part").orderBy("draw", "id", "size")
    before = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    extra = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before_part") - F.col("before")))
    return (
        sized.withColumn("before", before)
        .join(
            broadcast_if_small(parts), F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))
        )
        .select(
            F.col("id").alias(id_col),
            "row_id",
            "size",
            "source_size",
            "target",
            (F.col("whole") * F.col("size") + extra).cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with size, source_size, target and taken (see :func:`mixture`).

    Exact repeats of a row all show the most that the mix takes of one of them.  The new columns
    replace columns of ``docs`` with their names.
    """
    added = ("size", "source_size", "target", "taken")
    plan = mixture(docs).groupBy(F.col("row_id").alias("_row"))
    plan = plan.agg(*[F.max(c).alias(c) for c in added])
    return docs.drop(*added).join(plan, row_key() == F.col("_row")).drop("_row")


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to their weights takes."""
    return mixture(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("row_id")
