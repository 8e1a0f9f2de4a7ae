"""Turn raw documents into a training mixture, one stage after the other.

Every stage takes (spark, docs, source_dir): ``docs`` is what the stage before it kept, and
``source_dir`` holds the labels and benchmark tables.  Every stage but the last returns the
columns of ``docs``; :func:`run` stores each stage's rows before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.llm import toxicity
from rowaudit.llm.decontamination import drop_contaminated
from rowaudit.llm.labelled import training_rows
from rowaudit.llm.mixing import mixed_documents
from rowaudit.llm.near_duplicates import drop_near_duplicates
from rowaudit.llm.site_lines import drop_boilerplate
from rowaudit.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    field = toxicity.train(training_rows(docs, labels, "toxic", toxicity.TRAINING_DOCS))
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return toxicity.toxic_scores(rows, field, ["row"]).filter("score < 0.5").select("row.*")


def drop_site_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats; n_chars follows the text."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than a twentieth."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that the mixture takes, with the number of words it takes of each.

    A document taken more than once has a ``taken`` above its ``size``; it stays one row.
    """
    return mixed_documents(docs).filter("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_site_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each stored as Parquet and read again."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
