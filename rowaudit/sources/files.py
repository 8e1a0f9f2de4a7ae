"""CSV sources and sinks.

Sinks write a folder of part files through ``DataFrameWriter`` so that no result has
to pass through the Spark driver; a NULL is an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a headed CSV.  Without a schema the types are inferred (one extra scan);
    malformed rows are kept with NULLs rather than failing the job."""
    reader = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv_folder(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV folder, replacing what is there.

    NULL is written as an empty field and the empty string as ``""``, so the two stay
    apart in the file (Spark's own CSV reader reads both back as NULL).  Times carry all
    six fraction digits, so they read back exactly.  ``single_file`` funnels everything
    through one task and is meant for small outputs only.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        # Values keep their padding: the writer would trim it by default.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def write_report(report: DataFrame, path: str, order_column: str = "referral_details_id") -> None:
    """Write the audit report ordered by its id: a distributed range sort, so part
    files follow each other in id order."""
    write_csv_folder(report.orderBy(order_column), path)


def write_profiles(profile: DataFrame, path: str) -> None:
    """Write one profile folder per table (``<path>/by_table/table_name=<t>``, ordered
    by column name) and the combined profile (``<path>/all_tables``, ordered by table
    and column name).  The profile is computed once and reused for both writes."""
    profile = profile.persist()
    try:
        (
            profile.withColumn("_table", F.col("table_name"))
            .repartition("_table")
            .sortWithinPartitions("_table", "column_name")
            .write.mode("overwrite")
            .partitionBy("_table")
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "")
            .csv(f"{path}/by_table")
        )
        write_csv_folder(profile.orderBy("table_name", "column_name"), f"{path}/all_tables")
    finally:
        profile.unpersist()
