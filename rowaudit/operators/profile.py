"""Column profiles of whole tables, however many columns they have.

A profile has one row per column: type, row count, NULL count and share, distinct
count, range and a few sample values.  Asking one question per column would scan the
table a few times per column; here the values are unpivoted as text and counted per
(column, value) in a single scan, and the stored counts answer every question of the exact
profile.  Counting is a partial aggregate, so hot values collapse on the map side, and the
three smallest values per column are found with a per-partition group limit before the
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)

from rowaudit.functions.nulls import normalize_nulls_any_type
from rowaudit.functions.time import utc_wallclock
from rowaudit.session import ensure_checkpoint_dir

PROFILE_COLUMNS = [
    "table_name",
    "column_name",
    "data_type",
    "row_count",
    "null_count",
    "null_percentage",
    "distinct_value_count",
    "min_value",
    "max_value",
    "sample_values",
]
SAMPLE_SEPARATOR = " | "
SAMPLE_SIZE = 3


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def has_range(dtype) -> bool:
    """Numeric, date and timestamp columns get a min and max."""
    return isinstance(dtype, (NumericType, DateType, TimestampType, TimestampNTZType))


def as_text(c: Column, dtype) -> Column:
    """Text form of a value; instants print as UTC wall-clock time, whatever the session
    zone, with the fraction only when it is non-zero."""
    if isinstance(dtype, TimestampType):
        return utc_wallclock(c).cast("string")
    return c.cast("string")


def null_percentage(nulls: Column, rows: Column) -> Column:
    """nulls * 100 / rows rounded half up to 2 decimals, in integer arithmetic; 0.0 for
    an empty table."""
    return F.when(rows == 0, F.lit(0.0)).otherwise(
        ((nulls * 20000 + rows).cast("long") / (2 * rows)).cast("long").cast("double") / 100
    )


def _distinct_and_samples(values: DataFrame, keys: tuple[str, ...] = ("ordinal",)) -> DataFrame:
    """Exact distinct count and the smallest values per column, from (keys..., value)."""
    k = list(keys)
    distinct = values.select(*k, "value").distinct()
    counts = distinct.groupBy(*k).agg(F.count(F.lit(1)).alias("distinct_value_count"))
    w = Window.partitionBy(*k).orderBy("value")
    smallest = (
        distinct.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= SAMPLE_SIZE)
        .groupBy(*k)
        .agg(F.array_join(F.sort_array(F.collect_list("value")), SAMPLE_SEPARATOR).alias("sample_values"))
    )
    return counts.join(smallest, k, "full")


def _sort_key(c: Column, dtype) -> tuple[Column, Column]:
    """Exact numeric keys that order a column's values: (integral, fractional)."""
    none_i, none_f = F.lit(None).cast("decimal(38,0)"), F.lit(None).cast("double")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        # Wall-clock times are read as UTC: the session's zone may skip or repeat an hour.
        instant = c if isinstance(dtype, TimestampType) else F.concat(c.cast("string"), F.lit("Z")).cast("timestamp")
        return F.unix_micros(instant).cast("decimal(38,0)"), none_f
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("decimal(38,0)"), none_f
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)) or (
        isinstance(dtype, DecimalType) and dtype.scale == 0 and dtype.precision <= 38
    ):
        return c.cast("decimal(38,0)"), none_f
    if isinstance(dtype, NumericType):
        return none_i, c.cast("double")
    return none_i, none_f


def _unpivot(tables: dict[str, DataFrame], normalize: bool) -> tuple[DataFrame, list[tuple]]:
    """(table_name, ordinal, value, ki, kf) for every non-NULL value of every column, plus
    one marker row (ordinal -1) per input row; and (table, ordinal, name, type, ranged)
    for every column."""
    parts, meta = [], []
    for name, df in tables.items():
        df = normalize_nulls_any_type(df) if normalize else df
        entries = [
            F.struct(
                F.lit(-1).alias("ordinal"),
                F.lit(None).cast("string").alias("value"),
                F.lit(None).cast("decimal(38,0)").alias("ki"),
                F.lit(None).cast("double").alias("kf"),
            )
        ]
        for i, f in enumerate(df.schema.fields):
            c = _ref(f.name)
            ki, kf = _sort_key(c, f.dataType)
            entries.append(
                F.struct(F.lit(i).alias("ordinal"), as_text(c, f.dataType).alias("value"), ki.alias("ki"), kf.alias("kf"))
            )
            meta.append((name, i, f.name, f.dataType.simpleString(), has_range(f.dataType)))
        parts.append(
            df.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries))).filter(
                F.col("value").isNotNull() | (F.col("ordinal") == -1)
            )
        )
    return reduce(DataFrame.unionByName, parts), meta


def profile_tables(tables: dict[str, DataFrame], normalize: bool = True) -> DataFrame:
    """Exact profiles of several tables: one row per table and column.

    Every row is unpivoted to (table, column, text, sort keys) plus one marker per row.
    A partial aggregate per (table, column, text) gives each value's count; from those
    distinct values come the row count (markers), the NULL count (rows minus counted
    values), the distinct count, the typed minimum and maximum (by exact numeric sort
    keys) and the three smallest texts.  The counts are checkpointed: no table is read twice.
    """
    keys = ["table_name", "ordinal"]
    values, meta = _unpivot(tables, normalize)
    counted = values.groupBy(*keys, "value").agg(
        F.count(F.lit(1)).alias("n"), F.max("ki").alias("ki"), F.max("kf").alias("kf")
    )
    ensure_checkpoint_dir(values.sparkSession)
    counted = counted.checkpoint()
    rows = counted.filter(F.col("ordinal") == -1).groupBy("table_name").agg(F.sum("n").alias("row_count"))
    per_col = (
        counted.filter(F.col("ordinal") >= 0)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("_filled"),
            F.count(F.lit(1)).alias("distinct_value_count"),
            F.coalesce(F.min_by("value", "ki"), F.min_by("value", "kf")).alias("_lo"),
            F.coalesce(F.max_by("value", "ki"), F.max_by("value", "kf")).alias("_hi"),
        )
    )
    w = Window.partitionBy(*keys).orderBy("value")
    samples = (
        counted.filter(F.col("ordinal") >= 0)
        .select(*keys, "value")
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= SAMPLE_SIZE)
        .groupBy(*keys)
        .agg(F.array_join(F.sort_array(F.collect_list("value")), SAMPLE_SEPARATOR).alias("sample_values"))
    )
    spark = values.sparkSession
    # One row per column of the inputs: a small, bounded table.
    columns = spark.createDataFrame(
        meta, "table_name string, ordinal int, column_name string, data_type string, ranged boolean"
    )
    out = (
        columns.join(rows, "table_name", "left")
        .join(per_col, keys, "left")
        .join(samples, keys, "left")
        .withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("long"))
        .withColumn("null_count", (F.col("row_count") - F.coalesce("_filled", F.lit(0))).cast("long"))
    )
    return out.select(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        null_percentage(F.col("null_count"), F.col("row_count")).alias("null_percentage"),
        F.coalesce("distinct_value_count", F.lit(0)).cast("long").alias("distinct_value_count"),
        F.when(F.col("ranged"), F.coalesce("_lo", F.lit(""))).otherwise(F.lit("")).alias("min_value"),
        F.when(F.col("ranged"), F.coalesce("_hi", F.lit(""))).otherwise(F.lit("")).alias("max_value"),
        F.coalesce("sample_values", F.lit("")).alias("sample_values"),
    )


def profile_table(df: DataFrame, table_name: str, normalize: bool = True) -> DataFrame:
    """Exact profile of one table: one row per column."""
    return profile_tables({table_name: df}, normalize)


def approx_profile_tables(tables: dict[str, DataFrame], normalize: bool = True, exact_below: int = 100) -> DataFrame:
    """Profiles with estimated distinct counts, for very large tables.

    One grouped aggregate over the unpivoted values of all tables gives, per column, the
    value count, a HyperLogLog++ estimate of the distinct count (relative error about
    1%), the smallest and largest text and the typed range; one row per column reaches
    the Spark driver.  Columns whose estimate is small are then counted exactly, so counts
    under ``exact_below`` are exact.  Samples are three distinct values: the smallest,
    second smallest and largest text, or the three smallest values of a small column.
    """
    keys = ["table_name", "ordinal"]
    values, meta = _unpivot(tables, normalize)
    stats = {
        (r["table_name"], r["ordinal"]): r
        for r in values.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.approx_count_distinct("value", 0.01).alias("est"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
            F.coalesce(F.min_by("value", "ki"), F.min_by("value", "kf")).alias("tlo"),
            F.coalesce(F.max_by("value", "ki"), F.max_by("value", "kf")).alias("thi"),
        )
        .collect()
    }
    spark = values.sparkSession
    # A sketch with 1% error puts any count under `exact_below` well below this bound.
    large = [(t, i) for t, i, *_ in meta if (t, i) in stats and stats[(t, i)]["est"] >= 2 * exact_below]
    # One row per large column: a bounded broadcast.
    large_cols = spark.createDataFrame(
        [(t, i, int(stats[(t, i)]["est"]), stats[(t, i)]["lo"], stats[(t, i)]["hi"]) for t, i in large],
        "table_name string, ordinal int, distinct_value_count long, lo string, hi string",
    )
    filled = values.filter(F.col("ordinal") >= 0)
    small_values = filled.join(F.broadcast(large_cols.select(*keys)), keys, "left_anti")
    parts = [_distinct_and_samples(small_values, tuple(keys))]
    if large:
        second = (
            filled.join(F.broadcast(large_cols.select(*keys, "lo")), keys)
            .filter(F.col("value") > F.col("lo"))
            .groupBy(*keys)
            .agg(F.min("value").alias("second"))
        )
        parts.append(
            large_cols.join(second, keys, "left").select(
                *keys,
                "distinct_value_count",
                F.concat_ws(SAMPLE_SEPARATOR, "lo", "second", "hi").alias("sample_values"),
            )
        )
    extra = reduce(DataFrame.unionByName, parts)
    rows = {t: stats[(t, -1)]["n"] if (t, -1) in stats else 0 for t in tables}
    # One row per column of the inputs, built from the collected statistics.
    base = spark.createDataFrame(
        [
            (
                t,
                i,
                name,
                dtype,
                rows[t],
                rows[t] - (stats[(t, i)]["n"] if (t, i) in stats else 0),
                (stats[(t, i)]["tlo"] or "") if ranged and (t, i) in stats else "",
                (stats[(t, i)]["thi"] or "") if ranged and (t, i) in stats else "",
            )
            for t, i, name, dtype, ranged in meta
        ],
        "table_name string, ordinal int, column_name string, data_type string, row_count long, null_count long, "
        "min_value string, max_value string",
    )
    out = base.join(extra, keys, "left")
    return out.select(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        null_percentage(F.col("null_count"), F.col("row_count")).alias("null_percentage"),
        F.coalesce("distinct_value_count", F.lit(0)).cast("long").alias("distinct_value_count"),
        "min_value",
        "max_value",
        F.coalesce("sample_values", F.lit("")).alias("sample_values"),
    )


def approx_profile_table(df: DataFrame, table_name: str, normalize: bool = True, exact_below: int = 100) -> DataFrame:
    """:func:`approx_profile_tables` for a single table."""
    return approx_profile_tables({table_name: df}, normalize, exact_below)
