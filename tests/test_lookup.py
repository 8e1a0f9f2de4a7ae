"""Left joins of made-up fact rows, many of them without a key."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowaudit.operators.lookup import Lookup, enrich


def test_rows_without_a_key_are_dealt_out_and_match_nothing(spark):
    fact = spark.range(400).selectExpr("concat('r', id) AS row", "if(id < 20, concat('k', id), NULL) AS key")
    # One key of the table equals a value that deals rows out.
    table = spark.createDataFrame([("k1", 1), ("k2", 2), ("r300", 3)], "k string, v int")
    lookup = Lookup(table.hint("merge"), "key", "k", {"v": "v"}, spread_by="row")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = enrich(fact, [lookup]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(rows) == 400
    assert {(r.key, r.v) for r in rows if r.v} == {("k1", 1), ("k2", 2)}
    assert len({r.task for r in rows if r.key is None}) > 1
