"""Round trips of the sources and sinks; values are made up for the tests."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from rosterlink.session import run_folder
from rosterlink.sources import  keyed, snapshots

ROWS = [("00012345678", ' Zé "Quote" ', "NA", "a;b,c", None, ""),
        ("09999999999", "São João", None, "x", "tail  ", "ñ")]
SCHEMA = "id string, name string, na_text string, seps string, maybe string, empty string"


def test_publish_partitioned_replaces_only_its_dates(spark, scratch):
    schema = "v string, delivered_on date"
    d1, d2 = dt.date(2030, 9, 4), dt.date(2030, 9, 11)
    path = f"{scratch}/pub"
    snapshots.publish_partitioned(spark.createDataFrame([("a", d1), ("b", d2)], schema), path)
    snapshots.publish_partitioned(spark.createDataFrame([("c", d2)], schema), path)
    snapshots.publish_partitioned(spark.createDataFrame([("c", d2)], schema), path)
    back = snapshots.read_partitioned(spark, path, spark.createDataFrame([], schema).schema)
    assert sorted(tuple(r) for r in back.collect()) == [("a", d1), ("c", d2)]


def test_published_partitions_are_not_gathered(spark, scratch):
    df = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", None)], "v string, p string")
    snapshots.publish_partitioned(df, f"{scratch}/p", "p")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are large
    try:
        back = snapshots.read_partitioned(spark, f"{scratch}/p", df.schema, "p")
        assert "SortMergeJoin" not in back._jdf.queryExecution().executedPlan().toString()
        assert back.count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_snapshot_replaces_and_keeps_types(spark, scratch):
    df = spark.createDataFrame([("00001", 1)], "id string, n long")
    snapshots.snapshot(df, f"{scratch}/s")
    snapshots.snapshot(df, f"{scratch}/s")
    back = snapshots.load_snapshot(spark, f"{scratch}/s")
    assert back.schema == df.schema and back.collect() == df.collect()


def test_keyed_table_latest_row_per_key(spark, scratch):
    schema = spark.createDataFrame([], "k long, v string").schema
    path = f"{scratch}/keyed"
    keyed.write_batch(spark.createDataFrame([(1, "a"), (2, "b")], schema), path, 0)
    keyed.write_batch(spark.createDataFrame([(1, "c")], schema), path, 1)
    keyed.write_batch(spark.createDataFrame([(1, "c")], schema), path, 1)
    got = sorted(tuple(r) for r in keyed.read_latest(spark, path, schema, ["k"]).collect())
    assert got == [(1, "c"), (2, "b")]


# made-up notes with line breaks, quotes, separators and odd ends
NOTES = ["one\ntwo", 'a "quoted"\r\nword', "\n", '"', '""\n"', "x;y,z\n\n\n", "NA", "", None, "\r", "tail\r", 'ends in "\n']


@pytest.fixture(params=[None, 64])
def split_bytes(spark, request):
    """Files read whole, and in splits so small that values cross them."""
    if request.param:
        spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_partial_versions_are_ignored_and_null_partitions_kept(spark, scratch):
    df = spark.createDataFrame([("a", None), ("b", "x")], "v string, p string")
    snapshots.publish_partitioned(df, f"{scratch}/p", "p")
    snapshots.snapshot(df, f"{scratch}/s")
    # a later write that stopped part way: rows without a record of completion
    df.limit(1).write.parquet(f"{scratch}/s/version=9")
    df.limit(1).withColumn("version", F.lit("9")).write.mode("append").partitionBy("p", "version").parquet(f"{scratch}/p")
    assert snapshots.read_partitioned(spark, f"{scratch}/p", df.schema, "p").count() == 2
    assert snapshots.load_snapshot(spark, f"{scratch}/s").count() == 2


def test_later_runs_load_only_finished_outputs(spark):
    table = spark.range(3)
    done, stopped = (run_folder(spark, "chained-job") for _ in range(2))
    snapshots.write_new(table, f"{done}/delivery")
    snapshots.finish_run(spark, done)
    snapshots.write_new(table.limit(1), f"{stopped}/delivery")  # never finished
    assert snapshots.load_output(spark, "chained-job", "delivery").count() == 3
