"""Typed snapshots between runs, and the partitioned delivery table.

Parquet keeps column names, order and types, so a later run loads exactly
what an earlier run stored (person IDs stay text with their leading zeros).

Nothing here deletes or overwrites data. Storing again, or publishing a date
again, adds a new version beside the old one, and readers take the newest
complete version. A version counts only once it is recorded in a list beside
the table, after its write has returned, so readers never see a half-written
one, and a rerun after a stop simply writes a newer version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlink.session import job_folder

VERSION = "version"
# Keys that the memory of every executor surely has room for.
BROADCAST_KEYS = 1_000_000


def new_version() -> str:
    """A version label that sorts after every earlier one (UTC time, then a random tail)."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def record_complete(spark: SparkSession, path: str, version: str) -> None:
    """Note that a version of the table at ``path`` is written in full."""
    spark.createDataFrame([(version,)], f"{VERSION} string").coalesce(1) \
        .write.mode("append").json(f"{path}.complete")


def complete_versions(spark: SparkSession, path: str) -> DataFrame:
    """The versions of the table at ``path`` that were written in full."""
    return spark.read.schema(f"{VERSION} string").json(f"{path}.complete")


def write_new(df: DataFrame, path: str) -> None:
    """Write a table to a path that must not exist yet (a fresh step of a run)."""
    df.write.mode("errorifexists").parquet(path)


def write_counted(df: DataFrame, path: str, **counts: Column) -> dict[str, int]:
    """``write_new``, with aggregates that are taken while the rows are written, not by a run of their own."""
    observed = Observation()
    write_new(df.observe(observed, *[count.alias(name) for name, count in counts.items()]), path)
    return observed.get


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def store_keys(keys: DataFrame, path: str) -> DataFrame:
    """Store a narrow table of keys, and mark it for broadcasting if its rows are few enough for every task.

    A larger one is left to Spark, which then shuffles both sides of a join.
    """
    few = write_counted(keys, path, n=F.count(F.lit(1)))["n"] <= BROADCAST_KEYS
    stored = read_stored(keys.sparkSession, path, keys.schema)
    return F.broadcast(stored) if few else stored


def snapshot(df: DataFrame, path: str) -> None:
    """Store a table for a later run; storing again makes the new copy current."""
    version = new_version()
    df.write.mode("errorifexists").parquet(f"{path}/{VERSION}={version}")
    record_complete(df.sparkSession, path, version)


def load_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest stored copy, with its original columns and types."""
    newest = complete_versions(spark, path).agg(F.max(VERSION)).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no complete snapshot in {path}")
    return read_stored(spark, f"{path}/{VERSION}={newest}", schema)


def finish_run(spark: SparkSession, folder: str) -> None:
    """Record that a run wrote all its tables below ``folder``, so that later runs may load them."""
    job, _, run = folder.rpartition("/")
    record_complete(spark, job, run)


def load_output(spark: SparkSession, job: str, table: str) -> DataFrame:
    """A table that the newest finished run of ``job`` stored, from this session or an earlier one.

    Runs that stopped part way are passed over.
    """
    path = job_folder(spark, job)
    newest = complete_versions(spark, path).agg(F.max(VERSION)).first()[0]
    return read_stored(spark, f"{path}/{newest}/{table}")


def publish_partitioned(df: DataFrame, path: str, partition_col: str = "delivered_on") -> None:
    """Add each value of ``partition_col`` as a new version of that partition.

    Other partitions are untouched; readers of ``read_partitioned`` see, per
    partition value, only its newest complete version.
    """
    version = new_version()
    (df.withColumn(VERSION, F.lit(version)).write.mode("append")
     .partitionBy(partition_col, VERSION).parquet(path))
    record_complete(df.sparkSession, path, version)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     partition_col: str = "delivered_on") -> DataFrame:
    """The published table: per partition value, the rows of its newest version."""
    part_type = schema[partition_col].dataType
    full = T.StructType([*[f for f in schema.fields if f.name != partition_col],
                         T.StructField(partition_col, part_type), T.StructField(VERSION, T.StringType())])
    rows = spark.read.schema(full).parquet(path) \
        .join(F.broadcast(complete_versions(spark, path)), VERSION, "left_semi")
    newest = rows.groupBy(partition_col).agg(F.max(VERSION).alias("__newest"))
    # One row per partition: sent to every task, as a shuffle would gather a whole partition in one.
    current = rows.join(F.broadcast(newest), rows[partition_col].eqNullSafe(newest[partition_col]) &
                        (rows[VERSION] == newest["__newest"]), "left_semi")
    return current.select(*schema.fieldNames())
