"""Join a wide table of texts to a narrow table of keys without moving the texts, where that is safe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.session import run_folder

# Narrow rows that every executor surely has memory for.
BROADCAST_ROWS = 500_000


def stored_keys(keys: DataFrame, purpose: str) -> DataFrame:
    """Store a narrow table, and mark it for broadcasting if its counted rows are few enough.

    A larger one is left to Spark, which then shuffles both sides and splits
    skewed keys. Results are the same either way.
    """
    path = f"{run_folder(keys.sparkSession, purpose)}/keys"
    keys.write.parquet(path)
    keys = keys.sparkSession.read.parquet(path)
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def in_many_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by their keys over several tasks a core, for steps that are slow for the little they read.

    Spark would size the tasks by their bytes and leave most cores idle.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return rows.repartition(max(4 * cores, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
