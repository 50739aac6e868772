"""A table that a stream updates by key.

Each micro-batch appends its changed rows with its number. Readers take, per
key, the row of the latest batch. A batch that is replayed after a stop appends
the same rows under the same number again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "_batch"
# Files are taken into one batch up to this size, so that batches don't grow in number with the files of a table.
BATCH_BYTES = 512 << 20


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append the rows that a batch changed."""
    df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Per key (NULL a value), its latest row.

    ``max_by`` is pre-combined on the map side, so a key updated in many
    batches costs one row per task in the shuffle.
    """
    names = schema.fieldNames()
    rest = [name for name in names if name not in keys]
    log = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])).parquet(path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), BATCH_COLUMN).alias("latest"))
    return latest.select(*keys, "latest.*").select(*names)
