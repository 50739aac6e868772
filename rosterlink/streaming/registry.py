"""Structured Streaming job over registry snapshots arriving one after another.

Each candidacy's first and last appearance and its latest status are kept
in the stream's state by a streaming aggregation; every batch upserts the
candidacies it changed into a table keyed by ``SQ_CANDIDATO``. The state
and the processed files are tracked in the checkpoint, so a snapshot is
never applied twice across restarts, and a replayed batch only rewrites its
own partition of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rosterlink.functions.text import trim_space
from rosterlink.sources import keyed, schemas

REGISTRY_SCHEMA = schemas.REGISTRY

STATE_SCHEMA = T.StructType([
    T.StructField("SQ_CANDIDATO", T.LongType()), T.StructField("nr_cpf_candidato", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("first_seen", T.DateType()),
    T.StructField("last_seen", T.DateType()),
])


def registry_stream(spark: SparkSession, folder: str, batch_bytes: int = keyed.BATCH_BYTES) -> DataFrame:
    """Registry snapshot files read as a stream with the declared schema."""
    return (spark.readStream.schema(REGISTRY_SCHEMA)
            .option("maxBytesPerTrigger", batch_bytes).parquet(folder))


def candidacy_state(stream: DataFrame) -> DataFrame:
    """Per candidacy: first and last snapshot, and ID and trimmed status at the last."""
    latest = F.max_by(F.struct(F.col("NR_CPF_CANDIDATO").alias("nr_cpf_candidato"),
                               trim_space("DS_SITUACAO_CANDIDATURA").alias("status")),
                      F.col("DT_SNAPSHOT"))
    return stream.groupBy("SQ_CANDIDATO").agg(
        latest.alias("__latest"), F.min("DT_SNAPSHOT").alias("first_seen"),
        F.max("DT_SNAPSHOT").alias("last_seen")) \
        .select("SQ_CANDIDATO", "__latest.nr_cpf_candidato", "__latest.status",
                "first_seen", "last_seen")


def track_registry(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Upsert every changed candidacy into the keyed table at ``table``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(batch.select(*STATE_SCHEMA.fieldNames()), table, batch_id)
    return (candidacy_state(stream).writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def registry_status(spark: SparkSession, table: str) -> DataFrame:
    """The keyed table with ``in_latest``: last seen in the newest snapshot of the table."""
    current = keyed.read_latest(spark, table, STATE_SCHEMA, ["SQ_CANDIDATO"])
    newest = current.select(F.max("last_seen")).scalar()
    return current.select("SQ_CANDIDATO", "nr_cpf_candidato", "status", "first_seen",
                          "last_seen", (F.col("last_seen") == newest).alias("in_latest"))
