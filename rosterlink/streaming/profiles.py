"""Structured Streaming jobs over arriving profile lines.

Profile lines arrive as files, in order of receipt, including lines days
late and lines delivered twice. Both jobs keep their progress in a
checkpoint folder, so a restart after a stop neither loses nor repeats a
line, and neither drops a line for lateness: there is no watermark.

Deduplicating by ``row_id`` without a watermark keeps one state entry per
line seen; for very large streams use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state
on local disk instead of the executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rosterlink.plans import linking
from rosterlink.sources import keyed, schemas

PROFILE_SCHEMA = schemas.PROFILES


def profile_stream(spark: SparkSession, folder: str, batch_bytes: int = keyed.BATCH_BYTES) -> DataFrame:
    """Profile lines read as a stream of Parquet files with the declared schema."""
    return (spark.readStream.schema(PROFILE_SCHEMA)
            .option("maxBytesPerTrigger", batch_bytes).parquet(folder))


def dedup_profiles(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append every line to ``output`` once, dropping any later copy of a ``row_id``.

    The Parquet file sink commits each batch through the checkpoint's
    metadata log, so each line is appended exactly once across restarts.
    Runs until the files present at start are processed.
    """
    return (stream.dropDuplicates(["row_id"]).writeStream.format("parquet")
            .option("path", output).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


STATUS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("nr_cpf_candidato", T.StringType()),
    T.StructField("link_pass", T.IntegerType()), T.StructField("status", T.StringType()),
])

STATUS_KEYS = ("row_id", "nr_cpf_candidato")


def registry_by_key(keys: linking.KeyTables) -> DataFrame:
    """Per tolerant key, the eligible person IDs that have it, and whether an ineligible candidate does."""
    eligible = keys.eligible.withColumn("ineligible", F.lit(False))
    ineligible = keys.ineligible.select(*linking.KEYS, F.lit(None).cast("string").alias("nr_cpf_candidato"),
                                        F.lit(True).alias("ineligible"))
    return eligible.unionByName(ineligible).groupBy(*linking.KEYS).agg(
        F.collect_set("nr_cpf_candidato").alias("ids"), F.max("ineligible").alias("ineligible"))


def lookup_lines(lines: DataFrame, registry: DataFrame, aliases: DataFrame) -> DataFrame:
    """Both passes of the tolerant lookup for streamed lines, like ``linking.lookup_two_passes``.

    A line is looked up by its own state key and by the rewritten one; the
    second counts only if the first finds nothing.
    """
    keyed_lines = linking.profile_keys(lines).withColumn("own_key", F.col("state_key"))
    found = linking.rewrite_state_keys(keyed_lines, aliases, keyed=True)
    for number, state in ((1, "own_key"), (2, "state_key")):
        side = registry.select(*[F.col(k).alias(f"{k}_{number}") for k in linking.KEYS],
                               F.struct("ids", "ineligible").alias(f"entry_{number}"))
        same = (F.col("name_key") == F.col(f"name_key_{number}")) & (F.col(state) == F.col(f"state_key_{number}"))
        found = found.join(side, same & (F.col("figure_id") == F.col(f"figure_id_{number}")), "left")
    entry = F.coalesce("entry_1", "entry_2")
    ineligible = F.coalesce(entry["ineligible"], F.lit(False))
    return found.select("row_id", "figure_id", "url", ineligible.alias("ineligible"),
                        F.when(F.col("entry_1").isNull(), 2).otherwise(1).alias("link_pass"),
                        F.explode_outer(F.when(~ineligible, entry["ids"])).alias("nr_cpf_candidato"))


class LinkStatusSink:
    """Keeps every line's tolerant-link status current in a table.

    A line's status depends on all lines of the same person, which the
    stream keeps as its state. So a batch costs as much as the people it
    touches have lines, however long the stream has run.
    """

    def __init__(self, registry: DataFrame, aliases: DataFrame, folder: str):
        self.registry, self.aliases = registry, aliases
        self.status_path = f"{folder}/status"

    @classmethod
    def with_static_tables(cls, spark: SparkSession, eligible: DataFrame, ineligible: DataFrame,
                           aliases: DataFrame, folder: str) -> "LinkStatusSink":
        """A sink whose registry keys are computed once and stored, not per batch."""
        keys = linking.key_tables(eligible, ineligible, aliases)
        stored = []
        for name, df in (("registry", registry_by_key(keys)), ("aliases", keys.aliases)):
            df.write.mode("errorifexists").parquet(f"{folder}/static/{name}")
            stored.append(spark.read.parquet(f"{folder}/static/{name}"))
        return cls(*stored, folder)

    def people(self, stream: DataFrame) -> DataFrame:
        """All lines so far of each person; a line without one stands alone. A line that comes again counts once."""
        found = lookup_lines(stream, self.registry, self.aliases)
        alone = F.when(F.col("nr_cpf_candidato").isNull(), F.col("row_id"))
        return found.groupBy("nr_cpf_candidato", alone.alias("alone")).agg(
            F.collect_set(F.struct("row_id", "figure_id", "url", "ineligible", "link_pass")).alias("lines"))

    def __call__(self, people: DataFrame, batch_id: int) -> None:
        lines = people.select("nr_cpf_candidato", F.inline("lines")).persist()
        try:
            keyed.write_batch(linking.assign_status(lines).select(*STATUS_SCHEMA.fieldNames()), self.status_path, batch_id)
        finally:
            lines.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest status of every (line, person ID)."""
        return keyed.read_latest(spark, self.status_path, STATUS_SCHEMA, STATUS_KEYS)


def link_profiles(stream: DataFrame, sink: LinkStatusSink, checkpoint: str) -> StreamingQuery:
    """Run the tolerant linking over the stream of arriving lines."""
    return (sink.people(stream).writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
