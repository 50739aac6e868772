"""Audit how text filters overlap: what each removes in every order they could be applied.

All files are read as a stream of micro-batches. Each text becomes a mask of
the filters it fails, without the text. Whether it repeats a text of a smaller
key is known only once all files are read, so state keyed by the text's digest
holds the smallest key seen so far: a text counts as original until a smaller
key arrives, and then its count is taken back and entered as a copy. The sums
of these changes are counters per part and mask, from which every order of the
filters follows without looking at a text again.

State is kept in shards of digests. Copies within a batch of rows are settled
before they are sent to a shard, so a text that is everywhere arrives there
a few times per task only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rosterlink.llm.arrow_text import hash_words, spans, split_on_white_space, text_bytes
from rosterlink.session import run_folder

# One letter per filter; a text's mask has the bit of each filter that it fails.
FILTERS = "ABCDE"
SHORT, REPETITIVE, UPPER_CASE, SYMBOLS, COPY = (1 << i for i in range(len(FILTERS)))
FEWEST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_UPPER_CASE_PERCENT = 5
SYMBOL_CHARACTERS = b"#$%&*|"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
MICRO_BATCHES = 4
TEXTS_PER_SHARD = 10_000

MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
# What is counted: texts by part, mask and labels. Counts of settled texts have no digest.
COUNTED = ["part", "mask", "good", "toxic"]
ROWS = "digest binary, key long, part string, mask int, good boolean, toxic boolean, n long"


def text_masks(column: pa.Array) -> np.ndarray:
    """The filters but the last that each text fails; a null text is empty."""
    data, bounds = text_bytes(column)
    masks = np.zeros(len(column), np.int32)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOL_CHARACTERS)] = True

    def count(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])

    for i, j in spans(bounds):
        part, ends = data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
        words, before = hash_words(part, ends, split_on_white_space())
        n_words = np.diff(before)
        text = np.repeat(np.arange(j - i), n_words)
        order = np.lexsort((words, text))
        words, text = words[order], text[order]
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
        distinct = np.bincount(text[new], minlength=j - i)
        characters = count((part & 0xC0) != 0x80, ends)
        upper = count((part >= ord("A")) & (part <= ord("Z")), ends)
        masks[i:j] = (SHORT * (n_words < FEWEST_WORDS)
                      | REPETITIVE * (100 * distinct < LEAST_DISTINCT_PERCENT * n_words)
                      | UPPER_CASE * (100 * upper > MOST_UPPER_CASE_PERCENT * characters)
                      | SYMBOLS * (count(symbol[part], ends) > 0))
    return masks


def settle(known: pd.DataFrame, rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    """Tell originals, which hold their text's smallest key, from copies.

    Returns all originals, the new ones of them, and the changes of counts for
    copies: known originals are taken back if a smaller key came.
    """
    together = pd.concat([known, rows], ignore_index=True)
    first = together["key"] == together.groupby("digest")["key"].transform("min")
    new = together.index >= len(known)
    copies = together[~first]
    retracted = together[~first & ~new]
    changes = pd.concat([copies.assign(mask=copies["mask"] | COPY), retracted.assign(n=-retracted["n"])])
    return together[first], together[first & new], changes


def _sums(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    return rows.groupby(by, as_index=False)["n"].sum()


def _mask_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), pa.array(text_masks(batch.column(3)))],
                                         names=["key", "part", "digest", "mask"])


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Settle copies within a batch of rows, so that only one of equal texts goes on to its shard."""
    for rows in batches:
        settled = rows["digest"].isna()
        originals, _, copies = settle(rows[:0], rows[~settled])
        yield _sums(originals, ["digest", "key", *COUNTED])[rows.columns]
        yield _sums(pd.concat([copies, rows[settled]]), COUNTED).assign(digest=None, key=0)[rows.columns]


def _retract(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Update a shard's originals and emit the counts that change."""
    rows = pd.concat(batches, ignore_index=True)
    settled = rows["digest"].isna()
    known = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else rows[:0]
    originals, new, changes = settle(known, rows[~settled])
    table = pa.Table.from_pandas(_sums(originals, ["digest", "key", *COUNTED]), preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    yield _sums(pd.concat([new, changes, rows[settled]]), COUNTED)


def mask_counts(files: str, schema: T.StructType, labels: DataFrame, key: str, part: str, text: str) -> DataFrame:
    """``part, mask, good, toxic, n``: how many texts fail which filters, after all files are read.

    ``files`` is a folder of Parquet files, or one file, with that schema.
    """
    spark = labels.sparkSession
    folder = run_folder(spark, "filter-audit")
    stored = spark.read.schema(schema).parquet(files)
    n_files, n_texts = len(stored.inputFiles()), stored.count()
    labels.groupBy(F.col(key).alias("key")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")).write.parquet(f"{folder}/labels")
    texts = spark.readStream.schema(schema).option("maxFilesPerTrigger", -(-n_files // MICRO_BATCHES) or 1) \
        .parquet(f"{files[:-1]}[{files[-1]}]")  # streams take a single file only as a pattern
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.when(F.col(key).isNotNull(), F.unhex(F.md5(content)))
    masked = texts.select(F.coalesce(F.col(key), F.lit(0)).cast("long").alias("key"),
                          F.coalesce(F.col(part), F.lit("")).alias("part"), digest.alias("digest"),
                          content.alias("text")) \
        .mapInArrow(_mask_rows, "key long, part string, digest binary, mask int")
    labelled = masked.join(spark.read.parquet(f"{folder}/labels"), "key", "left") \
        .select("digest", "key", "part", "mask", F.coalesce("good", F.lit(False)).alias("good"),
                F.coalesce("toxic", F.lit(False)).alias("toxic"), F.lit(1).cast("long").alias("n"))
    shards = max(1, n_texts // TEXTS_PER_SHARD)
    changes = labelled.mapInPandas(_combine, ROWS) \
        .withColumn("shard", F.pmod(F.xxhash64(F.coalesce("digest", F.lit(b""))), F.lit(shards))) \
        .groupBy("shard").applyInPandasWithState(
            _retract, "part string, mask int, good boolean, toxic boolean, n long", "originals binary",
            "append", GroupStateTimeout.NoTimeout)
    changes.writeStream.format("parquet").option("path", f"{folder}/changes") \
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    found = spark.read.schema(changes.schema).parquet(f"{folder}/changes")
    return found.groupBy(*COUNTED).agg(F.sum("n").alias("n")).filter("n <> 0")


def _steps() -> tuple[pd.DataFrame, dict[str, np.ndarray]]:
    """All orders and steps, and for each which masks count in which measure: one row per step, one column per mask."""
    masks = np.arange(1 << len(FILTERS))
    steps = pd.DataFrame([(order, i + 1) for order in ORDERS for i in range(len(order))],
                         columns=["filter_order", "step"])
    bit = np.array([1 << FILTERS.index(order[i - 1]) for order, i in steps.itertuples(index=False)])[:, None]
    earlier = np.array([sum(1 << FILTERS.index(f) for f in order[:i - 1])
                        for order, i in steps.itertuples(index=False)])[:, None]
    fails, gone = (masks & bit) > 0, (masks & earlier) > 0
    return steps.assign(filter=bit[:, 0]), {
        "kept": ~fails & ~gone, "removed": fails & ~gone, "redundant": fails & gone, "unique_fails": masks == bit}


def filter_interactions(counts: DataFrame) -> DataFrame:
    """Every order and step for every part, from ``mask_counts``.

    ``kept`` and ``removed`` count texts after and in the step, ``redundant``
    those failing its filter but removed earlier, ``unique_fails`` those
    failing no other, ``good_lost`` and ``toxic_lost`` the labelled ones
    removed here, and ``shapley`` what the filter removes over all orders.
    """
    masks = range(1 << len(FILTERS))

    def by_mask(name: str, which: str) -> F.Column:
        sums = [F.coalesce(F.sum(F.when(F.expr(which) & (F.col("mask") == m), F.col("n"))), F.lit(0)) for m in masks]
        return F.array(*sums).alias(name)

    schema = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in (*MEASURES, "shapley"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, counted = _steps()
        for batch in batches:
            for part, *numbers in batch.itertuples(index=False):
                texts, good, toxic = (np.asarray(n, np.int64) for n in numbers)
                rows = steps.assign(part=part, good_lost=counted["removed"] @ good, toxic_lost=counted["removed"] @ toxic,
                                    **{name: which @ texts for name, which in counted.items()})
                rows["shapley"] = rows.groupby("filter")["removed"].transform("sum")
                yield rows[["part", "filter_order", "step", *MEASURES, "shapley"]]

    return counts.groupBy("part").agg(by_mask("texts", "true"), by_mask("good", "good"), by_mask("toxic", "toxic")) \
        .mapInPandas(run, schema)


def audit_filters(files: str, schema: T.StructType, labels: DataFrame, key: str = "doc_id", part: str = "source",
                  text: str = "text") -> DataFrame:
    """``part, filter_order, step`` and counts: how the filters interact on all texts of the files.

    The filters: A too few words, B too few distinct words, C too many
    capitals, D a symbol character, E a text that a smaller key has too.
    ``labels`` has the key, ``quality`` and ``toxic``; a key labelled more
    than once is good or toxic if any of its rows says so. Null texts and
    parts are empty. Rows without a key are never copies, and rows that share
    a text's smallest key are all originals. Without rows there is no part.
    """
    return filter_interactions(mask_counts(files, schema, labels, key, part, text))
