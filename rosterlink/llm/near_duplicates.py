"""Group near-duplicate texts by minhashing, banding and verification.

A text is its set of word shingles. In a signature, every shingle sends
arrivals of a Poisson process whose rate is its weight to random registers,
and each register keeps the shingle that arrives first; a shingle stops once
it is later than all registers. Two texts agree in a register with the
probability Jaccard similarity of their weighted shingles. A text has one
signature with equal weights, which finds texts however often their passages
repeat, and if shingles repeat, one more with weights that grow with their
counts. Texts that agree in all registers of some band are candidates.
Candidates are compared by the exact Jaccard similarity of their shingle
sets, and linked texts, directly or through others, form a class.

Exact copies are reduced to one text before anything is compared. Large
groups of candidates are split into blocks that are compared two at a time,
so no task gathers a group, and only links that join separate classes leave
a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.llm.arrow_text import (hash_words, mix, spans, split_on_white_space, text_bytes,
                                       windows)
from rosterlink.llm.joins import in_many_tasks, stored_keys
from rosterlink.session import run_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 44, 7
REGISTERS = BANDS * ROWS
# Shingles of the texts that are compared in one block.
BLOCK_SHINGLES = 400_000
# Estimates from this many registers are within 0.13 of the truth but for one pair in millions.
ESTIMATE_MARGIN = 0.13
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle, an empty one none."""
    return windows(words, min(size, len(words))) if len(words) else words


def signature(elements: np.ndarray, weights: np.ndarray | None = None,
              registers: int = REGISTERS) -> np.ndarray:
    """The element that arrives first at each register; ``elements`` are distinct hashes.

    Arrivals are drawn a few at a time for all elements still in play. One
    leaves once its latest arrival is behind every register's first.
    """
    first = np.full(registers, np.inf)
    owner = np.zeros(registers, np.uint64)
    rate = np.ones(len(elements)) if weights is None else weights
    clock, state = np.zeros(len(elements)), mix(elements)
    expected, last = registers * (np.log(registers) + 2), np.inf
    while len(elements):
        draws = int(np.ceil(expected / len(elements)))
        number = np.arange(1, draws + 1, dtype=np.uint64)[:, None] * STEP
        random = mix(state + number)
        time = np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
        time /= -rate
        time[0] += clock
        if draws > 1:
            np.cumsum(time, axis=0, out=time)
        clock, state = time[-1], state + number[-1]
        register = ((random & np.uint64(0xFFFFFFFF)) * np.uint64(registers)) >> np.uint64(32)
        who = np.broadcast_to(elements, time.shape)
        if last < np.inf:
            early = time < last
            time, register, who = time[early], register[early], who[early]
        register = register.astype(np.intp)
        np.minimum.at(first, register, time)
        won = time == first[register]
        owner[register[won]] = who[won]
        last = first.max()
        stay = np.flatnonzero(clock < last)
        elements, rate, clock, state = elements[stay], rate[stay], clock[stay], state[stay]
        expected = registers
    return owner


def _bands(elements: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Keys of the bands of a text's signatures, from its distinct shingles and their counts."""
    signatures = [signature(elements)]
    if times.max() > 1:
        signatures.append(signature(elements, 1 + np.log(times)))
    keys = []
    for owner in signatures:
        key = np.arange(BANDS, dtype=np.uint64)
        for row in owner.reshape(BANDS, ROWS).T:
            key = mix(key * STEP + row)
        keys.append(key)
    return keys[0] if len(keys) == 1 else np.unique(np.concatenate(keys))


def _sketches(texts: DataFrame, text: str) -> DataFrame:
    """``digest, n_shingles, bands`` of every non-empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = split_on_white_space()
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            for i, j in spans(bounds):
                words, before = hash_words(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i],
                                           alphabet)
                rows, sizes, bands = [], [], []
                for k, (a, b) in enumerate(zip(before[:-1], before[1:], strict=True)):
                    if a == b:
                        continue
                    elements, times = np.unique(shingles(words[a:b]), return_counts=True)
                    rows.append(i + k)
                    sizes.append(len(elements))
                    bands.append(_bands(elements, times).astype(np.int64))
                if rows:
                    values = pa.array(np.concatenate(bands))
                    ends = pa.array(np.cumsum([0, *map(len, bands)]).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(sizes, pa.int64()),
                         pa.ListArray.from_arrays(ends, values)],
                        names=["digest", "n_shingles", "bands"])

    return texts.select(F.unhex(F.md5(F.col(text))).alias("digest"), F.col(text)) \
        .mapInArrow(run, "digest binary, n_shingles long, bands array<long>")


class _Classes:
    """Union-find over the texts of one task."""

    def __init__(self, count: int):
        self.of = np.arange(count)

    def join(self, a: int, b: int) -> None:
        self.of[self.of == self.of[b]] = self.of[a]


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Links that join the texts of one or two blocks into their classes: (a, b) digests."""
    group = group.sort_values("digest", ignore_index=True)
    data, bounds = text_bytes(pa.array(group["text"], pa.large_string()))
    sets, marks = [], np.zeros((len(group), REGISTERS), np.uint16)
    for i, j in spans(bounds):
        words, before = hash_words(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i],
                                   split_on_white_space())
        for a, b in zip(before[:-1], before[1:], strict=True):
            elements = np.unique(shingles(words[a:b]))
            marks[len(sets)] = signature(elements).astype(np.uint16)
            sets.append(set(elements.tolist()))
    size = np.array([len(s) for s in sets])
    block, classes, found = group["block"].to_numpy(), _Classes(len(sets)), []
    both = block.min() != block.max()
    # the text most like the others comes first: it links most of them at once
    middle = np.array([np.bincount(column).argmax() for column in marks.T], np.uint16)
    for i in np.argsort(-(marks == middle).sum(axis=1), kind="stable"):
        other = np.flatnonzero(
            (classes.of != classes.of[i]) & ((block != block[i]) if both else True)
            & (np.minimum(size, size[i]) >= SIMILARITY * np.maximum(size, size[i])))
        alike = (marks[other] == marks[i]).mean(axis=1)
        for j in other[alike >= SIMILARITY - ESTIMATE_MARGIN]:
            if classes.of[i] == classes.of[j]:
                continue
            shared = len(sets[i] & sets[j])
            if shared >= SIMILARITY * (size[i] + size[j] - shared):
                classes.join(i, j)
                found.append((group["digest"][i], group["digest"][j]))
    return pd.DataFrame(found, columns=["a", "b"])


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """``node, label``: the smallest node of each node's connected component.

    Every round links each node's larger neighbours, and the node itself, to
    its smallest neighbour, first upwards and then downwards, until every
    edge points at its component's smallest node. Rounds grow with the
    logarithm of the longest chain. Each round is stored, which cuts the
    lineage; a repeated edge is sent once per task.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def star(df: DataFrame, larger_only: bool) -> DataFrame:
        near = df.select(F.col("a").alias("node"), F.col("b").alias("near"))
        if larger_only:  # edges point from the larger node to the smaller
            smallest = near.groupBy("node").agg(F.min("near").alias("low"))
            moved = near.join(smallest, "node").filter("near > low") \
                .select(F.col("near").alias("a"), F.col("low").alias("b"))
            return moved.unionByName(smallest.select(F.col("node").alias("a"), F.col("low").alias("b"))) \
                .distinct()
        near = near.unionByName(near.select(F.col("near").alias("node"), F.col("node").alias("near")))
        smallest = near.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("low"))
        return near.join(smallest, "node").filter("near > node") \
            .select(F.col("near").alias("a"), F.col("low").alias("b")).distinct()

    def weight(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    ordered = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stored(ordered.distinct(), "links-0")
    before, number = weight(current), 0
    while before[0]:
        number += 1
        current = stored(star(star(current, False), True), f"links-{number}")
        after = weight(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(roots)


def near_duplicate_classes(texts: DataFrame, text: str = "text") -> DataFrame:
    """``digest, label`` for every distinct text that has a near duplicate.

    ``digest`` is the text's MD5 as bytes; texts of one class share the
    label. Exact copies have one digest and need no row here.
    """
    spark, folder = texts.sparkSession, run_folder(texts.sparkSession, "near-duplicates")
    known = texts.select(F.col(text).cast("string").alias("text")).filter("text is not null")
    _sketches(known, "text").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches").groupBy("digest").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    members = sketches.select("digest", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    buckets = buckets.filter("low < high").select("band", "low")
    buckets.write.parquet(f"{folder}/buckets")
    candidates = members.join(spark.read.parquet(f"{folder}/buckets"), "band") \
        .select(F.col("digest").alias("a"), F.col("low").alias("b"))
    groups = connected(candidates, f"{folder}/candidates")
    sizes = groups.join(sketches.select(F.col("digest").alias("node"), "n_shingles"), "node") \
        .groupBy("label").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    groups = stored_keys(groups.join(sizes, "label").withColumnRenamed("node", "digest"), "near-duplicates")

    block = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda i: F.struct(F.least(i, F.col("block")).alias("i"),
                                           F.greatest(i, F.col("block")).alias("j")))
    compared = known.withColumn("digest", F.unhex(F.md5("text"))) \
        .join(groups, "digest") \
        .groupBy("digest", "label", "blocks").agg(F.first("text").alias("text")) \
        .withColumn("block", block).withColumn("pair", F.explode(pairs))
    in_many_tasks(compared, "label", "pair").groupBy("label", "pair").applyInPandas(
        _links, "a binary, b binary").write.parquet(f"{folder}/links")
    return connected(spark.read.parquet(f"{folder}/links"), f"{folder}/classes") \
        .withColumnRenamed("node", "digest")


def near_duplicates(texts: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``key, class_id, class_size, kept``: the class of every row.

    Rows whose texts are equal, or at least 0.8 alike in their five-word
    shingles, directly or through others, are one class. ``class_id`` is its
    smallest key, and ``kept`` marks one row of it, with that key. Texts
    without words equal only exact copies. A row with a null text is like no
    other: its class is its own key (null if that is null), its size 1. Keys
    may repeat; a class without any key has a null class_id.
    """
    spark, folder = texts.sparkSession, run_folder(texts.sparkSession, "near-duplicates")
    classes = near_duplicate_classes(texts, text)
    row = F.monotonically_increasing_id()
    texts.select(F.col(key), row.alias("__row"), F.unhex(F.md5(F.col(text).cast("string"))).alias("digest")) \
        .write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    one = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.col("__row").alias("row"))
    copies = rows.filter("digest is not null").groupBy("digest").agg(
        F.min(one).alias("first"), F.count("*").alias("n"))
    copies = copies.join(classes, "digest", "left").withColumn("label", F.coalesce("label", "digest"))
    by_class = copies.groupBy("label").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    copies.select("digest", "label").join(by_class, "label").select("digest", "first", "n") \
        .write.parquet(f"{folder}/classes")
    found = rows.join(spark.read.parquet(f"{folder}/classes"), "digest", "left")
    alone = F.col("first").isNull()
    return found.select(
        key, F.when(alone, F.col(key)).otherwise(F.col("first.key")).alias("class_id"),
        F.coalesce("n", F.lit(1).cast("long")).alias("class_size"),
        (alone | (F.col("first.row") == F.col("__row"))).alias("kept"))


def drop_near_duplicates(texts: DataFrame, order: str, text: str = "text") -> DataFrame:
    """One row of each class of near duplicates, with all its columns.

    Of the rows with the text that stands for a class, that with the smallest
    value in the order column stays (null last). Rows with a null text all stay.
    """
    classes = near_duplicate_classes(texts, text).filter("digest <> label").select("digest")
    dropped = stored_keys(classes, "near-duplicates")
    rows = texts.select(F.unhex(F.md5(F.col(text).cast("string"))).alias("digest"),
                        F.struct(*texts.columns).alias("row"),
                        F.struct(F.col(order).isNull(), F.col(order)).alias("order"))
    kept = rows.filter("digest is not null").join(dropped, "digest", "left_anti") \
        .groupBy("digest").agg(F.min_by("row", "order").alias("row"))
    return kept.select("row.*").unionByName(texts.filter(F.col(text).isNull()))
