"""Join texts whose sets of word n-grams are much alike, by exact Jaccard similarity.

Shingles are put in one order, rare ones first. Two sets that are alike enough
must share a shingle among the first few of both, so only texts that meet at
such a shingle are candidates. Their sizes must be near each other (length
filter), enough shingles must be left after the shared one (positional
filter), and enough must fall into the same hash classes (suffix filter). What
passes is joined into groups, whose sets are compared exactly.

How rare a shingle is, is read from a fixed number of counters that several
shingles share. That changes the order, never the result. Equal sets are one
set throughout. Large groups are split into blocks that are compared two at a
time, and only links that join separate texts leave a task, so copies are
never expanded into all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlink.llm.arrow_text import BYTE_VALUES, Alphabet, hash_words, spans, split_on_white_space, text_bytes, windows
from rosterlink.llm.joins import in_many_tasks, stored_keys
from rosterlink.llm.near_duplicates import connected
from rosterlink.session import run_folder

SHINGLE_WORDS = 4
# Least similarity in percent: 100 * shared >= ALIKE * all.
ALIKE = 85
# Shingles are counted in so many counters, in parts that are added up one by one.
COUNTERS, COUNTER_PARTS = 1 << 20, 64
# Enough classes that long texts of common length differ in them too; else they all become candidates of each other.
SUFFIX_CLASSES = 256
# Up to so many texts at one shingle are filtered pair by pair; more are joined by their sizes alone.
PAIRED = 64
# Most shingles, and most texts, that are compared in one block.
BLOCK_SHINGLES, BLOCK_TEXTS = 400_000, 4000

Sets = Iterator[tuple[int, np.ndarray]]


def ignoring_case() -> Alphabet:
    """Words are runs of anything but ASCII white space; A-Z count as a-z."""
    code = np.arange(256)
    return Alphabet(split_on_white_space().is_word,
                    BYTE_VALUES[np.where((code >= ord("A")) & (code <= ord("Z")), code + 32, code)])


def shingle_sets(column: pa.Array) -> Sets:
    """The number of each text with words, and its distinct shingles; fewer words than one shingle has are one."""
    alphabet = ignoring_case()
    data, bounds = text_bytes(column)
    for i, j in spans(bounds):
        words, before = hash_words(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], alphabet)
        for k in np.flatnonzero(np.diff(before)):
            own = words[before[k]:before[k + 1]]
            yield i + int(k), np.unique(windows(own, min(SHINGLE_WORDS, len(own))))


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        sets = [elements for _, elements in shingle_sets(batch.column(0))]
        if sets:
            counts += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    parts = [part.astype("<i4").tobytes() for part in np.split(counts, COUNTER_PARTS)]
    yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS), pa.int32()), pa.array(parts)],
                                     names=["part", "counts"])


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each part's counts; rounded logarithms are all that an order needs."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, "<i4").astype(np.int64)
    levels = [np.round(8 * np.log2(1 + counts)).clip(0, 255).astype(np.uint8).tobytes() for counts in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())],
                                     names=["part", "counts"])


def shingle_frequencies(texts: DataFrame, text: str) -> np.ndarray:
    """How frequent the shingles of each counter are, over all texts: one byte each."""
    schema = "part int, counts binary"
    parts = texts.select(text).mapInArrow(_count_shingles, schema) \
        .repartitionById(COUNTER_PARTS, F.col("part")).mapInArrow(_add_counts, schema)
    levels = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.uint8)
    for part, counts in parts.collect():  # COUNTERS bytes in all
        levels[part] = np.frombuffer(counts, np.uint8)
    return levels.ravel()


def _describe(levels: np.ndarray) -> Callable:
    """Each text's set: its digest, its size, its shingles by hash class, and the first in order."""
    schema = pa.schema([("digest", pa.binary()), ("n_shingles", pa.int32()), ("classes", pa.list_(pa.int32())),
                        ("prefix", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"n_shingles": 0}] * len(batch)
            for i, elements in shingle_sets(batch.column(2)):
                size = len(elements)
                level = levels[(elements % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
                order = np.sort((level << np.uint64(55)) | (elements >> np.uint64(9))).astype(np.int64)
                rows[i] = {"digest": hashlib.blake2b(elements.tobytes(), digest_size=16).digest(), "n_shingles": size,
                           "classes": np.bincount((elements >> np.uint64(40)).astype(np.int64) % SUFFIX_CLASSES,
                                                  minlength=SUFFIX_CLASSES),
                           "prefix": order[:size - -(-ALIKE * size // 100) + 1]}
            found = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *found.columns],
                                             names=["key", "node", *schema.names])

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates among the texts at each shingle, which arrive together, smaller sets first.

    Where many texts meet, each is linked to the one before it if their sizes
    are near. That joins all texts that could pass a filter, and more.
    """
    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if kept is None else pa.concat_tables([kept, rows])
        shingle, size, place = (np.asarray(rows.column(i)) for i in range(3))
        new = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]])) if len(rows) else np.zeros(0, int)
        length = np.repeat(np.diff(new, append=len(rows)), np.diff(new, append=len(rows)))
        first, second, chained = [], [], []
        for apart in range(1, min(PAIRED, len(rows) - 1) + 1):
            one = np.flatnonzero((shingle[apart:] == shingle[:-apart]) & ((length[apart:] <= PAIRED) | (apart == 1)))
            if not len(one):
                break
            other, many = one + apart, length[one] > PAIRED
            least = -(-ALIKE * (size[one] + size[other]) // (100 + ALIKE))
            left = np.minimum(size[one] - place[one], size[other] - place[other])
            passed = (100 * size[one] >= ALIKE * size[other]) & (many | (left >= least))
            first.append(one[passed])
            second.append(other[passed])
            chained.append(many[passed])
        if first:
            node = rows.column(3).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [node.take(pa.array(np.concatenate(first))), node.take(pa.array(np.concatenate(second))),
                 pa.array(np.concatenate(chained))], names=["a", "b", "chained"])
        # texts at the last shingle may go on in the next batch; of many, the largest stands for all
        last = int(new[-1]) if len(new) else 0
        kept = rows.slice(last if len(rows) - last <= PAIRED else len(rows) - PAIRED - 1)


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Links ``a, b`` that join the texts of one or two blocks as far as their sets are alike.

    A text is compared with all others at once by counting the shared
    shingles. Texts need not be compared with each other if they are already
    joined, so those of the largest class can be left out in the end.
    """
    group = group.sort_values("node", ignore_index=True)
    sets = dict(shingle_sets(pa.array(group["text"], pa.large_string())))
    size = np.array([len(sets[i]) for i in range(len(group))])
    owner = np.repeat(np.arange(len(group)), size)
    elements, shingle = np.unique(np.concatenate([sets[i] for i in range(len(group))]), return_inverse=True)
    owner_by_shingle = owner[np.argsort(shingle, kind="stable")]
    ends = np.concatenate([[0], np.cumsum(np.bincount(shingle, minlength=len(elements)))])
    begins = np.concatenate([[0], np.cumsum(size)])
    block = group["block"].to_numpy()
    across = block.min() != block.max()
    central = np.add.reduceat(np.diff(ends)[shingle], begins[:-1]) / size
    order = np.argsort(-central, kind="stable")
    of, waiting, found = np.arange(len(group)), np.ones(len(group), bool), []
    while True:
        left = order[waiting[order] & (of[order] != np.bincount(of).argmax())]
        if not len(left):
            return pd.DataFrame(found, columns=["a", "b"])
        i = left[0]
        waiting[i] = False
        own = shingle[begins[i]:begins[i + 1]]
        shared = np.bincount(np.concatenate([owner_by_shingle[ends[s]:ends[s + 1]] for s in own]), minlength=len(group))
        alike = (100 * shared >= ALIKE * (size + size[i] - shared)) & (of != of[i])
        if across:
            alike &= block != block[i]
        for j in np.flatnonzero(alike):
            if of[j] != of[i]:
                of[of == of[j]] = of[i]
                found.append((group["node"][i], group["node"][j]))


def similar_texts(texts: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id``: the texts that each row's text is linked with, directly or through others.

    Two texts are linked if 85 percent of the four-word shingles of both
    together are shared, A-Z counting as a-z. ``component_id`` is the smallest
    key of the linked rows. A null text, or one without words, has no shingles
    and is linked with nothing, so its component is its own key. Keys may be
    null or repeat; a component without any key has a null id. Other columns
    are ignored.
    """
    spark, folder = texts.sparkSession, run_folder(texts.sparkSession, "similarity-join")
    known = texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    levels = shingle_frequencies(known, "text")
    schema = T.StructType([T.StructField("key", texts.schema[key].dataType), *T.StructType.fromDDL(
        "node binary, digest binary, n_shingles int, classes array<int>, prefix array<long>")])
    md5 = F.unhex(F.md5("text"))
    known.select("key", md5.alias("node"), "text").mapInArrow(_describe(levels), schema) \
        .write.parquet(f"{folder}/rows")
    rows = spark.read.schema(schema).parquet(f"{folder}/rows")
    # equal sets are one, which a text with that set stands for
    rows.filter("digest is not null").groupBy("digest").agg(
        F.min("node").alias("node"), F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"),
        F.first("classes").alias("classes"), F.first("prefix").alias("prefix")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    placed = sets.select("node", "n_shingles", F.posexplode("prefix").alias("place", "shingle"))
    placed.select("shingle", "n_shingles", "place", "node").repartition("shingle") \
        .sortWithinPartitions("shingle", "n_shingles", "node") \
        .mapInArrow(_meet, "a binary, b binary, chained boolean") \
        .groupBy("a", "b").agg(F.max("chained").alias("chained")).write.parquet(f"{folder}/pairs")
    first, second = (sets.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                 F.col("classes").alias(f"classes_{side}")) for side in "ab")
    most = F.expr("aggregate(zip_with(classes_a, classes_b, (x, y) -> least(x, y)), 0, (s, x) -> s + x)")
    candidates = spark.read.parquet(f"{folder}/pairs").join(first, "a").join(second, "b") \
        .filter(F.col("chained") | ((100 + ALIKE) * most >= ALIKE * (F.col("n_a") + F.col("n_b")))).select("a", "b")
    groups = connected(candidates, f"{folder}/candidates")
    n_blocks = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).cast("int")
    blocks = groups.join(sets.select("node", "n_shingles"), "node").groupBy("label").agg(n_blocks.alias("blocks"))
    grouped = stored_keys(groups.join(blocks, "label"), "similarity-join")

    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda i: F.struct(F.least(i, "block").alias("i"), F.greatest(i, "block").alias("j")))
    compared = known.withColumn("node", md5).join(grouped, "node") \
        .groupBy("node", "label", "blocks").agg(F.first("text").alias("text")) \
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")) \
        .withColumn("pair", F.explode(pairs))
    in_many_tasks(compared, "label", "pair").groupBy("label", "pair") \
        .applyInPandas(_compare, "a binary, b binary").write.parquet(f"{folder}/links")
    linked = connected(spark.read.parquet(f"{folder}/links"), f"{folder}/components")

    labelled = sets.select("digest", "node", "key").join(linked, "node", "left") \
        .withColumn("label", F.coalesce("label", "node"))
    smallest = labelled.groupBy("label").agg(F.min("key").alias("component_id"))
    labelled.select("digest", "label").join(smallest, "label").select("digest", "component_id") \
        .write.parquet(f"{folder}/found")
    found = rows.select("key", "digest", "n_shingles").join(spark.read.parquet(f"{folder}/found"), "digest", "left")
    return found.select(F.col("key").alias(key), F.col("n_shingles").cast("long").alias("n_shingles"),
                        F.when(F.col("digest").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))
