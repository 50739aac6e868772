"""Mine hard negatives: for an anchor and a positive, the most similar rows of other labels that are not closer.

Every row is a candidate. Rows are dealt over parts by their key, and each
part is a forest of cover trees (see ``cover_tree``), so that no cluster of
like vectors meets in one task. Anchors are sent to every part twice: first to
find their positives, then to find the negatives in the windows that the
positives set. A task keeps one part's trees and reads the anchors as a
stream; the best rows of all parts are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlink.llm.cover_tree import NODE, Search, Tree, build
from rosterlink.session import run_folder

# Components are rounded down to this fraction, which makes scores whole numbers.
STEPS = 256
POSITIVES, NEGATIVES = 5, 5
# A negative's score is at least this percentage of the positive's, and at most all of it.
LEAST_PERCENT = 80
TREE_ROWS = 2048
PART_ROWS = 100_000
# Small tables are still dealt over so many parts, to use the cluster.
SOME_PARTS = 64
QUERIES_AT_ONCE = 256

# A row is either a tree or an anchor.
PLANTED = "part int, tree struct<keys: binary, labels: binary, vectors: binary, nodes: binary>, " \
          "key long, label int, vector binary"
PLANTED_ARROW = pa.schema([
    ("part", pa.int32()), ("tree", pa.struct([(name, pa.binary()) for name in Tree._fields])),
    ("key", pa.int64()), ("label", pa.int32()), ("vector", pa.binary())])


def _matrix(values: list[bytes], kind: str) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    width = max(np.dtype(kind).itemsize, *map(len, values))
    data = b"".join(value.ljust(width, b"\0") for value in values)
    return np.frombuffer(data, kind).reshape(len(values), -1).astype(float)


def _clean(kind: str):
    """Vectors as bytes of whole numbers, without rows that lack a component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            values = lists.flatten()
            missing = np.asarray(values.is_null())
            numbers = np.floor(np.asarray(values.fill_null(0)).astype(kind) * STEPS)
            missing |= ~np.isfinite(numbers)
            ends = np.cumsum(np.concatenate([[0], np.asarray(lists.value_lengths())]))
            bad = np.diff(np.concatenate([[0], np.cumsum(missing)])[ends]) > 0
            data = numbers.tobytes()
            size = numbers.itemsize
            vectors = [data[a * size:b * size] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            cleaned = pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), pa.array(vectors, pa.binary())],
                                                 names=["key", "label", "anchor", "vector"])
            yield cleaned.filter(pa.array(~bad))

    return run


def _plant(kind: str):
    """Trees of some thousand rows each, and the anchors; of rows with the same key, the first counts."""

    def planted_rows(table: pa.Table) -> pa.RecordBatch:
        keys, labels = (np.asarray(table.column(name)) for name in ("key", "label"))
        tree = build(keys, labels, _matrix(table.column("vector").to_pylist(), kind))
        part = table.column("part")[0].as_py()
        planted = {"keys": tree.keys.tobytes(), "labels": tree.labels.tobytes(),
                   "vectors": tree.vectors.astype(kind).tobytes(), "nodes": tree.nodes.tobytes()}
        anchors = table.filter(table.column("anchor")).select(["key", "label", "vector"])
        return pa.RecordBatch.from_pylist([{"part": part, "tree": planted}, *anchors.to_pylist()], PLANTED_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, last = None, None
        for batch in batches:
            keys = np.asarray(batch.column(1))
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            if last is not None and len(keys):
                new[0] = keys[0] != last
            last = keys[-1] if len(keys) else last
            rows = pa.Table.from_batches([batch.filter(pa.array(new))])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            while len(waiting) > TREE_ROWS:
                yield planted_rows(waiting.slice(0, TREE_ROWS))
                waiting = waiting.slice(TREE_ROWS)
        if waiting is not None and len(waiting):
            yield planted_rows(waiting)

    return run


def _search(kind: str, negatives: bool):
    """Search each part's trees for the anchors that follow them."""

    def answer(trees: list[Tree], rows: pa.RecordBatch) -> pa.RecordBatch:
        keys, labels = (np.asarray(rows.column(name)) for name in ("key", "label"))
        vectors = _matrix(rows.column("vector").to_pylist(), kind)
        width = max(vectors.shape[1], *(tree.vectors.shape[1] for tree in trees))
        vectors = np.pad(vectors, [(0, 0), (0, width - vectors.shape[1])])
        trees = [t if t.vectors.shape[1] == width else
                 t._replace(vectors=np.pad(t.vectors, [(0, 0), (0, width - t.vectors.shape[1])])) for t in trees]
        positive, score = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        if negatives:
            positives = rows.column("positives")
            each = np.repeat(np.arange(len(keys)), np.asarray(positives.value_lengths()))
            positive, score = (np.asarray(positives.flatten().field(name)) for name in ("key", "score"))
            keys, labels, vectors = keys[each], labels[each], vectors[each]
            search = Search(keys, labels, vectors, NEGATIVES, False, -(-LEAST_PERCENT * score // 100), score)
        else:
            search = Search(keys, labels, vectors, POSITIVES, True)
        search.run(trees)
        row, rank = np.nonzero(np.isfinite(search.scores))
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (keys[row], positive[row], score[row], search.found[row, rank],
                                   search.scores[row, rank].astype(np.int64))],
            names=["anchor", "positive", "positive_score", "other", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, part, planted = [], None, False
        for batch in batches:
            parts, is_tree = np.asarray(batch.column("part")), np.asarray(batch.column("tree").is_valid())
            at = 0
            while at < len(parts):
                if is_tree[at]:
                    if parts[at] != part or not planted:
                        trees, part, planted = [], parts[at], True
                    tree = batch.column("tree")[at].as_py()
                    keys = np.frombuffer(tree["keys"], "<i8")
                    trees.append(Tree(keys, np.frombuffer(tree["labels"], "<i4"),
                                      np.frombuffer(tree["vectors"], kind).astype(float).reshape(len(keys), -1),
                                      np.frombuffer(tree["nodes"], NODE)))
                    at += 1
                    continue
                end = at + 1
                while end < len(parts) and end - at < QUERIES_AT_ONCE and parts[end] == parts[at] and not is_tree[end]:
                    end += 1
                if parts[at] == part:  # parts without rows have no trees
                    yield answer(trees, batch.slice(at, end - at))
                at = end

    return run


def hard_negatives(rows: DataFrame, key: str, vector: str, label: str, anchor: Column) -> DataFrame:
    """``anchor, positive, rank, negative, positive_score, negative_score``, for the rows that ``anchor`` selects.

    A score is the inner product of two vectors of whole numbers, the
    components in steps of 1/256. An anchor's positives are the best five
    other rows of its label. For each, the negatives are the best five rows
    of other labels with 80 to 100 percent of the positive's score. Of equal
    scores the smaller key comes first.

    Keys and labels are whole numbers. Rows without a key or label, or with a
    missing or infinite component, take no part, and of rows with the same
    key one does. Shorter vectors end in zeros.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "hard-negatives")
    kind = "<f4" if rows.schema[vector].dataType.elementType == T.FloatType() else "<f8"
    n_rows = rows.count()
    n_parts = max(-(-n_rows // PART_ROWS), min(SOME_PARTS, -(-n_rows // TREE_ROWS)), 1)
    cleaned = rows.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()) \
        .select(F.col(key).cast("long").alias("key"), F.col(label).cast("int").alias("label"),
                F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(vector).alias("vector")) \
        .mapInArrow(_clean(kind), "key long, label int, anchor boolean, vector binary")
    part = F.pmod(F.xxhash64("key"), F.lit(n_parts)).cast("int")
    cleaned.select(part.alias("part"), "key", "label", "anchor", "vector") \
        .repartitionById(n_parts, F.col("part")).sortWithinPartitions("key", "label", "vector") \
        .mapInArrow(_plant(kind), PLANTED).write.parquet(f"{folder}/trees")
    stored = spark.read.schema(PLANTED).parquet(f"{folder}/trees")
    trees, anchors = stored.filter("tree is not null"), stored.filter("tree is null").drop("part", "tree")

    def best(queries: DataFrame, negatives: bool, count: int) -> DataFrame:
        """The best rows over all parts for each query."""
        everywhere = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
        found = trees.select("part", "tree").unionByName(everywhere, allowMissingColumns=True) \
            .repartitionById(n_parts, F.col("part")).sortWithinPartitions("part", F.col("tree").isNull()) \
            .mapInArrow(_search(kind, negatives), "anchor long, positive long, positive_score long, other long, score long")
        order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "other")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    positives = best(anchors, False, POSITIVES).groupBy(F.col("anchor").alias("key")) \
        .agg(F.collect_list(F.struct(F.col("other").alias("key"), "score")).alias("positives"))
    anchors.join(positives, "key").write.parquet(f"{folder}/windows")
    return best(spark.read.parquet(f"{folder}/windows"), True, NEGATIVES).select(
        "anchor", "positive", "rank", F.col("other").alias("negative"), "positive_score",
        F.col("score").alias("negative_score"))
