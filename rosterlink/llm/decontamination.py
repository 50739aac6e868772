"""Find test-set passages in training text with a distributed positional inverted index.

``build_index`` reads every text once and stores, for each bounded segment of
texts, its sorted distinct terms and the positions of each term. A segment is
one row, so the index is spread over the cluster by text and a common term is
never gathered in one place. ``find_phrases`` then looks phrases up in every
segment: it starts from the positions of a phrase's rarest term there,
shifts them by the term's offset, and keeps those that the other terms'
positions confirm, rarest first. With ``slop`` 0 the matches are exact; with
more, each word may stand up to that many words from its place.

Words are runs of letters (ASCII letters in lower case), digits and
non-ASCII characters. They are compared by 64-bit hashes; a false match
needs every word of a phrase to collide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlink.llm.arrow_text import hash_words, letters_and_digits, spans, text_bytes
from rosterlink.llm.joins import stored_keys
from rosterlink.session import run_folder

SEGMENT_WORDS = 1_000_000
QUERY_WORDS = 1_000_000
CANDIDATES = 2_000_000
MAX_SLOP = 32
# Free positions between texts, so that no phrase runs from one into the next.
GAP = 2 * MAX_SLOP + 1
ROW_GROUP_BYTES = 16 << 20

TEXT_KEY = "__text_key"


def _segment(base: int, keys: list[pa.Array], counts: np.ndarray, hashes: np.ndarray,
             key_type: pa.DataType) -> pa.RecordBatch:
    """One index row from the word hashes of some texts and their word counts."""
    first = np.cumsum(counts + GAP) - counts
    position = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(len(hashes))
    order = np.argsort(hashes, kind="stable")
    terms, start = np.unique(hashes[order], return_index=True)
    values = pa.chunked_array(keys, key_type).combine_chunks()
    one = np.array([0, len(counts)], np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array([base], pa.int64()), pa.ListArray.from_arrays(one, values),
         pa.ListArray.from_arrays(one, pa.array(counts)),
         *(pa.array([x.tobytes()], pa.binary())
           for x in (terms, start.astype(np.uint32), position[order].astype(np.uint32)))],
        names=["base", "keys", "n_words", "terms", "starts", "positions"])


def build_index(texts: DataFrame, key: str, path: str, text: str = "text") -> DataFrame:
    """Store the index of a text column and return it; ``key`` names each text's id column.

    Keys may be null or repeat; every row is its own text. A null text has no
    words. A segment holds about a million words, or one longer text.
    """
    key_type = texts.schema[key].dataType

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = letters_and_digits()
        base = TaskContext.get().partitionId() << 33
        keys, counts, hashes, size, arrow_type = [], [], [], 0, None
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            arrow_type = batch.column(0).type
            for i, j in spans(bounds):
                words, before = hash_words(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i],
                                           alphabet)
                keys.append(batch.column(0).slice(i, j - i))
                counts.append(np.diff(before))
                hashes.append(words)
                size += len(words)
                if size >= SEGMENT_WORDS:
                    row = _segment(base, keys, np.concatenate(counts), np.concatenate(hashes),
                                   arrow_type)
                    base += sum(map(len, keys))
                    keys, counts, hashes, size = [], [], [], 0
                    yield row
        if keys:
            yield _segment(base, keys, np.concatenate(counts), np.concatenate(hashes), arrow_type)

    schema = T.StructType([
        T.StructField("base", T.LongType()), T.StructField("keys", T.ArrayType(key_type)),
        T.StructField("n_words", T.ArrayType(T.LongType())), T.StructField("terms", T.BinaryType()),
        T.StructField("starts", T.BinaryType()), T.StructField("positions", T.BinaryType())])
    (texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
     .mapInArrow(index, schema).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path))
    return texts.sparkSession.read.schema(schema).parquet(path)


class Queries:
    """Phrases to look up: each item's windows of ``window`` words, or all its words if fewer."""

    def __init__(self, ids: list, texts: list, window: int):
        data, bounds = text_bytes(pa.array(texts, pa.string()))
        self.words, before = hash_words(data, bounds, letters_and_digits())
        self.ids = ids
        count = np.diff(before)
        windows = np.where(count > 0, np.maximum(count - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(ids)), windows)
        step = np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.start = before[:-1][self.item] + step
        self.length = np.minimum(count[self.item], window)


def query_blocks(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[Queries]:
    """The phrases of all items, read in blocks of about a million words each."""
    ids, texts, size = [], [], 0
    rows = items.select(F.col(item_id).cast("string"), F.col(text).cast("string"))
    for name, value in rows.toLocalIterator():
        ids.append(name)
        texts.append(value)
        size += len(value or "") // 4 + 1
        if size >= QUERY_WORDS:
            yield Queries(ids, texts, window)
            ids, texts, size = [], [], 0
    if ids:
        yield Queries(ids, texts, window)


def _matches(queries: Queries, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray,
             slop: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(window, position of its first word) for all matches in one segment."""
    ends = np.append(starts[1:], len(positions))
    term = np.searchsorted(terms, queries.words)
    term[term == len(terms)] = 0
    known = terms[term] == queries.words
    absent = np.concatenate([[0], np.cumsum(~known)])
    whole = np.flatnonzero(absent[queries.start + queries.length] == absent[queries.start])
    if not len(whole):
        return
    places = np.repeat(np.arange(len(terms), dtype=np.int64) << 32, ends - starts) | positions
    offset = np.minimum(np.arange(queries.length.max()), queries.length[whole][:, None] - 1)
    used = term[queries.start[whole][:, None] + offset]
    order = np.argsort((ends - starts)[used], axis=1, kind="stable")
    used, offset = np.take_along_axis(used, order, 1), np.take_along_axis(offset, order, 1)
    rarest = used[:, 0]
    postings = ends[rarest] - starts[rarest]
    block = np.cumsum(postings) // CANDIDATES
    for b in np.unique(block):
        mine = np.flatnonzero(block == b)
        window = np.repeat(mine, postings[mine])
        within = np.arange(len(window)) - np.repeat(np.cumsum(postings[mine]) - postings[mine],
                                                    postings[mine])
        at = positions[starts[rarest[window]] + within] - offset[window, 0]
        for k in range(1, used.shape[1]):
            wanted = (used[window, k] << 32) + at + offset[window, k]
            found = np.searchsorted(places, wanted - slop)
            near = places[np.minimum(found, len(places) - 1)]
            keep = (found < len(places)) & (near <= wanted + slop)
            window, at = window[keep], at[keep]
        yield whole[window], at


def find_phrases(index: DataFrame, queries: Queries, slop: int = 0) -> DataFrame:
    """``__text_key, item, first, last``: runs of words in the texts covered by an item's phrases.

    ``first`` and ``last`` count words from the text's start. Overlapping
    matches of one item are one run.
    """
    if not 0 <= slop <= MAX_SLOP:
        raise ValueError(f"slop must be from 0 to {MAX_SLOP}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                base, count = batch.column(0)[row].as_py(), batch.column(1)[row].values.to_numpy()
                terms, starts, positions = (
                    np.frombuffer(batch.column(c)[row].as_buffer(), kind)
                    for c, kind in ((2, np.uint64), (3, np.uint32), (4, np.uint32)))
                if not len(terms):
                    continue
                first_word = np.cumsum(count + GAP) - count
                for window, at in _matches(queries, terms, starts.astype(np.int64),
                                           positions.astype(np.int64), slop):
                    text = np.searchsorted(first_word, at + slop, "right") - 1
                    item, length = queries.item[window], queries.length[window]
                    order = np.lexsort((at, item, text))
                    text, item, at, length = text[order], item[order], at[order], length[order]
                    opens = np.ones(len(at), bool)
                    opens[1:] = ((text[1:] != text[:-1]) | (item[1:] != item[:-1])
                                 | (at[1:] > at[:-1] + length[:-1]))
                    closes = np.append(opens[1:], True)[:len(opens)]
                    start = at[opens] - first_word[text[opens]]
                    end = at[closes] + length[closes] - 1 - first_word[text[closes]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(base + text[opens]),
                         pa.array([queries.ids[i] for i in item[opens]], pa.string()),
                         pa.array(np.maximum(start, 0)),
                         pa.array(np.minimum(end, count[text[opens]] - 1))],
                        names=[TEXT_KEY, "item", "first", "last"])

    return index.select("base", "n_words", "terms", "starts", "positions").mapInArrow(
        search, f"{TEXT_KEY} long, item string, first long, last long")


def _covered(runs) -> F.Column:
    """How many words a sorted array of (first, last) runs covers."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("upto"))
    return F.aggregate(runs, start, lambda s, r: F.struct(
        (s["n"] + F.greatest(F.lit(0), r["last"] - F.greatest(s["upto"] + 1, r["first"]) + 1))
        .alias("n"), F.greatest(s["upto"], r["last"]).alias("upto")), lambda s: s["n"])


def contamination(texts: DataFrame, key: str, items: DataFrame, item_id: str = "item_id",
                  text: str = "text", item_text: str = "text", window: int = 10,
                  slop: int = 0) -> DataFrame:
    """How much of each text stands in a test set.

    Returns one row per input row, repeated and null keys included: the key,
    ``n_words``, ``n_hit`` (words inside an occurrence of any item's window of
    ``window`` words), ``n_items`` (distinct items with such windows),
    ``items_sha256`` (of their ids, sorted as text and joined by commas) and
    ``contaminated``. Items without words find nothing; an item without an id
    marks words but is not listed. Other columns are ignored.
    """
    folder = run_folder(texts.sparkSession, "decontamination")
    index = build_index(texts, key, f"{folder}/index", text)
    hits = None
    for queries in query_blocks(items, item_id, item_text, window):
        found = find_phrases(index, queries, slop)
        hits = found if hits is None else hits.unionByName(found)
    every = index.select(F.col("base"), F.posexplode(F.arrays_zip("keys", "n_words"))) \
        .select((F.col("base") + F.col("pos")).alias(TEXT_KEY), F.col("col.keys").alias(key),
                F.col("col.n_words").alias("n_words"))
    if hits is None:
        hits = texts.sparkSession.createDataFrame(
            [], f"{TEXT_KEY} long, item string, first long, last long")
    by_text = hits.groupBy(TEXT_KEY).agg(
        F.array_sort(F.collect_set(F.struct("first", "last"))).alias("runs"),
        F.array_sort(F.collect_set("item")).alias("items"))
    none = F.array().cast("array<string>")
    found = F.coalesce("items", none)
    n_hit = F.coalesce(_covered(F.col("runs")), F.lit(0).cast("long"))
    return every.join(by_text, TEXT_KEY, "left").select(
        key, "n_words", n_hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def drop_contaminated(texts: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows whose text holds no passage of a test set, with all their columns."""
    digest = F.unhex(F.md5(F.col(text).cast("string")))
    keyed = texts.select(digest.alias("__digest"), F.col(text).alias("__text"))
    report = contamination(keyed, "__digest", items, text="__text", **options)
    found = stored_keys(report.filter("contaminated").select("__digest").distinct(), "decontamination")
    return texts.join(found, digest == found["__digest"], "left_anti")
