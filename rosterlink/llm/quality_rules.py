"""Keep texts that read more like trusted text than like the raw corpus.

Every text gets counted rules (too few words, too much repetition) and a
log-likelihood ratio: the mean, over its hashed character n-grams, of how
much likelier each is in trusted text than in the whole corpus. Both n-gram
distributions are counted over all their texts. The ratio is summed in whole
numbers, so a text gets the same verdict wherever and beside whatever it runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlink.llm.arrow_text import hash_words, spans, split_on_white_space, text_bytes, windows

GRAM_BYTES = 4
BUCKET_BITS = 16
SMOOTHING = 1.0
# Parts of a whole number that one unit of log-likelihood is counted in.
UNIT = 1 << 20
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A text may be this much less likely, per n-gram, under trusted text than under the corpus.
MIN_RATIO = -0.5


def _grams(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte."""
    count = max(0, len(data) - GRAM_BYTES + 1)
    gram = np.zeros(count, np.uint32)
    for i in range(GRAM_BYTES):
        gram = gram << np.uint32(8) | data[i:i + count]
    return (gram * np.uint32(2_654_435_761)) >> np.uint32(32 - BUCKET_BITS)


def _gram_counts(texts: DataFrame, text: str) -> DataFrame:
    """``bucket, n`` over all n-grams of all texts; each task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            for i, j in spans(bounds):
                gram = _grams(data[bounds[i]:bounds[j]])
                total += np.bincount(gram, minlength=len(total))
                # n-grams that reach into the next text don't count
                inner = bounds[i + 1:j] - bounds[i]
                across = np.unique((inner[:, None] - np.arange(1, GRAM_BYTES)).ravel())
                across = across[(across >= 0) & (across < len(gram))]
                total -= np.bincount(gram[across], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])],
                                         names=["bucket", "n"])

    return texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n"))


def fit(corpus: DataFrame, trusted: DataFrame, text: str = "text") -> np.ndarray:
    """The log-likelihood ratio of every n-gram bucket, in whole numbers of ``UNIT``.

    The table has one entry per bucket, whatever the corpus. Without any
    trusted text all ratios are 0.
    """
    both = _gram_counts(corpus, text).select("bucket", F.col("n").alias("raw"), F.lit(0).alias("good")) \
        .unionByName(_gram_counts(trusted, text).select("bucket", F.lit(0).alias("raw"),
                                                        F.col("n").alias("good"))) \
        .groupBy("bucket").agg(F.sum("raw"), F.sum("good"))
    raw, good = np.zeros((2, 1 << BUCKET_BITS))
    for bucket, n_raw, n_good in both.collect():
        raw[bucket], good[bucket] = n_raw, n_good
    if not good.any():
        return np.zeros(len(raw), np.int64)
    share = [(n + SMOOTHING) / (n.sum() + SMOOTHING * len(n)) for n in (good, raw)]
    return np.round(UNIT * np.log(share[0] / share[1])).astype(np.int64)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _repeated_words(words: np.ndarray) -> int:
    """Words inside windows that occur more than once among these words."""
    window = windows(words, REPEAT_WINDOW)
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    if not same.any():
        return 0
    again = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(words), bool)
    for i in range(REPEAT_WINDOW):
        covered[again + i] = True
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(texts: DataFrame, key: str, table: np.ndarray, text: str = "text") -> DataFrame:
    """The key and the measures of every text, a row for each input row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``ratio``, the mean log-likelihood ratio (0 for a
    text shorter than an n-gram). Words are runs of anything but ASCII white
    space; a null text has none. Other columns are ignored.
    """
    counted = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = T.StructType([T.StructField(key, texts.schema[key].dataType),
                           *(T.StructField(n, T.LongType()) for n in counted),
                           T.StructField("ratio", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = split_on_white_space()
        is_symbol = np.zeros(256, bool)
        is_symbol[list(SYMBOLS)] = True
        starts_char = (np.arange(256) & 0xC0) != 0x80
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            for i, j in spans(bounds):
                part, at = data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
                words, before = hash_words(part, at, alphabet)
                total = np.concatenate([[0], np.cumsum(table[_grams(part)])])
                grams = np.maximum(np.diff(at) - GRAM_BYTES + 1, 0)
                ratio = (total[np.minimum(at[:-1] + grams, len(total) - 1)]
                         - total[np.minimum(at[:-1], len(total) - 1)])
                columns = [np.diff(before), _sums((starts_char & alphabet.is_word)[part], at),
                           _sums(is_symbol[part], at),
                           [_repeated_lines(part[a:b].tobytes())
                            for a, b in zip(at[:-1], at[1:], strict=True)],
                           [_repeated_words(words[a:b])
                            for a, b in zip(before[:-1], before[1:], strict=True)]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), *(pa.array(c, pa.int64()) for c in columns),
                     pa.array(ratio / UNIT / np.maximum(grams, 1))], names=schema.fieldNames())

    return texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")) \
        .mapInArrow(run, schema)


def base_failed() -> Column:
    """Too short, or too much of it said before."""
    repeated = F.lit(100) * F.col("n_repeat_words")
    return (F.col("n_words") < MIN_WORDS) | (repeated > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge(texts: DataFrame, key: str, trusted: DataFrame, text: str = "text",
          min_ratio: float = MIN_RATIO) -> DataFrame:
    """``measure`` of every text with ``base_failed`` and ``kept``.

    ``trusted`` holds the trusted texts, in a column of the same name. A text
    stays if no base rule fails and its ratio is at least ``min_ratio``.
    """
    measured = measure(texts, key, fit(texts, trusted, text), text)
    return measured.withColumn("base_failed", base_failed()) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio))


def keep_good(texts: DataFrame, trusted: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows that ``judge`` keeps, with all their columns."""
    rows = texts.select(F.struct(*texts.columns).alias("row"), F.col(text).alias("text"))
    good = trusted.select(F.col(text).alias("text"))
    return judge(rows, "row", good, "text", **options).filter("kept").select("row.*")
