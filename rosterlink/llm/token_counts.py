"""Token counts of a text's fields or sections, from one encoding of the whole text.

Encoding sections one by one gives other tokens than training sees. So each
text is encoded once, its tokens' spans are joined to the sections' spans,
and a token that crosses a boundary goes to one section by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlink.llm.tokens import Encoder, read_ranks

RULES = ("first", "last", "largest")
BATCH_SECTIONS = 50_000
LINE_FEED = 10


def count_by_section(ids: np.ndarray, token_bytes: np.ndarray, starts: np.ndarray,
                     rule: str) -> np.ndarray:
    """Tokens per section; ``starts`` are the sections' first bytes, ascending from 0.

    A crossing token belongs to the section of its first byte, of its last
    byte, or of most of its bytes (the earliest of equals).
    """
    ends = np.cumsum(token_bytes[ids])
    begins = ends - token_bytes[ids]
    first = np.searchsorted(starts, begins, "right") - 1
    if rule == "first":
        return np.bincount(first, minlength=len(starts))
    last = np.searchsorted(starts, ends - 1, "right") - 1
    if rule == "last":
        return np.bincount(last, minlength=len(starts))
    for i in np.flatnonzero(first != last):
        inner = starts[first[i] + 1:last[i] + 1]
        share = np.diff(np.concatenate([[begins[i]], inner, [ends[i]]]))
        first[i] += int(np.argmax(share))
    return np.bincount(first, minlength=len(starts))


def token_counts(texts: DataFrame, key: str, text: str = "text", sections: str | None = None,
                 rule: str = "first", tokenizer_file: str | None = None) -> DataFrame:
    """``key, section, first_char, n_chars, n_tokens``: one row per section of every text.

    ``sections`` names an array column with the characters at which sections
    start, ascending; section 0 always starts at 0, and starts outside the
    text, repeated or null are passed over. Without it every line is a
    section and owns its line feed. The counts of a text's sections add up
    to its tokens. A null or empty text is one section without tokens. Keys
    may be null or repeat; every row is counted. Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = read_ranks(tokenizer_file)
    starts = F.lit(None) if sections is None else F.col(sections)
    schema = T.StructType([T.StructField(key, texts.schema[key].dataType),
                           *(T.StructField(n, T.LongType())
                             for n in ("section", "first_char", "n_chars", "n_tokens"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            token_bytes[i] = len(token.encode() if isinstance(token, str) else token)
        for batch in batches:
            rows, found, size = [], [], 0
            for i in range(batch.num_rows):
                value, given = batch.column(1)[i].as_py() or "", batch.column(2)[i].as_py()
                data = np.frombuffer(value.encode(), np.uint8)
                char_at = np.flatnonzero((data & 0xC0) != 0x80)  # where each character begins
                if given is None:
                    begin = np.flatnonzero(data == LINE_FEED) + 1
                    begin = np.concatenate([[0], begin[begin < len(data)]])
                else:
                    inner = sorted({c for c in given if c is not None and 0 < c < len(char_at)})
                    begin = np.concatenate([[0], char_at[inner]]).astype(np.int64)
                ids = np.frombuffer(encoder.ids(value), "<u4")
                chars = np.searchsorted(char_at, begin)
                found.append(np.stack([np.arange(len(begin)), chars,
                                       np.diff(chars, append=len(char_at)),
                                       count_by_section(ids, token_bytes, begin, rule)]))
                rows.append(np.full(len(begin), i))
                size += len(begin)
                if size >= BATCH_SECTIONS or i == batch.num_rows - 1:
                    keys = batch.column(0).take(pa.array(np.concatenate(rows)))
                    yield pa.RecordBatch.from_arrays(
                        [keys, *map(pa.array, np.concatenate(found, axis=1))],
                        names=schema.fieldNames())
                    rows, found, size = [], [], 0

    return texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                        starts.cast("array<long>").alias("starts")).mapInArrow(run, schema)
