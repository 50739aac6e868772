import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterlink.llm import packing, token_counts
from rosterlink.llm.tokens import Encoder, read_ranks
from tests.llm.rows import ODD_TEXTS, odd_documents

ENCODER = Encoder(read_ranks())
TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
TOKENIZER.encode_special_tokens = True


def ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from(list(" \n\t\r 　ab1'!é漢s<|>\x1c")), max_size=12))
def test_ids_equal_the_tokenizers_library(text):
    assert np.frombuffer(ENCODER.ids(text), "<u4").tolist() == ids(text)


def test_packing_round_trip(spark):
    documents = odd_documents(spark).drop("doc_id").withColumn("doc_id", F.col("row")).repartition(3)
    pieces = packing.pack(documents, "doc_id").collect()
    of_text, of_sequence = {}, {}
    for p in pieces:
        of_text.setdefault(p.doc_id, []).append(p)
        of_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(ODD_TEXTS):
        parts = sorted(of_text[i], key=lambda p: p.start)
        joined = np.frombuffer(b"".join(bytes(p.ids) for p in parts), "<u4").tolist()
        assert joined == [*ids(text), 0]
        assert [p.start for p in parts] == list(np.cumsum([0, *(p.length for p in parts)])[:-1])
        assert {p.text_tokens for p in parts} == {len(joined)}
    partial = 0
    for parts in of_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == list(np.cumsum([0, *(p.length for p in parts)])[:-1])
        partial += sum(p.length for p in parts) != parts[0].context_size
    assert partial <= 3
    steps = {}
    for parts in of_sequence.values():
        steps[parts[0].step_group] = steps.get(parts[0].step_group, 0) + parts[0].context_size
    assert max(steps.values()) <= packing.STEP_WINDOWS * max(packing.CONTEXT_SIZES)


def test_packing_keeps_odd_keys_and_empty_tables(spark):
    documents = odd_documents(spark)
    total = packing.pack(documents, "doc_id").agg(F.sum("length")).first()[0]
    assert total == sum(len(ids(t)) + 1 for t in ODD_TEXTS)
    assert packing.pack(documents.limit(0), "doc_id").count() == 0


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_lines_add_up_to_whole_texts(spark, rule):
    documents = odd_documents(spark).drop("doc_id").withColumn("doc_id", F.col("row"))
    rows = token_counts.token_counts(documents, "doc_id", rule=rule).collect()
    for i, text in enumerate(ODD_TEXTS):
        mine = [r for r in rows if r.doc_id == i]
        assert sum(r.n_tokens for r in mine) == len(ids(text))
        assert "".join((text or "")[r.first_char:r.first_char + r.n_chars] for r in mine) == (text or "")


def test_crossing_tokens_follow_the_rule(spark):
    # " characters" is one token that crosses the boundaries
    rows = spark.createDataFrame([(1, "two characters", [4, None, 99, 12])], "k int, text string, at array<long>")
    counts = {rule: [r.n_tokens for r in token_counts.token_counts(rows, "k", sections="at", rule=rule).collect()]
              for rule in token_counts.RULES}
    assert counts == {"first": [2, 0, 0], "last": [1, 0, 1], "largest": [1, 1, 0]}


def test_checksums_are_of_little_endian_ids(spark):
    row = packing.pack(spark.createDataFrame([(1, "two words")], "k int, text string"), "k") \
        .select(F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(np.array([*ids("two words"), 0], "<u4").tobytes())
