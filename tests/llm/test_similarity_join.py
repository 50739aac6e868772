import random

import numpy as np
import pyarrow as pa
import pytest

from rosterlink.llm import similarity_join
from tests.llm.rows import ODD_TEXTS, odd_documents, prose


def shingles(text):
    upper_to_lower = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
    words = [w for w in (text or "").translate(upper_to_lower | dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def components(texts):
    """The first text of each text's component, from comparing all pairs."""
    sets, of = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and of[i] != of[j]:
                low, high = sorted((of[i], of[j]))
                of = [low if c == high else c for c in of]
    return of, [len(s) for s in sets]


@pytest.fixture(scope="module")
def texts():
    # made-up texts: chains of ever more changed copies, a passage in many texts, and many short ones
    choose, texts, passage = random.Random(4), [], prose(60, 900)
    for seed in range(6):
        words = prose(120, seed).split()
        for _ in range(25):
            texts.append(" ".join(words))
            if choose.random() < 0.7:
                words[choose.randrange(120)] = choose.choice(["changed", "more", "less"])
            else:
                words = [*words[5:], *prose(choose.randrange(9), choose.randrange(9**9)).split()]
                words += ["end"] * (120 - len(words))
    texts += [f"{passage} {prose(n, 300 + n)}" for n in range(90)]
    texts += [" ".join(choose.choices("ab", k=choose.randrange(9))) for _ in range(80)]
    texts += [t.upper() for t in texts[:3]] + ["One  TWO", "one\ttwo", "one two ", *ODD_TEXTS]
    choose.shuffle(texts)
    return texts


@pytest.mark.parametrize("limits", [{}, {"PAIRED": 3, "BLOCK_SHINGLES": 900, "BLOCK_TEXTS": 15, "COUNTERS": 64}])
def test_equals_comparing_all_pairs(spark, monkeypatch, texts, limits):
    for name, value in limits.items():
        monkeypatch.setattr(similarity_join, name, value)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in similarity_join.similar_texts(rows, "doc_id").collect()}
    expected, sizes = components(texts)
    assert [got[i].component_id for i in range(len(texts))] == expected
    assert [got[i].n_shingles for i in range(len(texts))] == sizes


def test_odd_keys_and_no_rows(spark):
    documents = odd_documents(spark)
    assert similarity_join.similar_texts(documents, "doc_id").count() == documents.count()
    assert similarity_join.similar_texts(documents.limit(0), "doc_id").count() == 0


def test_texts_at_one_shingle_meet_across_batches(spark, monkeypatch, texts):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        test_equals_comparing_all_pairs(spark, monkeypatch, texts[:200], {"PAIRED": 5})
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_long_texts_differ_in_their_hash_classes():
    (_, one), (_, other) = similarity_join.shingle_sets(pa.array([prose(3000, 1), prose(3000, 2)]))
    rows = next(similarity_join._describe(np.zeros(similarity_join.COUNTERS, np.uint8))(iter([pa.RecordBatch.from_arrays(
        [pa.array([1, 2]), pa.array([b"a", b"b"]), pa.array([prose(3000, 1), prose(3000, 2)])], names=["key", "node", "text"])])))
    most = np.minimum(*map(np.array, rows.column("classes").to_pylist())).sum()
    assert (100 + similarity_join.ALIKE) * most < similarity_join.ALIKE * (len(one) + len(other))
