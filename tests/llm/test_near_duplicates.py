import numpy as np

from rosterlink.llm import near_duplicates
from tests.llm.rows import odd_documents, prose


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {text}


def classes(texts):
    """Connected components of all pairs at least 0.8 alike."""
    sets, of = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if None not in (texts[i], texts[j]) and len(a & b) >= 0.8 * len(a | b):
                of = [of[j] if c == of[i] else c for c in of]
    return {frozenset(i for i, c in enumerate(of) if c == k) for k in of}


def test_equals_brute_force(spark):
    texts = []
    for seed in range(4):
        words = prose(150, seed).split()
        texts.append(" ".join(words))
        for k in range(12):  # copies, copies of copies, and ever more distant ones
            words[(k * 17) % 150] = "changed"
            texts.append(" ".join(words))
    texts += [None, None, "", " ", "", "one two", "one  two", prose(30_000, 7), prose(30_000, 7) + " end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = near_duplicates.near_duplicates(rows, "doc_id").collect()
    groups = {}
    for r in got:
        groups.setdefault(r.class_id, []).append(r)
    assert {frozenset(r.doc_id for r in g) for g in groups.values()} == classes(texts)
    for name, g in groups.items():
        assert [r.doc_id for r in g if r.kept] == [name] and {r.class_size for r in g} == {len(g)}


def test_repeated_passages_do_not_hide_near_duplicates(spark):
    texts = []
    for seed in range(12):
        text = prose(104, 100 + seed)
        texts += [text, " ".join([text, *[prose(20, 200 + seed)] * 50])]
    assert classes(texts) == {frozenset([i, i + 1]) for i in range(0, 24, 2)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(rows, "doc_id").collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(24)}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1000)
    words = prose(100, 3).split()
    texts = [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in range(90)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(rows, "doc_id")
    assert {r.class_size for r in got.collect()} == {90}


def test_one_row_of_each_class_stays(spark):
    documents = odd_documents(spark)
    kept = near_duplicates.drop_near_duplicates(documents, "doc_id")
    assert kept.columns == documents.columns
    assert kept.count() == documents.count() - 1
    assert near_duplicates.near_duplicates(documents, "doc_id").count() == documents.count()
    assert near_duplicates.near_duplicates(documents.limit(0), "doc_id").count() == 0


def test_registers_agree_with_probability_jaccard():
    rng = np.random.default_rng(5)
    elements = rng.integers(1, 2**63, 300).astype(np.uint64)
    one, other = rng.uniform(0.5, 4, 300), rng.uniform(0.5, 4, 300)
    expected = sum(1 / np.maximum(one / a, other / b).sum() for a, b in zip(one, other, strict=True))
    agree = (near_duplicates.signature(elements, one, 20_000) == near_duplicates.signature(elements, other, 20_000)).mean()
    assert abs(agree - expected) < 0.02
