import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlink.llm import cover_tree, hard_negatives


def mined(rows):
    """Hard negatives by scoring every anchor with every row."""
    known = {}
    for key, label, vector in sorted((r for r in rows if None not in r and None not in r[2] and np.isfinite(r[2]).all()),
                                     key=lambda r: (r[0], r[1], np.floor(np.float32(r[2]) * 256).tobytes())):
        known.setdefault(key, (label, np.floor(np.array(vector, np.float32).astype(float) * 256)))
    width = max(len(v) for _, v in known.values())
    vectors = {k: np.pad(v, (0, width - len(v))) for k, (_, v) in known.items()}
    found = set()
    for a in (k for k in known if k % 10 == 0):
        ranked = sorted((-int(vectors[a] @ v), k) for k, v in vectors.items() if k != a)
        for score, p in [x for x in ranked if known[x[1]][0] == known[a][0]][:5]:
            window = [x for x in ranked if known[x[1]][0] != known[a][0] and 80 * -score <= 100 * -x[0] <= 100 * -score]
            found |= {(a, p, i + 1, n, -score, -s) for i, (s, n) in enumerate(window[:5])}
    return found


@pytest.fixture(scope="module")
def rows():
    # made-up vectors: lone ones, a dense cluster, exact copies, tied scores, short, empty and broken ones
    rng = np.random.default_rng(3)
    middle = rng.normal(size=12)
    vectors = [*rng.normal(size=(300, 12)), *(middle + rng.normal(size=(300, 12)) * 0.02), *[middle] * 60,
               *rng.integers(-1, 2, (200, 12)) / 256, rng.normal(size=5), np.zeros(12), np.zeros(0)]
    rows = [(int(k), int(rng.integers(3)), [float(x) for x in v]) for k, v in zip(rng.permutation(len(vectors)), vectors)]
    odd = [(None, 1, [1.0] * 12), (2000, None, [1.0] * 12), (2010, 1, None), (2020, 1, [None] + [1.0] * 11),
           (2030, 1, [float("nan")] * 12), (2040, 1, [float("inf")] * 12), rows[5], (10, 2, [9.0] * 12)]
    return rows + odd


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 0.5) for r in rows], "id long, kind int, v array<float>, part string, score double")


@pytest.mark.parametrize("tree_rows", [2048, 50])
def test_equals_scoring_all_rows(spark, monkeypatch, rows, tree_rows):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    got = hard_negatives.hard_negatives(frame(spark, rows).repartition(3), "id", "v", "kind", F.col("id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == mined(rows)


def test_no_rows(spark):
    assert hard_negatives.hard_negatives(frame(spark, []), "id", "v", "kind", F.lit(True)).count() == 0


def test_nodes_that_cannot_hold_a_result_are_skipped(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([c + rng.normal(size=(100, 8)) * 0.01 for c in rng.normal(size=(20, 8)) * 9])
    keys, labels = np.arange(2000), np.zeros(2000, int)
    tree = cover_tree.build(keys, labels, vectors)
    assert sorted(tree.keys) == list(keys) and (vectors[tree.keys] == tree.vectors).all()
    seen, verify = [], cover_tree.Search._verify
    monkeypatch.setattr(cover_tree.Search, "_verify", lambda self, q, k, *rest: (seen.append(len(k)), verify(self, q, k, *rest)))
    search = cover_tree.Search(keys[:1], labels[:1], vectors[:1], 5, True)
    search.run([tree])
    scores = vectors @ vectors[0]
    scores[0] = -np.inf
    assert list(search.found[0]) == list(np.argsort(-scores)[:5])
    assert sum(seen) < 500
