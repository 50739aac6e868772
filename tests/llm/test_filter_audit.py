from itertools import permutations

import duckdb
import pytest

from rosterlink.llm import filter_audit, jobs
from rosterlink.sources.tables import table_path
from tests.llm.rows import ODD_TEXTS, prose
from tests.reference import compare, data_root


def audit(rows, labels):
    """All orders and steps by their definition, text by text."""
    smallest = {}
    for key, _, text in rows:
        if key is not None:
            smallest[text or ""] = min(key, smallest.get(text or "", key))
    fails, result = [], {}
    for key, part, text in rows:
        text = text or ""
        words = [w for w in text.translate(str.maketrans(dict.fromkeys("\t\n\x0b\x0c\r", " "))).split(" ") if w]
        fails.append((part or "", labels.get(key, (0, 0)), {f for f, failing in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": bool(set(text) & set("#$%&*|")),
            "E": key is not None and key > smallest[text]}.items() if failing}))
    for part in {p for p, _, _ in fails}:
        mine, shapley = [x[1:] for x in fails if x[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            for i, f in enumerate(order):
                left = [x for x in mine if not x[1] & set(order[:i])]
                removed = [x for x in left if f in x[1]]
                shapley[f] += len(removed)
                result[part, "".join(order), i + 1] = [
                    len(left) - len(removed), len(removed), sum(f in x[1] for x in mine) - len(removed),
                    sum(x[1] == {f} for x in mine), sum(x[0][0] == 1 for x in removed), sum(x[0][1] == 1 for x in removed)]
        for (p, order, step), counts in result.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return result


@pytest.fixture(scope="module")
def rows():
    # made-up texts; the smallest key of a copied text comes in an early, a middle or the last file
    texts = [*ODD_TEXTS, prose(60, 5), prose(60, 5).upper(), prose(60, 6) + " #", "word " * 60]
    parts = ["web", None, "books", ""]
    return [(k, parts[k % 4], texts[(k * 7) % len(texts)]) for k in range(90, -1, -1)] + [
        (None, "web", "word"), (None, "web", "word"), (3, "web", texts[21 % len(texts)]), (2**60 + 1, "web", "big"), (2**60, "web", "big")]


@pytest.mark.parametrize("per_shard", [10_000, 5])
def test_equals_the_definition(spark, scratch, monkeypatch, rows, per_shard):
    monkeypatch.setattr(filter_audit, "TEXTS_PER_SHARD", per_shard)
    monkeypatch.setattr(filter_audit, "MICRO_BATCHES", 3)
    documents = spark.createDataFrame(
        [(*r, "x", 1, 2) for r in rows], "doc_id long, source string, text string, digest string, mask int, n int")
    for i, share in enumerate(documents.coalesce(1).randomSplit([1.0] * 7, seed=1)):
        share.coalesce(1).write.mode("append").parquet(f"{scratch}/documents")
    labels = {k: (k % 2, k % 3 - 1) for k in range(0, 90, 2)}
    marked = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (4, None, None)],
                                   "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(f"{scratch}/documents", documents.schema, marked)
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in got.collect()}
    assert found == audit(rows, labels)


def test_no_rows(spark, scratch):
    documents = spark.createDataFrame([], "doc_id long, source string, text string")
    documents.write.parquet(f"{scratch}/documents")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(f"{scratch}/documents", documents.schema, labels).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_reference_sql(spark, scale):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_root(scale), name)}')")
    assert compare(jobs.filter_order_audit(spark, data_root(scale)), con, jobs.FILTER_ORDER_AUDIT_SQL) is None
