import hashlib
import re

from rosterlink.llm import decontamination
from tests.llm.rows import odd_documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(1, "Alpha, BETA gamma."), (2, prose(25, 9)), (3, None), (4, "..."), (None, "only hit"), (2, "Zulu"), (11, "É one")]


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window=10):
    said, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for i in range(max(1, len(item) - window + 1) if item else 0):
            part = item[i:i + window]
            for at in range(len(said) - len(part) + 1):
                if said[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found |= {str(name)} if name is not None else set()
    return len(said), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_equals_brute_force(spark):
    passage = prose(25, 9).split()
    extra = ["alpha beta GAMMA alpha-beta gamma", "x " + " ".join(passage[3:18]) + " y", " ".join(passage[:9]),
             "only hit, zulu", "é one É ONE", "alpha beta", "gamma"]
    documents = odd_documents(spark).select("doc_id", "text", "digest").union(
        spark.createDataFrame([(100 + i, t, "x") for i, t in enumerate(extra)], "doc_id long, text string, d string"))
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = decontamination.contamination(documents, "doc_id", items).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        str((r.doc_id, *expected(r.text, ITEMS))) for r in documents.collect())


def test_words_near_their_place(spark):
    items = spark.createDataFrame([(1, "one two three four")], "item_id int, text string")
    documents = spark.createDataFrame([(1, "one two so three four"), (2, "one two so so so three four"), (3, "four three")],
                                      "doc_id int, text string")
    near = decontamination.contamination(documents, "doc_id", items, slop=1).collect()
    assert {r.doc_id: r.contaminated for r in near} == {1: True, 2: False, 3: False}
    exact = decontamination.contamination(documents, "doc_id", items).filter("contaminated")
    assert exact.count() == 0


def test_empty_tables(spark):
    documents, items = odd_documents(spark), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.contamination(documents.limit(0), "doc_id", items).count() == 0
    assert decontamination.contamination(documents, "doc_id", items.limit(0)).filter("n_hit > 0").count() == 0


def test_drops_only_contaminated_rows(spark):
    documents = odd_documents(spark)
    items = spark.createDataFrame([(1, "same line same line")], "item_id int, text string")
    kept = decontamination.drop_contaminated(documents, items)
    assert kept.columns == documents.columns
    assert kept.count() == documents.count() - 1
