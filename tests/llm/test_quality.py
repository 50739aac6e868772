import collections
import re

from pyspark.sql import functions as F

from rosterlink.llm import quality_classifier, quality_rules
from tests.llm.rows import odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def texts(spark):
    """Made-up good and bad texts with labels."""
    good = [(i, prose(60 + i, i), 1) for i in range(60)]
    bad = [(100 + i, re.sub(" ", "### ", prose(60 + i, i)), 0) for i in range(60)]
    return spark.createDataFrame(good + bad, "doc_id long, text string, quality int")


def test_measures_equal_brute_force(spark):
    repeated = spark.createDataFrame([(50, (prose(12, 5) + "\n") * 3), (51, "a " * 30), (52, "#|&")], "k long, text string")
    documents = odd_documents(spark).select("doc_id", "text").union(repeated)
    judged = quality_rules.judge(documents, "doc_id", documents.limit(0)).collect()
    assert sorted(str((r.doc_id, *tuple(r)[1:6])) for r in judged) == sorted(
        str((r.doc_id, *measures(r.text))) for r in documents.collect())
    for r in judged:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept != r.base_failed  # without trusted texts only the counted rules decide


def test_untrusted_style_is_dropped(spark):
    documents = texts(spark)
    kept = quality_rules.keep_good(documents, documents.filter("quality = 1"))
    assert kept.columns == documents.columns
    assert {tuple(r) for r in kept.groupBy("quality").count().collect()} == {(1, 60)}


def test_classifier_learns_and_runs_as_a_column(spark):
    documents = texts(spark)
    stats = quality_classifier.measured(documents, "doc_id")
    rules = quality_classifier.learn(stats, "doc_id", documents.select("doc_id", "quality"))
    score = quality_classifier.quality(rules, F.col("text"))
    held = documents.filter(quality_classifier.held_out(F.col("doc_id")))
    assert held.count() > 10
    assert held.filter((score >= quality_classifier.ACCEPTED) != (F.col("quality") == 1)).count() == 0
    odd = odd_documents(spark)
    assert odd.filter(score.between(0, 1)).count() == odd.count()


def test_accepted_rows_are_measured_once(spark):
    documents = texts(spark)
    kept = quality_classifier.keep_good(documents, "doc_id", documents.select("doc_id", "quality"))
    assert kept.columns == documents.columns
    assert {r.quality for r in kept.filter(quality_classifier.held_out(F.col("doc_id"))).collect()} == {1}
    assert "regexp" not in kept._jdf.queryExecution().toString()


def test_nothing_to_learn_from(spark):
    documents = texts(spark)
    stats = quality_classifier.measured(documents, "doc_id")
    for labels in (documents.limit(0), documents.filter("quality = 1")):
        rules = quality_classifier.learn(stats, "doc_id", labels.select("doc_id", "quality"))
        assert rules.weighted == []


def test_tree_paths():
    tree = ("DecisionTree\n  If (feature 1 <= 0.5)\n   If (feature 0 > 2.0)\n    Predict: 1.0\n"
            "   Else (feature 0 <= 2.0)\n    Predict: 0.0\n  Else (feature 1 > 0.5)\n   Predict: 0.0\n")
    limit = quality_classifier.Limit
    assert quality_classifier.tree_rules(tree, ["a", "b"]) == [
        (limit("b", False, 0.5),), (limit("b", False, 0.5), limit("a", True, 2.0)),
        (limit("b", False, 0.5), limit("a", False, 2.0)), (limit("b", True, 0.5),)]
