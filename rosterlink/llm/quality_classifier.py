"""Score text quality with a sparse ensemble of rules that runs as Spark columns.

Statistics of each text are built-in column expressions. Shallow trees are
fitted to labelled texts; every path in a tree is a rule, a conjunction of
limits on statistics. A logistic regression with a lasso penalty then weighs
the rules, most of which get no weight. What is left is one column
expression that scores any text without a model at run time.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.session import run_folder

TREES, DEPTH, SEED = 12, 3, 7
LASSO = 0.002
ITERATIONS = 60
# Rows that rules are learned from, at most; all of them if fewer.
MAX_TRAINING_ROWS = 50_000
ACCEPTED = 0.7


def statistics(text: Column) -> dict[str, Column]:
    """Numbers between 0 and about 1 (but the mean word length) that describe a text; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, " ")
    n_words = F.size(words)

    # most of a text is counted nowhere below, so it is taken out first, once for all counts
    rest = F.regexp_replace(text, "[a-z ]+", "")

    def share(kind: str) -> Column:
        return F.length(F.regexp_replace(rest, f"[^{kind}]+", "")) / chars

    return {
        "symbols": share("#*$%&|<>"),
        "exclamations": share("!?"),
        "capitals": share(r"\p{Lu}"),
        "digits": share("0-9"),
        "full_stops": share(".,;:"),
        "line_feeds": share(r"\n"),
        "word_length": (chars - n_words + 1) / n_words,
        # near 1 for prose of any length, as new words keep coming
        "new_words": F.log1p(F.size(F.array_distinct(words)).cast("double")) / F.log1p(n_words.cast("double")),
    }


class Limit(NamedTuple):
    """One condition of a rule: a statistic at most, or above, a value."""

    statistic: str
    above: bool
    value: float


class Rules(NamedTuple):
    """Conjunctions of limits with their weights, and the score's intercept."""

    weighted: list[tuple[tuple[Limit, ...], float]]
    intercept: float


def tree_rules(description: str, names: list[str]) -> list[tuple[Limit, ...]]:
    """All paths from the root of a printed decision tree, each as its limits."""
    path: list[Limit] = []
    rules = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+\dE.]+)\)", line)
        if found:
            indent, feature, sign, value = found.groups()
            del path[len(indent) - 2:]
            path.append(Limit(names[int(feature)], sign == ">", float(value)))
            rules.append(tuple(path))
    return rules


def holds(rule: tuple[Limit, ...], values: dict[str, Column]) -> Column:
    """Whether all limits of a rule are kept."""
    result = F.lit(True)
    for limit in rule:
        value = values[limit.statistic]
        result &= (value > limit.value) if limit.above else (value <= limit.value)
    return result


def fit(labelled: DataFrame, label: str = "label") -> Rules:
    """Learn rules from rows that hold the statistics and a label of 0 or 1.

    Reads at most about ``MAX_TRAINING_ROWS`` rows, chosen at random with a
    fixed seed. If the labels are all alike the score is constant.
    """
    names = list(statistics(F.lit("")))
    rows = labelled.select(F.col(label).cast("double").alias("label"), *names).dropna()
    total, positive = rows.agg(F.count("*"), F.sum("label")).first()
    if not total or positive in (0, total):
        return Rules([], 0.0 if not total else 5.0 if positive else -5.0)
    if total > MAX_TRAINING_ROWS:
        rows = rows.sample(MAX_TRAINING_ROWS / total, SEED)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows).cache()
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, subsamplingRate=0.7,
                                    featureSubsetStrategy="0.6").fit(vectors)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in tree_rules(tree.toDebugString, names)))
    values = {n: F.col(n) for n in names}
    kept = [f"rule_{i}" for i in range(len(rules))]
    flags = vectors.select("label", *(holds(r, values).cast("double").alias(k)
                                      for k, r in zip(kept, rules, strict=True)))
    flags = VectorAssembler(inputCols=kept, outputCol="rules").transform(flags).select("label", "rules").cache()
    model = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=LASSO,
                               maxIter=ITERATIONS, standardization=False).fit(flags)
    vectors.unpersist()
    flags.unpersist()
    weighted = [(r, float(w)) for r, w in zip(rules, model.coefficients.toArray(), strict=True) if w]
    return Rules(weighted, float(model.intercept))


def score(rules: Rules, values: dict[str, Column]) -> Column:
    """The rules as one column expression: the chance, 0 to 1, that a text is good."""
    total = F.lit(rules.intercept)
    for rule, weight in rules.weighted:
        total += F.when(holds(rule, values), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def quality(rules: Rules, text: Column) -> Column:
    """``score`` of a text column; its statistics are computed once, also inside a filter."""
    values = F.array(F.struct(*(c.alias(n) for n, c in statistics(text).items())))
    return F.transform(values, lambda v: score(rules, {n: v[n] for n in statistics(text)}))[0]


def measured(texts: DataFrame, key: str, text: str = "text", kept: tuple[str, ...] = ()) -> DataFrame:
    """The key, the statistics and any ``kept`` columns of every row, stored once for fitting and scoring."""
    path = f"{run_folder(texts.sparkSession, 'quality-classifier')}/statistics"
    texts.select(F.col(key), *kept, *(c.alias(n) for n, c in statistics(F.col(text)).items())) \
        .write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def keep_good(texts: DataFrame, key: str, labels: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text is accepted by rules learned from the labels, with all their columns.

    Every text is measured once; its row is stored with the statistics.
    """
    rows = texts.select(F.col(key), F.col(text), F.struct(*texts.columns).alias("__row"))
    stats = measured(rows, key, text, ("__row",))
    rules = learn(stats, key, labels)
    values = {name: F.col(name) for name in statistics(F.lit(""))}
    return stats.filter(score(rules, values) >= ACCEPTED).select("__row.*")


def held_out(key: Column) -> Column:
    """Rows whose labels are never learned from: a quarter, by the checksum of the key as text."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def learn(stats: DataFrame, key: str, labels: DataFrame, label: str = "quality") -> Rules:
    """Fit rules on the labelled rows that are not held out."""
    known = labels.filter(~held_out(F.col(key))).select(F.col(key), F.col(label).alias("__label")) \
        .dropna().dropDuplicates([key])
    return fit(stats.join(known, key), "__label")
