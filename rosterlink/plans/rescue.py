"""Propose registry entries for profiles that no key could link, from what earlier links have in common.

A delivery shows which entry each of its profiles belongs to. Profiles and
entries that might belong together are compared feature by feature: how near
the names are, and whether ballot name, ballot number, party and office agree,
differ or are missing. A logistic regression learns how much each says for a
link. The model is a small table of weights, so it can be read, stored and
used by later runs.

The registry is joined by sorting: a small file of it can be far larger in
memory, too large to pass through Spark's driver to every task.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink import config
from rosterlink.functions.text import canonical_office, fold_ascii, match_key
from rosterlink.plans.linking import rewrite_state_keys
from rosterlink.plans.near_names import near_names

ID = config.PERSON_ID
NO_NUMBER = "0"
LEAST_PROBABILITY = 0.5
INTERCEPT = "intercept"
# Entries that profiles of all states together are compared with at random; a state has its share of them.
ENTRIES_PER_HAND = 50
COMPARED = ("name_key", "ballot_key", "number", "party_id", "office")


def comparable_entries(prepared: DataFrame) -> DataFrame:
    """Prepared registry entries in the form in which profiles are compared with them."""
    return prepared.select(
        ID, match_key("nm_candidato").alias("name_key"), match_key("nm_urna_candidato").alias("ballot_key"),
        F.col("nr_candidato").alias("number"), F.upper("sg_partido").alias("party_id"),
        F.lower(fold_ascii("nome_cargo")).alias("office"), match_key("nm_ue").alias("state_key"))


def comparable_profiles(profiles: DataFrame, aliases: DataFrame, *kept: str) -> DataFrame:
    """Profile lines likewise, with the ``kept`` columns; no ballot number, or 0, is a missing one."""
    keyed = profiles.select(
        *kept, match_key("figure_name").alias("name_key"), match_key("nome_urna").alias("ballot_key"),
        F.when(F.col("figure_id") != NO_NUMBER, F.col("figure_id")).alias("number"),
        F.upper("party_id").alias("party_id"),
        F.lower(fold_ascii(canonical_office("office_title", "profile"))).alias("office"),
        match_key("district_id").alias("state_key"))
    return rewrite_state_keys(keyed, aliases)


def compared_pairs(pairs: DataFrame, profiles: DataFrame, entries: DataFrame, row: str) -> DataFrame:
    """Pairs of profile and entry with what both say."""
    entry = entries.select(ID, *[F.col(c).alias(f"entry_{c}") for c in COMPARED])
    return pairs.join(profiles, row).join(entry.hint("merge"), ID)


def features() -> dict[str, Column]:
    """What can speak for or against a pair; a missing value says neither."""
    distance = F.levenshtein("name_key", "entry_name_key", 2)
    found = {"name equal": distance == 0, "name within two edits": distance > 0}
    for column in COMPARED[1:]:
        same = F.col(column) == F.col(f"entry_{column}")
        found |= {f"{column} equal": same, f"{column} different": ~same}
    return {name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in found.items()}


def learn_weights(delivery: DataFrame, entries: DataFrame, aliases: DataFrame) -> DataFrame:
    """``feature, weight``, learned from a delivery whose rows carry the ID they were linked to.

    Each delivered profile is compared with its own entry, with namesakes in
    its state, and with a few other entries there, dealt out by hashes.
    Delivered rows all have a ballot number. Half of them, chosen by their
    name, are learned without it, so that the other features show what they
    are worth alone.
    """
    hidden = F.crc32(F.coalesce("name_key", F.lit(""))) % 2 == 0
    linked = comparable_profiles(delivery.withColumnRenamed(ID, "linked_id"), aliases, "linked_id") \
        .distinct().withColumn("number", F.when(~hidden, F.col("number"))) \
        .withColumn("row", F.xxhash64("linked_id", *COMPARED, "state_key"))
    own = linked.select("row", F.col("linked_id").alias(ID))
    namesakes = linked.select("row", "name_key", "state_key").join(
        entries.select(ID, "name_key", "state_key").hint("merge"), ["name_key", "state_key"]).select("row", ID)
    hands = max(1, entries.count() // ENTRIES_PER_HAND)
    dealt = linked.select("row", "state_key", F.pmod("row", F.lit(hands)).alias("hand")).join(
        entries.select(ID, "state_key", F.pmod(F.xxhash64(ID), F.lit(hands)).alias("hand")).hint("merge"),
        ["state_key", "hand"]).select("row", ID)
    known = features()
    pairs = compared_pairs(own.unionByName(namesakes).unionByName(dealt).distinct(), linked, entries, "row").select(
        F.coalesce(F.col("linked_id") == F.col(ID), F.lit(False)).cast("double").alias("label"),
        array_to_vector(F.array(*known.values())).alias("features")).persist()  # read several times
    model = LogisticRegression(regParam=1e-3, standardization=False).fit(pairs)
    pairs.unpersist()
    weights = [(INTERCEPT, float(model.intercept)), *zip(known, map(float, model.coefficients), strict=True)]
    return delivery.sparkSession.createDataFrame(weights, "feature string, weight double").coalesce(1)


def propose_links(profiles: DataFrame, entries: DataFrame, weights: DataFrame, row: str = "row_id") -> DataFrame:
    """``row, nr_cpf_candidato, probability``: the likeliest entry of each comparable profile, or NULL for both.

    Profiles are compared with the entries of their state that have nearly the
    same name. At most one is right, so entries that are equally good share
    the probability, and none is proposed unless it is likelier than not.
    """
    weight = dict(weights.collect())  # one row per feature
    score = F.lit(weight[INTERCEPT])
    for name, value in features().items():
        score += value * weight[name]
    near = near_names(profiles, entries, (row, ID), "name_key", ["state_key"]).select(row, ID)
    scored = compared_pairs(near, profiles, entries, row).select(row, ID, F.exp(score).alias("odds"))
    best = scored.groupBy(row).agg(F.max(F.struct("odds", ID)).alias("best"), F.sum("odds").alias("all")) \
        .select(row, F.col(f"best.{ID}").alias(ID), (F.col("best.odds") / (1 + F.col("all"))).alias("probability")) \
        .filter(F.col("probability") >= LEAST_PROBABILITY)
    return profiles.select(row).join(best, row, "left")


def rescue_quality(proposed: DataFrame, lines: DataFrame, earlier: DataFrame, later: DataFrame,
                   entries: DataFrame) -> DataFrame:
    """``judged, share_found, share_right``: how proposed links compare with a later delivery.

    Judged are lines that one row of the later delivery has with the same
    name, ballot name and URL, if that row's ID is in the registry and was not
    delivered earlier. ``share_found`` of them got its ID, and ``share_right``
    of those that got any ID got that one; NULL if there are none.
    """
    same = ["figure_name", "nome_urna", "url"]
    truth = later.groupBy(*same).agg(F.min(ID).alias("right_id"), F.count("*").alias("rows")).filter("rows = 1") \
        .join(entries.select(F.col(ID).alias("right_id")), "right_id", "left_semi") \
        .join(earlier.select(F.col(ID).alias("right_id")), "right_id", "left_anti")
    judged = proposed.join(lines.select("row_id", *same), "row_id").join(truth, same)
    right = F.count_if(F.col(ID) == F.col("right_id"))
    return judged.agg(F.count("*").alias("judged"), F.try_divide(right, F.count("*")).alias("share_found"),
                      F.try_divide(right, F.count(ID)).alias("share_right"))
