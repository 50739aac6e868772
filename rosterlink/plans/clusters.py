"""Connected components of profile lines linked by shared identifiers.

Lines are nodes; each shared identifier (a real URL, or a complete tolerant
name-number-state key) is a group node joined to every line that carries it,
so a group of k lines costs k edges instead of k*(k-1)/2 pairs. Labels
propagate as minimum line IDs: each round takes, per group, the smallest
label among its lines, then, per line, the smallest label among its groups.
Both steps are aggregations, pre-combined on the map side, so a huge group
(say a URL shared by millions of lines) is never gathered into one task.
After each round every line also adopts the label of the line its label
names (pointer jumping), which halves chain lengths, so long chains need
few rounds. Lines that share nothing take no part in them, and groups are known
by a number. Rounds repeat until no label changes; labels are checkpointed
into the session's checkpoint folder every round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink import config
from rosterlink.functions.text import match_key
from rosterlink.session import ensure_checkpoint_dir

GROUP_SEPARATOR = "\u001f"


def identity_groups(lines: DataFrame) -> DataFrame:
    """(row_id, group) memberships: real URL groups and complete tolerant-key groups."""
    url = F.col("url")
    real_url = url.isNotNull() & (F.lower(url) != F.lit(config.PLACEHOLDER_URL))
    by_url = lines.filter(real_url).select("row_id", F.concat(F.lit("u"), url).alias("group"))
    name_key, state_key = match_key("figure_name"), match_key("district_id")
    keyed = lines.select("row_id", name_key.alias("__n"), F.col("figure_id").alias("__f"),
                         state_key.alias("__s"))
    complete = F.col("__n").isNotNull() & F.col("__f").isNotNull() & F.col("__s").isNotNull()
    by_key = keyed.filter(complete).select(
        "row_id", F.concat_ws(GROUP_SEPARATOR, F.lit("k"), "__n", "__f", "__s").alias("group"))
    return by_url.unionByName(by_key).distinct()


def shared_groups(member: DataFrame) -> DataFrame:
    """Memberships of the groups with several lines, each group named by its smallest ``row_id``.

    Groups that get the same name have that line in common, so they belong together.
    """
    shared = member.groupBy("group").agg(F.min("row_id").alias("first"), F.max("row_id").alias("last")) \
        .filter("first < last").select("group", "first")
    return member.join(shared, "group").select("row_id", F.col("first").alias("group")).distinct()


def identity_clusters(lines: DataFrame) -> DataFrame:
    """``row_id, cluster_id, size`` for every distinct line.

    ``cluster_id`` is the smallest ``row_id`` of the connected component, and
    ``size`` its number of lines; a line with no shared identifier is its own
    cluster of size 1. Runs as many rounds as the longest chain needs.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    nodes = lines.select("row_id").distinct()
    member = shared_groups(identity_groups(lines)).checkpoint()
    labels = member.select("row_id", F.col("row_id").alias("label")).distinct().checkpoint()
    while True:
        group_label = member.join(labels, "row_id") \
            .groupBy("group").agg(F.min("label").alias("glabel"))
        best = member.join(group_label, "group") \
            .groupBy("row_id").agg(F.min("glabel").alias("best"))
        spread = labels.join(best, "row_id").select(
            "row_id", F.col("label").alias("old"), F.least("label", "best").alias("label"))
        target = spread.select(F.col("row_id").alias("__t"), F.col("label").alias("__tl"))
        jumped = spread.join(target, spread["label"] == target["__t"], "inner").select(
            "row_id", "old", F.least("label", "__tl").alias("label")).checkpoint()
        changed = jumped.filter(F.col("label") < F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    clustered = labels.join(sizes, "label")
    return nodes.join(clustered, "row_id", "left").select(
        "row_id", F.coalesce("label", "row_id").alias("cluster_id"), F.coalesce("size", F.lit(1)).alias("size"))
