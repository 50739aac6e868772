"""Spelling-tolerant linking of profiles to the registry.

Approximate matching is expressed as an equi-join on precomputed keys: the
name, ballot number and state of each side pass through ``match_key`` and
are then compared exactly, so no pair of rows is ever compared outside its
key. A profile is looked up in the eligible and the ineligible registry;
rows found in neither get a second pass with state keys rewritten through an
alias table (for instance ``Federal District`` to ``Distrito Federal``).

Both lookups of a pass join on the same three keys, so Spark shuffles the
profile side once per pass and reuses that partitioning for the second join.
Statuses are computed with aggregations joined back on (ID, row) rather
than windows, so a person ID with very many rows is pre-aggregated instead of
landing whole in one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.text import match_key

KEYS = ("name_key", "figure_id", "state_key")


def profile_keys(profiles: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Profile lines with their tolerant keys."""
    return profiles.select(
        "row_id", "figure_id", "url", *extra,
        match_key("figure_name").alias("name_key"),
        match_key("district_id").alias("state_key"))


def registry_keys(registry: DataFrame) -> DataFrame:
    """Prepared (eligible) registry rows keyed like profiles, with their person ID."""
    return registry.select(
        match_key("nm_candidato").alias("name_key"),
        F.col("nr_candidato").alias("figure_id"),
        match_key("nm_ue").alias("state_key"),
        "nr_cpf_candidato")


def ineligible_keys(ineligible: DataFrame) -> DataFrame:
    """Distinct keys of the ineligible registry, for a membership test."""
    return registry_keys(ineligible).select(*KEYS).distinct() \
        .withColumn("__ineligible", F.lit(True))


def alias_keys(aliases: DataFrame, field: str | None = "state") -> DataFrame:
    """Alias rewrites as key pairs: an alias's key becomes its canonical's key."""
    rows = aliases if field is None else aliases.filter(F.col("field") == F.lit(field))
    return rows.select(match_key("alias").alias("__alias_key"),
                       match_key("canonical").alias("__canonical_key")) \
        .groupBy("__alias_key").agg(F.min("__canonical_key").alias("__canonical_key"))


def rewrite_state_keys(df: DataFrame, aliases: DataFrame, keyed: bool = False) -> DataFrame:
    """Replace ``state_key`` by the canonical key where it equals an alias key.

    ``aliases`` is the raw alias table, or its ``alias_keys`` when ``keyed``.
    """
    pairs = aliases if keyed else alias_keys(aliases)
    joined = df.join(pairs, df["state_key"] == pairs["__alias_key"], "left")
    return joined.withColumn("state_key", F.coalesce("__canonical_key", "state_key")) \
        .drop("__alias_key", "__canonical_key")


def lookup(keyed: DataFrame, eligible_keys: DataFrame, inel_keys: DataFrame) -> DataFrame:
    """One pass: flag ineligible rows, and attach every eligible match to the others.

    A NULL key part matches nothing (plain equality). Ineligible rows keep
    one row with a NULL ID; other rows appear once per eligible match, or
    once with a NULL ID.
    """
    complete = F.col("name_key").isNotNull() & F.col("figure_id").isNotNull() & \
        F.col("state_key").isNotNull()
    # Lines with a NULL key part can match nothing; they skip both joins and
    # their shuffles instead of crowding the NULL-key partitions.
    incomplete = keyed.filter(~complete).withColumns({
        "ineligible": F.lit(False), "nr_cpf_candidato": F.lit(None).cast("string")})
    flagged = keyed.filter(complete).join(inel_keys, list(KEYS), "left") \
        .withColumn("ineligible", F.coalesce("__ineligible", F.lit(False))).drop("__ineligible")
    e = eligible_keys.select(*[F.col(k).alias(f"__e_{k}") for k in KEYS],
                             F.col("nr_cpf_candidato").alias("__e_id"))
    cond = (flagged["name_key"] == e["__e_name_key"]) & \
        (flagged["figure_id"] == e["__e_figure_id"]) & \
        (flagged["state_key"] == e["__e_state_key"]) & ~flagged["ineligible"]
    matched = flagged.join(e, cond, "left") \
        .withColumn("nr_cpf_candidato", F.col("__e_id")) \
        .drop(*[f"__e_{k}" for k in KEYS], "__e_id")
    return matched.unionByName(incomplete.select(*matched.columns))


def one_pass(profiles: DataFrame, eligible: DataFrame, ineligible: DataFrame,
             extra: tuple[str, ...] = ()) -> DataFrame:
    """One pass of tolerant lookup, every line kept with its ``ineligible`` flag."""
    return lookup(profile_keys(profiles, extra), registry_keys(eligible),
                  ineligible_keys(ineligible))


def link_normalized(profiles: DataFrame, eligible: DataFrame, ineligible: DataFrame,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """One pass of tolerant lookup, rows found among the ineligible dropped.

    Returns ``row_id, nr_cpf_candidato`` plus the keys and ``extra`` columns.
    """
    found = one_pass(profiles, eligible, ineligible, extra)
    return found.filter(~F.col("ineligible")).drop("ineligible")


def dropped_as_ineligible(profiles: DataFrame, eligible: DataFrame,
                          ineligible: DataFrame) -> DataFrame:
    """How many lines one pass drops because the ineligible registry holds them."""
    found = one_pass(profiles, eligible, ineligible)
    return found.agg(F.count_if("ineligible").cast("bigint").alias("dropped_as_ineligible"))


def relink_with_aliases(unlinked: DataFrame, eligible: DataFrame, ineligible: DataFrame,
                        aliases: DataFrame) -> DataFrame:
    """Retry rows still without an ID after rewriting their state keys through aliases.

    ``unlinked`` carries the keys of ``link_normalized`` output. Rows found
    among the ineligible are dropped; the rest appear once per eligible match
    or once with a NULL ID.
    """
    rewritten = rewrite_state_keys(unlinked.drop("nr_cpf_candidato"), aliases)
    found = lookup(rewritten, registry_keys(eligible), ineligible_keys(ineligible))
    return found.filter(~F.col("ineligible")).drop("ineligible")


STATUSES = ("accepted", "review", "repeat", "ineligible", "unmatched")


class KeyTables(NamedTuple):
    """Registry sides of the tolerant lookup, keyed once and reusable."""
    eligible: DataFrame
    ineligible: DataFrame
    aliases: DataFrame


def key_tables(eligible: DataFrame, ineligible: DataFrame, aliases: DataFrame) -> KeyTables:
    # Sorted rather than sent to every task: a registry's file can be small and its keys large.
    return KeyTables(registry_keys(eligible).hint("merge"), ineligible_keys(ineligible).hint("merge"), alias_keys(aliases))


def lookup_two_passes(keyed: DataFrame, keys: KeyTables) -> DataFrame:
    """Both passes over profile keys against pre-keyed registry tables."""
    first = lookup(keyed, keys.eligible, keys.ineligible)
    found = F.col("ineligible") | F.col("nr_cpf_candidato").isNotNull()
    pass1 = first.filter(found).withColumn("link_pass", F.lit(1))
    retry = rewrite_state_keys(first.filter(~found).drop("ineligible", "nr_cpf_candidato"),
                               keys.aliases, keyed=True)
    pass2 = lookup(retry, keys.eligible, keys.ineligible).withColumn("link_pass", F.lit(2))
    return pass1.unionByName(pass2)


def two_pass_lookup(profiles: DataFrame, eligible: DataFrame, ineligible: DataFrame,
                    aliases: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Both tolerant passes, before statuses: one row per line and eligible match.

    Each row carries ``ineligible``, ``link_pass`` (the pass that found a
    registry, else 2) and the person ID found, if any. A line's result
    depends only on the line itself, so lines can be looked up in any order
    or batch.
    """
    return lookup_two_passes(profile_keys(profiles, extra),
                             key_tables(eligible, ineligible, aliases))


def link_backlog(profiles: DataFrame, eligible: DataFrame, ineligible: DataFrame,
                 aliases: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Link profile lines in two passes and give every resulting row a status.

    ``profiles`` must hold one row per line. Output: one row per line and
    eligible match, with ``link_pass`` (the pass that found a registry, else
    2) and ``status``:

    * ``ineligible``: found among the ineligible (even if also eligible), NULL ID;
    * ``unmatched``: found nowhere after both passes, NULL ID;
    * ``repeat``: not the smallest ``row_id`` of its (ID, figure_id, url);
    * ``accepted``: the only remaining row for its ID;
    * ``review``: one of several remaining rows for its ID.

    Also returns the keys (``state_key`` after the alias rewrite for pass 2)
    and any ``extra`` profile columns.
    """
    return assign_status(two_pass_lookup(profiles, eligible, ineligible, aliases, extra))


def assign_status(linked: DataFrame) -> DataFrame:
    """Statuses from the linked rows of both passes (see ``link_backlog``).

    ``repeat``, ``accepted`` and ``review`` depend only on the rows sharing
    a person ID, so statuses can be recomputed for just the IDs a new batch
    of lines touches.
    """
    matched = linked.filter(F.col("nr_cpf_candidato").isNotNull())
    firsts = matched.groupBy("nr_cpf_candidato", "figure_id", "url") \
        .agg(F.min("row_id").alias("row_id"))
    per_id = firsts.groupBy("nr_cpf_candidato").agg(F.count(F.lit(1)).alias("__kept"))
    decided = firsts.join(per_id, "nr_cpf_candidato").select(
        "nr_cpf_candidato", "row_id",
        F.when(F.col("__kept") == 1, F.lit("accepted")).otherwise(F.lit("review"))
        .alias("__status"))
    out = linked.join(decided, ["nr_cpf_candidato", "row_id"], "left")
    status = (F.when(F.col("ineligible"), F.lit("ineligible"))
              .when(F.col("nr_cpf_candidato").isNull(), F.lit("unmatched"))
              .when(F.col("__status").isNull(), F.lit("repeat"))
              .otherwise(F.col("__status")))
    return out.withColumn("status", status).withColumn("link_pass", F.col("link_pass").cast("int")) \
        .drop("__status", "ineligible")


def status_counts(links: DataFrame) -> DataFrame:
    """Rows per (link_pass, status) pair that occurs."""
    return links.groupBy("link_pass", "status").agg(F.count(F.lit(1)).alias("n_rows"))


def unmatched_report(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Unmatched lines, the first per (name key, state key, number, URL).

    ``links`` is ``link_backlog`` output (its ``state_key`` is the pass-2
    key); ``profiles`` supplies the line's own name and state.
    """
    unmatched = links.filter(F.col("status") == "unmatched") \
        .select("row_id", "name_key", "state_key", "figure_id", "url")
    firsts = unmatched.groupBy("name_key", "state_key", "figure_id", "url") \
        .agg(F.min("row_id").alias("row_id"))
    names = profiles.select("row_id", "figure_name", "district_id")
    return firsts.join(names, "row_id", "inner").select(
        "row_id", "name_key", "state_key", "figure_id", "url", "figure_name", "district_id")


def similar_names(report: DataFrame, eligible: DataFrame, max_edits: int = 2) -> DataFrame:
    """Eligible entries with the same number and state key whose name key is close.

    Candidates are paired only within (ballot number, state key), which is
    unique per office in a registry snapshot, so each line meets a handful
    of candidates and no cross product forms. Distance is Levenshtein
    (insertions, deletions, substitutions), bounded by ``max_edits``.
    """
    reg = registry_keys(eligible).select(
        F.col("name_key").alias("__reg_name_key"), F.col("figure_id").alias("__reg_number"),
        F.col("state_key").alias("__reg_state_key"), "nr_cpf_candidato")
    pairs = report.join(reg, (report["figure_id"] == reg["__reg_number"]) &
                        (report["state_key"] == reg["__reg_state_key"]), "inner")
    dist = F.levenshtein("name_key", "__reg_name_key", max_edits)
    return pairs.select("row_id", "nr_cpf_candidato", dist.cast("int").alias("distance")) \
        .filter((F.col("distance") >= 0) & (F.col("distance") <= max_edits))
