"""Delivery dataflows: link, revalidate, carry over, merge and check deliveries.

A delivery is a table of profiles in the contract plus the person ID each
was linked to. Each run stacks new links on the last published delivery and
re-checks it against a fresh registry snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlink import config
from rosterlink.functions.text import fold_ascii, match_key, override_by_pattern
from rosterlink.operators.dedup import keep_first, with_group_size
from rosterlink.operators.joins import anti_join, flag_membership, union_by_name
from rosterlink.plans.linking import rewrite_state_keys

ID = config.PERSON_ID
CONTRACT = list(config.CONTRACT_COLUMNS)
DELIVERY = list(config.DELIVERY_COLUMNS)


def deliveries_of(past: DataFrame, delivered_on) -> DataFrame:
    """Rows of one delivery date (a literal filter, pushed into the scan)."""
    return past.filter(F.col("delivered_on") == F.lit(delivered_on))


def exact_links(profiles: DataFrame, prepared: DataFrame) -> DataFrame:
    """Profiles paired with registry rows on ballot number, office and state.

    States compare with accents removed on both sides, everything else as
    exact text. A missing party is filled from the registry. One row per
    pair, carrying the profile's columns and the registry's person ID.
    """
    reg = prepared.select(F.col("nr_candidato").alias("__num"),
                          F.col("nome_cargo").alias("__office"),
                          fold_ascii("nome_ue").alias("__state"),
                          F.col("nm_partido").alias("__party"), ID)
    cond = (profiles["figure_id"] == reg["__num"]) & \
        (profiles["office_title"] == reg["__office"]) & \
        (fold_ascii(profiles["district_id"]) == reg["__state"])
    return profiles.join(reg, cond, "inner") \
        .withColumn("party", F.coalesce("party", "__party")) \
        .drop("__num", "__office", "__state", "__party")


def one_row_per_id(links: DataFrame, order: Sequence[str] = ("source_table", "row_id"),
                   always: Column | None = None) -> DataFrame:
    """Deliver one link per person ID, or none when the ID is ambiguous.

    An ID with one link is delivered from it. With several links, it is
    delivered only if exactly one ballot name (NULL equal to NULL) occurs
    twice and every other once; the earlier of that pair by ``order`` wins.
    Rows ``always`` marks (caller overrides) are delivered regardless.
    Counting happens per (ID, ballot name) and then per ID, both
    pre-aggregated, so a hot ID never gathers in one task.
    """
    order = list(order)
    first = F.min(F.struct(*order))
    by_name = links.groupBy(ID, "nome_urna").agg(F.count(F.lit(1)).alias("__c"),
                                                 first.alias("__first"))
    per_id = by_name.groupBy(ID).agg(
        F.sum("__c").alias("__n"),
        F.count_if(F.col("__c") == 2).alias("__pairs"),
        F.count_if(F.col("__c") > 2).alias("__more"),
        F.min(F.when(F.col("__c") == 2, F.col("__first"))).alias("__pair_first"),
        F.min("__first").alias("__any_first"))
    pick = per_id.select(
        F.col(ID).alias("__pick_id"),
        F.when(F.col("__n") == 1, F.col("__any_first"))
        .when((F.col("__pairs") == 1) & (F.col("__more") == 0), F.col("__pair_first"))
        .alias("__pick")).filter(F.col("__pick").isNotNull()) \
        .select("__pick_id", *[F.col(f"__pick.{c}").alias(f"__pick_{c}") for c in order])
    cond = links[ID] == pick["__pick_id"]
    for c in order:
        cond = cond & (links[c] == pick[f"__pick_{c}"])
    chosen = links.join(pick, cond, "left_semi")
    if always is None:
        return chosen
    return chosen.unionByName(links.filter(F.coalesce(always, F.lit(False)))).distinct()


def marked_links(stacked: DataFrame, prepared: DataFrame) -> DataFrame:
    """``exact_links`` of stacked profiles, marked as ``repeated`` and as ``delivered``.

    ``stacked`` holds one row per profile, and ``prepared`` a person ID at most
    once. Profiles that count as the same candidate, and all links of an ID,
    then agree in ballot number, office and state. So rows are shuffled by
    these three alone, and both marks are set where the rows are linked:
    ``repeated`` as in ``consolidate_profiles``, ``delivered`` by the rule of
    ``one_row_per_id`` over links of profiles that are not repeated.
    """
    keys = ["figure_id", "office_title", "__state"]
    profiles = stacked.withColumn("__state", fold_ascii("district_id")).dropna(subset=keys).repartition(*keys)
    same = Window.partitionBy(*keys, "figure_name", "district_id")
    profiles = profiles.withColumn("repeated", F.count(F.lit(1)).over(same) > 1)
    reg = prepared.select(F.col("nr_candidato").alias("figure_id"), F.col("nome_cargo").alias("office_title"),
                          fold_ascii("nome_ue").alias("__state"), F.col("nm_partido").alias("__party"), ID)
    links = profiles.join(reg, keys).withColumn("party", F.coalesce("party", "__party"))
    per_id, per_name = Window.partitionBy(*keys, ID), Window.partitionBy(*keys, ID, "nome_urna")
    once, place = ~F.col("repeated"), F.struct("source_table", "row_id")
    links = links.withColumns({"__c": F.count_if(once).over(per_name), "__first": F.min(F.when(once, place)).over(per_name)})
    links = links.withColumns({"__n": F.count_if(once).over(per_id), "__paired": F.count_if(once & (F.col("__c") == 2)).over(per_id),
                               "__more": F.count_if(once & (F.col("__c") > 2)).over(per_id)})
    first_of_pair = (F.col("__paired") == 2) & (F.col("__more") == 0) & (F.col("__c") == 2) & (place == F.col("__first"))
    delivered = once & F.col(ID).isNotNull() & ((F.col("__n") == 1) | first_of_pair)
    return links.select("source_table", "row_id", *CONTRACT, ID, "repeated", delivered.alias("delivered"))


class ExactDelivery(NamedTuple):
    delivery: DataFrame
    links: DataFrame
    report: DataFrame


def link_exact(consolidated: DataFrame, prepared: DataFrame,
               overrides: Sequence[tuple[str, str]] = ()) -> ExactDelivery:
    """Link non-repeated profiles exactly and deliver one row per person ID.

    ``overrides`` are caller rules (name pattern, person ID) applied to links
    before the one-row-per-ID rule; overridden rows are always delivered.
    The report counts distinct IDs among links of repeated profiles and
    prepared IDs with no link from any profile.
    """
    return deliver_exact(exact_links(consolidated, prepared), prepared, overrides)


def deliver_exact(all_links: DataFrame, prepared: DataFrame,
                  overrides: Sequence[tuple[str, str]] = ()) -> ExactDelivery:
    """``link_exact`` from already computed exact links of every consolidated profile.

    Without overrides, links that ``marked_links`` already chose are not chosen again.
    """
    links = all_links.filter(~F.col("repeated"))
    always = None
    if overrides:
        value, hit = override_by_pattern("figure_name", ID, overrides)
        links = links.withColumns({ID: value, "__overridden": hit})
        always = F.col("__overridden")
    chosen = links.filter("delivered") if "delivered" in links.columns and not overrides else one_row_per_id(links, always=always)
    delivered = chosen.select(*DELIVERY)
    repeated_ids = all_links.filter(F.col("repeated")).agg(
        F.count_distinct(ID).alias("value")).select(
        F.lit("distinct_ids_linked_from_repeated_profiles").alias("metric"), "value")
    unlinked = prepared.join(all_links.select(ID).distinct(), ID, "left_anti") \
        .agg(F.count(F.lit(1)).alias("value")) \
        .select(F.lit("registry_ids_without_link").alias("metric"), "value")
    return ExactDelivery(delivered, all_links, repeated_ids.unionByName(unlinked))


def accepted_reviews(reviews: DataFrame) -> DataFrame:
    """Reviewed rows accepted with a person ID, in the delivery layout."""
    rows = reviews.filter((F.col("dup") == 1) & F.col(ID).isNotNull())
    return rows.select(*[F.lit(None).cast("string").alias(c)
                         if c in ("district_name", "party") else F.col(c) for c in DELIVERY])


def lapsed_ids(delivered: DataFrame, prepared: DataFrame) -> DataFrame:
    """Delivered person IDs that the registry lacks: as a rule few, so that they are cheap to look up."""
    return delivered.filter(F.col(ID).isNotNull()).select(ID).distinct().join(prepared.select(ID), ID, "left_anti")


def revalidate_delivery(previous: DataFrame, new: DataFrame, prepared: DataFrame,
                        lapsed: DataFrame | None = None) -> DataFrame:
    """Stack new rows on the previous delivery and flag each against the registry.

    ``tse_deferido`` is ``sim`` when the person ID is a registry ID, ``não``
    when it is not and the ballot number is known, else NULL. Given the
    ``lapsed_ids`` of both tables, rows are looked up in these instead.
    """
    stacked = previous.select(*DELIVERY).withColumn("origin", F.lit("previous")).unionByName(
        new.select(*DELIVERY).withColumn("origin", F.lit("new")))
    if lapsed is not None:
        marked = stacked.join(lapsed.withColumn("__lapsed", F.lit(True)), ID, "left")
        flag = F.when(F.col(ID).isNotNull() & F.col("__lapsed").isNull(), F.lit(config.IN_REGISTRY)) \
            .when(F.col("figure_id").isNotNull(), F.lit(config.NOT_IN_REGISTRY))
        return marked.select(*stacked.columns, flag.alias("tse_deferido"))
    return flag_membership(stacked, prepared.select(ID), on=ID, guard="figure_id",
                           out="tse_deferido", yes=config.IN_REGISTRY, no=config.NOT_IN_REGISTRY)


def flag_counts(flagged: DataFrame) -> DataFrame:
    """Rows per membership flag value, NULL included."""
    return flagged.groupBy("tse_deferido").agg(F.count(F.lit(1)).alias("n_rows"))


def build_backlog(consolidated: DataFrame, delivered: DataFrame, reviews: DataFrame) -> DataFrame:
    """Profiles not yet delivered plus pending reviews, deduplicated on nine columns.

    In groups of the eight non-URL columns with more than one row,
    placeholder (any case) and NULL URLs are dropped; ``dup`` is the number
    of rows left in the group. Profiles may be given more than once.

    Rows are shuffled once, by number, name and state: as a struct these are
    one key, in which NULL equals NULL, and every later step groups by it too.
    """
    key = F.struct("figure_id", "figure_name", "district_id")
    nine = list(config.BACKLOG_COLUMNS)
    rest = [c for c in nine if c not in ("figure_id", "figure_name", "district_id", "url")]
    pending = reviews.filter(~F.col("dup").eqNullSafe(F.lit(1)))
    rows = consolidated.select(*nine, F.lit(True).alias("__profile")) \
        .unionByName(pending.select(*nine, F.lit(False).alias("__profile"))) \
        .select(key.alias("__key"), *rest, "url", "__profile")
    # Spark would move an anti join into each source, and shuffle once more after stacking them.
    done = delivered.select(key.alias("__key")).distinct().withColumn("__done", F.lit(True))
    todo = rows.join(done, "__key", "left").filter(F.col("__done").isNull() | ~F.col("__profile"))
    group = Window.partitionBy("__key", *rest)
    placeholder = (F.lower("url") == F.lit(config.PLACEHOLDER_URL)) | F.col("url").isNull()
    sized = todo.select("__key", *rest, "url").distinct().withColumns({
        "__n": F.count(F.lit(1)).over(group), "__filled": F.count_if(~placeholder).over(group)})
    kept = sized.filter(~((F.col("__n") > 1) & placeholder))
    return kept.select("__key.*", *rest, "url", F.when(F.col("__n") > 1, F.col("__filled")).otherwise(F.col("__n")).alias("dup")) \
        .select(*nine, "dup")


class Leftovers(NamedTuple):
    rows: DataFrame
    removed_as_corrected: DataFrame


def recover_leftovers(all_links: DataFrame, delivered: DataFrame, corrections: DataFrame,
                      remaining: DataFrame) -> Leftovers:
    """Relink undelivered and repeated profiles on name, number and ballot name.

    ``all_links`` are the exact links of every consolidated profile;
    leftovers are those whose (state, number, office) was not delivered and
    whose name is not among hand-corrected rows. ``remaining`` is the
    registry still to find. Output: ``source_table, row_id,
    nr_cpf_candidato, n, side`` with placeholder rows of pairs dropped.
    """
    keys = ["district_id", "figure_id", "office_title"]
    undelivered = anti_join(all_links.drop(ID), delivered.select(*keys), keys, nulls_match=True)
    leftovers = anti_join(undelivered, corrections.select("figure_name"), ["figure_name"],
                          nulls_match=True)
    reg = remaining.select(F.col("nm_candidato").alias("__name"),
                           F.col("nr_candidato").alias("__num"),
                           F.col("nm_urna_candidato").alias("__urna"), ID)
    cond = (leftovers["figure_name"] == reg["__name"]) & \
        (leftovers["figure_id"] == reg["__num"]) & (leftovers["nome_urna"] == reg["__urna"])
    matched = leftovers.join(reg, cond, "left").drop("__name", "__num", "__urna")
    firsts = keep_first(matched.select("source_table", "row_id", ID, "figure_name", "figure_id",
                                       "url", "district_id"),
                        ["figure_name", "figure_id", "url", "district_id"],
                        ["source_table", "row_id", ID])
    found = firsts.filter(F.col(ID).isNotNull())
    sized = with_group_size(found, [ID], "n")
    kept = sized.filter(~((F.col("n") == 2) &
                          (F.col("url").eqNullSafe(F.lit(config.PLACEHOLDER_URL)) |
                           F.col("url").isNull())))
    matched_rows = kept.select("source_table", "row_id", ID, "n", F.lit("matched").alias("side"))
    unmatched_rows = firsts.filter(F.col(ID).isNull()).select(
        "source_table", "row_id", ID, F.lit(None).cast("bigint").alias("n"),
        F.lit("unmatched").alias("side"))
    marks = undelivered.select(F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        leftovers.select(F.lit(0).alias("__a"), F.lit(1).alias("__b")))
    removed = marks.agg((F.coalesce(F.sum("__a"), F.lit(0)) -
                         F.coalesce(F.sum("__b"), F.lit(0))).alias("removed_as_corrected"))
    return Leftovers(matched_rows.unionByName(unmatched_rows), removed)


class Merged(NamedTuple):
    delivery: DataFrame
    report: DataFrame


def still_listed(previous: DataFrame, prepared: DataFrame, lapsed: DataFrame | None = None) -> DataFrame:
    """Delivered rows whose person ID the registry has, found by the ``lapsed_ids`` if these are given."""
    if lapsed is None:
        return previous.join(prepared.select(ID).distinct(), ID, "left_semi")
    return previous.filter(F.col(ID).isNotNull()).join(lapsed, ID, "left_anti")


def merge_delivery(previous: DataFrame, prepared: DataFrame, new: DataFrame,
                   parties: DataFrame, lapsed: DataFrame | None = None) -> Merged:
    """Keep earlier rows still in the registry and add new links with party names.

    ``new`` rows are in the delivery layout; their ``party`` comes from the
    parties table by exact ``party_id`` (NULL if none) and ``district_name``
    copies ``district_id``. A new row whose ID is among the kept previous
    rows is dropped: the earlier delivery wins. The report counts kept,
    lapsed and still-missing IDs and new rows dropped.
    """
    kept = still_listed(previous, prepared, lapsed).select(*DELIVERY) \
        .withColumn("origin", F.lit("previous"))
    names = parties.groupBy(F.col("party_id").alias("__pid")).agg(F.min("party").alias("__pname"))
    enriched = new.join(names, new["party_id"] == names["__pid"], "left") \
        .withColumns({"party": F.col("__pname"), "district_name": F.col("district_id")}) \
        .select(*DELIVERY).withColumn("origin", F.lit("new"))
    kept_ids = kept.select(ID).distinct()
    added = enriched.join(kept_ids, ID, "left_anti")
    merged = union_by_name(kept, added)
    return Merged(merged, merge_report(previous, prepared, new, merged))


def merge_report(previous: DataFrame, prepared: DataFrame, new: DataFrame,
                 merged: DataFrame) -> DataFrame:
    """Kept rows, lapsed IDs, registry IDs still missing, and new rows dropped as delivered.

    Computed from the merge's inputs and its (stored) result in one
    aggregation per ID over all of them. A NULL ID equals no other.
    """
    sides = {"previous": previous, "registry": prepared, "new": new,
             "kept": merged.filter(F.col("origin") == "previous"), "added": merged.filter(F.col("origin") != "previous")}
    rows = None
    for side, df in sides.items():
        one = df.select(ID, F.lit(side).alias("side"))
        rows = one if rows is None else rows.unionByName(one)
    per_id = rows.groupBy(ID).agg(*[F.count_if(F.col("side") == side).alias(side) for side in sides])
    known = F.col(ID).isNotNull()
    totals = per_id.agg(
        F.coalesce(F.sum("kept"), F.lit(0)).alias("kept_rows"),
        F.count_if((F.col("previous") > 0) & ~(known & (F.col("registry") > 0))).alias("lapsed_ids"),
        F.count_if((F.col("registry") > 0) & ~(known & (F.col("kept") + F.col("added") > 0))).alias("missing_registry_ids"),
        F.coalesce(F.sum(F.when(known & (F.col("kept") > 0), F.col("new"))), F.lit(0)).alias("new_rows_already_delivered"))
    return totals.unpivot([], totals.columns, "metric", "value")


def registry_gaps(prepared: DataFrame, delivery: DataFrame, aliases: DataFrame) -> DataFrame:
    """Registry entries covered neither by delivered ID nor by tolerant name and state keys."""
    by_id = prepared.join(delivery.select(ID).distinct(), ID, "left_anti")
    keys = delivery.select(match_key("figure_name").alias("name_key"),
                           match_key("district_id").alias("state_key"))
    keys = rewrite_state_keys(keys, aliases).distinct()
    reg = by_id.withColumns({"name_key": match_key("nm_candidato"),
                             "state_key": match_key("nm_ue")})
    return reg.join(keys, ["name_key", "state_key"], "left_anti").select(
        ID, "nr_candidato", "nm_candidato", "nm_urna_candidato", "nm_ue", "ds_cargo")


REVIEW_COLUMNS = ("review_round", "row_id", "district_id", "ocd_id", "district_type",
                  "office_title", "figure_name", "nome_urna", "figure_id", "party_id", "url",
                  ID, "dup")


def review_decisions(reviews: DataFrame, review_round: str | None = None) -> DataFrame:
    """Accepted when the group size reads 1 or the row is a hand correction, else pending."""
    rows = reviews if review_round is None else \
        reviews.filter(F.col("review_round") == F.lit(review_round))
    accepted = (F.col("dup") == 1) | (F.col("review_round") == F.lit("corrections"))
    return rows.select(*REVIEW_COLUMNS, F.when(accepted, F.lit("accepted"))
                       .otherwise(F.lit("pending")).alias("decision"))


ELEVEN_DIGITS = "^[0-9]{11}$"


def delivery_checks(deliveries: DataFrame, registry_ids: DataFrame) -> DataFrame:
    """One row per violating delivered row and problem; a clean delivery gives none.

    Problems: ``null_id``, ``bad_id`` (not eleven ASCII digits),
    ``repeated_id`` (every copy of an ID occurring twice within its
    delivery), ``not_in_registry`` (a well-formed ID absent from the
    registry) and ``missing_figure_id``.
    """
    rows = deliveries.select("delivered_on", ID, "figure_id")
    counts = rows.filter(F.col(ID).isNotNull()).groupBy("delivered_on", ID) \
        .agg(F.count(F.lit(1)).alias("__copies"))
    ids = registry_ids.select(F.col(ID).alias("__reg_id")).distinct() \
        .withColumn("__in_registry", F.lit(True))
    joined = rows.join(counts, ["delivered_on", ID], "left") \
        .join(ids, rows[ID] == F.col("__reg_id"), "left")
    well_formed = F.coalesce(F.col(ID).rlike(ELEVEN_DIGITS), F.lit(False))
    problems = F.array_compact(F.array(
        F.when(F.col(ID).isNull(), F.lit("null_id")),
        F.when(F.col(ID).isNotNull() & ~well_formed, F.lit("bad_id")),
        F.when(F.col("__copies") > 1, F.lit("repeated_id")),
        F.when(well_formed & F.col("__in_registry").isNull(), F.lit("not_in_registry")),
        F.when(F.col("figure_id").isNull(), F.lit("missing_figure_id"))))
    return joined.select("delivered_on", ID, "figure_id", F.explode(problems).alias("problem"))


class PublicationBlocked(RuntimeError):
    """A delivery holds rows with a NULL or repeated person ID."""


def blocking_rows(delivery: DataFrame) -> DataFrame:
    """Person IDs that block publication: NULL, or occurring more than once."""
    return delivery.groupBy(ID).agg(F.count(F.lit(1)).alias("copies")) \
        .filter(F.col(ID).isNull() | (F.col("copies") > 1))


def assert_publishable(delivery: DataFrame) -> None:
    """Raise when a delivery holds a NULL or repeated person ID (one aggregation)."""
    if blocking_rows(delivery).limit(1).count():
        raise PublicationBlocked("delivery has NULL or repeated person IDs")


def coverage_by_state(prepared: DataFrame, delivery: DataFrame) -> DataFrame:
    """Per canonical state: registry IDs, those delivered, those missing, and the share."""
    delivered = delivery.select(F.col(ID).alias("__did")).distinct() \
        .withColumn("__delivered", F.lit(True))
    j = prepared.join(delivered, prepared[ID] == F.col("__did"), "left")
    counts = j.groupBy("nome_ue").agg(
        F.count(F.lit(1)).alias("registry_ids"),
        F.count_if(F.col("__delivered").isNotNull()).cast("bigint").alias("delivered_ids"))
    return counts.select(
        "nome_ue", "registry_ids", "delivered_ids",
        (F.col("registry_ids") - F.col("delivered_ids")).alias("missing_ids"),
        (F.col("delivered_ids") / F.col("registry_ids")).cast("double").alias("share"))


def upsert_by_id(target: DataFrame, source: DataFrame) -> DataFrame:
    """Insert source rows whose ID is absent from the target; target rows win.

    All copies of a new repeated ID are inserted. Applying the same source
    again inserts nothing, so the merge is idempotent.
    """
    present = target.select(ID).distinct()
    return target.unionByName(anti_join(source, present, [ID], nulls_match=True))


def conflicting_ids(target: DataFrame, source: DataFrame) -> DataFrame:
    """IDs present in both tables whose rows differ in any delivery column."""
    t = target.select(*DELIVERY).distinct()
    s = source.select(*DELIVERY).distinct()
    both = t.select(ID).distinct().join(s.select(ID).distinct(), ID, "left_semi")
    differ = t.exceptAll(s).select(ID).unionByName(s.exceptAll(t).select(ID)).distinct()
    return both.join(differ, ID, "left_semi")


def row_fingerprint(cols: Sequence[str]) -> Column:
    """A 64-bit hash of a row; NULL flags keep (x, NULL) apart from (NULL, x)."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols],
                      *[F.col(c).isNull() for c in cols])


def delivery_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Person IDs added, removed or whose rows changed from one delivery to the next.

    Each side is reduced per ID to its row count and an order-insensitive
    fingerprint (the sum of row hashes), in one aggregation over both sides,
    so an ID with very many rows is pre-aggregated rather than collected.
    NULL IDs form one group.
    """
    cols = [c for c in DELIVERY]
    marked = before.select(ID, F.lit(1).alias("__b"), row_fingerprint(cols).alias("__h")) \
        .unionByName(after.select(ID, F.lit(0).alias("__b"), row_fingerprint(cols).alias("__h")))
    h = F.col("__h").cast("decimal(38,0)")
    per_id = marked.groupBy(ID).agg(
        F.sum("__b").alias("rows_before"), F.sum(1 - F.col("__b")).alias("rows_after"),
        F.sum(F.when(F.col("__b") == 1, h)).alias("__hb"),
        F.sum(F.when(F.col("__b") == 0, h)).alias("__ha"))
    change = (F.when(F.col("rows_before") == 0, F.lit("added"))
              .when(F.col("rows_after") == 0, F.lit("removed"))
              .when((F.col("rows_before") != F.col("rows_after")) |
                    (F.col("__hb") != F.col("__ha")), F.lit("changed")))
    return per_id.select(ID, change.alias("change"),
                         F.col("rows_before").cast("bigint").alias("rows_before"),
                         F.col("rows_after").cast("bigint").alias("rows_after")) \
        .filter(F.col("change").isNotNull())
