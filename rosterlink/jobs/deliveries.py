"""Jobs that build, check and publish deliveries.

The three delivery runs chain through stored tables: the first links
profiles exactly, the second revalidates it with reviewed rows and leaves a
backlog, the third links the backlog with tolerant keys and merges the
result. Each run writes into its own run folder under the session's
checkpoint root and returns the delivered rows read back from what it wrote.
Once all is written the run is recorded as finished, and a later session finds
its tables with ``snapshots.load_output``. ``delivery_chain`` does all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlink import config
from rosterlink.jobs import duck
from rosterlink.jobs.linking import stored_links
from rosterlink.jobs.profiles import CONSOLIDATE_PROFILES_SQL
from rosterlink.operators import dedup
from rosterlink.operators.audit import distinct_count as count_distinct_ids
from rosterlink.operators.audit import group_counts as count_groups
from rosterlink.operators.audit import null_audit as count_nulls
from rosterlink.operators.audit import row_count as count_rows
from rosterlink.operators.audit import with_totals as add_totals
from rosterlink.operators.joins import flag_membership as flag_rows
from rosterlink.plans import deliveries as plans
from rosterlink.plans import linking
from rosterlink.plans.profiles import consolidate_profiles, lines_without_copies, profile_lines, repeated_lines, stack_profiles
from rosterlink.plans.registry import ambiguous_ids, ineligible_registry, prepare_registry as prepare
from rosterlink.plans.registry import resolve_snapshot
from rosterlink.session import run_folder
from rosterlink.sources import delimited, jsonl, review, snapshots
from rosterlink.sources.tables import TABLES, Tables

ID = config.PERSON_ID
DELIVERY = list(config.DELIVERY_COLUMNS)
LINE_COLUMNS = ("row_id", *config.CONTRACT_COLUMNS)
FIRST_SNAPSHOT = "2030-09-01"
FIRST_DELIVERY = "2030-09-04"
SECOND_SNAPSHOT = "2030-09-10"
SECOND_DELIVERY = "2030-09-11"
AUDITED_COLUMNS = ("figure_name", "nome_urna", "figure_id", "district_id", "district_name",
                   "office_title", "party_id", "party", "ocd_id", "url", ID)


def prepared(t: Tables, snapshot=None) -> DataFrame:
    reg = t.registry
    return prepare(reg, resolve_snapshot(reg, snapshot)).table


def stored_registry(t: Tables, out: str, snapshot=None) -> DataFrame:
    """The prepared registry of a snapshot, stored below ``out``, as several steps read it."""
    reg = t.registry
    date = resolve_snapshot(reg, snapshot)
    ambiguous = snapshots.store_keys(ambiguous_ids(reg, date), f"{out}/ambiguous_ids")
    snapshots.write_new(prepare(reg, date, ambiguous).table, f"{out}/registry")
    return snapshots.read_stored(t.spark, f"{out}/registry")


def consolidated(t: Tables) -> DataFrame:
    return consolidate_profiles(t.profiles, t.legacy_profiles, t.extra_profiles,
                                t.divisions).table


def stacked(t: Tables, lines: DataFrame) -> DataFrame:
    return stack_profiles(lines, t.legacy_profiles, t.extra_profiles, t.divisions)


def lines_once(t: Tables, out: str, cols=None) -> DataFrame:
    """The profile lines; those loaded more than once are listed below ``out``."""
    return lines_without_copies(t.profiles, snapshots.store_keys(repeated_lines(t.profiles), f"{out}/repeated_lines"), cols)


def link_exact(spark: SparkSession, root: str, snapshot: str = FIRST_SNAPSHOT) -> DataFrame:
    """Non-repeated profiles linked exactly, one delivered row per person ID.

    The links are stored once, and the link report beside them.
    """
    t, out = Tables(spark, root), run_folder(spark, "link_exact")
    reg = prepared(t, snapshot)
    snapshots.write_new(plans.marked_links(stacked(t, lines_once(t, out)), reg), f"{out}/links")
    result = plans.deliver_exact(snapshots.read_stored(spark, f"{out}/links"), reg)
    snapshots.write_new(result.report, f"{out}/report")
    return result.delivery


def first_delivery(spark: SparkSession, root: str, snapshot: str = FIRST_SNAPSHOT) -> DataFrame:
    """First delivery: raw sources to a published table linked to one registry snapshot.

    Writes the delivery (Parquet), a CSV and a JSON-lines export, verifies
    the JSON by reading it back, and writes audits: NULL counts, rows and
    distinct IDs per office with a total row, and registry IDs with no
    linked profile. Publication is refused when an ID is NULL or repeated.
    """
    t = Tables(spark, root)
    out = run_folder(spark, "first_delivery")
    reg = stored_registry(t, out, snapshot)
    snapshots.write_new(plans.marked_links(stacked(t, lines_once(t, out)), reg), f"{out}/links")
    links = snapshots.read_stored(spark, f"{out}/links")
    result = plans.deliver_exact(links, reg)
    plans.assert_publishable(result.delivery)
    snapshots.write_new(result.delivery, f"{out}/delivery")
    delivery = snapshots.read_stored(spark, f"{out}/delivery")
    delimited.write_delimited(delivery, f"{out}/delivery_csv")
    jsonl.write_json(delivery, f"{out}/delivery_json")
    diff = jsonl.verify_json_export(spark, delivery, f"{out}/delivery_json")
    snapshots.write_new(diff, f"{out}/json_differences")
    snapshots.write_new(count_nulls(delivery, AUDITED_COLUMNS), f"{out}/null_audit")
    per_office = add_totals(count_groups(delivery, ["office_title"], ID), "office_title")
    snapshots.write_new(per_office, f"{out}/office_counts")
    missing = reg.join(links.select(ID), ID, "left_anti")
    snapshots.write_new(missing, f"{out}/registry_without_profile")
    snapshots.write_new(result.report, f"{out}/link_report")
    snapshots.finish_run(spark, out)
    return delivery


def revalidated(t: Tables, out: str, snapshot: str = SECOND_SNAPSHOT,
                previous: DataFrame | None = None) -> DataFrame:
    if previous is None:
        previous = plans.deliveries_of(t.past_deliveries, FIRST_DELIVERY)
    new, reg = plans.accepted_reviews(t.reviews), prepared(t, snapshot)
    delivered = previous.select(ID).unionByName(new.select(ID))
    lapsed = snapshots.store_keys(plans.lapsed_ids(delivered, reg), f"{out}/lapsed_ids")
    return plans.revalidate_delivery(previous, new, reg, lapsed)


def revalidate_delivery(spark: SparkSession, root: str,
                        snapshot: str = SECOND_SNAPSHOT) -> DataFrame:
    """The first delivery plus accepted reviews, each flagged against the registry.

    Writes the flagged rows, the counts per flag value (NULL included) and
    the approved rows as the new delivery table; returns the flagged rows.
    """
    out = run_folder(spark, "revalidate_delivery")
    snapshots.write_new(revalidated(Tables(spark, root), out, snapshot), f"{out}/revalidated")
    flagged = snapshots.read_stored(spark, f"{out}/revalidated")
    snapshots.write_new(plans.flag_counts(flagged), f"{out}/flag_counts")
    approved = flagged.filter(F.col("tse_deferido") == F.lit(config.IN_REGISTRY)).select(*DELIVERY)
    snapshots.write_new(approved, f"{out}/approved")
    return flagged


def build_backlog(spark: SparkSession, root: str,
                  delivered_on: str = SECOND_DELIVERY) -> DataFrame:
    """Undelivered profiles plus pending reviews, deduplicated, placeholders thinned.

    The backlog is stored as a snapshot for the next run and read back.
    """
    t = Tables(spark, root)
    delivered = plans.deliveries_of(t.past_deliveries, delivered_on)
    path = f"{run_folder(spark, 'build_backlog')}/backlog"
    snapshots.write_new(plans.build_backlog(stacked(t, t.profiles), delivered, t.reviews), path)
    return snapshots.read_stored(spark, path)


def corrections_delivery(spark: SparkSession, root: str, snapshot: str = SECOND_SNAPSHOT,
                         sep: str = ";", previous: DataFrame | None = None) -> DataFrame:
    """Second delivery: revalidated rows that are still in the registry.

    Writes the approved rows as a table and as delimited text with ``sep``,
    the counts per membership flag, and the backlog table for the next run.
    With the ``previous`` delivery given, the table of past deliveries is not
    read, and the backlog holds what the approved rows leave open.
    """
    t = Tables(spark, root)
    out = run_folder(spark, "corrections_delivery")
    flagged = revalidated(t, out, snapshot, previous)
    flagged_path = f"{out}/revalidated"
    snapshots.write_new(flagged, flagged_path)
    flagged = snapshots.read_stored(spark, flagged_path)
    snapshots.write_new(plans.flag_counts(flagged), f"{out}/flag_counts")
    approved = flagged.filter(F.col("tse_deferido") == F.lit(config.IN_REGISTRY)).select(*DELIVERY)
    snapshots.write_new(approved, f"{out}/approved")
    approved = snapshots.read_stored(spark, f"{out}/approved")
    delimited.write_delimited(approved, f"{out}/approved_csv", sep=sep)
    delivered = plans.deliveries_of(t.past_deliveries, SECOND_DELIVERY) if previous is None else approved
    snapshots.write_new(plans.build_backlog(stacked(t, t.profiles), delivered, t.reviews), f"{out}/backlog")
    snapshots.finish_run(spark, out)
    return approved


def recover_leftovers(spark: SparkSession, root: str) -> DataFrame:
    """Undelivered and repeated profiles relinked to the registry entries still missing.

    Writes the result, the matched rows of IDs with several rows as a review
    file, and the number of leftovers removed as already corrected.
    """
    t = Tables(spark, root)
    out = run_folder(spark, "recover_leftovers")
    snapshots.write_new(plans.exact_links(consolidated(t), prepared(t, FIRST_SNAPSHOT)), f"{out}/links")
    links = snapshots.read_stored(spark, f"{out}/links")
    delivered = plans.deliveries_of(t.past_deliveries, FIRST_DELIVERY)
    corrections = t.reviews.filter(F.col("review_round") == F.lit("corrections"))
    remaining = prepared(t, SECOND_SNAPSHOT).join(delivered.select(ID), ID, "left_anti")
    result = plans.recover_leftovers(links, delivered, corrections, remaining)
    snapshots.write_new(result.rows, f"{out}/leftovers")
    rows = snapshots.read_stored(spark, f"{out}/leftovers")
    review.export_review(rows.filter((F.col("side") == "matched") & (F.col("n") > 1)),
                         f"{out}/review", [ID], ["source_table", "row_id"])
    snapshots.write_new(result.removed_as_corrected, f"{out}/removed_as_corrected")
    return rows


def stored_lines(t: Tables, out: str) -> DataFrame:
    """The profile lines, stored below ``out``, as several steps read them."""
    snapshots.write_new(lines_once(t, out, LINE_COLUMNS), f"{out}/lines")
    return snapshots.read_stored(t.spark, f"{out}/lines")


def merge_links(t: Tables, out: str, previous: DataFrame, eligible: DataFrame, links: DataFrame,
                lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge accepted links and reviews into the previous delivery, and report on it.

    Returns the delivery and the lines of links to be reviewed. Lines whose
    person ID stays delivered from before are dropped by ID, before the columns
    of the others are looked up, together with those of the lines to review.
    """
    lapsed = snapshots.store_keys(plans.lapsed_ids(previous, eligible), f"{out}/lapsed_ids")
    kept = plans.still_listed(previous, eligible, lapsed).select(ID)
    accepted = links.filter(F.col("status") == "accepted").select("row_id", ID, "status")
    wanted = accepted.join(kept, ID, "left_anti").unionByName(
        links.filter(F.col("status") == "review").select("row_id", ID, "status"))
    snapshots.write_new(lines.join(wanted, "row_id"), f"{out}/linked_lines")
    linked = snapshots.read_stored(t.spark, f"{out}/linked_lines")
    reviewed = plans.accepted_reviews(t.reviews)
    new = linked.filter(F.col("status") == "accepted").select(*DELIVERY).unionByName(reviewed)
    snapshots.write_new(plans.merge_delivery(previous, eligible, new, t.parties, lapsed).delivery, f"{out}/delivery")
    delivery = snapshots.read_stored(t.spark, f"{out}/delivery")
    new_ids = accepted.select(ID).unionByName(reviewed.select(ID))
    snapshots.write_new(plans.merge_report(previous, eligible, new_ids, delivery), f"{out}/merge_report")
    return delivery, linked.filter(F.col("status") == "review")


def merge_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Earlier rows still in the registry plus accepted new links with party names.

    Writes the merged delivery as a table and the kept, lapsed, missing and
    dropped counts beside it; returns the table read back.
    """
    t = Tables(spark, root)
    out = run_folder(spark, "merge_delivery")
    date = resolve_snapshot(t.registry, None)
    eligible, lines = stored_registry(t, out, date), stored_lines(t, out)
    links = stored_links(spark, out, lines, eligible, ineligible_registry(t.registry, date), t.name_aliases)
    snapshots.write_new(links.select("row_id", ID, "status"), f"{out}/links")
    previous = plans.deliveries_of(t.past_deliveries, SECOND_DELIVERY)
    return merge_links(t, out, previous, eligible, snapshots.read_stored(spark, f"{out}/links"), lines)[0]


def tolerant_delivery(spark: SparkSession, root: str, previous: DataFrame | None = None) -> DataFrame:
    """Third delivery: tolerant links of the backlog merged into the last delivery.

    Exports the rows needing review with rivals together and reads the
    reviewed file back as text; writes the merged delivery as a table and
    as CSV, the kept/lapsed/missing counts, the registry gaps and the
    unmatched report. The last delivery is ``previous``, or else that in the
    table of past deliveries.
    """
    t = Tables(spark, root)
    out = run_folder(spark, "tolerant_delivery")
    date = resolve_snapshot(t.registry, None)
    eligible = stored_registry(t, out, date)
    ineligible = ineligible_registry(t.registry, date)
    lines = stored_lines(t, out)
    links_path = f"{out}/links"
    snapshots.write_new(stored_links(spark, out, lines, eligible, ineligible, t.name_aliases), links_path)
    links = snapshots.read_stored(spark, links_path)
    if previous is None:
        previous = plans.deliveries_of(t.past_deliveries, SECOND_DELIVERY)
    delivery, to_review = merge_links(t, out, previous, eligible, links, lines)
    review.export_review(with_rivals(to_review), f"{out}/review_export", [ID], ["row_id"])
    reviewed = delimited.read_delimited(spark, f"{out}/review_export")
    snapshots.write_new(reviewed, f"{out}/review_import")
    delimited.write_delimited(delivery, f"{out}/delivery_csv")
    snapshots.write_new(plans.registry_gaps(eligible, delivery, t.name_aliases),
                       f"{out}/registry_gaps")
    snapshots.write_new(linking.unmatched_report(links, lines), f"{out}/unmatched_report")
    snapshots.finish_run(spark, out)
    return delivery


def delivery_chain(spark: SparkSession, root: str) -> DataFrame:
    """The three deliveries in a row, each starting from what the one before it stored."""
    first = first_delivery(spark, root)
    second = corrections_delivery(spark, root, previous=first)
    return tolerant_delivery(spark, root, previous=second)


def review_rows(links: DataFrame, lines: DataFrame) -> DataFrame:
    """Backlog links with status review, their profile columns and rival count."""
    return with_rivals(links.filter(F.col("status") == "review").select(ID, "row_id")
                       .join(lines.select("row_id", *config.BACKLOG_COLUMNS), "row_id"))


def with_rivals(rows: DataFrame) -> DataFrame:
    """Lines to be reviewed, with the number of lines linked to the same person ID."""
    counts = rows.groupBy(ID).agg(F.count(F.lit(1)).alias("dup"))
    return rows.join(counts, ID).select(ID, "row_id", *config.BACKLOG_COLUMNS, "dup")


REVIEW_EXPORT_SCHEMA = T.StructType([
    T.StructField(ID, T.StringType()), T.StructField("row_id", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in config.BACKLOG_COLUMNS],
    T.StructField("dup", T.LongType())])


def export_review(spark: SparkSession, root: str) -> DataFrame:
    """Rows needing a person's decision, written with rivals adjacent and read back."""
    t = Tables(spark, root)
    out = run_folder(spark, "export_review")
    eligible, ineligible = prepared(t), ineligible_registry(t.registry,
                                                            resolve_snapshot(t.registry, None))
    lines = profile_lines(t.profiles, LINE_COLUMNS)
    links = linking.link_backlog(lines, eligible, ineligible, t.name_aliases)
    review.export_review(review_rows(links, lines), f"{out}/review", [ID], ["row_id"])
    return delimited.read_delimited(spark, f"{out}/review", schema=REVIEW_EXPORT_SCHEMA)


def registry_gaps(spark: SparkSession, root: str, delivered_on: str = SECOND_DELIVERY) -> DataFrame:
    """Prepared registry entries the delivery covers neither by ID nor by tolerant keys."""
    t = Tables(spark, root)
    delivery = plans.deliveries_of(t.past_deliveries, delivered_on)
    return plans.registry_gaps(prepared(t), delivery, t.name_aliases)


def apply_review(spark: SparkSession, root: str, review_round: str | None = None) -> DataFrame:
    """Reviewed rows split into accepted and pending, each written as its own table."""
    t = Tables(spark, root)
    out = run_folder(spark, "apply_review")
    decided = plans.review_decisions(t.reviews, review_round)
    for decision in ("accepted", "pending"):
        snapshots.write_new(decided.filter(F.col("decision") == decision), f"{out}/{decision}")
    schema = decided.schema
    return snapshots.read_stored(spark, f"{out}/accepted", schema).unionByName(
        snapshots.read_stored(spark, f"{out}/pending", schema))


def flag_membership(spark: SparkSession, root: str, snapshot=None) -> DataFrame:
    """Every delivered row marked sim, não or NULL against the prepared registry."""
    t = Tables(spark, root)
    flagged = flag_rows(t.past_deliveries, prepared(t, snapshot).select(ID), on=ID,
                        guard="figure_id", yes=config.IN_REGISTRY, no=config.NOT_IN_REGISTRY)
    return flagged.select("delivered_on", ID, "figure_id", "tse_deferido")


def delivery_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of a published delivery's promises, one row per row and problem."""
    t = Tables(spark, root)
    return plans.delivery_checks(t.past_deliveries, prepared(t).select(ID))


def coverage_by_state(spark: SparkSession, root: str,
                      delivered_on: str = SECOND_DELIVERY) -> DataFrame:
    """Per state: registry IDs, those delivered, those missing, and the share."""
    t = Tables(spark, root)
    return plans.coverage_by_state(prepared(t), plans.deliveries_of(t.past_deliveries,
                                                                    delivered_on))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of every table."""
    t = Tables(spark, root)
    parts = [count_rows(getattr(t, name), name) for name in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct person IDs of each past delivery (NULL a value)."""
    return count_distinct_ids(Tables(spark, root).past_deliveries, ID, by=["delivered_on"])


def group_counts(spark: SparkSession, root: str, delivered_on: str = SECOND_DELIVERY) -> DataFrame:
    """Rows and distinct person IDs per office in one delivery."""
    d = plans.deliveries_of(Tables(spark, root).past_deliveries, delivered_on)
    return count_groups(d, ["office_title"], ID)


def with_totals(spark: SparkSession, root: str, delivered_on: str = SECOND_DELIVERY) -> DataFrame:
    """Per-office delivery counts with a Total row."""
    return add_totals(group_counts(spark, root, delivered_on), "office_title")


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the audited delivery columns, one row per delivery."""
    return count_nulls(Tables(spark, root).past_deliveries, AUDITED_COLUMNS, by=["delivered_on"])


def drop_placeholder_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed rows with the placeholder URL dropped from pairs per person ID (no recount)."""
    r = Tables(spark, root).reviews.select("review_round", "row_id", ID, "url")
    return dedup.drop_placeholder_pairs(r, [ID], "url", config.PLACEHOLDER_URL)


def drop_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed rows with placeholder and missing URLs dropped where an ID has several, recounted."""
    r = Tables(spark, root).reviews.select("review_round", "row_id", ID, "url")
    return dedup.drop_placeholders(r, [ID], "url", config.PLACEHOLDER_URL)


def delivery_diff(spark: SparkSession, root: str, before: str = FIRST_DELIVERY,
                  after: str = SECOND_DELIVERY) -> DataFrame:
    """Person IDs added, removed or changed between two delivery dates."""
    past = Tables(spark, root).past_deliveries
    return plans.delivery_diff(plans.deliveries_of(past, before), plans.deliveries_of(past, after))


# Reference SQL (DuckDB) for the jobs above, over the tables as views.

_D = ", ".join(DELIVERY)
_PREP_LATEST = duck.prepared_registry_ctes()

REVALIDATE_DELIVERY_SQL = f"""WITH {duck.prepared_registry_ctes(duck.date(SECOND_SNAPSHOT))},
stacked AS (
  SELECT {_D}, 'previous' AS origin FROM past_deliveries WHERE delivered_on = DATE '{FIRST_DELIVERY}'
  UNION ALL
  SELECT district_id, ocd_id, district_type, office_title, figure_name, nome_urna, figure_id,
         party_id, url, NULL, NULL, nr_cpf_candidato, 'new' FROM reviews
  WHERE dup = 1 AND nr_cpf_candidato IS NOT NULL)
SELECT s.*, CASE WHEN s.nr_cpf_candidato IN (SELECT nr_cpf_candidato FROM prep) THEN 'sim'
                 WHEN s.figure_id IS NOT NULL THEN 'não' END AS tse_deferido
FROM stacked s"""

CORRECTIONS_DELIVERY_SQL = f"""SELECT {_D} FROM ({REVALIDATE_DELIVERY_SQL}) WHERE tse_deferido = 'sim'"""

FLAG_MEMBERSHIP_SQL = f"""WITH {_PREP_LATEST}
SELECT delivered_on, nr_cpf_candidato, figure_id,
       CASE WHEN nr_cpf_candidato IN (SELECT nr_cpf_candidato FROM prep) THEN 'sim'
            WHEN figure_id IS NOT NULL THEN 'não' END AS tse_deferido
FROM past_deliveries"""

COVERAGE_BY_STATE_SQL = f"""WITH {_PREP_LATEST},
d AS (SELECT DISTINCT nr_cpf_candidato FROM past_deliveries WHERE delivered_on = DATE '{SECOND_DELIVERY}'),
c AS (SELECT nome_ue, CAST(count(*) AS BIGINT) AS registry_ids,
             CAST(count(*) FILTER (WHERE nr_cpf_candidato IN (SELECT nr_cpf_candidato FROM d)) AS BIGINT)
               AS delivered_ids FROM prep GROUP BY nome_ue)
SELECT nome_ue, registry_ids, delivered_ids, registry_ids - delivered_ids AS missing_ids,
       CAST(delivered_ids AS DOUBLE) / registry_ids AS share FROM c"""

ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {name})) AS BIGINT) AS column_count FROM {name}"
    for name in TABLES)

DISTINCT_COUNT_SQL = """SELECT delivered_on, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT nr_cpf_candidato) + max(CASE WHEN nr_cpf_candidato IS NULL THEN 1 ELSE 0 END)
       AS BIGINT) AS distinct_ids
FROM past_deliveries GROUP BY delivered_on"""

GROUP_COUNTS_SQL = f"""SELECT office_title, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT nr_cpf_candidato) + max(CASE WHEN nr_cpf_candidato IS NULL THEN 1 ELSE 0 END)
       AS BIGINT) AS distinct_ids
FROM past_deliveries WHERE delivered_on = DATE '{SECOND_DELIVERY}' GROUP BY office_title"""

WITH_TOTALS_SQL = f"""WITH g AS ({GROUP_COUNTS_SQL})
SELECT office_title, n_rows, distinct_ids, false AS is_total FROM g
UNION ALL
SELECT 'Total', CAST(coalesce(sum(n_rows), 0) AS BIGINT), CAST(coalesce(sum(distinct_ids), 0) AS BIGINT),
       true FROM g"""

NULL_AUDIT_SQL = "SELECT delivered_on, CAST(count(*) AS BIGINT) AS n_rows, " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}_nulls" for c in AUDITED_COLUMNS
) + " FROM past_deliveries GROUP BY delivered_on"

DELIVERY_CHECKS_SQL = f"""WITH {_PREP_LATEST},
r AS (SELECT d.delivered_on, d.nr_cpf_candidato, d.figure_id,
             CASE WHEN d.nr_cpf_candidato IS NULL THEN NULL
                  ELSE count(*) OVER (PARTITION BY d.delivered_on, d.nr_cpf_candidato) END AS copies,
             coalesce(regexp_full_match(d.nr_cpf_candidato, '[0-9]{{11}}'), false) AS ok
      FROM past_deliveries d)
SELECT delivered_on, nr_cpf_candidato, figure_id, 'null_id' AS problem FROM r WHERE nr_cpf_candidato IS NULL
UNION ALL SELECT delivered_on, nr_cpf_candidato, figure_id, 'bad_id' FROM r
  WHERE nr_cpf_candidato IS NOT NULL AND NOT ok
UNION ALL SELECT delivered_on, nr_cpf_candidato, figure_id, 'repeated_id' FROM r WHERE copies > 1
UNION ALL SELECT delivered_on, nr_cpf_candidato, figure_id, 'not_in_registry' FROM r
  WHERE ok AND nr_cpf_candidato NOT IN (SELECT nr_cpf_candidato FROM prep)
UNION ALL SELECT delivered_on, nr_cpf_candidato, figure_id, 'missing_figure_id' FROM r
  WHERE figure_id IS NULL"""

REGISTRY_GAPS_SQL = f"""WITH {_PREP_LATEST},
d AS (SELECT * FROM past_deliveries WHERE delivered_on = DATE '{SECOND_DELIVERY}'),
ak AS (SELECT {duck.match_key('alias')} AS alias_key, min({duck.match_key('canonical')}) AS canonical_key
       FROM name_aliases WHERE field = 'state' GROUP BY 1),
dk AS (SELECT DISTINCT {duck.match_key('d.figure_name')} AS name_key,
              coalesce(ak.canonical_key, {duck.match_key('d.district_id')}) AS state_key
       FROM d LEFT JOIN ak ON ak.alias_key = {duck.match_key('d.district_id')})
SELECT nr_cpf_candidato, nr_candidato, nm_candidato, nm_urna_candidato, nm_ue, ds_cargo FROM prep p
WHERE nr_cpf_candidato NOT IN (SELECT nr_cpf_candidato FROM d WHERE nr_cpf_candidato IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM dk WHERE dk.name_key = {duck.match_key('p.nm_candidato')}
                  AND dk.state_key = {duck.match_key('p.nm_ue')})"""

APPLY_REVIEW_SQL = """SELECT review_round, row_id, district_id, ocd_id, district_type, office_title,
  figure_name, nome_urna, figure_id, party_id, url, nr_cpf_candidato, dup,
  CASE WHEN dup = 1 OR review_round = 'corrections' THEN 'accepted' ELSE 'pending' END AS decision
FROM reviews"""

_CONS = f"cons AS ({CONSOLIDATE_PROFILES_SQL})"
_NINE = ", ".join(config.BACKLOG_COLUMNS)
_EIGHT = ", ".join(c for c in config.BACKLOG_COLUMNS if c != "url")


def _exact_links_cte(prep: str) -> str:
    cols = ", ".join(f"c.{c}" for c in config.CONTRACT_COLUMNS if c != "party")
    return f"""links_{prep} AS (
  SELECT c.source_table, c.row_id, {cols}, coalesce(c.party, p.nm_partido) AS party,
         p.nr_cpf_candidato, c.repeated
  FROM cons c JOIN {prep} p ON c.figure_id = p.nr_candidato AND c.office_title = p.nome_cargo
   AND {duck.fold('c.district_id')} = {duck.fold('p.nome_ue')})"""


LINK_EXACT_SQL = f"""WITH {duck.prepared_registry_ctes(duck.date(FIRST_SNAPSHOT))}, {_CONS},
{_exact_links_cte('prep')},
u AS (SELECT * FROM links_prep WHERE NOT repeated),
per_id AS (
  SELECT nr_cpf_candidato, sum(c) AS n, count(*) FILTER (WHERE c = 2) AS pairs,
         count(*) FILTER (WHERE c > 2) AS more
  FROM (SELECT nr_cpf_candidato, nome_urna, count(*) AS c FROM u GROUP BY ALL) GROUP BY 1),
ranked AS (
  SELECT u.*, row_number() OVER (PARTITION BY nr_cpf_candidato, nome_urna
                                 ORDER BY source_table, row_id) AS rk,
         count(*) OVER (PARTITION BY nr_cpf_candidato, nome_urna) AS cu FROM u)
SELECT {", ".join("r." + c for c in DELIVERY)} FROM ranked r JOIN per_id p USING (nr_cpf_candidato)
WHERE p.n = 1 OR (p.pairs = 1 AND p.more = 0 AND r.cu = 2 AND r.rk = 1)"""

FIRST_DELIVERY_SQL = LINK_EXACT_SQL

BUILD_BACKLOG_SQL = f"""WITH {_CONS},
d AS (SELECT * FROM past_deliveries WHERE delivered_on = DATE '{SECOND_DELIVERY}'),
todo AS (SELECT * FROM cons c WHERE NOT EXISTS (
  SELECT 1 FROM d WHERE d.figure_id IS NOT DISTINCT FROM c.figure_id
    AND d.figure_name IS NOT DISTINCT FROM c.figure_name
    AND d.district_id IS NOT DISTINCT FROM c.district_id)),
rows_ AS (SELECT DISTINCT * FROM (SELECT {_NINE} FROM todo
                                  UNION ALL SELECT {_NINE} FROM reviews WHERE dup IS DISTINCT FROM 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY {_EIGHT}) AS n FROM rows_),
kept AS (SELECT {_NINE} FROM sized WHERE NOT (n > 1 AND (lower(url) = 'ne' OR url IS NULL)))
SELECT {_NINE}, CAST(count(*) OVER (PARTITION BY {_EIGHT}) AS BIGINT) AS dup FROM kept"""

RECOVER_LEFTOVERS_SQL = f"""WITH {duck.prepared_registry_ctes(duck.date(FIRST_SNAPSHOT))},
{duck.prepared_registry_ctes(duck.date(SECOND_SNAPSHOT), 'prep2')}, {_CONS},
{_exact_links_cte('prep')},
del AS (SELECT * FROM past_deliveries WHERE delivered_on = DATE '{FIRST_DELIVERY}'),
und AS (SELECT * FROM links_prep l WHERE NOT EXISTS (
  SELECT 1 FROM del WHERE del.district_id IS NOT DISTINCT FROM l.district_id
    AND del.figure_id IS NOT DISTINCT FROM l.figure_id
    AND del.office_title IS NOT DISTINCT FROM l.office_title)),
lo AS (SELECT * FROM und u WHERE NOT EXISTS (
  SELECT 1 FROM reviews r WHERE r.review_round = 'corrections'
    AND r.figure_name IS NOT DISTINCT FROM u.figure_name)),
rem AS (SELECT * FROM prep2 WHERE nr_cpf_candidato NOT IN (
  SELECT nr_cpf_candidato FROM del WHERE nr_cpf_candidato IS NOT NULL)),
m AS (SELECT lo.source_table, lo.row_id, lo.figure_name, lo.figure_id, lo.url, lo.district_id,
             rem.nr_cpf_candidato
      FROM lo LEFT JOIN rem ON lo.figure_name = rem.nm_candidato AND lo.figure_id = rem.nr_candidato
                           AND lo.nome_urna = rem.nm_urna_candidato),
f AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY figure_name, figure_id, url, district_id
                               ORDER BY source_table, row_id, nr_cpf_candidato NULLS FIRST) AS rn
  FROM m) WHERE rn = 1),
mt AS (SELECT *, count(*) OVER (PARTITION BY nr_cpf_candidato) AS n FROM f
       WHERE nr_cpf_candidato IS NOT NULL)
SELECT source_table, row_id, nr_cpf_candidato, CAST(n AS BIGINT) AS n, 'matched' AS side FROM mt
WHERE NOT (n = 2 AND (url IS NOT DISTINCT FROM 'ne' OR url IS NULL))
UNION ALL
SELECT source_table, row_id, nr_cpf_candidato, CAST(NULL AS BIGINT), 'unmatched' FROM f
WHERE nr_cpf_candidato IS NULL"""

_CONTRACT_NO_NAMES = ", ".join(c for c in config.CONTRACT_COLUMNS
                               if c not in ("district_name", "party"))

MERGE_DELIVERY_SQL = f"""WITH {duck.backlog_link_ctes()},
prev AS (SELECT * FROM past_deliveries WHERE delivered_on = DATE '{SECOND_DELIVERY}'),
kept AS (SELECT {_D}, 'previous' AS origin FROM prev
         WHERE nr_cpf_candidato IN (SELECT nr_cpf_candidato FROM prep)),
newrows AS (
  SELECT {", ".join("l." + c for c in config.CONTRACT_COLUMNS if c not in ("district_name", "party"))},
         k.id AS nr_cpf_candidato
  FROM links k JOIN lines l ON l.row_id = k.row_id WHERE k.status = 'accepted'
  UNION ALL
  SELECT {_CONTRACT_NO_NAMES}, nr_cpf_candidato FROM reviews
  WHERE dup = 1 AND nr_cpf_candidato IS NOT NULL),
pn AS (SELECT party_id, min(party) AS party FROM parties GROUP BY party_id),
enr AS (
  SELECT n.district_id, n.ocd_id, n.district_type, n.office_title, n.figure_name, n.nome_urna,
         n.figure_id, n.party_id, n.url, n.district_id AS district_name, pn.party,
         n.nr_cpf_candidato, 'new' AS origin
  FROM newrows n LEFT JOIN pn ON pn.party_id = n.party_id)
SELECT * FROM kept
UNION ALL
SELECT * FROM enr WHERE nr_cpf_candidato NOT IN (SELECT nr_cpf_candidato FROM kept)"""

TOLERANT_DELIVERY_SQL = MERGE_DELIVERY_SQL

# Each run's delivery takes the place of the past deliveries that the next one reads.
DELIVERY_CHAIN_SQL = f"""WITH past_deliveries AS MATERIALIZED (
  WITH past_deliveries AS MATERIALIZED (
    SELECT *, DATE '{FIRST_DELIVERY}' AS delivered_on FROM ({FIRST_DELIVERY_SQL}))
  SELECT *, DATE '{SECOND_DELIVERY}' AS delivered_on FROM ({CORRECTIONS_DELIVERY_SQL}))
SELECT * FROM ({MERGE_DELIVERY_SQL})"""

EXPORT_REVIEW_SQL = f"""WITH {duck.backlog_link_ctes()},
r AS (SELECT k.id AS nr_cpf_candidato, k.row_id, {", ".join("l." + c for c in config.BACKLOG_COLUMNS)}
      FROM links k JOIN lines l ON l.row_id = k.row_id WHERE k.status = 'review')
SELECT r.*, CAST(count(*) OVER (PARTITION BY nr_cpf_candidato) AS BIGINT) AS dup FROM r"""

DROP_PLACEHOLDER_PAIRS_SQL = """SELECT review_round, row_id, nr_cpf_candidato, url, n FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY nr_cpf_candidato) AS BIGINT) AS n FROM reviews)
WHERE NOT (n = 2 AND url = 'ne')"""

DROP_PLACEHOLDERS_SQL = """WITH s AS (
  SELECT *, count(*) OVER (PARTITION BY nr_cpf_candidato) AS n0 FROM reviews),
k AS (SELECT * FROM s WHERE NOT (n0 <> 1 AND url = 'ne'))
SELECT review_round, row_id, nr_cpf_candidato, url,
       CAST(count(*) OVER (PARTITION BY nr_cpf_candidato) AS BIGINT) AS n FROM k"""

_ROW_TEXT = " || chr(31) || ".join(
    f"coalesce(CAST({c} AS VARCHAR), '') || CASE WHEN {c} IS NULL THEN 'N' ELSE 'V' END"
    for c in DELIVERY)

DELIVERY_DIFF_SQL = f"""WITH s AS (
  SELECT nr_cpf_candidato, delivered_on = DATE '{FIRST_DELIVERY}' AS b, {_ROW_TEXT} AS t
  FROM past_deliveries WHERE delivered_on IN (DATE '{FIRST_DELIVERY}', DATE '{SECOND_DELIVERY}')),
g AS (
  SELECT nr_cpf_candidato, count(*) FILTER (WHERE b) AS nb, count(*) FILTER (WHERE NOT b) AS na,
         list(t ORDER BY t) FILTER (WHERE b) AS lb, list(t ORDER BY t) FILTER (WHERE NOT b) AS la
  FROM s GROUP BY nr_cpf_candidato),
c AS (SELECT *, CASE WHEN nb = 0 THEN 'added' WHEN na = 0 THEN 'removed'
                     WHEN nb <> na OR lb <> la THEN 'changed' END AS change FROM g)
SELECT nr_cpf_candidato, change, CAST(nb AS BIGINT) AS rows_before, CAST(na AS BIGINT) AS rows_after
FROM c WHERE change IS NOT NULL"""
