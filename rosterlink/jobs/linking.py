"""Jobs around spelling-tolerant linking of the profile backlog.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.functions.text import fold_ascii, match_key
from rosterlink.jobs import duck
from rosterlink.plans import linking
from rosterlink.plans.profiles import LINK_COLUMNS, profile_lines
from rosterlink.plans.registry import ineligible_registry, prepare_registry, resolve_snapshot
from rosterlink.session import run_folder
from rosterlink.sources.snapshots import read_stored, write_counted, write_new
from rosterlink.sources.tables import Tables


def registries(t: Tables, snapshot=None) -> tuple[DataFrame, DataFrame]:
    """Eligible (prepared) and ineligible registries of one snapshot (default latest)."""
    reg = t.registry
    date = resolve_snapshot(reg, snapshot)
    return prepare_registry(reg, date).table, ineligible_registry(reg, date)


def backlog_links(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    t = Tables(spark, root)
    eligible, ineligible = registries(t)
    return linking.link_backlog(profile_lines(t.profiles, LINK_COLUMNS), eligible, ineligible,
                                t.name_aliases, extra)


def stored_links(spark: SparkSession, out: str, lines: DataFrame, eligible: DataFrame, ineligible: DataFrame,
                 aliases: DataFrame) -> DataFrame:
    """``linking.link_backlog`` with its lookup stored below ``out``, as statuses are derived from it several times."""
    write_new(linking.two_pass_lookup(lines, eligible, ineligible, aliases), f"{out}/lookup")
    return linking.assign_status(read_stored(spark, f"{out}/lookup"))


def link_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Every profile line linked in two tolerant passes, with its status.

    The links are stored once, and counted by pass and status meanwhile; the
    counts are the run's table ``report``.
    """
    t, out = Tables(spark, root), run_folder(spark, "link_backlog")
    links = stored_links(spark, out, profile_lines(t.profiles, LINK_COLUMNS), *registries(t), t.name_aliases) \
        .select("row_id", "nr_cpf_candidato", "link_pass", "status")
    kinds = {f"{link_pass} {status}": (F.col("link_pass") == link_pass) & (F.col("status") == status)
             for link_pass in (1, 2) for status in linking.STATUSES}
    counts = write_counted(links, f"{out}/links", **{kind: F.count_if(condition) for kind, condition in kinds.items()})
    report = [(int(kind[0]), kind[2:], n) for kind, n in counts.items() if n]
    write_new(spark.createDataFrame(report, "link_pass int, status string, n_rows long").coalesce(1), f"{out}/report")
    return read_stored(spark, f"{out}/links")


def link_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the backlog link per (link_pass, status)."""
    return linking.status_counts(backlog_links(spark, root))


def link_normalized(spark: SparkSession, root: str) -> DataFrame:
    """One tolerant pass without aliases; lines found among the ineligible dropped.

    The number of dropped lines is written beside the run's other outputs.
    """
    t = Tables(spark, root)
    eligible, ineligible = registries(t)
    lines = profile_lines(t.profiles, LINK_COLUMNS)
    report = linking.dropped_as_ineligible(lines, eligible, ineligible)
    report.write.mode("errorifexists").parquet(f"{run_folder(spark, 'link_normalized')}/dropped")
    return linking.link_normalized(lines, eligible, ineligible).select("row_id", "nr_cpf_candidato")


def relink_with_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Second tolerant pass for lines the first pass left without an ID."""
    t = Tables(spark, root)
    eligible, ineligible = registries(t)
    first = linking.link_normalized(profile_lines(t.profiles, LINK_COLUMNS), eligible, ineligible)
    unlinked = first.filter(F.col("nr_cpf_candidato").isNull())
    return linking.relink_with_aliases(unlinked, eligible, ineligible, t.name_aliases) \
        .select("row_id", "nr_cpf_candidato")


def unmatched_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines no registry matched, one per name key, state key, number and URL."""
    t = Tables(spark, root)
    eligible, ineligible = registries(t)
    lines = profile_lines(t.profiles, LINK_COLUMNS)
    links = linking.link_backlog(lines, eligible, ineligible, t.name_aliases)
    return linking.unmatched_report(links, lines)


def similar_name_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Eligible entries within two edits of an unmatched line's name key."""
    t = Tables(spark, root)
    eligible, ineligible = registries(t)
    lines = profile_lines(t.profiles, LINK_COLUMNS)
    links = linking.link_backlog(lines, eligible, ineligible, t.name_aliases)
    return linking.similar_names(linking.unmatched_report(links, lines), eligible)


def match_key_names(spark: SparkSession, root: str) -> DataFrame:
    """The tolerant key of every profile name."""
    p = Tables(spark, root).profiles
    return p.select("row_id", "figure_name", match_key("figure_name").alias("name_key"))


def fold_ascii_names(spark: SparkSession, root: str) -> DataFrame:
    """Profile names and states with accented Latin letters folded to ASCII."""
    p = Tables(spark, root).profiles
    return p.select("row_id", fold_ascii("figure_name").alias("figure_name_ascii"),
                    fold_ascii("district_id").alias("district_id_ascii"))


# Reference SQL (DuckDB) for the jobs above, over the tables as views.

LINK_BACKLOG_SQL = f"""WITH {duck.backlog_link_ctes()}
SELECT row_id, id AS nr_cpf_candidato, CAST(link_pass AS INTEGER) AS link_pass, status
FROM links"""

LINK_STATUS_COUNTS_SQL = f"""WITH {duck.backlog_link_ctes()}
SELECT CAST(link_pass AS INTEGER) AS link_pass, status, CAST(count(*) AS BIGINT) AS n_rows
FROM links GROUP BY link_pass, status"""

LINK_NORMALIZED_SQL = f"""WITH {duck.backlog_link_ctes()}
SELECT row_id, id AS nr_cpf_candidato FROM p1 WHERE NOT inel"""

RELINK_WITH_ALIASES_SQL = f"""WITH {duck.backlog_link_ctes()}
SELECT row_id, id AS nr_cpf_candidato FROM p2 WHERE NOT inel"""

UNMATCHED_REPORT_SQL = f"""WITH {duck.backlog_link_ctes()},
report AS (
  SELECT min(row_id) AS row_id, name_key, state_key, figure_id, url FROM links
  WHERE status = 'unmatched' GROUP BY name_key, state_key, figure_id, url)
SELECT r.row_id, r.name_key, r.state_key, r.figure_id, r.url, l.figure_name, l.district_id
FROM report r JOIN lines l ON l.row_id = r.row_id"""

SIMILAR_NAME_CANDIDATES_SQL = f"""WITH {duck.backlog_link_ctes()},
report AS (
  SELECT min(row_id) AS row_id, name_key, state_key, figure_id, url FROM links
  WHERE status = 'unmatched' GROUP BY name_key, state_key, figure_id, url)
SELECT r.row_id, ek.nr_cpf_candidato,
       CAST(levenshtein(r.name_key, ek.name_key) AS INTEGER) AS distance
FROM report r JOIN ek ON ek.figure_id = r.figure_id AND ek.state_key = r.state_key
WHERE levenshtein(r.name_key, ek.name_key) <= 2"""

MATCH_KEY_NAMES_SQL = f"""SELECT row_id, figure_name, {duck.match_key('figure_name')} AS name_key
FROM profiles"""

FOLD_ASCII_NAMES_SQL = f"""SELECT row_id, {duck.fold('figure_name')} AS figure_name_ascii,
       {duck.fold('district_id')} AS district_id_ascii FROM profiles"""
