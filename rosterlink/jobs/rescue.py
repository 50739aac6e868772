"""Jobs for candidates and profiles that the tolerant keys could not bring together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink import config
from rosterlink.functions.text import match_key
from rosterlink.jobs import duck
from rosterlink.jobs.deliveries import BUILD_BACKLOG_SQL, FIRST_DELIVERY, REGISTRY_GAPS_SQL, SECOND_DELIVERY, consolidated
from rosterlink.jobs.linking import registries, stored_links
from rosterlink.plans import deliveries as plans
from rosterlink.plans import linking, rescue
from rosterlink.plans.near_names import near_names
from rosterlink.plans.profiles import profile_lines
from rosterlink.session import run_folder
from rosterlink.sources.snapshots import finish_run, read_stored, write_new
from rosterlink.sources.tables import Tables

ID = config.PERSON_ID


def learned_link_rescue(spark: SparkSession, root: str, model: DataFrame | None = None) -> DataFrame:
    """The likeliest registry entry, if any, for every profile line that no registry matched.

    The model is learned from the first delivery and stored as the run's table
    ``model``; pass a stored one to use it again. How well the proposals agree
    with the second delivery is stored beside it as ``quality``.
    """
    t = Tables(spark, root)
    out = run_folder(spark, "learned_link_rescue")
    eligible, ineligible = registries(t)
    write_new(eligible, f"{out}/registry")
    eligible = read_stored(spark, f"{out}/registry")
    write_new(profile_lines(t.profiles, ("row_id", *config.CONTRACT_COLUMNS)), f"{out}/lines")
    lines = read_stored(spark, f"{out}/lines")
    links = stored_links(spark, out, lines, eligible, ineligible, t.name_aliases)
    unmatched = linking.unmatched_report(links, lines).select("row_id")
    write_new(lines.join(unmatched, "row_id"), f"{out}/unmatched")
    unmatched = read_stored(spark, f"{out}/unmatched")

    write_new(rescue.comparable_entries(eligible), f"{out}/entries")
    entries = read_stored(spark, f"{out}/entries")
    earlier = plans.deliveries_of(t.past_deliveries, FIRST_DELIVERY)
    if model is None:
        model = rescue.learn_weights(earlier, entries, t.name_aliases)
    write_new(model, f"{out}/model")
    profiles = rescue.comparable_profiles(unmatched, t.name_aliases, "row_id")
    write_new(rescue.propose_links(profiles, entries, read_stored(spark, f"{out}/model")), f"{out}/proposed")
    proposed = read_stored(spark, f"{out}/proposed")
    later = plans.deliveries_of(t.past_deliveries, SECOND_DELIVERY)
    write_new(rescue.rescue_quality(proposed, unmatched, earlier, later, eligible), f"{out}/quality")
    finish_run(spark, out)
    return proposed


def missing_candidate_leads(spark: SparkSession, root: str, delivered_on: str = SECOND_DELIVERY) -> DataFrame:
    """Collected pages under nearly the name of a candidate whom neither the delivery nor any link has.

    Candidates without such a page are stored as ``to_collect``, and how many
    there are with and without as ``report``.
    """
    t = Tables(spark, root)
    out = run_folder(spark, "missing_candidate_leads")
    eligible, ineligible = registries(t)
    write_new(eligible, f"{out}/registry")
    eligible = read_stored(spark, f"{out}/registry")
    delivery = plans.deliveries_of(t.past_deliveries, delivered_on)
    lines = profile_lines(t.profiles, ("row_id", "figure_name", "figure_id", "district_id", "url"))
    linked = stored_links(spark, out, lines, eligible, ineligible, t.name_aliases).select(ID).distinct()
    missing = plans.registry_gaps(eligible, delivery, t.name_aliases).join(linked, ID, "left_anti") \
        .withColumns({"name_key": match_key("nm_candidato"), "state_key": match_key("nm_ue")})
    write_new(missing, f"{out}/missing")
    missing = read_stored(spark, f"{out}/missing")

    pages = plans.build_backlog(consolidated(t), delivery, t.reviews) \
        .filter(F.lower("url") != config.PLACEHOLDER_URL) \
        .select("figure_name", "figure_id", "url", match_key("figure_name").alias("name_key"),
                match_key("district_id").alias("state_key")).distinct()
    # Numbered as they are stored; only these short numbers go along with the names.
    write_new(linking.rewrite_state_keys(pages, t.name_aliases).withColumn("page", F.monotonically_increasing_id()),
              f"{out}/pages")
    pages = read_stored(spark, f"{out}/pages")
    near = near_names(missing, pages, (ID, "page"), "name_key", ["state_key"])
    leads = near.join(pages, "page").join(missing.select(ID, "nr_candidato"), ID).select(
        ID, "figure_name", "figure_id", "url", "distance",
        F.coalesce(F.col("figure_id") == F.col("nr_candidato"), F.lit(False)).alias("same_number")).distinct()
    write_new(leads, f"{out}/leads")
    leads = read_stored(spark, f"{out}/leads")

    to_collect = missing.join(leads.select(ID), ID, "left_anti").drop("name_key", "state_key")
    write_new(to_collect, f"{out}/to_collect")
    has_lead = missing.select(ID).join(leads.select(ID).distinct().withColumn("lead", F.lit(True)), ID, "left")
    write_new(has_lead.groupBy(F.coalesce("lead", F.lit(False)).alias("has_lead")).agg(F.count("*").alias("candidates")),
              f"{out}/report")
    finish_run(spark, out)
    return leads


# Reference SQL (DuckDB), over the tables as views.

MISSING_CANDIDATE_LEADS_SQL = f"""WITH {duck.backlog_link_ctes()},
missing AS (
  SELECT *, {duck.match_key('nm_candidato')} AS mkey, {duck.match_key('nm_ue')} AS mstate
  FROM ({REGISTRY_GAPS_SQL}) WHERE nr_cpf_candidato NOT IN (SELECT id FROM links WHERE id IS NOT NULL)),
pages AS (
  SELECT figure_name, figure_id, url, {duck.match_key('figure_name')} AS pkey,
         coalesce(ak.canonical_key, {duck.match_key('district_id')}) AS pstate
  FROM ({BUILD_BACKLOG_SQL}) b LEFT JOIN ak ON ak.alias_key = {duck.match_key('district_id')}
  WHERE lower(url) <> 'ne')
SELECT DISTINCT nr_cpf_candidato, figure_name, figure_id, url, levenshtein(pkey, mkey)::INT AS distance,
       coalesce(figure_id = nr_candidato, false) AS same_number
FROM missing JOIN pages ON mstate = pstate AND levenshtein(pkey, mkey) <= 2"""
