"""Jobs over collected profiles: conforming, cleaning, deduplicating, summarising."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink import config
from rosterlink.functions.text import composite_key, extract_state_code, override_by_pattern
from rosterlink.jobs import duck
from rosterlink.operators import dedup
from rosterlink.operators.audit import removal_report
from rosterlink.operators.joins import anti_join, natural_left_join, union_by_name
from rosterlink.operators.schema import conform, filter_regex, harmonize_columns, split_by
from rosterlink.plans import profiles as plans
from rosterlink.session import run_folder
from rosterlink.sources.snapshots import write_new
from rosterlink.sources.tables import Tables

IDENTITY = list(plans.PROFILE_IDENTITY)


def consolidate_profiles(spark: SparkSession, root: str) -> DataFrame:
    """All profile sources stacked in the contract, labels normalised, repeats marked.

    Reports the lines loaded twice and the unique and repeated rows.
    """
    t = Tables(spark, root)
    result = plans.consolidate_profiles(t.profiles, t.legacy_profiles, t.extra_profiles, t.divisions)
    write_new(result.report, f"{run_folder(spark, 'consolidate_profiles')}/report")
    return result.table


def ingest_extra_batch(spark: SparkSession, root: str) -> DataFrame:
    """The requested registry-style batch in the profile contract, with divisions."""
    t = Tables(spark, root)
    return plans.ingest_extra_batch(t.extra_profiles, t.divisions)


def repair_state(spark: SparkSession, root: str) -> DataFrame:
    """Profile states overwritten where the division ID names another state.

    Reports how many rows were repaired.
    """
    t = Tables(spark, root)
    repaired = plans.repair_state(plans.profile_lines(t.profiles, ["district_id", "ocd_id"]),
                              t.divisions) \
        .select("row_id", "original_district_id", "district_id", "repaired")
    write_new(repaired.groupBy("repaired").count(), f"{run_folder(spark, 'repair_state')}/report")
    return repaired


def profile_source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per batch file: rows, lines, reloaded, late and placeholder lines."""
    return plans.source_summary(Tables(spark, root).profiles)


def flag_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Earlier, later and any-copy flags on (name, number, office, state)."""
    p = Tables(spark, root).profiles.select("row_id", *IDENTITY)
    return dedup.flag_duplicates(p, IDENTITY, ["row_id"])


def split_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each profile line marked unique or repeated on (name, number, office, state)."""
    p = Tables(spark, root).profiles.select("row_id", *IDENTITY)
    unique, repeated = dedup.split_duplicates(p, IDENTITY)
    return unique.select("row_id", F.lit("unique").alias("side")).unionByName(
        repeated.select("row_id", F.lit("repeated").alias("side")))


def keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The first line of each (name, number, URL, state)."""
    p = Tables(spark, root).profiles.select(
        "row_id", "figure_name", "figure_id", "url", "district_id", "office_title", "nome_urna")
    return dedup.keep_first(p, ["figure_name", "figure_id", "url", "district_id"], ["row_id"])


def with_group_size(spark: SparkSession, root: str) -> DataFrame:
    """Size of each line's (name, number) group on every line."""
    p = Tables(spark, root).profiles.select("row_id", "figure_name", "figure_id")
    return dedup.with_group_size(p, ["figure_name", "figure_id"], "n")


def keep_all_but_last(spark: SparkSession, root: str, also_keep=None) -> DataFrame:
    """Lines that have a later line with the same name and ballot name."""
    p = Tables(spark, root).profiles.select("row_id", "figure_name", "nome_urna")
    return dedup.keep_all_but_last(p, ["figure_name", "nome_urna"], ["row_id"], also_keep)


def distinct_on(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (state, office, ballot number) among profiles."""
    return dedup.distinct_on(Tables(spark, root).profiles,
                             ["district_id", "office_title", "figure_id"])


def drop_reloaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Profiles with lines loaded twice collapsed into one. Reports how many rows were dropped."""
    profiles = Tables(spark, root).profiles
    kept = dedup.drop_reloaded(profiles)
    write_new(removal_report(profiles, kept, "reloaded"), f"{run_folder(spark, 'drop_reloaded_rows')}/report")
    return kept


def conform_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles with exactly the contract's columns, row_id first."""
    return conform(Tables(spark, root).profiles, config.CONTRACT_COLUMNS, extra=["row_id"])


def harmonize_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Legacy profile columns renamed to the contract's names."""
    return harmonize_columns(Tables(spark, root).legacy_profiles)


def union_profiles_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Profiles and past deliveries stacked by column name."""
    t = Tables(spark, root)
    return union_by_name(t.profiles, t.past_deliveries)


def split_placeholder_urls(spark: SparkSession, root: str) -> DataFrame:
    """Lines routed to placeholder or real by their URL; NULL URLs reach neither."""
    p = Tables(spark, root).profiles.select("row_id", "url")
    placeholder, real = split_by(p, F.lower("url") == F.lit(config.PLACEHOLDER_URL))
    return placeholder.withColumn("side", F.lit("placeholder")).unionByName(
        real.withColumn("side", F.lit("real")))


def non_web_urls(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose URL does not start with http:// or https:// (NULL kept)."""
    p = Tables(spark, root).profiles.select("row_id", "url")
    return filter_regex(p, "url", "^https?://", negate=True)


def left_join_divisions(spark: SparkSession, root: str) -> DataFrame:
    """Division ID and type attached to each line by exact state and office."""
    t = Tables(spark, root)
    d = t.divisions.select(F.col("State").alias("__state"), F.col("title").alias("__title"),
                           F.col("ocd_id").alias("division_ocd_id"),
                           F.col("district_type").alias("division_type"))
    p = t.profiles.select("row_id", "district_id", "office_title")
    cond = (p["district_id"] == d["__state"]) & (p["office_title"] == d["__title"])
    return p.join(d, cond, "left").drop("__state", "__title")


def natural_left_join_parties(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed rows enriched with party names on their shared column."""
    t = Tables(spark, root)
    r = t.reviews.select("review_round", "row_id", "party_id", "nr_cpf_candidato", "dup")
    return natural_left_join(r, t.parties, nulls_match=False)


def undelivered_profiles(spark: SparkSession, root: str,
                         delivered_on: str = "2030-09-04") -> DataFrame:
    """Lines whose (state, number, office) is in no row of a delivery."""
    t = Tables(spark, root)
    keys = ["district_id", "figure_id", "office_title"]
    delivered = t.past_deliveries.filter(F.col("delivered_on") == F.lit(delivered_on)) \
        .select(*keys)
    return anti_join(t.profiles.select("row_id", *keys), delivered, keys, nulls_match=True)


def extract_state_codes(spark: SparkSession, root: str) -> DataFrame:
    """The state code each line's division ID names."""
    p = Tables(spark, root).profiles
    return p.select("row_id", "ocd_id", extract_state_code("ocd_id").alias("code"))


def composite_keys(spark: SparkSession, root: str) -> DataFrame:
    """Name, number, office and state joined into one text key."""
    p = Tables(spark, root).profiles
    return p.select("row_id", composite_key(IDENTITY).alias("composite"))


# Caller rules: ballot-number overrides for names containing a particle word.
EXAMPLE_OVERRIDES = ((r"\bDOS\b", "99901"), (r"\bDAS\b", "99902"))


def override_figure_ids(spark: SparkSession, root: str, rules=EXAMPLE_OVERRIDES) -> DataFrame:
    """Ballot numbers overwritten where the name matches caller rules (last rule wins)."""
    p = Tables(spark, root).profiles
    value, hit = override_by_pattern("figure_name", "figure_id", rules)
    return p.select("row_id", "figure_name", value.alias("figure_id"), hit.alias("overridden"))


def profile_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of lines sharing a real URL or a tolerant name, number and state."""
    from rosterlink.plans.clusters import identity_clusters
    return identity_clusters(plans.profile_lines(Tables(spark, root).profiles,
                                                               plans.LINK_COLUMNS))


# Reference SQL (DuckDB) for the jobs above, over the tables as views.

_IDENT = "figure_name, figure_id, office_title, district_id"
_CONTRACT = ", ".join(config.CONTRACT_COLUMNS)

EXTRA_BATCH_CTES = f"""e AS (
  SELECT row_id, {duck.registry_state('nome_ue')} AS district_id,
         {duck.batch_office('ds_cargo')} AS office_title, nm_candidato AS figure_name,
         nm_urna_candidato AS nome_urna, nr_candidato AS figure_id, sg_partido AS party_id,
         url1 AS url, nm_partido AS party
  FROM extra_profiles WHERE ano_eleicao IS NOT NULL),
d AS (SELECT {duck.fold('title')} AS tk,
             CASE WHEN title = 'Presidente' THEN '' ELSE {duck.fold('State')} END AS sk,
             min({{'ocd_id': ocd_id, 'district_type': district_type}}) AS dv
      FROM divisions GROUP BY ALL),
ex AS (
SELECT e.row_id, e.district_id, d.dv.ocd_id AS ocd_id, d.dv.district_type AS district_type,
       e.office_title, e.figure_name, e.nome_urna, e.figure_id, e.party_id, e.url,
       e.district_id AS district_name, e.party
FROM e LEFT JOIN d ON d.tk = {duck.fold('e.office_title')}
  AND d.sk = CASE WHEN e.office_title = 'Presidente' THEN '' ELSE {duck.fold('e.district_id')} END)"""

INGEST_EXTRA_BATCH_SQL = f"WITH {EXTRA_BATCH_CTES} SELECT * FROM ex"

CONSOLIDATE_PROFILES_SQL = f"""WITH {EXTRA_BATCH_CTES},
stacked AS (
  SELECT 'profiles' AS source_table, row_id, {_CONTRACT} FROM (SELECT DISTINCT ON (row_id) * FROM profiles)
  UNION ALL
  SELECT 'legacy', row_id, State, ocd_id, district_type, title, nome_completo, nome_urna, numero,
         sigla_partido, url, State, nome_partido FROM legacy_profiles
  UNION ALL
  SELECT 'extra', row_id, {_CONTRACT} FROM ex),
norm AS (
  SELECT source_table, row_id, {duck.profile_state('district_id')} AS district_id, ocd_id,
         district_type, {duck.profile_office('office_title')} AS office_title, figure_name,
         nome_urna, figure_id, party_id, url, district_name, party FROM stacked)
SELECT *, count(*) OVER (PARTITION BY {_IDENT}) > 1 AS repeated FROM norm"""

REPAIR_STATE_SQL = f"""WITH lines AS (SELECT DISTINCT ON (row_id) * FROM profiles),
codes AS (SELECT {duck.state_code('ocd_id')} AS code, min(State) AS coded FROM divisions
          WHERE ends_with(ocd_id, 'ed:' || {duck.state_code('ocd_id')}) GROUP BY 1),
j AS (SELECT l.row_id, l.district_id, c.coded,
             c.coded IS NOT NULL AND l.district_id IS NOT NULL
             AND {duck.fold('l.district_id')} <> {duck.fold('c.coded')} AS repaired
      FROM lines l LEFT JOIN codes c ON c.code = {duck.state_code('l.ocd_id')})
SELECT row_id, district_id AS original_district_id,
       CASE WHEN repaired THEN coded ELSE district_id END AS district_id, repaired FROM j"""

PROFILE_SOURCE_SUMMARY_SQL = """WITH lines AS (
  SELECT source, row_id, count(*) AS copies, any_value(batch_date) AS batch_date,
         any_value(received_at) AS received_at, any_value(url) AS url
  FROM profiles GROUP BY source, row_id)
SELECT source, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(copies) - count(*) AS BIGINT) AS reloaded,
       CAST(count(*) FILTER (WHERE CAST(received_at AS DATE) > batch_date) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE lower(url) = 'ne') AS BIGINT) AS placeholder,
       CAST(count(*) FILTER (WHERE url IS NULL) AS BIGINT) AS missing_url
FROM lines GROUP BY source"""

FLAG_DUPLICATES_SQL = f"""SELECT row_id, {_IDENT},
  row_number() OVER w > 1 AS has_earlier,
  row_number() OVER w < count(*) OVER (PARTITION BY {_IDENT}) AS has_later,
  count(*) OVER (PARTITION BY {_IDENT}) > 1 AS has_any
FROM profiles WINDOW w AS (PARTITION BY {_IDENT} ORDER BY row_id)"""

SPLIT_DUPLICATES_SQL = f"""SELECT row_id, CASE WHEN count(*) OVER (PARTITION BY {_IDENT}) = 1
  THEN 'unique' ELSE 'repeated' END AS side FROM profiles"""

KEEP_FIRST_SQL = """SELECT row_id, figure_name, figure_id, url, district_id, office_title, nome_urna
FROM (SELECT *, row_number() OVER (PARTITION BY figure_name, figure_id, url, district_id
                                   ORDER BY row_id) AS rn FROM profiles) WHERE rn = 1"""

WITH_GROUP_SIZE_SQL = """SELECT row_id, figure_name, figure_id,
  CAST(count(*) OVER (PARTITION BY figure_name, figure_id) AS BIGINT) AS n FROM profiles"""

KEEP_ALL_BUT_LAST_SQL = """SELECT row_id, figure_name, nome_urna FROM (
  SELECT *, row_number() OVER (PARTITION BY figure_name, nome_urna ORDER BY row_id) AS rn,
         count(*) OVER (PARTITION BY figure_name, nome_urna) AS n FROM profiles) WHERE rn < n"""

DISTINCT_ON_SQL = "SELECT DISTINCT district_id, office_title, figure_id FROM profiles"

DROP_RELOADED_ROWS_SQL = "SELECT DISTINCT * FROM profiles"

CONFORM_PROFILES_SQL = f"SELECT row_id, {_CONTRACT} FROM profiles"

HARMONIZE_LEGACY_SQL = """SELECT row_id, State AS district_name, State AS district_id,
  numero AS figure_id, sigla_partido AS party_id, nome_partido AS party, title AS office_title,
  nome_completo AS figure_name, ocd_id, district_type, nome_urna, url FROM legacy_profiles"""

UNION_PROFILES_DELIVERIES_SQL = f"""SELECT *, CAST(NULL AS DATE) AS delivered_on,
  CAST(NULL AS VARCHAR) AS nr_cpf_candidato FROM profiles
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS DATE), CAST(NULL AS TIMESTAMP),
  {_CONTRACT}, delivered_on, nr_cpf_candidato FROM past_deliveries"""

SPLIT_PLACEHOLDER_URLS_SQL = """SELECT row_id, url,
  CASE WHEN lower(url) = 'ne' THEN 'placeholder' ELSE 'real' END AS side
FROM profiles WHERE url IS NOT NULL"""

NON_WEB_URLS_SQL = """SELECT row_id, url FROM profiles
WHERE url IS NULL OR NOT regexp_matches(url, '^https?://')"""

LEFT_JOIN_DIVISIONS_SQL = """SELECT p.row_id, p.district_id, p.office_title, d.ocd_id AS division_ocd_id,
  d.district_type AS division_type
FROM profiles p LEFT JOIN divisions d ON d.State = p.district_id AND d.title = p.office_title"""

NATURAL_LEFT_JOIN_PARTIES_SQL = """SELECT r.review_round, r.row_id, r.party_id, r.nr_cpf_candidato,
  r.dup, p.party FROM reviews r LEFT JOIN parties p ON p.party_id = r.party_id"""

UNDELIVERED_PROFILES_SQL = """SELECT row_id, district_id, figure_id, office_title FROM profiles p
WHERE NOT EXISTS (SELECT 1 FROM past_deliveries d WHERE d.delivered_on = DATE '2030-09-04'
  AND d.district_id IS NOT DISTINCT FROM p.district_id AND d.figure_id IS NOT DISTINCT FROM p.figure_id
  AND d.office_title IS NOT DISTINCT FROM p.office_title)"""

EXTRACT_STATE_CODES_SQL = f"""SELECT row_id, ocd_id, {duck.state_code('ocd_id')} AS code FROM profiles"""

COMPOSITE_KEYS_SQL = """SELECT row_id, concat_ws('_', coalesce(figure_name, 'NA'), coalesce(figure_id, 'NA'),
  coalesce(office_title, 'NA'), coalesce(district_id, 'NA')) AS composite FROM profiles"""

OVERRIDE_FIGURE_IDS_SQL = r"""SELECT row_id, figure_name,
  CASE WHEN regexp_matches(figure_name, '\bDAS\b') THEN '99902'
       WHEN regexp_matches(figure_name, '\bDOS\b') THEN '99901' ELSE figure_id END AS figure_id,
  coalesce(regexp_matches(figure_name, '\bDAS\b') OR regexp_matches(figure_name, '\bDOS\b'), false)
    AS overridden
FROM profiles"""
