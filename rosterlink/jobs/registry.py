"""Jobs over the official candidate registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.functions.text import canonical_office, canonical_state, title_case, trim_space
from rosterlink.jobs import duck
from rosterlink.operators.audit import removal_report
from rosterlink.operators.dedup import drop_ambiguous as drop_repeated_keys
from rosterlink.operators.schema import cast_all_string, clean_names
from rosterlink.plans import registry as reg
from rosterlink.plans.profiles import state_lookup
from rosterlink.session import run_folder
from rosterlink.sources.tables import Tables


def prepare_registry(spark: SparkSession, root: str, snapshot=None) -> DataFrame:
    """The eligible candidate table of one snapshot (default the latest).

    Reports the rows that each step, the repeated-ID rule included, keeps and removes.
    """
    r = Tables(spark, root).registry
    result = reg.prepare_registry(r, reg.resolve_snapshot(r, snapshot))
    result.audit.write.mode("errorifexists").parquet(f"{run_folder(spark, 'prepare_registry')}/audit")
    return result.table


def step_audit(spark: SparkSession, root: str, snapshot=None) -> DataFrame:
    """Rows each registry preparation step keeps and removes."""
    r = Tables(spark, root).registry
    return reg.registry_step_audit(reg.snapshot_rows(r, reg.resolve_snapshot(r, snapshot)))


def drop_ambiguous(spark: SparkSession, root: str, snapshot=None) -> DataFrame:
    """Registry rows of a snapshot whose person ID occurs only once in it.

    The rows in, kept and removed are written beside the run's other outputs.
    """
    r = Tables(spark, root).registry
    rows = reg.snapshot_rows(r, reg.resolve_snapshot(r, snapshot)) \
        .select("SQ_CANDIDATO", "NR_CPF_CANDIDATO")
    kept = drop_repeated_keys(rows, ["NR_CPF_CANDIDATO"])
    removal_report(rows, kept, "repeated_id").write.mode("errorifexists") \
        .parquet(f"{run_folder(spark, 'drop_ambiguous')}/removed")
    return kept


def registry_repeated_ids(spark: SparkSession, root: str, snapshot=None) -> DataFrame:
    """Person IDs holding more than one candidacy in a snapshot."""
    r = Tables(spark, root).registry
    return reg.repeated_ids(r, reg.resolve_snapshot(r, snapshot))


def registry_snapshot_changes(spark: SparkSession, root: str, before=None,
                              after=None) -> DataFrame:
    """Candidacies added, removed or changed in eligibility (default: last two snapshots)."""
    r = Tables(spark, root).registry
    if before is None or after is None:
        dates = reg.snapshot_dates(r)
        before, after = dates[-2], dates[-1]
    return reg.snapshot_changes(r, reg.resolve_snapshot(r, before),
                                reg.resolve_snapshot(r, after))


def registry_office_counts(spark: SparkSession, root: str, snapshot=None) -> DataFrame:
    """Distinct person IDs per raw and canonical office in the prepared registry."""
    prepared = prepare_registry(spark, root, snapshot)
    return prepared.groupBy("ds_cargo", "nome_cargo").agg(
        F.count_distinct("nr_cpf_candidato").alias("ids"))


def approx_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct person IDs per state over all snapshots."""
    return reg.approx_distinct_ids(Tables(spark, root).registry)


def clean_registry_names(spark: SparkSession, root: str) -> DataFrame:
    """The raw registry with unique lower snake case headers."""
    return clean_names(Tables(spark, root).registry)


def registry_as_text(spark: SparkSession, root: str) -> DataFrame:
    """The raw registry with every column cast to text."""
    return cast_all_string(Tables(spark, root).registry)


def title_case_labels(spark: SparkSession, root: str) -> DataFrame:
    """Registry state and office labels in title case."""
    r = Tables(spark, root).registry
    return r.select("SQ_CANDIDATO", "DT_SNAPSHOT", title_case("NM_UE").alias("nm_ue_title"),
                    title_case("DS_CARGO").alias("ds_cargo_title"))


def trim_space_labels(spark: SparkSession, root: str) -> DataFrame:
    """Registry names and states with white space trimmed at both ends."""
    r = Tables(spark, root).registry
    return r.select("SQ_CANDIDATO", "DT_SNAPSHOT", trim_space("NM_CANDIDATO").alias("nm_candidato"),
                    trim_space("NM_UE").alias("nm_ue"))


def canonical_states(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw state label of registry and profiles with its canonical spelling."""
    t = Tables(spark, root)
    registry = t.registry.select(F.col("NM_UE").alias("raw")).distinct() \
        .select(F.lit("registry").alias("side"), "raw",
                canonical_state("raw", "registry").alias("canonical"))
    profile = t.profiles.select(F.col("district_id").alias("raw")).distinct() \
        .select(F.lit("profile").alias("side"), "raw",
                canonical_state("raw", "profile").alias("canonical"))
    return registry.unionByName(profile)


def canonical_offices(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw office label of registry, batches and profiles, canonicalised."""
    t = Tables(spark, root)
    sides = [("registry", t.registry, "DS_CARGO"), ("batch", t.extra_profiles, "ds_cargo"),
             ("profile", t.profiles, "office_title")]
    parts = [df.select(F.col(col).alias("raw")).distinct()
             .select(F.lit(side).alias("side"), "raw",
                     canonical_office("raw", side).alias("canonical"))
             for side, df, col in sides]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def state_codes(spark: SparkSession, root: str) -> DataFrame:
    """State names with upper- and lower-case codes, from the divisions."""
    return state_lookup(Tables(spark, root).divisions)


# Reference SQL (DuckDB) for the jobs above, over the tables as views.

PREPARE_REGISTRY_SQL = f"""WITH {duck.prepared_registry_ctes()}
SELECT * FROM prep"""

STEP_AUDIT_SQL = f"""WITH {duck.prepared_registry_ctes()},
per_id AS (
  SELECT NR_CPF_CANDIDATO,
         count(*) AS n_all,
         count(*) FILTER (WHERE {duck.trim_ws('DS_SITUACAO_CANDIDATURA')} = 'APTO') AS n_elig,
         count(*) FILTER (WHERE {duck.trim_ws('DS_SITUACAO_CANDIDATURA')} = 'APTO'
                          AND DS_CARGO <> 'VICE-GOVERNADOR'
                          AND NOT contains(DS_CARGO, 'SUPLENTE')) AS n_off
  FROM prep_snap GROUP BY 1),
t AS (SELECT CAST(coalesce(sum(n_all), 0) AS BIGINT) AS a, CAST(coalesce(sum(n_elig), 0) AS BIGINT) AS e,
             CAST(coalesce(sum(n_off), 0) AS BIGINT) AS o,
             CAST(coalesce(sum(CASE WHEN n_off = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS u FROM per_id)
SELECT step, CAST(step_order AS INTEGER) AS step_order, rows_in, rows_out, rows_in - rows_out AS removed
FROM (SELECT 'snapshot' AS step, 1 AS step_order, a AS rows_in, a AS rows_out FROM t
      UNION ALL SELECT 'eligible', 2, a, e FROM t
      UNION ALL SELECT 'offices', 3, e, o FROM t
      UNION ALL SELECT 'unique_id', 4, o, u FROM t)"""

DROP_AMBIGUOUS_SQL = f"""WITH {duck.prepared_registry_ctes()}
SELECT SQ_CANDIDATO, NR_CPF_CANDIDATO FROM prep_snap
WHERE NR_CPF_CANDIDATO IN (SELECT NR_CPF_CANDIDATO FROM prep_snap GROUP BY 1 HAVING count(*) = 1)"""

REGISTRY_REPEATED_IDS_SQL = f"""WITH {duck.prepared_registry_ctes()}
SELECT NR_CPF_CANDIDATO AS nr_cpf_candidato, CAST(count(*) AS BIGINT) AS candidacies,
       list(SQ_CANDIDATO ORDER BY SQ_CANDIDATO) AS sq_candidatos,
       list(DISTINCT DS_CARGO ORDER BY DS_CARGO) AS offices
FROM prep_snap GROUP BY 1 HAVING count(*) > 1"""

REGISTRY_SNAPSHOT_CHANGES_SQL = f"""WITH d AS (
  SELECT DT_SNAPSHOT, row_number() OVER (ORDER BY DT_SNAPSHOT DESC) AS k
  FROM (SELECT DISTINCT DT_SNAPSHOT FROM registry)),
a AS (SELECT SQ_CANDIDATO, NR_CPF_CANDIDATO AS id, {duck.trim_ws('DS_SITUACAO_CANDIDATURA')} AS st
      FROM registry WHERE DT_SNAPSHOT = (SELECT DT_SNAPSHOT FROM d WHERE k = 2)),
b AS (SELECT SQ_CANDIDATO, NR_CPF_CANDIDATO AS id, {duck.trim_ws('DS_SITUACAO_CANDIDATURA')} AS st
      FROM registry WHERE DT_SNAPSHOT = (SELECT DT_SNAPSHOT FROM d WHERE k = 1)),
j AS (SELECT coalesce(a.SQ_CANDIDATO, b.SQ_CANDIDATO) AS SQ_CANDIDATO,
             a.SQ_CANDIDATO IS NOT NULL AS in_a, b.SQ_CANDIDATO IS NOT NULL AS in_b,
             a.id AS id_a, b.id AS id_b, a.st AS status_a, b.st AS status_b
      FROM a FULL JOIN b ON a.SQ_CANDIDATO = b.SQ_CANDIDATO),
c AS (SELECT *, CASE WHEN NOT in_a THEN 'added' WHEN NOT in_b THEN 'removed'
                  WHEN status_a IS NOT DISTINCT FROM 'APTO' AND status_b IS DISTINCT FROM 'APTO'
                    THEN 'became_ineligible'
                  WHEN status_a IS DISTINCT FROM 'APTO' AND status_b IS NOT DISTINCT FROM 'APTO'
                    THEN 'became_eligible' END AS change FROM j)
SELECT SQ_CANDIDATO, CASE WHEN in_b THEN id_b ELSE id_a END AS nr_cpf_candidato, change,
       status_a, status_b
FROM c WHERE change IS NOT NULL"""

REGISTRY_OFFICE_COUNTS_SQL = f"""WITH {duck.prepared_registry_ctes()}
SELECT ds_cargo, nome_cargo, CAST(count(DISTINCT nr_cpf_candidato) AS BIGINT) AS ids
FROM prep GROUP BY ds_cargo, nome_cargo"""

CLEAN_REGISTRY_NAMES_SQL = """SELECT SQ_CANDIDATO AS sq_candidato, DT_SNAPSHOT AS dt_snapshot,
  ANO_ELEICAO AS ano_eleicao, NR_CPF_CANDIDATO AS nr_cpf_candidato, NR_CANDIDATO AS nr_candidato,
  NM_CANDIDATO AS nm_candidato, NM_URNA_CANDIDATO AS nm_urna_candidato, SG_UF AS sg_uf,
  NM_UE AS nm_ue, DS_CARGO AS ds_cargo, SG_PARTIDO AS sg_partido, NM_PARTIDO AS nm_partido,
  DS_SITUACAO_CANDIDATURA AS ds_situacao_candidatura
FROM registry"""

REGISTRY_AS_TEXT_SQL = """SELECT CAST(SQ_CANDIDATO AS VARCHAR) AS SQ_CANDIDATO,
  CAST(DT_SNAPSHOT AS VARCHAR) AS DT_SNAPSHOT, CAST(ANO_ELEICAO AS VARCHAR) AS ANO_ELEICAO,
  NR_CPF_CANDIDATO, NR_CANDIDATO, NM_CANDIDATO, NM_URNA_CANDIDATO, SG_UF, NM_UE, DS_CARGO,
  SG_PARTIDO, NM_PARTIDO, DS_SITUACAO_CANDIDATURA
FROM registry"""

TITLE_CASE_LABELS_SQL = f"""SELECT SQ_CANDIDATO, DT_SNAPSHOT, {duck.title('NM_UE')} AS nm_ue_title,
       {duck.title('DS_CARGO')} AS ds_cargo_title FROM registry"""

TRIM_SPACE_LABELS_SQL = f"""SELECT SQ_CANDIDATO, DT_SNAPSHOT, {duck.trim_ws('NM_CANDIDATO')} AS nm_candidato,
       {duck.trim_ws('NM_UE')} AS nm_ue FROM registry"""

CANONICAL_STATES_SQL = f"""SELECT 'registry' AS side, raw, {duck.registry_state('raw')} AS canonical
FROM (SELECT DISTINCT NM_UE AS raw FROM registry)
UNION ALL
SELECT 'profile', raw, {duck.profile_state('raw')} FROM (SELECT DISTINCT district_id AS raw FROM profiles)"""

CANONICAL_OFFICES_SQL = f"""SELECT 'registry' AS side, raw, {duck.registry_office('raw')} AS canonical
FROM (SELECT DISTINCT DS_CARGO AS raw FROM registry)
UNION ALL
SELECT 'batch', raw, {duck.batch_office('raw')} FROM (SELECT DISTINCT ds_cargo AS raw FROM extra_profiles)
UNION ALL
SELECT 'profile', raw, {duck.profile_office('raw')} FROM (SELECT DISTINCT office_title AS raw FROM profiles)"""

STATE_CODES_SQL = """SELECT State AS uf, upper(substr(ocd_id, strpos(ocd_id, 'senate-ed:') + 10)) AS sigla,
       substr(ocd_id, strpos(ocd_id, 'senate-ed:') + 10) AS sigla_lower
FROM divisions WHERE title = 'Senador' AND strpos(ocd_id, 'senate-ed:') > 0"""
