"""Registry dataflows: prepare a snapshot, audit it, compare snapshots.

The registry holds full snapshots of the official candidate list with raw
upper-case headers. Every flow filters one snapshot by a literal date, so the
filter reaches the Parquet scan (row-group skipping, or partition pruning
when the registry is stored partitioned by ``DT_SNAPSHOT``).
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink import config
from rosterlink.functions.text import canonical_office, canonical_state, trim_space
from rosterlink.operators.audit import stack_steps
from rosterlink.operators.dedup import drop_ambiguous
from rosterlink.operators.schema import clean_names

SNAPSHOT = "DT_SNAPSHOT"
STATUS = "DS_SITUACAO_CANDIDATURA"
OFFICE = "DS_CARGO"
RAW_ID = "NR_CPF_CANDIDATO"


def snapshot_dates(registry: DataFrame) -> list[dt.date]:
    """The distinct snapshot dates, oldest first (a handful of scalars)."""
    rows = registry.select(SNAPSHOT).distinct().orderBy(SNAPSHOT).collect()
    return [r[0] for r in rows if r[0] is not None]


def latest_snapshot(registry: DataFrame) -> dt.date:
    """The newest snapshot date, resolved once so later filters are literals."""
    return registry.agg(F.max(SNAPSHOT)).first()[0]


def resolve_snapshot(registry: DataFrame, snapshot: dt.date | str | None) -> dt.date:
    if snapshot is None:
        return latest_snapshot(registry)
    return dt.date.fromisoformat(snapshot) if isinstance(snapshot, str) else snapshot


def snapshot_rows(registry: DataFrame, snapshot: dt.date) -> DataFrame:
    return registry.filter(F.col(SNAPSHOT) == F.lit(snapshot))


def trimmed_status() -> Column:
    return trim_space(STATUS)


def eligible_status() -> Column:
    return trimmed_status() == F.lit(config.ELIGIBLE)


def kept_office() -> Column:
    """Not a vice-governor and not a substitute."""
    return (F.col(OFFICE) != F.lit(config.EXCLUDED_OFFICE)) & \
        ~F.col(OFFICE).contains(config.EXCLUDED_OFFICE_PART)


class PreparedRegistry(NamedTuple):
    table: DataFrame
    audit: DataFrame


def listed_candidacies(rows: DataFrame) -> DataFrame:
    """Eligible candidacies outside the excluded offices, with the columns of the prepared table."""
    return rows.filter(eligible_status() & kept_office()).select(*[c.upper() for c in config.REGISTRY_COLUMNS[:8]])


def ambiguous_ids(registry: DataFrame, snapshot: dt.date) -> DataFrame:
    """The person IDs that ``prepare_registry`` drops from a snapshot, as they occur more than once."""
    return listed_candidacies(snapshot_rows(registry, snapshot)).filter(F.col(RAW_ID).isNotNull()) \
        .groupBy(RAW_ID).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1).select(RAW_ID)


def prepare_registry(registry: DataFrame, snapshot: dt.date, ambiguous: DataFrame | None = None) -> PreparedRegistry:
    """Clean one snapshot into the eligible candidate table, one row per person ID.

    Keeps eligible candidacies outside the excluded offices, drops every row
    of a person ID that occurs more than once among them, lower-cases the
    headers and adds canonical state (``nome_ue``) and office
    (``nome_cargo``) labels. ``audit`` reports rows kept and removed per step.
    Given the snapshot's ``ambiguous_ids``, rows of other IDs stay in place.
    """
    rows = snapshot_rows(registry, snapshot)
    kept = listed_candidacies(rows)
    if ambiguous is None:
        unique = drop_ambiguous(kept, [RAW_ID])
    else:
        known = F.col(RAW_ID).isNotNull()
        unique = kept.filter(known).join(ambiguous, RAW_ID, "left_anti").select(*kept.columns) \
            .unionByName(drop_ambiguous(kept.filter(~known), [RAW_ID]))
    table = clean_names(unique) \
        .withColumns({"nome_ue": canonical_state("nm_ue", "registry"),
                      "nome_cargo": canonical_office("ds_cargo", "registry")})
    return PreparedRegistry(table, registry_step_audit(rows))


def registry_step_audit(rows: DataFrame) -> DataFrame:
    """Rows entering and leaving each preparation step.

    One aggregation per person ID, then one global sum: the repeated-ID step
    needs each ID's count among the rows the earlier steps kept.
    """
    elig = eligible_status()
    office = elig & kept_office()
    per_id = rows.groupBy(RAW_ID).agg(
        F.count(F.lit(1)).alias("__all"),
        F.count_if(F.coalesce(elig, F.lit(False))).alias("__elig"),
        F.count_if(F.coalesce(office, F.lit(False))).alias("__office"))
    totals = per_id.agg(
        F.coalesce(F.sum("__all"), F.lit(0)).alias("__in"),
        F.coalesce(F.sum("__all"), F.lit(0)).alias("__s0"),
        F.coalesce(F.sum("__elig"), F.lit(0)).alias("__s1"),
        F.coalesce(F.sum("__office"), F.lit(0)).alias("__s2"),
        F.coalesce(F.sum(F.when(F.col("__office") == 1, 1).otherwise(0)), F.lit(0)).alias("__s3"))
    return stack_steps(totals, ["snapshot", "eligible", "offices", "unique_id"], "__in",
                       ["__s0", "__s1", "__s2", "__s3"])


def ineligible_registry(registry: DataFrame, snapshot: dt.date) -> DataFrame:
    """Ineligible candidacies of a snapshot, minus every row of a repeated ID."""
    rows = snapshot_rows(registry, snapshot).filter(trimmed_status() == F.lit(config.INELIGIBLE))
    return clean_names(drop_ambiguous(rows.select(
        RAW_ID, "NR_CANDIDATO", "NM_CANDIDATO", "NM_URNA_CANDIDATO", "NM_UE", OFFICE), [RAW_ID]))


def repeated_ids(registry: DataFrame, snapshot: dt.date) -> DataFrame:
    """Person IDs on more than one candidacy of a snapshot, with their candidacies."""
    rows = snapshot_rows(registry, snapshot)
    return rows.groupBy(F.col(RAW_ID).alias("nr_cpf_candidato")).agg(
        F.count(F.lit(1)).alias("candidacies"),
        F.sort_array(F.collect_list("SQ_CANDIDATO")).alias("sq_candidatos"),
        F.sort_array(F.collect_set(OFFICE)).alias("offices"),
    ).filter(F.col("candidacies") > 1)


def ambiguous_split(registry: DataFrame, snapshot: dt.date) -> tuple[DataFrame, DataFrame]:
    """(kept, removed) rows of a snapshot under the repeated-ID rule."""
    rows = snapshot_rows(registry, snapshot).select("SQ_CANDIDATO", RAW_ID)
    kept = drop_ambiguous(rows, [RAW_ID])
    removed = rows.join(kept, on=["SQ_CANDIDATO"], how="left_anti")
    return kept, removed


def snapshot_changes(registry: DataFrame, before: dt.date, after: dt.date) -> DataFrame:
    """Candidacies added, removed, or changed in eligibility from one snapshot to the next."""
    def side(date, suffix):
        return snapshot_rows(registry, date).select(
            "SQ_CANDIDATO", F.col(RAW_ID).alias(f"id_{suffix}"),
            trimmed_status().alias(f"status_{suffix}"), F.lit(True).alias(f"in_{suffix}"))
    a, b = side(before, "a"), side(after, "b")
    j = a.join(b, on="SQ_CANDIDATO", how="full")
    in_a, in_b = F.coalesce("in_a", F.lit(False)), F.coalesce("in_b", F.lit(False))
    apto_a = F.col("status_a").eqNullSafe(F.lit(config.ELIGIBLE))
    apto_b = F.col("status_b").eqNullSafe(F.lit(config.ELIGIBLE))
    change = (F.when(~in_a, F.lit("added"))
              .when(~in_b, F.lit("removed"))
              .when(apto_a & ~apto_b, F.lit("became_ineligible"))
              .when(~apto_a & apto_b, F.lit("became_eligible")))
    return j.select(
        "SQ_CANDIDATO",
        F.when(in_b, F.col("id_b")).otherwise(F.col("id_a")).alias("nr_cpf_candidato"),
        change.alias("change"), "status_a", "status_b",
    ).filter(F.col("change").isNotNull())


def approx_distinct_ids(registry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct person IDs per state over all snapshots.

    HyperLogLog++ with relative standard deviation ``rsd``; the default keeps
    the estimate well within 5% of the exact count. ``n_rows`` is exact.
    """
    return registry.groupBy(trim_space("NM_UE").alias("nm_ue")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(RAW_ID, rsd).cast("double").alias("approx_ids"))
