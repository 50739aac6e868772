"""Profile dataflows: conform sources to the contract, normalise, repair, summarise."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink import config
from rosterlink.functions.text import (canonical_office, canonical_state, extract_state_code,
                                       fold_ascii)
from rosterlink.operators.dedup import with_group_size
from rosterlink.operators.joins import union_by_name
from rosterlink.operators.schema import conform, harmonize_columns

# Columns on which two profiles count as the same candidate.
PROFILE_IDENTITY = ("figure_name", "figure_id", "office_title", "district_id")


# Profile columns the linking steps read.
LINK_COLUMNS = ("row_id", "figure_name", "figure_id", "district_id", "url")


def profile_lines(profiles: DataFrame, cols=None) -> DataFrame:
    """One row per collected line: a line loaded twice (same ``row_id``) counts once.

    Reloaded copies are identical in every column, so distinct rows over the
    needed columns (``row_id`` included) are exactly the lines. Unlike
    keeping the first row per ``row_id``, which needs a sort-based
    aggregate, a distinct is a hash aggregate without buffers, pre-combined
    on the map side.
    """
    if cols is None:
        return profiles.distinct()
    cols = list(cols)
    if "row_id" not in cols:
        cols.insert(0, "row_id")
    return profiles.select(*cols).distinct()


def repeated_lines(profiles: DataFrame) -> DataFrame:
    """The ``row_id`` of lines that were loaded more than once."""
    return profiles.groupBy("row_id").agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1).select("row_id")


def lines_without_copies(profiles: DataFrame, repeated: DataFrame, cols=None) -> DataFrame:
    """``profile_lines``, given the ``repeated_lines``: only rows of these are compared, so others stay in place."""
    known = F.col("row_id").isNotNull()
    once = profiles.filter(known).join(repeated, "row_id", "left_anti")
    again = profiles.filter(known).join(repeated, "row_id", "left_semi").unionByName(profiles.filter(~known))
    again = profile_lines(again, cols)
    return once.select(*again.columns).unionByName(again)


def division_lookup(divisions: DataFrame) -> DataFrame:
    """Divisions keyed by accent-folded (title, state); the country row keys on title alone."""
    country = F.col("title") == F.lit(config.COUNTRY_TITLE)
    keyed = divisions.select(
        fold_ascii("title").alias("__title_key"),
        F.when(country, F.lit("")).otherwise(fold_ascii("State")).alias("__state_key"),
        F.struct("ocd_id", "district_type").alias("__div"))
    return keyed.groupBy("__title_key", "__state_key").agg(F.min("__div").alias("__div"))


def attach_divisions(df: DataFrame, divisions: DataFrame) -> DataFrame:
    """Set ``ocd_id`` and ``district_type`` from the division of (state, office).

    States and titles compare with accents removed; ``Presidente`` takes the
    country row. NULL when no division fits (e.g. ``Vice-Presidente``).
    """
    country = F.col("office_title") == F.lit(config.COUNTRY_TITLE)
    keyed = df.withColumns({
        "__title_key": fold_ascii("office_title"),
        "__state_key": F.when(country, F.lit("")).otherwise(fold_ascii("district_id"))})
    joined = keyed.join(division_lookup(divisions), ["__title_key", "__state_key"], "left")
    return joined.withColumns({"ocd_id": F.col("__div.ocd_id"),
                               "district_type": F.col("__div.district_type")}) \
        .drop("__title_key", "__state_key", "__div")


def ingest_extra_batch(extra: DataFrame, divisions: DataFrame) -> DataFrame:
    """Conform a requested registry-style batch to the profile contract.

    Rows without an election year are dropped. State and office get the
    registry's canonical spelling (offices without the vice rule), and each
    row gets its division ID and type.
    """
    state = canonical_state("nome_ue", "registry")
    rows = extra.filter(F.col("ano_eleicao").isNotNull()).select(
        "row_id",
        state.alias("district_id"),
        F.lit(None).cast("string").alias("ocd_id"),
        F.lit(None).cast("string").alias("district_type"),
        canonical_office("ds_cargo", "batch").alias("office_title"),
        F.col("nm_candidato").alias("figure_name"),
        F.col("nm_urna_candidato").alias("nome_urna"),
        F.col("nr_candidato").alias("figure_id"),
        F.col("sg_partido").alias("party_id"),
        F.col("url1").alias("url"),
        state.alias("district_name"),
        F.col("nm_partido").alias("party"))
    return conform(attach_divisions(rows, divisions), config.CONTRACT_COLUMNS, extra=["row_id"])


class Consolidated(NamedTuple):
    table: DataFrame
    report: DataFrame


def stack_profiles(lines: DataFrame, legacy: DataFrame, extra: DataFrame, divisions: DataFrame) -> DataFrame:
    """Every profile source in the contract with normalised labels, one row per row given."""
    parts = [
        conform(lines, config.CONTRACT_COLUMNS, extra=["row_id"])
        .withColumn("source_table", F.lit("profiles")),
        conform(harmonize_columns(legacy), config.CONTRACT_COLUMNS, extra=["row_id"])
        .withColumn("source_table", F.lit("legacy")),
        ingest_extra_batch(extra, divisions).withColumn("source_table", F.lit("extra")),
    ]
    return union_by_name(*parts).withColumns({
        "district_id": canonical_state("district_id", "profile"),
        "office_title": canonical_office("office_title", "profile")})


def consolidate_profiles(profiles: DataFrame, legacy: DataFrame, extra: DataFrame,
                         divisions: DataFrame) -> Consolidated:
    """Stack every profile source in the contract, normalise labels, mark repeats.

    ``repeated`` is true when another row has equal name, number, office and
    state after normalisation (NULL equal to NULL). The report counts reloaded
    lines dropped and unique and repeated rows.
    """
    lines = profile_lines(profiles)
    sized = with_group_size(stack_profiles(lines, legacy, extra, divisions), list(PROFILE_IDENTITY), "__n")
    table = sized.select("source_table", "row_id", *config.CONTRACT_COLUMNS,
                         (F.col("__n") > 1).alias("repeated"))
    marks = profiles.select(F.lit(1).alias("__raw"), F.lit(0).alias("__line")).unionByName(
        lines.select(F.lit(0).alias("__raw"), F.lit(1).alias("__line")))
    reloaded = marks.agg((F.coalesce(F.sum("__raw"), F.lit(0)) -
                          F.coalesce(F.sum("__line"), F.lit(0))).alias("value")) \
        .select(F.lit("reloaded_lines_dropped").alias("metric"), "value")
    sides = table.groupBy(F.when(F.col("repeated"), "repeated_rows").otherwise("unique_rows")
                          .alias("metric")).agg(F.count(F.lit(1)).alias("value"))
    return Consolidated(table, reloaded.unionByName(sides))


def state_codes(divisions: DataFrame) -> DataFrame:
    """Division state code to state name, one row per code."""
    code = extract_state_code("ocd_id")
    return divisions.filter(F.col("ocd_id").endswith(F.concat(F.lit("ed:"), code))) \
        .groupBy(code.alias("__code")).agg(F.min("State").alias("__coded_state"))


def repair_state(df: DataFrame, divisions: DataFrame) -> DataFrame:
    """Overwrite ``district_id`` where the division ID names another state.

    The state named by the code after ``ed:`` wins when it exists, the
    profile's state is not NULL, and the two differ after folding accents
    (case still counts). Adds ``original_district_id`` and ``repaired``.
    """
    coded = df.withColumn("__code", extract_state_code("ocd_id")) \
        .join(state_codes(divisions), "__code", "left")
    differs = (F.col("__coded_state").isNotNull() & F.col("district_id").isNotNull() &
               (fold_ascii("district_id") != fold_ascii("__coded_state")))
    return coded.withColumns({
        "original_district_id": F.col("district_id"),
        "repaired": differs,
        "district_id": F.when(differs, F.col("__coded_state")).otherwise(F.col("district_id")),
    }).drop("__code", "__coded_state")


def state_lookup(divisions: DataFrame) -> DataFrame:
    """State name with its upper- and lower-case code, from the senate divisions."""
    lower = F.regexp_substr("ocd_id", F.lit("(?<=senate-ed:).*"))
    return divisions.filter(F.col("title") == F.lit("Senador")).select(
        F.col("State").alias("uf"), F.upper(lower).alias("sigla"), lower.alias("sigla_lower")) \
        .dropDuplicates(["sigla"])


def source_summary(profiles: DataFrame) -> DataFrame:
    """Per batch file: rows, distinct lines, reloaded, late and placeholder lines.

    Copies of a line are identical, so lines are collapsed first (with their
    copy count) and then counted, avoiding distinct counts.
    """
    lines = profiles.groupBy("source", "row_id").agg(
        F.count(F.lit(1)).alias("__copies"),
        F.first("batch_date").alias("batch_date"), F.first("received_at").alias("received_at"),
        F.first("url").alias("url"))
    return lines.groupBy("source").agg(
        F.sum("__copies").alias("n_rows"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("__copies") - F.count(F.lit(1))).alias("reloaded"),
        F.count_if(F.to_date("received_at") > F.col("batch_date")).cast("bigint").alias("late"),
        F.count_if(F.lower("url") == F.lit(config.PLACEHOLDER_URL)).cast("bigint")
        .alias("placeholder"),
        F.count_if(F.col("url").isNull()).cast("bigint").alias("missing_url"))
