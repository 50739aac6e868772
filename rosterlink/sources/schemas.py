"""Declared schemas of the tables, so no reader infers a type.

Person IDs, ballot numbers and every profile field are text (leading zeros
matter); only line numbers, counts, dates and times are typed.
"""

from __future__ import annotations

from pyspark.sql import types as T

from rosterlink import config


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


DIVISIONS = T.StructType(_text("State", "ocd_id", "district_type", "title"))

PARTIES = T.StructType(_text("party", "party_id"))

NAME_ALIASES = T.StructType(_text("alias", "canonical", "field"))

REGISTRY = T.StructType([
    T.StructField("SQ_CANDIDATO", T.LongType()), T.StructField("DT_SNAPSHOT", T.DateType()),
    T.StructField("ANO_ELEICAO", T.IntegerType()),
    *_text("NR_CPF_CANDIDATO", "NR_CANDIDATO", "NM_CANDIDATO", "NM_URNA_CANDIDATO", "SG_UF",
           "NM_UE", "DS_CARGO", "SG_PARTIDO", "NM_PARTIDO", "DS_SITUACAO_CANDIDATURA"),
])

PROFILES = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("batch_date", T.DateType()), T.StructField("received_at", T.TimestampNTZType()),
    *_text(*config.CONTRACT_COLUMNS),
])

LEGACY_PROFILES = T.StructType([
    T.StructField("row_id", T.LongType()),
    *_text("State", "numero", "sigla_partido", "nome_partido", "title", "nome_completo", "ocd_id",
           "district_type", "nome_urna", "url"),
])

EXTRA_PROFILES = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("ano_eleicao", T.IntegerType()),
    *_text("nome_ue", "nr_candidato", "sg_partido", "nm_partido", "ds_cargo", "nm_candidato",
           "nm_urna_candidato", "url1"),
])

REVIEWS = T.StructType([
    T.StructField("review_round", T.StringType()), T.StructField("row_id", T.LongType()),
    *_text(*config.BACKLOG_COLUMNS, config.PERSON_ID),
    T.StructField("dup", T.LongType()), T.StructField("correcao", T.StringType()),
    T.StructField("reviewed_at", T.TimestampNTZType()),
])

PAST_DELIVERIES = T.StructType([
    T.StructField("delivered_on", T.DateType()), *_text(*config.DELIVERY_COLUMNS),
])

HAND_CORRECTIONS = T.StructType([
    T.StructField("correction_id", T.LongType()), *_text(*config.DELIVERY_COLUMNS),
    T.StructField("corrected_at", T.TimestampNTZType()),
])

BY_TABLE = {
    "divisions": DIVISIONS, "parties": PARTIES, "name_aliases": NAME_ALIASES,
    "registry": REGISTRY, "profiles": PROFILES, "legacy_profiles": LEGACY_PROFILES,
    "extra_profiles": EXTRA_PROFILES, "reviews": REVIEWS, "past_deliveries": PAST_DELIVERIES,
    "hand_corrections": HAND_CORRECTIONS,
}
