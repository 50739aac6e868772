"""Load the registry and collected profiles from delimited files into typed tables.

Each function loads what is new in a folder into the table at a path and
returns all rows loaded so far. Running it again on the same files changes
nothing. Records that don't fit are kept with their raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlink import config
from rosterlink.operators.schema import HARMONIZE_RULES
from rosterlink.sources import loading, schemas
from rosterlink.sources.delimited import named_field

REJECTED = T.StructType([T.StructField("file", T.StringType()), T.StructField("record", T.StringType())])
LOADED_PROFILES = T.StructType([
    T.StructField("source_table", T.StringType()), T.StructField("row_id", T.LongType()),
    *[T.StructField(name, T.StringType()) for name in config.CONTRACT_COLUMNS]])


def load_registry(spark: SparkSession, folder: str, table: str, include: str = "csv", exclude: str = "ZZ") -> DataFrame:
    """The official registry from its files per state, with declared types.

    Every file must have all registry columns.
    """
    loading.load_files(spark, folder, table, lambda: loading.typed_columns(schemas.REGISTRY),
                       schemas.REGISTRY.fieldNames(), include, exclude)
    return loading.read_loaded(spark, table, "rows", schemas.REGISTRY)


def _contract_column(name: str) -> Column:
    """A contract column, or in legacy files the column that is renamed or copied to it."""
    for target, renames, copies in HARMONIZE_RULES:
        legacy = {new: old for old, new in renames.items()}
        legacy |= {copy: legacy[renamed] for copy, renamed in copies.items()}
        if name in legacy:
            return F.when(F.array_contains("header", target), named_field(name)).otherwise(named_field(legacy[name]))
    return named_field(name)


def _profile_columns() -> tuple[list[Column], Column]:
    text = named_field("row_id")
    row_id = text.try_cast("long")
    is_new = F.array_contains("header", "figure_name")
    fits = (F.size("fields") == F.size("header")) & (text.isNull() | row_id.isNotNull())
    return [F.when(is_new, "profiles").otherwise("legacy").alias("source_table"), row_id.alias("row_id"),
            *[_contract_column(name).alias(name) for name in config.CONTRACT_COLUMNS]], fits


def load_profile_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Collected profiles from files in the contract's or the legacy layout, comma or semicolon."""
    loading.load_files(spark, folder, table, _profile_columns, ["row_id"], include="", seps=",;")
    return loading.read_loaded(spark, table, "rows", LOADED_PROFILES)


def rejected_records(spark: SparkSession, table: str) -> DataFrame:
    """``file, record``: what was set aside in all loads, as written."""
    return loading.read_loaded(spark, table, "rejected", REJECTED)
