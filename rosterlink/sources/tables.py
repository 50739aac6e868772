"""Reading the project's Parquet tables from a data folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``, read with its
declared schema. Reads are lazy; Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlink.sources.schemas import BY_TABLE

TABLES = ("divisions", "parties", "name_aliases", "registry", "profiles", "legacy_profiles",
          "extra_profiles", "reviews", "past_deliveries")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema (no inference); unknown tables as stored."""
    schema = BY_TABLE.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
