"""From raw documents to packed training sequences, in five stored stages.

Each stage takes what the one before it kept. Run it as
``run(spark, data_folder)``; the folder also holds the labels and the
benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlink.llm import decontamination, near_duplicates, packing, quality_classifier, quality_rules
from rosterlink.llm.jobs import trusted_texts
from rosterlink.session import run_folder
from rosterlink.sources.tables import read_table


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    return quality_classifier.keep_good(docs, "doc_id", read_table(spark, sf_dir, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the counted rules and read like trusted text."""
    return quality_rules.keep_good(docs, trusted_texts(spark, sf_dir, docs.select("doc_id", "text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents' tokens into training sequences."""
    return packing.pack(docs, "doc_id")


STAGES = [
    ("quality_classifier", accept_quality),
    ("quality_rules", apply_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
