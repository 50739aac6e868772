"""Runnable jobs ``job(spark, data_folder) -> DataFrame`` over pages, texts and labels.

The folder holds ``documents`` (doc_id, text), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality) and ``pages`` (page_id, url, html), each as one
Parquet dataset ``<name>.parquet``. Every job works on all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.llm import (chat, decontamination, extraction, filter_audit, hard_negatives, near_duplicates, packing,
                            quality_classifier, quality_rules, similarity_join, token_counts, url_rules, warc)
from rosterlink.llm.joins import stored_keys
from rosterlink.session import run_folder
from rosterlink.sources.tables import read_table, table_path

# Which sites and sections to crawl: host, path, verdict.
URL_RULES = (
    ("org", "/", url_rules.ALLOW),
    ("example.org", "/es/", url_rules.BLOCK),
    ("example.org", "/en/1", url_rules.BLOCK),
    ("com", "/fr/", url_rules.ALLOW),
    ("com", "/de/", url_rules.BLOCK),
)


def trusted_texts(spark: SparkSession, folder: str, texts: DataFrame) -> DataFrame:
    """The texts that were labelled as good."""
    good = read_table(spark, folder, "labels").filter("quality = 1").select("doc_id").distinct()
    return texts.join(stored_keys(good, "trusted-texts"), "doc_id", "left_semi")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page.page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark's items."""
    return decontamination.contamination(read_table(spark, folder, "documents"), "doc_id",
                                         read_table(spark, folder, "benchmark"))


def tokens_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every line of every document, from whole encoded documents."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), "doc_id")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, then read the archives back."""
    pages = read_table(spark, folder, "pages")
    path = f"{run_folder(spark, 'page-archives')}/warc"
    warc.write_archives(pages, path, "page_id")
    archived = warc.resolve_revisits(warc.read_archives(spark, path, payloads=False))
    kind = pages.schema["page_id"].dataType
    return archived.select(F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                           "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extraction.main_texts(read_table(spark, folder, "pages"), "page_id")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, each piece with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), "doc_id")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("text_tokens").alias("doc_tokens"), "sequence_id", "offset", "context_size",
                         "step_group")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counted rules and the trusted-text ratio of every document, and whether it is kept."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.judge(documents, "doc_id", trusted_texts(spark, folder, documents))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a quarter of the labels is held out from learning."""
    stats = quality_classifier.measured(read_table(spark, folder, "documents"), "doc_id")
    rules = quality_classifier.learn(stats, "doc_id", read_table(spark, folder, "labels"))
    scored = stats.withColumn("score", quality_classifier.score(
        rules, {n: F.col(n) for n in stats.columns if n != "doc_id"}))
    return scored.select("doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= quality_classifier.ACCEPTED).cast("int").alias("predicted"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and describe what can be read back from the output.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; returns one row per
    conversation with its turns, the text under the loss mask and the
    output's length.
    """
    return chat.read_back(chat.format_conversations(conversations, "conv_id", "turn"), "conv_id")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per source, in every order they could be applied."""
    documents = read_table(spark, folder, "documents")
    return filter_audit.audit_filters(table_path(folder, "documents"), documents.schema,
                                      read_table(spark, folder, "labels"))


FILTER_ORDER_AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
judged AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, [
           len(words) < 50,
           100 * len(list_distinct(words)) < 65 * len(words),
           100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text),
           regexp_matches(text, '[#$%&*|]'),
           coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false)] AS fails
  FROM texts LEFT JOIN labels USING (doc_id)),
orders AS (
  SELECT [a.i, b.i, c.i, d.i, e.i] AS filters
  FROM range(1, 6) a(i), range(1, 6) b(i), range(1, 6) c(i), range(1, 6) d(i), range(1, 6) e(i)
  WHERE len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5),
steps AS (SELECT filters, step.i AS step FROM orders, range(1, 6) step(i)),
applied AS (
  SELECT part, good, toxic, filters, step, filters[step] AS filter, fails[filters[step]] AS failing,
         len(list_filter(filters[:step - 1], lambda f: fails[f])) > 0 AS gone,
         len(list_filter(fails, lambda f: f)) = 1 AS once
  FROM judged, steps),
counted AS (
  SELECT part, filters, step, filter,
         count(*) FILTER (NOT failing AND NOT gone) AS kept, count(*) FILTER (failing AND NOT gone) AS removed,
         count(*) FILTER (failing AND gone) AS redundant, count(*) FILTER (failing AND once) AS unique_fails,
         count(*) FILTER (failing AND NOT gone AND good) AS good_lost,
         count(*) FILTER (failing AND NOT gone AND toxic) AS toxic_lost
  FROM applied GROUP BY ALL)
SELECT part, array_to_string(list_transform(filters, lambda f: 'ABCDE'[f]), '') AS filter_order, step::INT AS step,
       kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley
FROM counted
"""


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row of ``vec_id, embedding, label``."""
    found = hard_negatives.hard_negatives(vectors, "vec_id", "embedding", "label", F.col("vec_id") % 100 == 0)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                        F.col("negative").alias("negative_id"), "positive_score", "negative_score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that each document is linked with by shared word sequences."""
    return similarity_join.similar_texts(read_table(spark, folder, "documents"), "doc_id")
