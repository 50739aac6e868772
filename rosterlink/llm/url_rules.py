"""Allow or block URLs by rules on hosts and paths, with hash lookups only.

Each URL is expanded into the host suffixes and path prefixes that a rule
could name. The expressions are joined to the rules on a short prefix of
their hash; the full digests then confirm a match, and the longest rule
wins. Work per URL depends on how many shapes of rules there are, not on how
many rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
HASH_PREFIX_DIGITS = 8


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path): both empty when the URL is null or has no ``://``.

    The host runs to the first ``/``, ``?`` or ``#``, ASCII letters in lower
    case; the path from there to the first ``?`` or ``#``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*+)", 1)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1))


def _labels(host: Column) -> Column:
    """How many dot-separated labels a host has; an empty host has none."""
    return F.when(host == "", 0).otherwise(F.size(F.split(host, r"\.")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = ALLOW) -> DataFrame:
    """All rows and columns of ``pages`` in a struct ``page``, with ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has the strings ``host``, ``path`` and ``verdict``. A rule fits
    its host and all subdomains (an empty host fits all) if the URL's path
    starts with the rule's. The longest rule, host and path together, wins;
    then the longer host; then a block. A URL that no rule fits gets the
    default verdict and a null rule. Rules with a null part fit nothing.
    """
    digest = F.sha2(F.concat_ws("\n", "host", "path"), 256)
    known = rules.select("host", "path", "verdict").dropna().select(
        F.concat("host", "path").alias("rule"), "verdict", digest.alias("rule_digest"),
        F.substring(digest, 1, HASH_PREFIX_DIGITS).alias("prefix"),
        F.struct(_labels(F.col("host")).alias("labels"), F.length("path").alias("length")).alias("shape"),
        F.length("host").alias("host_length"))
    # As many shapes as rules have label counts and path lengths, however many rules there are.
    shapes = [tuple(r["shape"]) for r in known.select("shape").distinct().collect()]
    host, path = split_url(F.col(url))
    rows = pages.select(F.struct(*pages.columns).alias("page"), host.alias("host"), path.alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    expressions = [
        F.when((_labels(F.col("host")) >= labels) & (F.length("path") >= length),
               F.sha2(F.concat(F.substring_index("host", ".", -labels), F.lit("\n"),
                               F.substring("path", 1, length)), 256))
        for labels, length in sorted(shapes)]
    wanted = F.explode_outer(F.array_compact(F.array(*expressions)) if expressions
                             else F.array().cast("array<string>"))
    expanded = rows.withColumn("digest", wanted)
    matched = expanded.join(
        known, (F.substring("digest", 1, HASH_PREFIX_DIGITS) == known["prefix"])
        & (expanded["digest"] == known["rule_digest"]), "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(
        F.length("rule").alias("length"), "host_length", (F.col("verdict") == BLOCK).alias("blocks"),
        "rule", "verdict")))
    # the page's own values come from its first expression; partial results leave one row per page
    return matched.groupBy("row").agg(
        F.any_value("page").alias("page"), F.any_value("host").alias("host"),
        F.any_value("path").alias("path"), best.alias("best")) \
        .select("page", "host", "path", F.col("best.rule").alias("rule"),
                F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
