"""Duplicate detection and resolution.

Keys group exactly, with NULL forming one group. None of these operators uses
a window partitioned by the key: adaptive execution cannot split a window
partition, so one hot key (or the NULL group) would land whole in one task.
Group sizes and first rows are computed by aggregations instead, which Spark
pre-aggregates on the map side, and joined back on the key with null-safe
equality; adaptive skew-join handling splits a hot key on the big side of that
join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.operators.joins import join


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def group_sizes(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """One row per key combination with its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def with_group_size(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Put the size of each row's key group on the row; row count unchanged."""
    keys = _names(keys)
    return join(df, group_sizes(df, keys, out), keys, "inner", nulls_match=True)


def drop_ambiguous(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove every row of a repeated key, keeping none of the copies.

    One aggregation per key counts the rows and keeps any one of them; a
    key with a single row keeps exactly that row. Partial aggregation means
    a hot key costs one row per partition in the shuffle.
    """
    keys = _names(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = F.any_value(F.struct(*[F.col(c) for c in rest])) if rest else F.lit(None)
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), packed.alias("__row"))
    return groups.filter(F.col("__n") == 1).select(
        *[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns])


class DuplicateSplit(NamedTuple):
    unique: DataFrame
    repeated: DataFrame


def split_duplicates(df: DataFrame, keys: Sequence[str]) -> DuplicateSplit:
    """Split rows into those alone in their key group and those that repeat.

    Every input row lands on exactly one side.
    """
    sized = with_group_size(df, _names(keys), "__n")
    return DuplicateSplit(sized.filter(F.col("__n") == 1).drop("__n"),
                          sized.filter(F.col("__n") > 1).drop("__n"))


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first whole row of each key group by ``order_by``.

    The minimum of a struct that leads with the order columns picks the row;
    the remaining columns break ties deterministically. As an aggregate it is
    pre-combined on the map side, so a hot key costs one row per partition.
    """
    keys, order_by = _names(keys), _names(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("__first")
    firsts = df.groupBy(*keys).agg(F.min(packed).alias("__first"))
    return firsts.select(*[F.col(c) if c in keys else F.col(f"__first.{c}").alias(c)
                           for c in df.columns])


def flag_duplicates(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                    earlier: str = "has_earlier", later: str = "has_later",
                    any_copy: str = "has_any") -> DataFrame:
    """Flag rows whose key occurs in an earlier row, a later row, or any other row.

    Rows are ordered by ``order_by``, then by their remaining columns, so only
    identical copies tie; among ``c`` identical copies the first is not
    "earlier" and the last is not "later", as a row number would give. The
    multiset of output rows is therefore fixed. Implementation: collapse
    identical rows with their multiplicity, join the group's first and last
    row key and size, and re-expand each row to its copies.
    """
    keys, order_by = _names(keys), _names(order_by)
    rest = [c for c in df.columns if c not in order_by]
    rank_key = F.struct(*[F.col(c) for c in order_by + rest])
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c")) \
        .withColumn("__rank", rank_key)
    bounds = copies.groupBy(*keys).agg(F.min("__rank").alias("__lo"),
                                       F.max("__rank").alias("__hi"),
                                       F.sum("__c").alias("__n"))
    joined = join(copies, bounds, keys, "inner", nulls_match=True)
    expanded = joined.withColumn("__j", F.explode(F.sequence(F.lit(0), F.col("__c") - 1)))
    return expanded.select(
        *[F.col(c) for c in df.columns],
        ((F.col("__rank") > F.col("__lo")) | (F.col("__j") > 0)).alias(earlier),
        ((F.col("__rank") < F.col("__hi")) | (F.col("__j") < F.col("__c") - 1)).alias(later),
        (F.col("__n") > 1).alias(any_copy),
    )


def keep_all_but_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                      also_keep: Column | None = None) -> DataFrame:
    """Keep rows that have a later row in their group, plus rows ``also_keep`` marks.

    A pair leaves one row, a triple two, a single row none (unless kept by
    the rule). An unknown rule result counts as false.
    """
    flagged = flag_duplicates(df, keys, order_by, "__e", "__l", "__a")
    rule = F.lit(False) if also_keep is None else F.coalesce(also_keep, F.lit(False))
    return flagged.filter(F.col("__l") | rule).select(*df.columns)


def drop_placeholder_pairs(df: DataFrame, keys: Sequence[str], col: str, token: str,
                           out: str = "n") -> DataFrame:
    """In groups of exactly two, drop rows whose ``col`` equals ``token``.

    The size is not recomputed, so a survivor still reads 2; a pair of
    placeholders vanishes. A NULL ``col`` in a pair makes the test unknown and
    the row is dropped too.
    """
    sized = with_group_size(df, _names(keys), out)
    return sized.filter(~((F.col(out) == 2) & (F.col(col) == F.lit(token))))


def drop_placeholders(df: DataFrame, keys: Sequence[str], col: str, token: str,
                      out: str = "n") -> DataFrame:
    """In groups of more than one row, drop ``token`` and NULL rows, then recount."""
    keys = _names(keys)
    sized = with_group_size(df, keys, "__n0")
    kept = sized.filter(~((F.col("__n0") != 1) & (F.col(col) == F.lit(token)))).drop("__n0")
    return with_group_size(kept, keys, out)


def distinct_on(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``, NULL a value of its own; others dropped."""
    return df.select(*_names(cols)).distinct()


def drop_reloaded(df: DataFrame) -> DataFrame:
    """Collapse rows that are equal in every column into one."""
    return df.distinct()
