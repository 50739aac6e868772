"""Counting and audit tables.

Audits return small DataFrames computed in one aggregation pass, so they can
be written next to a delivery or shown, and never pull data rows to the
Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str | None = None) -> DataFrame:
    """One row: number of rows and of columns (and the table name if given)."""
    cols = [F.count(F.lit(1)).alias("row_count"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count")]
    if name is not None:
        cols.insert(0, F.lit(name).alias("table_name"))
    return df.agg(*cols)


def count_distinct_with_null(col: str) -> Column:
    """Exact distinct count where NULL counts as one more value.

    Wrapping the value in a struct makes NULL a countable value.
    """
    return F.count_distinct(F.struct(F.col(col)))


def distinct_count(df: DataFrame, col: str, by: Sequence[str] = (),
                   rows: str = "n_rows", out: str = "distinct_ids") -> DataFrame:
    """Rows and exact distinct values of ``col``, optionally per group."""
    aggs = [F.count(F.lit(1)).alias(rows), count_distinct_with_null(col).alias(out)]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def group_counts(df: DataFrame, by: Sequence[str], distinct_col: str | None = None,
                 rows: str = "n_rows", out: str = "distinct_ids") -> DataFrame:
    """Rows, and optionally distinct values of a column, per group (NULL a group)."""
    aggs = [F.count(F.lit(1)).alias(rows)]
    if distinct_col is not None:
        aggs.append(count_distinct_with_null(distinct_col).alias(out))
    return df.groupBy(*by).agg(*aggs)


def with_totals(counts: DataFrame, label_col: str, total_label: str = "Total",
                flag: str = "is_total") -> DataFrame:
    """Append a total row that sums every other column.

    The total exists even for empty input (its sums are then 0), and the flag
    keeps a group literally named like the label, or a NULL group, distinct
    from it. The sum of per-group distinct counts is a sum, not a distinct
    count over all rows.
    """
    value_cols = [c for c in counts.columns if c != label_col]
    groups = counts.withColumn(flag, F.lit(False))
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                         for c in value_cols]) \
        .select(F.lit(total_label).alias(label_col), *value_cols, F.lit(True).alias(flag))
    return groups.unionByName(total)


def null_audit(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
               rows: str = "n_rows", suffix: str = "_nulls") -> DataFrame:
    """Row count and NULL count per column, in one pass; empty strings are not NULL."""
    aggs = [F.count(F.lit(1)).alias(rows)] + \
        [F.count_if(F.col(c).isNull()).cast("bigint").alias(c + suffix) for c in cols]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def step_audit(steps: Mapping[str, Column] | Sequence[tuple[str, Column]],
               df: DataFrame) -> DataFrame:
    """Rows entering and leaving each cumulative filter step, in one pass.

    ``steps`` maps a step name to the predicate that step adds; each step sees
    the rows the earlier steps kept. Unknown predicates remove the row.
    Columns: step, step_order, rows_in, rows_out, removed.
    """
    items = list(steps.items()) if isinstance(steps, Mapping) else list(steps)
    running = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("__in")]
    for i, (_, pred) in enumerate(items):
        running = running & F.coalesce(pred, F.lit(False))
        aggs.append(F.count_if(running).cast("bigint").alias(f"__s{i}"))
    counts = df.agg(*aggs)
    return stack_steps(counts, [name for name, _ in items], "__in",
                       [f"__s{i}" for i in range(len(items))])


def stack_steps(counts: DataFrame, names: Sequence[str], first_in: str,
                outs: Sequence[str]) -> DataFrame:
    """Turn one row of cumulative counts into one row per step."""
    rows = []
    prev = first_in
    for i, (name, col) in enumerate(zip(names, outs)):
        rows.append(F.struct(F.lit(name).alias("step"), F.lit(i + 1).alias("step_order"),
                             F.col(prev).cast("bigint").alias("rows_in"),
                             F.col(col).cast("bigint").alias("rows_out")))
        prev = col
    return counts.select(F.explode(F.array(*rows)).alias("s")).select(
        "s.step", "s.step_order", "s.rows_in", "s.rows_out",
        (F.col("s.rows_in") - F.col("s.rows_out")).alias("removed"))


def removal_report(before: DataFrame, after: DataFrame, step: str) -> DataFrame:
    """Rows before and after one step, and how many it removed."""
    marks = before.select(F.lit(1).alias("__in"), F.lit(0).alias("__out")).unionByName(
        after.select(F.lit(0).alias("__in"), F.lit(1).alias("__out")))
    return marks.agg(F.coalesce(F.sum("__in"), F.lit(0)).cast("bigint").alias("rows_in"),
                     F.coalesce(F.sum("__out"), F.lit(0)).cast("bigint").alias("rows_out")) \
        .select(F.lit(step).alias("step"), "rows_in", "rows_out",
                (F.col("rows_in") - F.col("rows_out")).alias("removed"))
