"""Equi-joins with the record-linkage conventions, and union by name.

By default NULL keys match each other (``<=>``), as when linking tables whose
keys may be missing; ``nulls_match=False`` gives SQL equality. Null-safe
equality still plans as an equi-join (hash or sort-merge), never a nested
loop. The left key name survives; other clashing names get ``_x``/``_y``
suffixes (a dot would read as field access in Spark).

No join here forces a broadcast: Spark broadcasts a side only when its
measured size is below ``spark.sql.autoBroadcastJoinThreshold`` (adaptive
execution re-checks this at run time) and otherwise shuffles both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.operators.schema import SchemaError

KeySpec = str | tuple[str, str]


def _pairs(on: KeySpec | Sequence[KeySpec]) -> list[tuple[str, str]]:
    items = [on] if isinstance(on, (str, tuple)) else list(on)
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in items]


def key_condition(left: DataFrame, right: DataFrame, pairs, nulls_match: bool) -> Column:
    conds = [left[lk].eqNullSafe(right[rk]) if nulls_match else left[lk] == right[rk]
             for lk, rk in pairs]
    return reduce(lambda a, b: a & b, conds)


def join(left: DataFrame, right: DataFrame, on, how: str = "inner",
         nulls_match: bool = True, suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join on one or more keys, which may be named differently on each side.

    ``on`` is a name, a ``(left_name, right_name)`` pair, or a list of them.
    Repeated keys multiply rows. For ``left_semi``/``left_anti`` only the left
    columns remain.
    """
    pairs = _pairs(on)
    for lk, rk in pairs:
        if lk not in left.columns or rk not in right.columns:
            raise SchemaError(f"join key {lk!r}/{rk!r} missing")
    right_keys = {rk for _, rk in pairs}
    left_keys = {lk for lk, _ in pairs}
    clash = [c for c in right.columns if c not in right_keys and c in left.columns]
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = []
    for c in right.columns:
        if c in right_keys:
            rsel.append(F.col(c).alias(f"__rk_{c}"))
        elif c in clash:
            rsel.append(F.col(c).alias(c + suffixes[1]))
        elif c in left_keys:
            rsel.append(F.col(c).alias(c + suffixes[1]))
        else:
            rsel.append(F.col(c))
    l2 = left.select(*lsel)
    r2 = right.select(*rsel)
    cond = key_condition(l2, r2, [(lk, f"__rk_{rk}") for lk, rk in pairs], nulls_match)
    out = l2.join(r2, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return out
    return out.drop(*[f"__rk_{rk}" for rk in right_keys])


def inner_join(left, right, on, nulls_match=True, suffixes=("_x", "_y")) -> DataFrame:
    return join(left, right, on, "inner", nulls_match, suffixes)


def left_join(left, right, on, nulls_match=True, suffixes=("_x", "_y")) -> DataFrame:
    """Enrich rows, keeping those with no match once with NULLs."""
    return join(left, right, on, "left", nulls_match, suffixes)


def anti_join(left, right, on, nulls_match=True) -> DataFrame:
    """Left rows with no match, repeats included."""
    return join(left, right, on, "left_anti", nulls_match)


def semi_join(left, right, on, nulls_match=True) -> DataFrame:
    """Left rows with at least one match, each once."""
    return join(left, right, on, "left_semi", nulls_match)


def shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    return [c for c in left.columns if c in right.columns]


def natural_left_join(left: DataFrame, right: DataFrame, nulls_match: bool = True) -> DataFrame:
    """Left join on every column name the two tables share; none is an error."""
    keys = shared_columns(left, right)
    if not keys:
        raise SchemaError("tables share no column to join on")
    return left_join(left, right, keys, nulls_match)


def flag_membership(df: DataFrame, reference: DataFrame, on: str = "nr_cpf_candidato",
                    guard: str = "figure_id", out: str = "tse_deferido",
                    yes: str = "sim", no: str = "não") -> DataFrame:
    """Mark each row ``yes`` if its key is in ``reference``, else ``no``.

    A row that is not found and whose ``guard`` column is NULL gets NULL.
    Keys compare as exact text, NULL never matching. ``reference`` is reduced
    to distinct keys first, so the row count never changes.
    """
    ids = reference.select(F.col(on).alias("__member_key")).distinct() \
        .withColumn("__member", F.lit(True))
    joined = df.join(ids, df[on] == ids["__member_key"], "left")
    flag = F.when(F.col("__member"), F.lit(yes)).when(F.col(guard).isNotNull(), F.lit(no))
    return joined.withColumn(out, flag).drop("__member_key", "__member")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, filling missing columns with NULL.

    Repeats are kept. A column present in several inputs with different types
    is an error, never a silent cast. Columns keep the first table's order,
    then new ones in order of appearance.
    """
    if not dfs:
        raise ValueError("union_by_name needs at least one table")
    types: dict[str, str] = {}
    for df in dfs:
        for field in df.schema.fields:
            t = field.dataType.simpleString()
            if field.name in types and types[field.name] != t:
                raise SchemaError(f"column {field.name!r} is {types[field.name]} in one table "
                                  f"and {t} in another")
            types.setdefault(field.name, t)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
