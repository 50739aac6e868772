"""Schema operations: conform, rename, harmonise, clean headers, cast, route.

Each function returns a new lazy DataFrame; most compile to a single
``select`` that Catalyst folds into the scan, so column pruning still reaches
the Parquet reader.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.text import matches


class SchemaError(ValueError):
    """A column the operation needs is missing, or types clash."""


def drop_columns(df: DataFrame, names_or_positions: Sequence[str | int]) -> DataFrame:
    """Remove columns given by name or by 0-based position."""
    cols = df.columns
    drop = set()
    for item in names_or_positions:
        if isinstance(item, int):
            if not -len(cols) <= item < len(cols):
                raise SchemaError(f"no column at position {item}")
            drop.add(cols[item])
        else:
            if item not in cols:
                raise SchemaError(f"no column named {item!r}")
            drop.add(item)
    return df.select(*[F.col(c) for c in cols if c not in drop])


def conform(df: DataFrame, template: Sequence[str] | DataFrame,
            extra: Sequence[str] = ()) -> DataFrame:
    """Give ``df`` exactly the template's columns in its order.

    ``extra`` columns are put first. A template column missing from ``df`` is
    an error, never a silent NULL column.
    """
    names = template.columns if isinstance(template, DataFrame) else list(template)
    missing = [c for c in [*extra, *names] if c not in df.columns]
    if missing:
        raise SchemaError(f"missing columns {missing}")
    return df.select(*[F.col(c) for c in [*extra, *names]])


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Rename by a name mapping, or positionally by a full list of new names.

    Renaming a column that does not exist is an error.
    """
    if isinstance(mapping, Mapping):
        missing = [c for c in mapping if c not in df.columns]
        if missing:
            raise SchemaError(f"cannot rename missing columns {missing}")
        return df.withColumnsRenamed(dict(mapping))
    names = list(mapping)
    if len(names) != len(df.columns):
        raise SchemaError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


# Legacy profile layouts, renamed to the profile contract. Each rule applies
# only when its target column is absent: (target, {source: new_name}, copies).
HARMONIZE_RULES = (
    ("district_name", {"State": "district_name"}, {"district_id": "district_name"}),
    ("figure_id", {"numero": "figure_id"}, {}),
    ("party_id", {"sigla_partido": "party_id", "nome_partido": "party"}, {}),
    ("office_title", {"title": "office_title"}, {}),
    ("figure_name", {"nome_completo": "figure_name"}, {}),
)


def harmonize_columns(df: DataFrame, rules=HARMONIZE_RULES) -> DataFrame:
    """Rename legacy columns, each rule only when its target name is absent.

    Names match exactly. A rule whose source column is missing raises. The
    renames are collected and emitted as one ``select``; a copy is inserted
    right after the column it copies.
    """
    cols: list[tuple[str, Column]] = [(c, F.col(c)) for c in df.columns]
    for target, renames, copies in rules:
        present = [name for name, _ in cols]
        if target in present:
            continue
        missing = [s for s in renames if s not in present]
        if missing:
            raise SchemaError(f"cannot apply rule for {target!r}: missing {missing}")
        cols = [(renames.get(name, name), expr) for name, expr in cols]
        for new_name, source in copies.items():
            at = [name for name, _ in cols].index(source)
            cols.insert(at + 1, (new_name, cols[at][1]))
    return df.select(*[expr.alias(name) for name, expr in cols])


def clean_name(name: str) -> str:
    """Lower snake case: runs of anything but letters and digits become one underscore."""
    return re.sub(r"[\W_]+", "_", name.lower()).strip("_")


def clean_names(df: DataFrame) -> DataFrame:
    """Make headers unique lower snake case; later repeats get _2, _3, ..."""
    seen: dict[str, int] = {}
    taken = set()
    out = []
    for name in df.columns:
        base = clean_name(name) or "x"
        new = base
        if base in taken:
            n = seen.get(base, 1)
            while True:
                n += 1
                new = f"{base}_{n}"
                if new not in taken:
                    break
            seen[base] = n
        taken.add(new)
        out.append(new)
    return df.toDF(*out)


def cast_all_string(df: DataFrame) -> DataFrame:
    """Cast every column to text; NULL stays NULL, dates become yyyy-mm-dd."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def filter_regex(df: DataFrame, col: str, pattern: str, negate: bool = False) -> DataFrame:
    """Keep rows matching (or, negated, not matching) an unanchored regex.

    A NULL value never matches, so negation keeps it.
    """
    hit = matches(col, pattern)
    return df.filter(~hit if negate else hit)


class Split(NamedTuple):
    true: DataFrame
    false: DataFrame


def split_by(df: DataFrame, predicate: Column) -> Split:
    """Route rows into two outputs; rows where the predicate is unknown reach neither."""
    return Split(df.filter(predicate), df.filter(~predicate))
