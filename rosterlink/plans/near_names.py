"""Find names within two edits of each other by an equi-join.

Cut a name into four pieces. Two edits change at most two of them, so the other
name holds two pieces unchanged, each at most two characters from its place. So
every name is indexed by each two of its pieces, and a name is looked up by the
texts that could be two pieces of another. Names that meet are compared exactly;
no others are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
PIECES = 2 + MOST_EDITS
WAY = ("one", "other", "longer", "one_moved", "other_moved")


def _moves(one: int, other: int) -> Iterator[tuple[int, int, int]]:
    """How much longer the other name can be, and how far two pieces that it shares can have moved.

    Each edit belongs to a piece: what is inserted between two, to the later
    one. So nothing moves the first piece or parts neighbours without changing one.
    """
    steps = range(-MOST_EDITS, MOST_EDITS + 1)
    for before in steps if one > 0 else (0,):
        for between in steps if other > one + 1 else (0,):
            for after in steps if other < PIECES - 1 else (0,):
                if abs(before) + abs(between) + abs(after) <= MOST_EDITS:
                    yield -(before + between + after), before, before + between


def _entries(names: DataFrame, text: str, on: Sequence[str], found_by: Iterable[tuple[int, ...]]) -> DataFrame:
    """The names, once for each two pieces they are found by.

    These are given by their numbers, how much longer the other name is, and how far each has moved.
    """
    known = F.lit(True)
    for column in (text, *on):
        known &= F.col(column).isNotNull()
    ways = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(WAY, way, strict=True)]) for way in found_by])
    size = F.length(text) + F.col("__way.longer")

    def piece(number: Column, moved: Column) -> Column:
        start, end = (F.floor(size * n / PIECES).cast("int") for n in (number, number + 1))
        return F.substring(text, start + moved + 1, end - start)

    one, other = F.col("__way.one"), F.col("__way.other")
    pieces = F.xxhash64(one, other, size, piece(one, F.col("__way.one_moved")), piece(other, F.col("__way.other_moved")), *on)
    return names.filter(known).withColumn("__way", F.explode(ways)).withColumn("__pieces", pieces).drop("__way")


def near_names(one: DataFrame, other: DataFrame, ids: tuple[str, str], text: str, on: Sequence[str] = ()) -> DataFrame:
    """``id, other id, distance``: all pairs whose texts are at most two edits apart.

    An edit inserts, deletes or replaces a character. ``ids`` name the first
    table's and the second table's own ID; both have the text column and the
    ``on`` columns, which must be equal. NULL is near nothing. ``other`` is
    the side to index, better the larger one: it takes a ninth of the rows per name.
    """
    pairs = list(combinations(range(PIECES), 2))
    index = [(*pair, 0, 0, 0) for pair in pairs]
    lookup = [(*pair, *moves) for pair in pairs for moves in _moves(*pair)]
    left = _entries(one.select(ids[0], text, *on), text, on, lookup)
    right = _entries(other.select(ids[1], text, *on), text, on, index).select(
        "__pieces", ids[1], F.col(text).alias("__text"), *[F.col(c).alias(f"__{c}") for c in on])
    distance = F.levenshtein(text, "__text", MOST_EDITS)
    same = F.lit(True)
    for column in on:
        same &= F.col(column) == F.col(f"__{column}")
    # Both sides have many times the rows of their tables, by whose size Spark would choose to send one to every task.
    return left.join(right.hint("merge"), "__pieces").withColumn("distance", distance) \
        .filter(same & (F.col("distance") >= 0)).select(*ids, "distance").distinct()
