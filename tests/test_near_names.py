import random

import pytest

from rosterlink.plans.near_names import near_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.fixture(scope="module")
def names():
    # made-up names: short ones of two letters, and long ones with up to four edits
    choose = random.Random(2)
    names = ["".join(choose.choices("ab", k=choose.randrange(8))) for _ in range(120)]
    for _ in range(25):
        name = "".join(choose.choices("abcdefgh", k=choose.randrange(8, 30)))
        for _ in range(5):
            names.append(name)
            i = choose.randrange(len(name))
            name = choose.choice([name[:i] + name[i + 1:], name[:i] + "x" + name[i:], name[:i] + "y" + name[i + 1:]])
    return names + [None, ""]


def test_equals_comparing_all_names(spark, names):
    rows = [(i, name, i % 3 or None) for i, name in enumerate(names)]
    one = spark.createDataFrame(rows, "row long, name string, state long")
    other = one.withColumnRenamed("row", "id")
    pairs = {(i, j): edits(a, b) for i, a, _ in rows for j, b, _ in rows if a is not None and b is not None}
    near = {(i, j, d) for (i, j), d in pairs.items() if d <= 2}
    assert {tuple(r) for r in near_names(one, other, ("row", "id"), "name").collect()} == near
    alike = {(i, j, d) for i, j, d in near if rows[i][2] and rows[i][2] == rows[j][2]}
    assert {tuple(r) for r in near_names(one, other, ("row", "id"), "name", ["state"]).collect()} == alike


def test_names_meet_by_equality_only(spark, names):
    one = spark.createDataFrame(list(enumerate(names)), "row long, name string")
    plan = near_names(one, one.withColumnRenamed("row", "id"), ("row", "id"), "name")._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_names_are_not_sent_to_every_task(spark, names):
    one = spark.createDataFrame(list(enumerate(names)), "row long, name string")
    plan = near_names(one, one.withColumnRenamed("row", "id"), ("row", "id"), "name")._jdf.queryExecution().sparkPlan()
    assert "Broadcast" not in plan.toString()
