"""Operators against hand-written cases and brute-force Python versions."""

import collections

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlink.operators import audit, dedup, joins, schema

SCHEMA = "k string, row_id long, url string"

# One key group per line, rows in order; u and v are real URLs.
GROUPS = [
    (["ne", "u"], ["u"], ["u"], ["ne"]),
    (["ne", "ne"], [], [], ["ne"]),
    (["ne", "u", "v"], ["ne", "u", "v"], ["u", "v"], ["ne", "u"]),
    (["ne"], ["ne"], ["ne"], []),
    ([None, "u"], ["u"], ["u"], [None]),
    (["NE", "u"], ["NE", "u"], ["NE", "u"], ["NE"]),
    ([None], [None], [None], []),
]


def group_rows(spark):
    rows = [(f"g{i}", i * 10 + j, url) for i, (urls, *_) in enumerate(GROUPS)
            for j, url in enumerate(urls)]
    return spark.createDataFrame(rows, SCHEMA)


def kept_by_group(df):
    out = collections.defaultdict(list)
    for r in df.orderBy("row_id").collect():
        out[r["k"]].append(r["url"])
    return [out.get(f"g{i}", []) for i in range(len(GROUPS))]


def test_placeholder_rules(spark):
    df = group_rows(spark)
    assert kept_by_group(dedup.drop_placeholder_pairs(df, ["k"], "url", "ne")) == \
        [g[1] for g in GROUPS]
    assert kept_by_group(dedup.drop_placeholders(df, ["k"], "url", "ne")) == [g[2] for g in GROUPS]
    assert kept_by_group(dedup.keep_all_but_last(df, ["k"], ["row_id"])) == [g[3] for g in GROUPS]


def test_placeholder_pairs_keep_size_and_recount(spark):
    df = group_rows(spark)
    pairs = dedup.drop_placeholder_pairs(df, ["k"], "url", "ne").filter("k = 'g0'").collect()
    assert [r["n"] for r in pairs] == [2]
    recounted = dedup.drop_placeholders(df, ["k"], "url", "ne").filter("k = 'g2'").collect()
    assert sorted(r["n"] for r in recounted) == [2, 2]


def test_null_keys_match_in_joins(spark):
    left = spark.createDataFrame([(1,), (None,), (None,), (2,), (2,)], "k int")
    right = spark.createDataFrame([(None, "a"), (1, "b")], "k int, v string")
    assert joins.inner_join(left, right, "k").count() == 3
    assert joins.anti_join(left, right, "k").count() == 2
    assert joins.inner_join(left, right, "k", nulls_match=False).count() == 1


def test_join_suffixes_and_left_key(spark):
    left = spark.createDataFrame([(1, "x")], "id int, v string")
    right = spark.createDataFrame([(1, "y")], "rid int, v string")
    out = joins.left_join(left, right, [("id", "rid")])
    assert out.columns == ["id", "v_x", "v_y"]


def test_natural_left_join_needs_a_shared_column(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(1,)], "y int")
    with pytest.raises(schema.SchemaError):
        joins.natural_left_join(a, b)


def test_union_by_name_rejects_clashing_types(spark):
    a = spark.createDataFrame([("01",)], "id string")
    b = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(schema.SchemaError):
        joins.union_by_name(a, b)
    c = spark.createDataFrame([("02", "z")], "id string, extra string")
    out = joins.union_by_name(a, c)
    assert out.columns == ["id", "extra"] and out.count() == 2


def test_flag_membership(spark):
    df = spark.createDataFrame([("1", "10"), ("2", "20"), ("3", None), (None, None)],
                               "nr_cpf_candidato string, figure_id string")
    ref = spark.createDataFrame([("1",), ("1",)], "nr_cpf_candidato string")
    got = sorted((r[0] or "", r[1] or "") for r in joins.flag_membership(df, ref)
                 .select("nr_cpf_candidato", "tse_deferido").collect())
    assert got == [("", ""), ("1", "sim"), ("2", "não"), ("3", "")]


def test_distinct_count_counts_null(spark):
    df = spark.createDataFrame([(1,), (None,), (None,), (2,), (2,)], "k int")
    assert audit.distinct_count(df, "k").first()["distinct_ids"] == 3


def test_with_totals_on_empty_input(spark):
    empty = spark.createDataFrame([], "office_title string, n_rows long")
    rows = audit.with_totals(empty, "office_title").collect()
    assert [tuple(r) for r in rows] == [("Total", 0, True)]


def test_with_totals_keeps_null_group(spark):
    counts = spark.createDataFrame([(None, 2), ("A", 3)], "office_title string, n_rows long")
    rows = {(r[0], r[2]): r[1] for r in audit.with_totals(counts, "office_title").collect()}
    assert rows == {(None, False): 2, ("A", False): 3, ("Total", True): 5}


def test_step_audit_keeps_plus_removed(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "v int")
    out = audit.step_audit([("small", F.col("v") < 6), ("even", F.col("v") % 2 == 0)], df)
    rows = [tuple(r) for r in out.orderBy("step_order").collect()]
    assert rows == [("small", 1, 10, 6, 4), ("even", 2, 6, 3, 3)]


def test_harmonize_and_conform(spark):
    legacy = spark.createDataFrame([(1, "Acre", "10", "P", "Partido", "Senador", "Ana")],
                                   "row_id long, State string, numero string, sigla_partido string,"
                                   " nome_partido string, title string, nome_completo string")
    out = schema.harmonize_columns(legacy)
    assert out.columns == ["row_id", "district_name", "district_id", "figure_id", "party_id",
                           "party", "office_title", "figure_name"]
    assert schema.harmonize_columns(out).columns == out.columns
    with pytest.raises(schema.SchemaError):
        schema.conform(out, ["district_id", "url"])
    with pytest.raises(schema.SchemaError):
        schema.harmonize_columns(legacy.drop("numero"))


def test_clean_names_unique(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`A b` int, `a-B` int, `A_B_2` int")
    assert schema.clean_names(df).columns == ["a_b", "a_b_2", "a_b_2_2"]


def test_split_by_drops_unknown(spark):
    df = spark.createDataFrame([("ne",), ("NE",), ("u",), (None,)], "url string")
    yes, no = schema.split_by(df, F.lower("url") == "ne")
    assert (yes.count(), no.count()) == (2, 1)


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 6),
              st.sampled_from(["ne", "u", "v", None])),
    max_size=25)


def brute_flags(rows):
    out = collections.Counter()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    for members in groups.values():
        members = sorted(members, key=lambda r: (r[1], r[2] is not None, r[2] or ""))
        n = len(members)
        for i, r in enumerate(members):
            out[(r, i > 0, i < n - 1, n > 1)] += 1
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_flag_duplicates_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = collections.Counter(
        ((r["k"], r["row_id"], r["url"]), r["has_earlier"], r["has_later"], r["has_any"])
        for r in dedup.flag_duplicates(df, ["k"], ["row_id"]).collect())
    assert got == brute_flags(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy)
def test_keep_first_and_split_partition_input(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    firsts = {(r["k"], r["url"]): r["row_id"] for r in
              dedup.keep_first(df, ["k", "url"], ["row_id"]).collect()}
    expect = {}
    for k, rid, url in rows:
        expect[(k, url)] = min(rid, expect.get((k, url), rid))
    assert firsts == expect
    unique, repeated = dedup.split_duplicates(df, ["k"])
    sizes = collections.Counter(r[0] for r in rows)
    assert unique.count() == sum(1 for r in rows if sizes[r[0]] == 1)
    assert unique.count() + repeated.count() == len(rows)
    kept = dedup.drop_ambiguous(df, ["k"])
    assert kept.count() == unique.count()
