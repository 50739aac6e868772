"""Corrections, reports and sketches on small made-up deliveries."""

import pytest
from pyspark.sql import functions as F

from rosterlink.jobs import deliveries as delivery_jobs
from rosterlink import config
from rosterlink.functions.text import fold_ascii, match_key
from rosterlink.jobs import linking
from rosterlink.plans import deliveries
from rosterlink.plans import linking as link_plans
from rosterlink.sources.snapshots import load_output
from tests.reference import data_root

COLUMNS = config.DELIVERY_COLUMNS


def rows(spark, *values):
    full = [{**dict.fromkeys(COLUMNS), "figure_id": "1", "district_id": "Acre", "figure_name": "Ana", **v} for v in values]
    return spark.createDataFrame([tuple(v[c] for c in COLUMNS) for v in full], ", ".join(f"{c} string" for c in COLUMNS))


def test_merge_report_counts_by_person(spark):
    def ids(*values):
        return rows(spark, *[{"nr_cpf_candidato": v} for v in values])

    merged = ids("a", "a").withColumn("origin", F.lit("previous")).unionByName(ids("n", None).withColumn("origin", F.lit("new")))
    report = deliveries.merge_report(ids("a", "a", "gone", None), ids("a", "n", "missing"), ids("n", "a", "a", None), merged)
    assert {r.metric: r.value for r in report.collect()} == {
        "kept_rows": 2, "lapsed_ids": 2, "missing_registry_ids": 1, "new_rows_already_delivered": 2}


def test_counts_taken_while_writing_equal_those_of_the_links(spark):
    links = linking.link_backlog(spark, data_root("sf0.001"))
    folder = links.inputFiles()[0].rsplit("/", 2)[0]
    report = spark.read.parquet(f"{folder}/report")
    assert sorted(report.collect()) == sorted(link_plans.status_counts(links).collect())


def test_deliveries_without_or_with_repeated_ids_are_not_published(spark):
    deliveries.assert_publishable(rows(spark, {"nr_cpf_candidato": "a"}, {"nr_cpf_candidato": "b"}))
    for bad in ([{"nr_cpf_candidato": None}], [{"nr_cpf_candidato": "a"}] * 2):
        with pytest.raises(deliveries.PublicationBlocked):
            deliveries.assert_publishable(rows(spark, *bad))


def test_only_latin_letters_lose_their_marks(spark):
    texts = ["José", "й", "ấb", "́", "šža", "ё", "éй"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(fold_ascii("t"), match_key("t")).collect()
    assert [r[0] for r in got] == ["Jose", "й", "ab", "́", "sza", "ё", "eй"]
    assert [r[1] for r in got] == ["joe", "й", "ab", "́", "a", "ё", "eй"]


def test_a_delivery_stores_its_profile_lines(spark):
    delivery_jobs.tolerant_delivery(spark, data_root("sf0.001"))
    lines = load_output(spark, "tolerant_delivery", "lines")
    assert lines.count() == lines.select("row_id").distinct().count() > 0
