"""Steps of the deliveries that move wide rows at most once. All names, numbers and IDs are made up for the tests."""

from pyspark.sql import functions as F

from rosterlink import config
from rosterlink.plans import deliveries, profiles, registry
from tests.test_decisions import CONTRACT, DELIVERY, contract_row, prepared_rows, reg

STACKED = "source_table string, row_id long, " + CONTRACT


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_links_are_marked_where_they_are_found(spark):
    people = {"1": ["A"], "2": ["A", "A"], "3": ["A", "A", "B"], "4": ["A", "A", "A"], "5": ["A", "B"],
              "6": [None, None], "7": ["A", "A", "B", "B"], "8": ["A"]}
    rows = [("profiles", 100 * int(number) + i, *contract_row(
        district_id="Acre", office_title="Senador", figure_id=number, figure_name=f"ANA {i}", nome_urna=name))
        for number, names in people.items() for i, name in enumerate(names)]
    rows += [("legacy", 1, *rows[-1][2:]), ("legacy", 2, *contract_row(figure_id="1", figure_name="ANA"))]
    stacked = spark.createDataFrame(rows, STACKED)
    prepared = prepared_rows(spark, [reg(f"0000000000{n}", n, "ANA", "A", "Acre", "Senador") for n in people])
    links = deliveries.marked_links(stacked, prepared)
    assert shuffles(links) <= 2
    got = {(r.row_id, r.delivered) for r in links.filter("not repeated").collect()}
    chosen = deliveries.one_row_per_id(links.filter("not repeated").drop("delivered"))
    assert {row_id for row_id, delivered in got if delivered} == {r.row_id for r in chosen.collect()} == {100, 200, 300, 600}
    assert {(r.source_table, r.row_id) for r in links.filter("repeated").collect()} == {("profiles", 800), ("legacy", 1)}


def test_backlog_rows_are_shuffled_once(spark):
    names = [(None, "u"), (None, "ne"), ("ANA", "ne"), ("ANA", None), ("EVA", "u"), ("EVA", "u"), ("EVA", "v"), ("IDA", "u")]
    rows = spark.createDataFrame([contract_row(figure_name=name, url=url) for name, url in names], CONTRACT)
    delivered = spark.createDataFrame([contract_row(figure_name="IDA") + ("1",)], DELIVERY)
    reviews = spark.createDataFrame([contract_row(figure_name="IDA", url="w") + (2,)], CONTRACT + ", dup long")
    backlog = deliveries.build_backlog(rows, delivered, reviews)
    assert shuffles(backlog) <= 2
    assert {(r.figure_name, r.url, r.dup) for r in backlog.collect()} == {
        (None, "u", 1), ("EVA", "u", 2), ("EVA", "v", 2), ("IDA", "w", 1)}


def test_only_rows_with_rare_keys_are_compared(spark):
    lines = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (2, "c"), (None, "d"), (None, "d")], "row_id long, url string")
    once = profiles.lines_without_copies(lines, profiles.repeated_lines(lines))
    assert sorted(map(str, once.collect())) == sorted(map(str, profiles.profile_lines(lines).collect()))
    ids = prepared_rows(spark, [reg("1", "1", "A", "A", "Acre", "Senador")])
    delivered = spark.createDataFrame([contract_row(figure_id=n) + (i,) for n, i in [("1", "1"), ("2", "2"), (None, "2"), ("3", None)]], DELIVERY)
    lapsed = deliveries.lapsed_ids(delivered, ids)
    assert [r[0] for r in lapsed.collect()] == ["2"]
    for flagged in (deliveries.revalidate_delivery(delivered, delivered.limit(0), ids, known) for known in (lapsed, None)):
        assert {(r.figure_id, r[config.PERSON_ID], r.tse_deferido) for r in flagged.collect()} == {
            ("1", "1", "sim"), ("2", "2", "não"), (None, "2", None), ("3", None, "não")}
    for kept in (deliveries.still_listed(delivered, ids, known) for known in (lapsed, None)):
        assert [r.figure_id for r in kept.collect()] == ["1"]


def test_ambiguous_ids_are_dropped_without_moving_the_others(spark):
    columns = [*dict.fromkeys([registry.SNAPSHOT, registry.STATUS, *[c.upper() for c in config.REGISTRY_COLUMNS[:8]]])]
    rows = spark.createDataFrame([(i,) for i in ["1", "2", "2", None]], "id string").select(*[
        {registry.SNAPSHOT: F.lit("2030-01-01").cast("date"), registry.STATUS: F.lit(config.ELIGIBLE),
         registry.RAW_ID: F.col("id")}.get(c, F.lit("x")).alias(c) for c in columns])
    date = registry.latest_snapshot(rows)
    for ambiguous in (None, registry.ambiguous_ids(rows, date)):
        table = registry.prepare_registry(rows, date, ambiguous).table
        assert {r[config.PERSON_ID] for r in table.collect()} == {"1", None} and table.count() == 2
