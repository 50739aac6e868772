"""Regression cases for deliberate behaviour of the dataflows.

All names, numbers and IDs below are made up for the tests.
"""

from pyspark.sql import functions as F

from rosterlink import config
from rosterlink.plans import deliveries, profiles

CONTRACT = ", ".join(f"{c} string" for c in config.CONTRACT_COLUMNS)
DELIVERY = CONTRACT + ", nr_cpf_candidato string"


def contract_row(**values):
    return tuple(values.get(c) for c in config.CONTRACT_COLUMNS)


def prepared_rows(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in config.REGISTRY_COLUMNS))


def reg(cpf, num, name, urna, state, office, party="P"):
    return (cpf, num, name, urna, state.upper(), office, party, "PARTIDO " + party, state, office)


def test_overridden_rows_are_always_delivered(spark):
    links_schema = "source_table string, row_id long, " + DELIVERY + ", repeated boolean"
    base = dict(district_id="Acre", office_title="Senador", figure_id="10", url="u")
    rows = [("profiles", 1, *contract_row(figure_name="ANA DOS REIS", nome_urna="A", **base),
             "00000000001", False),
            ("profiles", 2, *contract_row(figure_name="ANA REIS", nome_urna="B", **base),
             "00000000001", False)]
    links = spark.createDataFrame(rows, links_schema)
    reg_ids = prepared_rows(spark, [reg("00000000001", "10", "ANA REIS", "A", "Acre", "Senador")])
    plain = deliveries.deliver_exact(links, reg_ids).delivery
    assert plain.count() == 0
    forced = deliveries.deliver_exact(links, reg_ids, [(r"\bDOS\b", "00000000002")]).delivery
    # The override moves row 1 to another ID, leaving row 2 the only link of its own.
    assert {(r["figure_name"], r[config.PERSON_ID]) for r in forced.collect()} == {
        ("ANA DOS REIS", "00000000002"), ("ANA REIS", "00000000001")}


def test_earlier_delivery_wins_on_repeated_id(spark):
    previous = spark.createDataFrame(
        [contract_row(figure_name="OLD", figure_id="1") + ("00000000001",)], DELIVERY)
    new = spark.createDataFrame(
        [contract_row(figure_name="NEW", figure_id="1", party_id="P") + ("00000000001",),
         contract_row(figure_name="OTHER", figure_id="2", party_id="P") + ("00000000002",)],
        DELIVERY)
    registry = prepared_rows(spark, [reg("00000000001", "1", "X", "X", "Acre", "Senador"),
                                     reg("00000000002", "2", "Y", "Y", "Acre", "Senador")])
    parties = spark.createDataFrame([("Partido P", "P")], "party string, party_id string")
    merged = deliveries.merge_delivery(previous, registry, new, parties).delivery.collect()
    got = {(r["figure_name"], r["origin"], r["party"]) for r in merged}
    assert got == {("OLD", "previous", None), ("OTHER", "new", "Partido P")}


def test_state_repair_keeps_value_when_code_names_no_state(spark):
    divisions = spark.createDataFrame(
        [("Acre", "country:br/senate-ed:ac", "NATIONAL_LEGISLATIVE", "Senador"),
         ("União Federal do Brasil", "country:br", "NATIONAL_EXEC", "Presidente")],
        "State string, ocd_id string, district_type string, title string")
    lines = spark.createDataFrame(
        [(1, "Goiás", "country:br/senate-ed:ac"), (2, "Brasil", "country:br"),
         (3, "acre", "country:br/senate-ed:ac"), (4, None, "country:br/senate-ed:ac")],
        "row_id long, district_id string, ocd_id string")
    got = {r["row_id"]: (r["district_id"], r["repaired"]) for r in
           profiles.repair_state(lines, divisions).collect()}
    assert got == {1: ("Acre", True), 2: ("Brasil", False), 3: ("Acre", True), 4: (None, False)}
    assert "__code" not in profiles.repair_state(lines, divisions).columns


def test_backlog_compares_placeholders_in_any_case(spark):
    nine = ", ".join(f"{c} string" for c in config.BACKLOG_COLUMNS)
    same = dict(district_id="Acre", figure_name="ANA", figure_id="1")
    cons = spark.createDataFrame(
        [tuple(dict(same, url=u).get(c) for c in config.BACKLOG_COLUMNS) for u in ("NE", "u")],
        nine)
    cons = cons.withColumns({"district_name": F.lit(None).cast("string"),
                             "party": F.lit(None).cast("string")})
    delivered = spark.createDataFrame([], DELIVERY)
    reviews = spark.createDataFrame([], nine + ", nr_cpf_candidato string, dup long")
    rows = deliveries.build_backlog(cons, delivered, reviews).collect()
    assert [(r["url"], r["dup"]) for r in rows] == [("u", 1)]


def test_leftovers_are_keyed_by_office_too(spark):
    links_schema = "source_table string, row_id long, " + DELIVERY + ", repeated boolean"
    base = dict(district_id="Acre", figure_id="10", figure_name="ANA", nome_urna="ANA", url="u")
    links = spark.createDataFrame(
        [("profiles", 1, *contract_row(office_title="Senador", **base), "x", False),
         ("profiles", 2, *contract_row(office_title="Deputado", **base), "y", True)], links_schema)
    delivered = spark.createDataFrame(
        [contract_row(district_id="Acre", figure_id="10", office_title="Senador") + ("x",)],
        DELIVERY)
    corrections = spark.createDataFrame([], "figure_name string")
    remaining = prepared_rows(spark, [reg("00000000003", "10", "ANA", "ANA", "Acre", "Deputado")])
    rows = deliveries.recover_leftovers(links, delivered, corrections, remaining).rows.collect()
    assert [(r["row_id"], r["side"], r[config.PERSON_ID]) for r in rows] == [
        (2, "matched", "00000000003")]
