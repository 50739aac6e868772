"""Hand-written cases for the text rules."""

import pytest
from pyspark.sql import functions as F

from rosterlink.functions import text
from rosterlink.operators.schema import clean_name


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("raw, key", [
    ("Luiz de Souza", "luideoua"), ("LUÍS DE SOUSA", "luideoua"),
    ("Anna Mello", "anamelo"), ("ANA MELO", "anamelo"),
    ("Federal District", "federalditrict"), ("DISTRITO FEDERAL", "ditritofederal"),
    ("Daniel Lima", "daniellima"), ("lll", "ll"), ("lsl", "l"), ("SS Z", ""),
    ("MACHA DE  CRUZ\t", "machadecru"), ("Ærø Łódź ß", "aerolod"), (None, None),
])
def test_match_key(spark, raw, key):
    assert one_column(spark, [raw], text.match_key) == [key]


def test_match_key_is_applied_once(spark):
    once = one_column(spark, ["Daniel Lima"], text.match_key)[0]
    twice = one_column(spark, [once], text.match_key)[0]
    assert (once, twice) == ("daniellima", "danielima")


@pytest.mark.parametrize("raw, titled", [
    ("VICE-PRESIDENTE", "Vice-Presidente"), ("SÃO PAULO", "São Paulo"),
    ("1º SUPLENTE", "1º Suplente"), ("D'ÁVILA  DA SILVA", "D'ávila  Da Silva"),
    ("água\tboa", "Água\tBoa"), ("", ""), (None, None),
])
def test_title_case(spark, raw, titled):
    assert one_column(spark, [raw], text.title_case) == [titled]


@pytest.mark.parametrize("raw, trimmed", [
    ("  a  b \t", "a  b"), (" x　", "x"), ("   ", ""), (None, None),
])
def test_trim_space(spark, raw, trimmed):
    assert one_column(spark, [raw], text.trim_space) == [trimmed]


def test_fold_ascii_keeps_case_and_other_characters(spark):
    out = one_column(spark, ["São Ñandú ç Æther straße øl 1º ok"], text.fold_ascii)[0]
    assert out == "Sao Nandu c AEther strasse ol 1º ok"
    assert one_column(spark, [out], text.fold_ascii)[0] == out


@pytest.mark.parametrize("side, raw, canonical", [
    ("registry", "MATO GROSSO DO SUL", "Mato Grosso do Sul"),
    ("registry", "DISTRITO FEDERAL ", "Federal District"),
    ("registry", "SERRA DOURADA", "Serra Dourada"),
    ("registry", "RIO DE JANEIRO", "Rio de Janeiro"),
    ("profile", "São Paulo", "Sao Paulo"), ("profile", "BRASIL", "Brasil"),
    ("profile", "União Federal do BRASIL", "Brasil"), ("profile", None, None),
])
def test_canonical_state(spark, side, raw, canonical):
    assert one_column(spark, [raw], lambda c: text.canonical_state(c, side)) == [canonical]


@pytest.mark.parametrize("side, raw, canonical", [
    ("registry", "DEPUTADO FEDERAL", "Deputado"),
    ("registry", "DEPUTADO DISTRITAL", "Deputado do estado"),
    ("registry", "DEPUTADO ESTADUAL", "Deputado do estado"),
    ("registry", "GOVERNADOR", "Governador do estado"),
    ("registry", "VICE-PRESIDENTE", "Vice-Presidente"),
    ("batch", "GOVERNADOR", "Governador do estado"),
    ("batch", "VICE-PRESIDENTE", "Vice-Presidente"),
    ("profile", "VICE-PRESIDENTE", "Vice-Presidente"),
    ("profile", "PRESIDENTE", "Presidente"), ("profile", "SENADOR", "SENADOR"),
])
def test_canonical_office(spark, side, raw, canonical):
    assert one_column(spark, [raw], lambda c: text.canonical_office(c, side)) == [canonical]


def test_extract_state_code(spark):
    values = ["country:br/senate-ed:ac", "country:br/fed:go", "country:br", None]
    assert one_column(spark, values, text.extract_state_code) == ["ac", "go", None, None]


def test_composite_key_writes_null_as_na(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(text.composite_key(["x", "y", "z"])).first()[0] == "a_NA_c"


def test_if_else_unknown_gives_null(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "v int")
    got = [r[0] for r in df.select(text.if_else(F.col("v") > 2, "big", "small")).collect()]
    assert got == ["small", None, "big"]


def test_override_by_pattern_last_rule_wins(spark):
    rules = ((r"\bDOS\b", "1"), (r"\bDAS\b", "2"))
    df = spark.createDataFrame([("JOSE DOS SANTOS", "9"), ("ANA DAS DORES DOS REIS", "9"),
                                ("ANA", "9"), (None, "9")], "name string, num string")
    value, hit = text.override_by_pattern("name", "num", rules)
    assert [tuple(r) for r in df.select(value, hit).collect()] == [
        ("1", True), ("2", True), ("9", False), ("9", False)]


def test_split_values(spark):
    df = spark.createDataFrame([("a, b, c",)], "v string")
    assert df.select(text.split_values("v", ", ")).first()[0] == ["a", "b", "c"]


def test_letters_written_in_other_ways_fold_alike(spark):
    row = spark.createDataFrame([("João ǿ ǽ Ǣ", "João ø ae AE")], "a string, b string") \
        .select(text.fold_ascii("a").alias("a"), text.match_key("a").alias("k"), text.match_key("b").alias("l")).first()
    assert row.a == "Joao o ae AE" and row.k == row.l


def test_accented_headers_keep_their_letters():
    assert clean_name("Nome do Município (2030)") == "nome_do_município_2030"
