"""Structured Streaming jobs on small made-up files, including a restart."""

import datetime as dt

from pyspark.sql import functions as F

from rosterlink.sources import schemas
from rosterlink.streaming import profiles as profile_streams
from rosterlink.streaming import registry as registry_streams

CONTRACT_NULLS = (None,) * 11


def profile_row(row_id, day, name="Ana", url="u"):
    values = list(CONTRACT_NULLS)
    values[4], values[8] = name, url
    return (row_id, "batch", dt.date(2030, 8, 1), dt.datetime(2030, 8, day, 12), *values)


def append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_dedup_stream_drops_late_copies_across_restart(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    append(spark, [profile_row(1, 1), profile_row(2, 1)], schemas.PROFILES, src)
    profile_streams.dedup_profiles(profile_streams.profile_stream(spark, src), out, ck) \
        .awaitTermination()
    append(spark, [profile_row(1, 1), profile_row(3, 9)], schemas.PROFILES, src)
    profile_streams.dedup_profiles(profile_streams.profile_stream(spark, src), out, ck) \
        .awaitTermination()
    rows = spark.read.schema(schemas.PROFILES).parquet(out).collect()
    assert sorted(r["row_id"] for r in rows) == [1, 2, 3]


def registry_row(sq, day, status, cpf="00000000001"):
    return (sq, dt.date(2030, 9, day), 2030, cpf, "10", "N", "N", "AC", "ACRE", "SENADOR",
            "P", "PARTIDO", status)


def test_registry_status_stream_upserts_by_candidacy(spark, tmp_path):
    src, table, ck = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck")
    append(spark, [registry_row(1, 1, "APTO"), registry_row(2, 1, "APTO")], schemas.REGISTRY, src)
    registry_streams.track_registry(registry_streams.registry_stream(spark, src), table, ck) \
        .awaitTermination()
    append(spark, [registry_row(1, 5, "INAPTO ", "00000000009")], schemas.REGISTRY, src)
    registry_streams.track_registry(registry_streams.registry_stream(spark, src), table, ck) \
        .awaitTermination()
    got = {r["SQ_CANDIDATO"]: tuple(r)[1:] for r in
           registry_streams.registry_status(spark, table).collect()}
    assert got == {
        1: ("00000000009", "INAPTO", dt.date(2030, 9, 1), dt.date(2030, 9, 5), True),
        2: ("00000000001", "APTO", dt.date(2030, 9, 1), dt.date(2030, 9, 1), False),
    }


def test_many_registry_files_are_one_batch(spark, tmp_path):
    src, table, ck = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck")
    for number in range(6):
        append(spark, [registry_row(number, 1, "APTO")], schemas.REGISTRY, src)
    registry_streams.track_registry(registry_streams.registry_stream(spark, src), table, ck).awaitTermination()
    assert spark.read.parquet(table).select("_batch").distinct().count() == 1
    assert registry_streams.registry_status(spark, table).count() == 6


def test_many_profile_files_are_one_batch(spark, tmp_path):
    src, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    for number in range(6):
        append(spark, [profile_row(number, 1)], schemas.PROFILES, src)
    seen = []
    profile_streams.profile_stream(spark, src).writeStream.foreachBatch(lambda rows, _: seen.append(rows.count())) \
        .option("checkpointLocation", ck).trigger(availableNow=True).start().awaitTermination()
    assert seen == [6]


def test_link_status_stream_updates_earlier_lines(spark, tmp_path):
    # Made-up names and IDs: two lines of one candidate arrive a day apart.
    eligible = spark.createDataFrame([("00000000001", "ANA LIMA", "10", "ACRE")],
                                     "nr_cpf_candidato string, nm_candidato string, "
                                     "nr_candidato string, nm_ue string")
    ineligible = eligible.filter(F.lit(False))
    aliases = spark.createDataFrame([], "alias string, canonical string, field string")
    sink = profile_streams.LinkStatusSink.with_static_tables(
        spark, eligible, ineligible, aliases, str(tmp_path / "tables"))
    src, ck = str(tmp_path / "in"), str(tmp_path / "ck")

    def line(row_id, day, url):
        values = list(CONTRACT_NULLS)
        values[0], values[4], values[6], values[8] = "Acre", "Ana Lima", "10", url
        return (row_id, "batch", dt.date(2030, 8, 1), dt.datetime(2030, 8, day), *values)

    append(spark, [line(1, 1, "u1")], schemas.PROFILES, src)
    profile_streams.link_profiles(profile_streams.profile_stream(spark, src), sink, ck) \
        .awaitTermination()
    first = {r["row_id"]: r["status"] for r in sink.current(spark).collect()}
    append(spark, [line(2, 3, "u2"), line(1, 1, "u1")], schemas.PROFILES, src)
    profile_streams.link_profiles(profile_streams.profile_stream(spark, src), sink, ck) \
        .awaitTermination()
    later = {r["row_id"]: r["status"] for r in sink.current(spark).collect()}
    assert first == {1: "accepted"}
    assert later == {1: "review", 2: "review"}
