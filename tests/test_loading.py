"""Loading folders of made-up files into tables, more than once."""

import pytest
from pyspark.sql import functions as F

from rosterlink.jobs import loading as jobs
from rosterlink.operators.schema import SchemaError
from rosterlink.sources import loading, schemas

HEADER = ",".join(schemas.REGISTRY.fieldNames())
REST = '"00000000001","10","ANA ""A"" LIMA","ANA\nLIMA",NA,"ACRE ","SENADOR","P","PARTIDO","APTO"'


def registry_file(folder, name, *starts, header=HEADER):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join([header, *[f"{start},{REST}" for start in starts]]) + "\n")


def test_registry_is_loaded_once_and_bad_records_are_kept(spark, tmp_path):
    folder, table = tmp_path / "in", str(tmp_path / "registry")
    registry_file(folder, "a.csv", "1,2030-09-01,2030", "x,2030-09-01,2030", "2,2030-99-01,2030", "3,NA,NA")
    registry_file(folder, "a_ZZ.csv", "9,2030-09-01,2030")
    registry_file(folder, "a.txt", "9,2030-09-01,2030")
    for _ in range(2):
        rows = jobs.load_registry(spark, str(folder), table)
        assert rows.schema == schemas.REGISTRY
        assert sorted(r.SQ_CANDIDATO for r in rows.collect()) == [1, 3]
        assert sorted(r.record[0] for r in jobs.rejected_records(spark, table).collect()) == ["2", "x"]
    assert rows.first().NM_URNA_CANDIDATO == "ANA\nLIMA" and rows.first().NM_UE == "ACRE " and rows.first().SG_UF is None
    registry_file(folder, "b.csv", "4,2030-09-01,2030")
    assert jobs.load_registry(spark, str(folder), table).count() == 3
    registry_file(folder, "c.csv", "5,2030-09-01,2030", header=HEADER.replace("NM_UE", "OTHER"))
    with pytest.raises(SchemaError, match="c.csv lacks the columns .*NM_UE"):
        jobs.load_registry(spark, str(folder), table)


def test_profile_files_of_any_layout(spark, tmp_path):
    folder, table = tmp_path / "in", str(tmp_path / "profiles")
    folder.mkdir()
    new = ["row_id", "figure_name", "nome_urna", "figure_id", "party", "party_id", "office_title", "district_id", "district_name"]
    old = ["row_id", "nome_completo", "nome_urna", "numero", "nome_partido", "sigla_partido", "title", "State", "url"]
    (folder / "new.csv").write_text(";".join(new) + '\n1;"Ana, Lima";"Ana\n;Lima";"010";NA;"P";"Senador";"Acre";"A"\n')
    (folder / "copy.csv").write_bytes((folder / "new.csv").read_bytes())
    (folder / "old.csv").write_text(",".join(old) + '\r\n2,"Bia","B;ia","11","Partido","Q","Senador","Acre",NA\r\n3,"short"\r\n')
    for _ in range(2):
        rows = {r.row_id: r for r in jobs.load_profile_files(spark, str(folder), table).collect()}
        assert sorted(rows) == [1, 2]
        assert [r.record for r in jobs.rejected_records(spark, table).collect()] == ['3,"short"']
    assert (rows[1].figure_name, rows[1].nome_urna, rows[1].party, rows[1].source_table) == ("Ana, Lima", "Ana\n;Lima", None, "profiles")
    assert (rows[2].figure_name, rows[2].figure_id, rows[2].party, rows[2].district_id, rows[2].district_name, rows[2].source_table) == (
        "Bia", "11", "Partido", "Acre", "Acre", "legacy")


def test_a_load_that_stopped_does_not_count(spark, tmp_path):
    folder, table = tmp_path / "in", str(tmp_path / "registry")
    registry_file(folder, "a.csv", "1,2030-09-01,2030")
    jobs.load_registry(spark, str(folder), table)
    # rows of a load that never listed its files
    spark.read.parquet(f"{table}/rows").replace(1, 7).withColumn("load", F.lit("stopped")).write.mode("append").parquet(f"{table}/rows")
    assert [r.SQ_CANDIDATO for r in loading.read_loaded(spark, table, "rows", schemas.REGISTRY).collect()] == [1]


def test_records_are_found_once_for_all_steps(spark, tmp_path, monkeypatch):
    registry_file(tmp_path / "in", "a.csv", "1,2030-09-01,2030")
    found, kept, find, check = [], [], loading.read_records, loading.require_columns
    monkeypatch.setattr(loading, "read_records", lambda *args: found.append(find(*args)) or found[-1])
    monkeypatch.setattr(loading, "require_columns", lambda *args: kept.append(found[0].storageLevel.useDisk) or check(*args))
    jobs.load_registry(spark, str(tmp_path / "in"), str(tmp_path / "registry"))
    assert len(found) == 1 and kept == [True] and not found[0].storageLevel.useDisk
