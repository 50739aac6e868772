"""Jobs that write, export, publish and merge deliveries and snapshots.

Each job writes into a fresh run folder under the session's checkpoint
root and returns what it wrote, read back, so the round trip itself is what
the job delivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlink.jobs.deliveries import SECOND_DELIVERY, FIRST_DELIVERY, prepared
from rosterlink.jobs.registry import PREPARE_REGISTRY_SQL
from rosterlink.plans import deliveries as plans
from rosterlink.session import run_folder
from rosterlink.sources import delimited, jsonl, snapshots
from rosterlink.sources.tables import Tables


def write_delimited(spark: SparkSession, root: str, delivered_on: str = SECOND_DELIVERY,
                    sep: str = ",") -> DataFrame:
    """One delivery written as quoted delimited text, read back as text."""
    rows = plans.deliveries_of(Tables(spark, root).past_deliveries, delivered_on)
    path = f"{run_folder(spark, 'write_delimited')}/delivery"
    delimited.write_delimited(rows, path, sep=sep)
    return delimited.read_delimited(spark, path, sep=sep)


def write_json(spark: SparkSession, root: str, delivered_on: str = SECOND_DELIVERY) -> DataFrame:
    """One delivery exported as JSON lines, parsed back with the declared schema."""
    rows = plans.deliveries_of(Tables(spark, root).past_deliveries, delivered_on)
    path = f"{run_folder(spark, 'write_json')}/delivery"
    jsonl.write_json(rows, path)
    return jsonl.read_json(spark, path, rows.schema)


def verify_json_export(spark: SparkSession, root: str,
                       delivered_on: str = SECOND_DELIVERY) -> DataFrame:
    """Rows that differ between a delivery and its JSON export (none when faithful)."""
    rows = plans.deliveries_of(Tables(spark, root).past_deliveries, delivered_on)
    path = f"{run_folder(spark, 'verify_json_export')}/delivery"
    jsonl.write_json(rows, path)
    return jsonl.verify_json_export(spark, rows, path)


def snapshot_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The prepared registry stored for a later run, stored again (the newer copy becomes
    current, nothing is deleted) and loaded."""
    table = prepared(Tables(spark, root))
    path = f"{run_folder(spark, 'snapshot_roundtrip')}/prepared_registry"
    snapshots.snapshot(table, path)
    snapshots.snapshot(table, path)
    return snapshots.load_snapshot(spark, path, table.schema)


def publish_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery date published into a table partitioned by date, each date twice.

    The second write of a date adds a newer version that readers take, so
    the table reads as exactly one copy of every delivery.
    """
    past = Tables(spark, root).past_deliveries
    path = f"{run_folder(spark, 'publish_delivery')}/deliveries"
    for _ in range(2):
        snapshots.publish_partitioned(past, path, "delivered_on")
    return snapshots.read_partitioned(spark, path, past.schema)


def delivery_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The later delivery merged into the earlier by person ID, earlier rows winning.

    The merge is applied twice to show it is idempotent; the IDs whose rows
    differ between the two deliveries are written beside the table.
    """
    past = Tables(spark, root).past_deliveries
    target = plans.deliveries_of(past, FIRST_DELIVERY)
    source = plans.deliveries_of(past, SECOND_DELIVERY)
    out = run_folder(spark, "delivery_upsert")
    snapshots.write_new(target, f"{out}/v0")
    current = snapshots.read_stored(spark, f"{out}/v0", past.schema)
    for version in (1, 2):
        snapshots.write_new(plans.upsert_by_id(current, source), f"{out}/v{version}")
        current = snapshots.read_stored(spark, f"{out}/v{version}", past.schema)
    snapshots.write_new(plans.conflicting_ids(target, source), f"{out}/conflicting_ids")
    return current


# Reference SQL (DuckDB) for the jobs above, over the tables as views.

_COLS = ("district_id, ocd_id, district_type, office_title, figure_name, nome_urna, figure_id, "
         "party_id, url, district_name, party, nr_cpf_candidato")

WRITE_DELIMITED_SQL = f"""SELECT CAST(delivered_on AS VARCHAR) AS delivered_on, {_COLS}
FROM past_deliveries WHERE delivered_on = DATE '{SECOND_DELIVERY}'"""

WRITE_JSON_SQL = f"""SELECT * FROM past_deliveries WHERE delivered_on = DATE '{SECOND_DELIVERY}'"""

VERIFY_JSON_EXPORT_SQL = """SELECT 'missing' AS side, * FROM past_deliveries WHERE false"""

SNAPSHOT_ROUNDTRIP_SQL = PREPARE_REGISTRY_SQL

PUBLISH_DELIVERY_SQL = "SELECT * FROM past_deliveries"

DELIVERY_UPSERT_SQL = f"""WITH t AS (SELECT * FROM past_deliveries WHERE delivered_on = DATE '{FIRST_DELIVERY}')
SELECT * FROM t
UNION ALL
SELECT * FROM past_deliveries s WHERE s.delivered_on = DATE '{SECOND_DELIVERY}'
  AND NOT EXISTS (SELECT 1 FROM t WHERE t.nr_cpf_candidato IS NOT DISTINCT FROM s.nr_cpf_candidato)"""
