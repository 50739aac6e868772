"""Load delimited files into a table, each content once, and set aside records that don't fit.

A load appends its rows and its rejected records, and only then lists the files
it took, under the load's own label. Readers take rows of listed loads only, so
a load that stopped part way leaves nothing behind that counts, and can simply
be run again. A file is known by its content: the same records under another
name are not loaded a second time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from rosterlink.operators.schema import SchemaError
from rosterlink.sources.delimited import list_files, named_field, split_records
from rosterlink.sources.records import read_records

FILES = "file string, content string, load string"
REJECTED = "file string, record string, load string"


def typed_columns(schema: T.StructType) -> tuple[list[Column], Column]:
    """Columns with their declared types, and whether a record fits: all fields there, and all values valid."""
    columns, fits = [], F.size("fields") == F.size("header")
    for field in schema.fields:
        text = named_field(field.name)
        value = text if field.dataType == T.StringType() else text.try_cast(field.dataType)
        columns.append(value.alias(field.name))
        fits &= text.isNull() | value.isNotNull()
    return columns, fits


def require_columns(files: DataFrame, names: Sequence[str]) -> None:
    """Fail if any file's header lacks one of the columns, naming the first such file."""
    missing = F.array_except(F.array(*map(F.lit, names)), "header")
    lacking = files.select("file", missing.alias("missing")).filter(F.size("missing") > 0).first()
    if lacking:
        raise SchemaError(f"{lacking.file} lacks the columns {lacking.missing}")


def file_contents(rows: DataFrame) -> DataFrame:
    """``file, header, content``: a fingerprint of each file's header and records, in any order."""
    one, other = (F.sum(F.xxhash64("record", F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2))
    return rows.groupBy("file").agg(
        F.first("header").alias("header"), F.md5(F.concat_ws("|", F.to_json(F.first("header")), F.count("*"), one, other)).alias("content"))


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """The files that were loaded in full."""
    return spark.read.schema(FILES).parquet(f"{table}/files")


def read_loaded(spark: SparkSession, table: str, part: str, schema: T.StructType) -> DataFrame:
    """The ``rows`` or the ``rejected`` records of all loads that ended."""
    stored = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
    done = loaded_files(spark, table).select("load").distinct()
    return spark.read.schema(stored).parquet(f"{table}/{part}").join(done, "load", "left_semi").select(*schema.fieldNames())


def load_files(spark: SparkSession, folder: str, table: str, columns: Callable[[], tuple[list[Column], Column]],
               required: Sequence[str] = (), include: str = "csv", exclude: str | None = None, seps: str = ",") -> None:
    """Load what is new in the matching files of ``folder`` into the table at ``table``.

    ``columns`` gives the table's columns from a record's fields, and the
    condition under which a record fits. Every file must have the ``required`` columns.
    """
    # Headers, contents, rows and rejected records are all taken from the records, which are found once.
    records = read_records(spark, list_files(spark, folder, include, exclude)).persist(StorageLevel.DISK_ONLY)
    try:
        _load_records(spark, records, table, columns, required, seps)
    finally:
        records.unpersist()


def _load_records(spark: SparkSession, records: DataFrame, table: str, columns: Callable[[], tuple[list[Column], Column]],
                  required: Sequence[str], seps: str) -> None:
    load = uuid.uuid4().hex
    rows = split_records(records, seps=seps)
    file_contents(rows).write.mode("errorifexists").parquet(f"{table}/contents/{load}")
    contents = spark.read.parquet(f"{table}/contents/{load}")
    require_columns(contents, required)
    spark.createDataFrame([], FILES).write.mode("append").parquet(f"{table}/files")
    contents = contents.groupBy("content").agg(F.min("file").alias("file")) \
        .join(loaded_files(spark, table), "content", "left_anti").select("file", "content", F.lit(load).alias("load"))
    contents.write.mode("errorifexists").parquet(f"{table}/found/{load}")
    new = spark.read.schema(FILES).parquet(f"{table}/found/{load}")
    if new.isEmpty():
        rows = rows.filter(F.lit(False))  # the files need not be read again
    wanted, fits = columns()
    fresh = rows.join(F.broadcast(new.select("file", "load")), "file").withColumn("fits", F.coalesce(fits, F.lit(False)))
    fresh.filter("fits").select(*wanted, "load").write.mode("append").parquet(f"{table}/rows")
    fresh.filter("not fits").select("file", "record", "load").write.mode("append").parquet(f"{table}/rejected")
    new.write.mode("append").parquet(f"{table}/files")
