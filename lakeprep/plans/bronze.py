"""Raw CSV files to bronze rows: plain, strict, schema-evolving, audited, quarantined.

The raw files come as a table of (``file_id``, ``file_name``, ``landed_at``,
``content``); :func:`read_raw_folder` builds that table from a folder of CSV files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.readers import read_timestamp
from lakeprep.operators import dedup, mappings
from lakeprep.operators.records import DATA_COLUMNS, KEY, LINEAGE_COLUMNS, USER_COLUMNS, VERSION_TS, newest_first_order, with_version_ts
from lakeprep.plans.snapshots import USERS_TABLE, build_typed_snapshot, publish
from lakeprep.plans.type_mappings import users_mapping
from lakeprep.session import new_work_dir
from lakeprep.sources import csv_ranges, csv_text
from lakeprep.sources.io import read_csv, read_table, write_parquet

BRONZE_COLUMNS = ["file_id", "record_no", *DATA_COLUMNS]


class RowCountMismatch(RuntimeError):
    """The rows read back from a written table differ in number from the rows written."""


def load_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "load_files")


def read_raw_folder(spark: SparkSession, path: str, manifest: DataFrame | None = None) -> DataFrame:
    """A raw folder of CSV files as (``file_name``, ``content``), one row per file.

    With a ``manifest`` of (``file_id``, ``file_name``, ...) rows, files are matched to
    their manifest row by base name (an equi-join) and carry its columns.
    """
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))
    )
    if manifest is None:
        return files.withColumnRenamed("path", "file_name")
    keyed = files.withColumn("__base", base_name(F.col("path"))).drop("path")
    listed = manifest.withColumn("__base", base_name(F.col("file_name")))
    return keyed.join(listed, "__base").drop("__base")


def shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def base_name(path):
    """The last path segment of a file path or URI."""
    return F.regexp_extract(path, r"[^/]+$", 0)


def stored_rows(spark: SparkSession, folder: str) -> int | None:
    """Rows of a Parquet folder; None if there is none."""
    try:
        return spark.read.parquet(folder).count()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_checked(df: DataFrame, destination: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet, read it back and check the row count against the rows
    the write job produced (observed during the write, not recomputed), plus those that an
    appended folder held before.  ``ignore`` returns an existing folder as it is."""
    before = stored_rows(df.sparkSession, destination) if mode in ("append", "ignore") else None
    if mode == "ignore" and before is not None:
        return df.sparkSession.read.parquet(destination)
    written = Observation("written")
    write_parquet(df.observe(written, F.count(F.lit(1)).alias("rows")), destination, mode=mode)
    back = df.sparkSession.read.parquet(destination)
    expected = written.get["rows"] + (before or 0)
    actual = back.count()
    if actual != expected:
        raise RowCountMismatch(f"{destination}: wrote {expected} rows, read back {actual}")
    return back


def convert_csv_folder(
    spark: SparkSession, source: str, destination: str, mode: str = "errorifexists", **csv_options: str
) -> DataFrame:
    """Convert a folder of CSV files that share one header into all-string Parquet.

    Spark's CSV reader (header on, no type inference) reads the files in parallel splits;
    rows, names and values are written unchanged, read back and row-count checked.  Pass
    ``multiLine=True`` when quoted values hold line breaks (files are then read whole), and
    ``enforceSchema=False`` to reject files whose header differs from the first file's.
    """
    rows = read_csv(spark, source, **csv_options)
    return write_checked(rows, destination, mode)


def convert_large_csv(spark: SparkSession, source: str, destination: str, mode: str = "errorifexists") -> DataFrame:
    """Convert one large CSV file into all-string Parquet with all tasks at once.

    Quoted values may hold line breaks.  Each record carries ``record_no``, its place in the file from 1 after
    the header, for tracing errors (see :mod:`lakeprep.sources.csv_ranges`).
    """
    return write_checked(csv_ranges.read_large_csv(spark, source), destination, mode)


def snapshot_from_csv_folder(
    spark: SparkSession,
    source: str,
    bronze_destination: str,
    keys: Sequence[str],
    order: Sequence,
    mapping: Sequence[tuple[str, str]],
    on_error: str = "null",
    mode: str = "errorifexists",
    **csv_options: str,
) -> DataFrame:
    """CSV folder to a typed current snapshot: convert to all-string bronze Parquet (written
    first), keep the latest row per ``keys`` by ``order`` (columns of the bronze rows, with
    directions), then retype by ``mapping`` (see
    :func:`lakeprep.plans.snapshots.build_typed_snapshot` for ``on_error``)."""
    bronze = convert_csv_folder(spark, source, bronze_destination, mode, **csv_options)
    return build_typed_snapshot(bronze, list(keys), list(order), list(mapping), on_error)


def typed_snapshot_from_files(
    spark: SparkSession, source: str, mapping_file: str, bronze_destination: str, snapshot_destination: str
) -> DataFrame:
    """The typed current user snapshot from CSV drops and a JSON mapping file.

    The mapping is validated before anything is written.  All records go as text to
    ``bronze_destination``; the latest of each user, retyped, to ``snapshot_destination``.
    The files have the user columns with ``drop_id`` and ``line_no``, and quoted values may
    hold line breaks; a file whose header differs is an error.
    """
    mapping = mappings.read_mapping_file(spark, mapping_file, USER_COLUMNS)
    lineage = [F.col(c).cast("long") for c in LINEAGE_COLUMNS]
    typed = snapshot_from_csv_folder(
        spark,
        source,
        bronze_destination,
        [KEY],
        [read_timestamp("update_date").desc_nulls_last(), *(c.desc() for c in lineage)],
        mapping,
        multiLine=True,
        enforceSchema=False,
        recursiveFileLookup=True,
    )
    write_parquet(typed.select(*DATA_COLUMNS, *lineage), snapshot_destination)
    return spark.read.parquet(snapshot_destination)


def convert_files(files: DataFrame, destination: str, columns: Sequence[str] = DATA_COLUMNS, mode: str = "errorifexists") -> DataFrame:
    """Every record of every file as one all-string row, columns matched by header name,
    written as Parquet to ``destination`` and read back after a row-count check."""
    rows = csv_text.records_as_columns(csv_text.csv_records(files, tasks=shuffle_tasks(files.sparkSession)), columns)
    return write_checked(rows, destination, mode).select("file_id", "record_no", *columns)


def raw_to_bronze(spark: SparkSession, lake_dir: str, destination: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Convert every raw CSV file into bronze rows in a new Parquet folder."""
    destination = destination or new_work_dir(spark, "bronze-users-files")
    return convert_files(load_files(spark, lake_dir), destination, mode=mode)


def csv_file_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Shape of every raw file: header against the expected columns, record counts,
    ragged records, byte-order mark and line endings."""
    return csv_text.file_shape(csv_text.csv_records(load_files(spark, lake_dir), tasks=shuffle_tasks(spark)), DATA_COLUMNS)


def csv_malformed_records(
    spark: SparkSession, lake_dir: str, bronze_destination: str | None = None, quarantine_destination: str | None = None
) -> DataFrame:
    """Quarantine records whose field count differs from their header's.

    Well-formed records go to bronze; ragged ones, with their raw fields, to a quarantine
    folder.  The split records are checkpointed once so both writes share one parse.
    Returns the quarantined records: ``file_id``, ``record_no``, ``n_fields``, ``n_header``.
    """
    records = (
        csv_text.csv_records(load_files(spark, lake_dir), tasks=shuffle_tasks(spark))
        .filter(F.col("record_no") > 0)
        .withColumn("n_fields", F.size("fields"))
        .withColumn("n_header", F.size("header"))
        .checkpoint(eager=True)
    )
    ragged = F.col("n_fields") != F.col("n_header")
    bronze_destination = bronze_destination or new_work_dir(spark, "bronze-users-wellformed")
    quarantine_destination = quarantine_destination or new_work_dir(spark, "quarantine-records")
    write_parquet(csv_text.records_as_columns(records.filter(~ragged), DATA_COLUMNS), bronze_destination)
    write_parquet(records.filter(ragged).select("file_id", "record_no", "n_fields", "n_header", "header", "fields"), quarantine_destination)
    return spark.read.parquet(quarantine_destination).select(
        "file_id", "record_no", F.col("n_fields").cast("int"), F.col("n_header").cast("int")
    )


def raw_to_bronze_strict(
    spark: SparkSession, lake_dir: str, destination: str | None = None, quarantine_destination: str | None = None
) -> DataFrame:
    """Convert only files whose header is exactly the expected one and whose records all
    have exactly that many fields; other files go whole, with the reason, to quarantine.
    Fields are never padded, truncated or reordered."""
    files = load_files(spark, lake_dir)
    records = csv_text.csv_records(files, tasks=shuffle_tasks(files.sparkSession)).checkpoint(eager=True)
    expected = F.array(*[F.lit(c) for c in DATA_COLUMNS])
    file_checks = records.groupBy("file_id").agg(
        (F.first("header") == expected).alias("header_ok"),
        F.count(F.when((F.col("record_no") > 0) & (F.size("fields") != len(DATA_COLUMNS)), 1)).alias("n_ragged"),
    ).select(
        "file_id",
        F.when(~F.col("header_ok"), F.lit("header_mismatch"))
        .when(F.col("n_ragged") > 0, F.lit("ragged_record"))
        .alias("reason"),
    )
    accepted = file_checks.filter(F.col("reason").isNull()).select("file_id")
    rejected = file_checks.filter(F.col("reason").isNotNull())
    quarantine_destination = quarantine_destination or new_work_dir(spark, "quarantine-files")
    write_parquet(files.join(rejected, "file_id"), quarantine_destination)
    destination = destination or new_work_dir(spark, "bronze-users-strict-files")
    kept = records.join(accepted, "file_id", "left_semi")
    write_parquet(csv_text.records_as_columns(kept, DATA_COLUMNS), destination)
    return spark.read.parquet(destination).select(*BRONZE_COLUMNS)


def header_extras(records: DataFrame, expected: Sequence[str]) -> list[str]:
    """Header names outside ``expected``, in order of first appearance by file id and
    position.  The list is as long as the number of distinct header names, so it is
    read to the driver to fix the output schema."""
    exp = F.array(*[F.lit(c) for c in expected])
    names = (
        records.filter(F.col("record_no") == 0)
        .select("file_id", F.posexplode("header").alias("pos", "name"))
        .filter(~F.array_contains(exp, F.col("name")))
        .groupBy("name")
        .agg(F.min(F.struct("file_id", "pos")).alias("first"))
        .orderBy("first")
        .collect()
    )
    return [r["name"] for r in names]


def require_distinct_names(columns: Sequence[str]) -> None:
    """Parquet columns are found without regard to case, so such names can't stand side by side."""
    by_name: dict[str, list[str]] = {}
    for column in columns:
        by_name.setdefault(column.lower(), []).append(column)
    if clashes := [names for names in by_name.values() if len(names) > 1]:
        raise ValueError(f"header names differ only in case: {clashes}")


def raw_to_bronze_schema_merge(
    spark: SparkSession, lake_dir: str, destination: str | None = None, mode: str = "append"
) -> DataFrame:
    """Convert raw files keeping every header name: the expected columns, then any other
    name in order of first appearance.  Rows are appended to ``destination`` and read back
    with Parquet schema merging, so files written earlier with fewer columns stay
    readable and show NULL in the new ones."""
    records = csv_text.csv_records(load_files(spark, lake_dir), tasks=shuffle_tasks(spark)).checkpoint(eager=True)
    columns = [*DATA_COLUMNS, *header_extras(records, DATA_COLUMNS)]
    require_distinct_names(columns)
    destination = destination or new_work_dir(spark, "bronze-users-merged")
    write_parquet(csv_text.records_as_columns(records, columns), destination, mode=mode)
    merged = spark.read.option("mergeSchema", "true").parquet(destination)
    return merged.select("file_id", "record_no", *columns)


def csv_to_typed_snapshot(
    spark: SparkSession,
    lake_dir: str,
    bronze_destination: str | None = None,
    snapshot_destination: str | None = None,
    replace: bool = True,
) -> DataFrame:
    """End to end: raw files to all-string bronze (written first), latest record per
    user (by update time, then file and record number), retyped with the validated
    current mapping, written as Parquet and published as ``bronze.users``."""
    bronze_destination = bronze_destination or new_work_dir(spark, "bronze-users-files")
    bronze = convert_files(load_files(spark, lake_dir), bronze_destination)
    mapping = users_mapping(spark, lake_dir)
    latest = dedup.latest_per_key(
        with_version_ts(bronze), [KEY], newest_first_order(tiebreakers=("file_id", "record_no"))
    ).drop(VERSION_TS)
    typed = mappings.apply_type_mapping(latest, mapping).select(*DATA_COLUMNS, "file_id", "record_no")
    snapshot_destination = snapshot_destination or new_work_dir(spark, "bronze-users")
    return publish(typed, USERS_TABLE, snapshot_destination, replace)
