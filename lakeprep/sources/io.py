"""Scans and sinks of the raw and bronze layers.

* :func:`read_csv` reads CSV drops with a header, every column a string (no inference).
* :func:`write_parquet` writes a DataFrame as Parquet with a chosen codec; by default it
  refuses to overwrite an existing folder.
* :func:`read_parquet` and :func:`read_json` scan columnar and JSON files.
* :func:`publish_table` writes Parquet files and registers them as a named catalog table.
* :func:`read_table` loads ``<folder>/<name>.parquet``, the layout of a lake folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PARQUET_CODECS = ("snappy", "gzip", "zstd", "lz4", "lz4_raw", "none", "uncompressed")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, sep: str = ",", **options: str) -> DataFrame:
    """Read CSV files with a header row and every column as a string.

    Extra options go to Spark's CSV reader, e.g. ``multiLine=True`` for quoted line
    breaks, ``mode="FAILFAST"`` to reject ragged rows or ``enforceSchema=False`` to reject
    files whose header differs from the first file's.
    """
    opts = {"header": "true", "sep": sep, "inferSchema": "false", "escape": '"'}
    opts.update({k: str(v).lower() if isinstance(v, bool) else str(v) for k, v in options.items()})
    return spark.read.options(**opts).csv(path)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    compression: str = "snappy",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``mode`` is Spark's save mode; the default fails when ``path`` already exists so a
    rerun never silently replaces data.  ``compression`` is one of :data:`PARQUET_CODECS`.
    """
    if compression not in PARQUET_CODECS:
        raise ValueError(f"unknown Parquet codec {compression!r}; use one of {PARQUET_CODECS}")
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read Parquet files; ``merge_schema`` unions the columns of files written over time."""
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def read_json(spark: SparkSession, path: str, schema=None, multi_line: bool = True) -> DataFrame:
    """Read JSON documents; ``multi_line`` allows one document spread over many lines per file."""
    reader = spark.read.option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


class TableExistsError(ValueError):
    """A table of that name is already registered and replacing it was not asked for."""


def publish_table(
    df: DataFrame,
    name: str,
    path: str,
    replace: bool = False,
    compression: str = "snappy",
) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` and register it in the catalog as ``name``.

    ``name`` may be qualified (``layer.table``); the database is created when missing.
    ``path`` must not exist yet.  An existing table of that name makes the call fail
    unless ``replace`` is set; replacing re-points the catalog entry at the new files and
    never deletes data (the old table must be an external one, over its own files).
    Returns the table read back by name.
    """
    spark = df.sparkSession
    if "." in name:
        database = name.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    exists = spark.catalog.tableExists(name)
    if exists and not replace:
        raise TableExistsError(f"table {name} already exists; pass replace=True to re-point it")
    if exists and spark.catalog.getTable(name).tableType == "MANAGED":
        raise TableExistsError(f"table {name} owns its files; refusing to replace it")
    write_parquet(df, path, mode="errorifexists", compression=compression)
    if exists:
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)
