"""Helpers shared by the text operators."""

import sys
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.shipping import ship_with_functions
from lakeprep.session import new_work_dir

ship_with_functions(sys.modules[__name__])

SLICE_ROWS = 256


def slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Short runs of rows, so that a task holds Python objects for few texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Cuts the lineage so that a lost executor costs no recomputation, and gives Spark the
    true size of the table for choosing join strategies.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def temporary_name(base: str) -> str:
    """A column name that no input column has."""
    return f"_{base}_{uuid.uuid4().hex[:12]}"


BROADCAST_BYTES = 8 << 20


def sized(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df``, a written table, marked for broadcast if its rows take at most ``BROADCAST_BYTES``;
    a larger one is left to a shuffled join."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
