"""Ordering: global sorts with row positions, and bounded previews.

Numbering every row of a global order must not go through a window without a
partition (that moves all rows into one task).  :func:`with_position` instead sorts with
range partitioning, checkpoints the sorted rows so their partitioning is fixed, counts
rows per partition, and adds each partition's offset, taken from a table with one row
per partition, to the row's index inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "__pid"
_LOCAL = "__local"
_OFFSET = "__offset"


def with_position(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Add ``position_col``: each row's place, from 1, in the global ``order``.

    Rows equal on every sort key get adjacent positions in an arbitrary order.  A random
    final sort key spreads such runs of equal keys over several range partitions, so
    that a huge group of identical rows never lands in a single task.  The sorted rows
    are checkpointed to ``spark.checkpoint.dir`` before numbering, which fixes their
    partitioning and cuts the lineage.
    """
    sorted_rows = df.orderBy(*order, F.rand(seed=17)).checkpoint(eager=True)
    tagged = sorted_rows.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
    )
    # One row per partition: the number of rows before it.  Its size is bounded by the
    # partition count, so the broadcast below is safe at any data size.
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    numbered = tagged.join(F.broadcast(offsets), _PID)
    return numbered.select(
        (F.col(_OFFSET) + F.col(_LOCAL) + 1).alias(position_col),
        *[F.col(c) for c in df.columns],
    )


def newest_first(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Every row with its place in the descending version ``order``."""
    return with_position(df, order, position_col)


def preview(df: DataFrame, order: Sequence[Column], n: int = 20, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows of ``order`` as a small table, numbered from 1.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its best ``n`` rows, so
    only ``n`` rows per task reach the final step.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias(position_col), *df.columns)
