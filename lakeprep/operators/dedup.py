"""Deduplication: one row per key, latest version per key, exact copies.

Skew: a single key (a service account, say) may hold a large share of all rows.  The
latest-version operator therefore ranks with ``row_number() == 1``, which Spark plans as
a partial ``WindowGroupLimit`` before the shuffle, so every map task sends at most one
row per key; a hot key never reaches the reducer with more rows than there are map tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per ``keys`` (NULL keys form one group), the first row in ``order``.

    ``order`` lists the version and its tie-breakers, each with its direction, e.g.
    ``[F.col("ts").desc_nulls_last(), F.col("seq").desc()]``.  Ties that survive every
    tie-breaker are full copies, so any survivor is the same row.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def distinct_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary whole row per key; NULL keys form one group.

    Planned as a hash aggregate with a map-side partial step, so duplicates are dropped
    before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows are copies when every column is equal (NULL = NULL)."""
    return df.dropDuplicates()


def exact_duplicate_rows(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """One row per group of full copies with more than one member, with the group size."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def resent_content(df: DataFrame, content: Sequence[str], carrier: str = "drop_id") -> DataFrame:
    """Content (``content`` columns, NULL = NULL) delivered under two or more ``carrier`` values.

    Returns the content with ``n_drops`` (distinct carriers), ``n_rows`` (all rows),
    ``first_drop_id`` and ``last_drop_id``.  Counting distinct carriers is split by Spark
    into an aggregate on (content, carrier) followed by one on content, both with
    map-side partial aggregation.
    """
    return (
        df.groupBy(*content)
        .agg(
            F.countDistinct(carrier).alias("n_drops"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min(carrier).alias("first_drop_id"),
            F.max(carrier).alias("last_drop_id"),
        )
        .filter(F.col("n_drops") >= 2)
    )


def merge_versions(df: DataFrame, keys: Sequence[str], order: Sequence[str], merged: Sequence[str], latest: Sequence[str]) -> DataFrame:
    """One row per ``keys``: each of the columns ``merged`` from the newest version where it is not NULL,
    the columns ``latest`` from the newest version, and ``filled``, the merged columns that version lacks.

    Versions are compared by the columns ``order``, the greatest being the newest, NULL the oldest.  All
    columns come from one aggregation that runs before the shuffle too, so a key with very many versions
    sends one row a task.
    """
    version = F.struct(*order)
    newest = F.max_by(F.struct(*[F.col(c).isNull().alias(f"no_{c}") for c in merged], *latest), version).alias("__newest")
    found = df.groupBy(*keys).agg(newest, *[F.max_by(c, F.when(F.col(c).isNotNull(), version)).alias(c) for c in merged])
    filled = F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & F.col(f"__newest.no_{c}"), F.lit(c)) for c in merged]))
    return found.select(*keys, *merged, *[F.col(f"__newest.{c}").alias(c) for c in latest], filled.alias("filled"))
