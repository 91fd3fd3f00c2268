"""Ingestion monitoring: drops against their manifest, arrival volumes and freshness.

The manifest (one row per drop) is far smaller than the rows it describes; joins to it
are left to Spark's size-checked broadcast choice, falling back to a shuffle join when it
outgrows the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.readers import read_timestamp, utc_date, utc_instant


def manifest_reconciliation(rows: DataFrame, drops: DataFrame) -> DataFrame:
    """One row per drop seen in the manifest or the rows: ``declared_rows``, ``actual_rows``
    and ``status`` (``missing_manifest``, ``undeclared``, ``mismatch`` or ``ok``)."""
    actual = rows.groupBy("drop_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    manifest = drops.select("drop_id", "declared_rows", F.lit(True).alias("__listed"))
    joined = manifest.join(actual, "drop_id", "full_outer")
    status = (
        F.when(F.col("__listed").isNull(), F.lit("missing_manifest"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") != F.coalesce(F.col("actual_rows"), F.lit(0)), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "drop_id",
        "declared_rows",
        F.coalesce(F.col("actual_rows"), F.lit(0)).alias("actual_rows"),
        status.alias("status"),
    )


def daily_arrivals(rows: DataFrame, drops: DataFrame, key: str = "id") -> DataFrame:
    """Per landing day and source: ``n_drops``, ``n_rows``, ``n_distinct_ids`` (non-NULL)
    and ``n_null_ids``; rows of drops missing from the manifest are left out."""
    day_source = drops.select("drop_id", utc_date(utc_instant(drops, "landed_at")).alias("landing_day"), "source")
    per_drops = day_source.groupBy("landing_day", "source").agg(F.count(F.lit(1)).alias("n_drops"))
    per_rows = (
        rows.select("drop_id", key)
        .join(day_source, "drop_id")
        .groupBy("landing_day", "source")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(key).alias("n_distinct_ids"),
            F.count(F.when(F.col(key).isNull(), 1)).alias("n_null_ids"),
        )
    )
    return per_drops.join(per_rows, ["landing_day", "source"], "left").select(
        "landing_day",
        "source",
        "n_drops",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_distinct_ids", "n_null_ids")],
    )


def approx_distinct_per_group(df: DataFrame, group: str, key: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-NULL ``key`` values per ``group`` (HyperLogLog++, relative
    standard deviation ``rsd``), as ``approx_ids``.  Memory per group is fixed by ``rsd``."""
    return df.groupBy(group).agg(F.approx_count_distinct(key, rsd=rsd).cast("double").alias("approx_ids"))


def freshness_quantiles(
    rows: DataFrame, drops: DataFrame, ts_text: str = "update_date", accuracy: int = 10000
) -> DataFrame:
    """Per source, p50/p90/p99 of the lag in seconds between a version's update time and
    its drop's landing, with the exact number of rows used.

    ``percentile_approx`` keeps a bounded summary per source; ``accuracy`` 10000 bounds
    the rank error to 1/10000.
    """
    manifest = drops.select("drop_id", utc_instant(drops, "landed_at").alias("landed_at"), "source")
    lagged = (
        rows.select("drop_id", read_timestamp(ts_text).alias("__ts"))
        .filter(F.col("__ts").isNotNull())
        .join(manifest, "drop_id")
        .select("source", ((F.unix_micros("landed_at") - F.unix_micros("__ts")) / F.lit(1e6)).alias("lag"))
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lagged.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("__q")).select(
        "source",
        "n_rows",
        F.col("__q")[0].cast("double").alias("p50"),
        F.col("__q")[1].cast("double").alias("p90"),
        F.col("__q")[2].cast("double").alias("p99"),
    )


def drop_health(rows: DataFrame, drops: DataFrame, key: str = "id", ts_text: str = "update_date") -> DataFrame:
    """One line per drop seen in the rows or the manifest: rows received, extra full
    copies (rows beyond one per record number), NULL keys, keys that are not clean
    decimal numbers, NULL and unreadable update times, and the manifest's landing time,
    source and declared count.

    One aggregation per drop; the distinct record count is planned by Spark as an
    aggregate on (drop, record) followed by one on drop, both with partial aggregation.
    """
    k = F.col(key)
    clean_key = k.rlike(r"^[0-9]+\z") & ~((F.length(k) > 1) & k.startswith("0"))
    per_drop = rows.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.countDistinct("line_no")).alias("n_repeated_rows"),
        F.count(F.when(k.isNull(), 1)).alias("n_null_ids"),
        F.count(F.when(k.isNotNull() & ~clean_key, 1)).alias("n_unclean_ids"),
        F.count(F.when(F.col(ts_text).isNull(), 1)).alias("n_null_update"),
        F.count(F.when(F.col(ts_text).isNotNull() & read_timestamp(ts_text).isNull(), 1)).alias("n_unreadable_update"),
    )
    manifest = drops.select("drop_id", "landed_at", "source", "declared_rows")
    joined = manifest.join(per_drop, "drop_id", "full_outer")
    counts = ["n_rows", "n_repeated_rows", "n_null_ids", "n_unclean_ids", "n_null_update", "n_unreadable_update"]
    return joined.select(
        "drop_id",
        "landed_at",
        "source",
        "declared_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )
