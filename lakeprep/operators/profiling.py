"""Data-quality profiles of raw keyed records: key skew, key hygiene, column statistics.

All profiles are aggregates with map-side partial aggregation.  Whole-table totals used
as denominators are scalar subqueries, evaluated once and broadcast as a single value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.readers import read_bigint, read_double, read_timestamp

WHITESPACE_EDGES = r"^\s+|\s+$"


def _total_rows(df: DataFrame):
    return df.select(F.count(F.lit(1))).scalar()


def top_keys_by_rows(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` non-NULL keys with most rows: ``rank``, key, ``n_rows`` and ``share`` of all
    rows (NULL keys included in the denominator).  Ties rank by key ascending."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    order = [F.col("n_rows").desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        key,
        "n_rows",
        (F.col("n_rows") / _total_rows(df)).alias("share"),
    )


def heavy_hitters(
    df: DataFrame, key: str, min_share: float = 0.01, slack: float = 0.001, max_items_tracked: int = 10000
) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their estimated ``approx_share``.

    One pass with bounded memory: Spark's ``approx_top_k`` keeps a frequent-items sketch
    of at most ``max_items_tracked`` counters per task (merged across tasks), next to the
    row count in the same aggregation.  At most ``1 / (min_share - slack)`` keys can reach
    the reporting threshold, so that many are requested.  With 10,000 counters a count
    estimate is off by far less than ``slack / 2`` of all rows, so reporting estimates of
    at least ``min_share - slack / 2`` lists every key truly at ``min_share`` or above and
    none below ``min_share - slack``.  NULL is not a key but counts in the total.
    """
    k = int(math.ceil(1.0 / (min_share - slack))) + 1
    sketch = df.agg(
        F.expr(f"approx_top_k(`{key}`, {k}, {max_items_tracked})").alias("__top"),
        F.count(F.lit(1)).alias("__n"),
    )
    return (
        sketch.select(F.explode("__top").alias("__t"), "__n")
        .filter(F.col("__t.item").isNotNull())
        .select(F.col("__t.item").alias(key), (F.col("__t.count") / F.col("__n")).alias("approx_share"))
        .filter(F.col("approx_share") >= min_share - slack / 2)
    )


def versions_per_key(df: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Histogram of versions per non-NULL key: ``n_versions`` and ``n_keys``.

    A version is a distinct ``version`` tuple, so full repeats count once."""
    per_key = (
        df.filter(F.col(key).isNotNull())
        .select(key, *version)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_versions"))
    )
    return per_key.groupBy("n_versions").agg(F.count(F.lit(1)).alias("n_keys"))


def invalid_keys(df: DataFrame, key: str, carry: Sequence[str]) -> DataFrame:
    """Rows whose key is not a clean decimal number, with the first failing check.

    Checks in order: ``null``, ``blank`` (empty or white space), ``padded`` (white space at
    either edge), ``not_digits`` (anything but ASCII 0-9), ``leading_zero``.
    """
    k = F.col(key)
    reason = (
        F.when(k.isNull(), F.lit("null"))
        .when(k.rlike(r"^\s*$"), F.lit("blank"))
        .when(k.rlike(WHITESPACE_EDGES), F.lit("padded"))
        .when(~k.rlike(r"^[0-9]+$"), F.lit("not_digits"))
        .when((F.length(k) > 1) & k.startswith("0"), F.lit("leading_zero"))
    )
    return df.select(*carry, key, reason.alias("reason")).filter(F.col("reason").isNotNull())


def numeric_key_collisions(df: DataFrame, key: str) -> DataFrame:
    """Numbers spelled by two or more distinct raw keys (``'03'``, ``'3'``, ``' 3 '``).

    Output ``norm_id`` (digits without leading zeros), ``spellings`` sorted by code point
    and ``n_rows`` carrying any of them.  The spellings of one number are few, so the
    collected list per number is small.
    """
    trimmed = F.regexp_replace(F.col(key), WHITESPACE_EDGES, "")
    spelled = (
        df.filter(trimmed.rlike(r"^[0-9]+$"))
        .select(key, F.regexp_replace(trimmed, r"^0+(?=.)", "").alias("norm_id"))
        .groupBy("norm_id", key)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return (
        spelled.groupBy("norm_id")
        .agg(
            F.sort_array(F.collect_list(key)).alias("spellings"),
            F.sum("__n").alias("n_rows"),
        )
        .filter(F.size("spellings") >= 2)
    )


def keys_without_readable_time(df: DataFrame, key: str, ts_text: str) -> DataFrame:
    """Keys (NULL one key) none of whose rows has a readable ``ts_text``, with row counts."""
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max(read_timestamp(ts_text).isNotNull().cast("int")).alias("__any"),
        )
        .filter(F.col("__any") == 0)
        .select(key, "n_rows")
    )


LONG_TEXT_BYTES = 64


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: ``n_rows``, ``n_null``, ``n_distinct`` non-NULL values and, for string
    columns, ``min_length``/``max_length`` in characters.

    Counts and lengths come from one plain aggregate.  Only distinct (column, value) pairs are
    shuffled, with a SHA-256 digest in place of each value of more than ``LONG_TEXT_BYTES``.
    """
    counts, rows = [F.count(F.lit(1)).alias("n")], []
    for i, field in enumerate(df.schema.fields):
        length = F.length(field.name) if field.dataType.simpleString() == "string" else F.lit(None).cast("int")
        counts += [F.count(field.name).alias(f"n_{i}"), F.min(length).alias(f"min_{i}"), F.max(length).alias(f"max_{i}")]
        nulls = (F.col("n") - F.col(f"n_{i}")).alias("n_null")
        lengths = F.col(f"min_{i}").alias("min_length"), F.col(f"max_{i}").alias("max_length")
        rows.append(F.struct(F.lit(field.name).alias("column_name"), F.col("n").alias("n_rows"), nulls, *lengths))
    plain = df.agg(*counts).select(F.inline(F.array(*rows)))

    def short(value: Column) -> Column:
        return F.when(F.octet_length(value) <= LONG_TEXT_BYTES, value.cast("binary")).otherwise(F.unhex(F.sha2(value, 256)))

    cells = [F.struct(F.lit(c).alias("name"), short(F.col(c).cast("string")).alias("value")) for c in df.columns]
    distinct = df.select(F.inline(F.array(*cells))).where("value is not null").distinct().groupBy("name").agg(F.count("*").alias("n_distinct"))
    return plain.join(distinct, F.col("column_name") == F.col("name"), "left").select(
        "column_name", "n_rows", "n_null", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"), "min_length", "max_length"
    )


# Candidate types of type inference, narrowest first, each with the kinds of values that read as it.
INFERENCE_LADDER = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "timestamp": ["timestamp"],
}


def narrowest_kind(value: Column) -> Column:
    """Name of the narrowest type of :data:`INFERENCE_LADDER` that a text reads as, else NULL."""
    whole = read_bigint(value)
    return (
        F.when(whole.between(-(2**31), 2**31 - 1), "int")
        .when(whole.isNotNull(), "bigint")
        .when(read_double(value).isNotNull(), "double")
        .when(read_timestamp(value).isNotNull(), "timestamp")
    )


def infer_types(df: DataFrame, columns: Sequence[str], threshold: float = 0.95) -> DataFrame:
    """For each column, the first type of :data:`INFERENCE_LADDER` that at least
    ``threshold`` of its non-NULL values read as, else ``string``; with ``n_values`` and the
    ``share`` reading as the chosen type (1.0 for string).

    All columns go through one reading expression, small enough for the JVM to compile, which
    reads each value once as its narrowest type; the kinds are counted per column with map-side
    partial sums.
    """
    cells = [F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns]
    kinds = df.select(F.inline(F.array(*cells))).where("value is not null").select("name", narrowest_kind(F.col("value")).alias("kind"))
    read = [F.count_if(F.col("kind").isin(kinds_read)).alias(name) for name, kinds_read in INFERENCE_LADDER.items()]
    counts = kinds.groupBy("name").agg(F.count(F.lit(1)).alias("n"), *read)
    chosen, share = F.lit("string"), F.lit(1.0)
    for name in reversed(INFERENCE_LADDER):
        enough = F.col(name) / F.col("n") >= threshold
        chosen = F.when(enough, F.lit(name)).otherwise(chosen)
        share = F.when(enough, F.col(name) / F.col("n")).otherwise(share)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counts, F.col("column_name") == F.col("name"), "left").select(
        "column_name", chosen.alias("inferred_type"), F.coalesce("n", F.lit(0)).cast("long").alias("n_values"), share.cast("double").alias("share")
    )
