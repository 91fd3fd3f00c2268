"""Version histories and point-in-time snapshots of keyed records.

Per-key sequences (version numbers, previous and next versions) are built without a
window partitioned by the key alone, because one key may hold a large share of all rows:
the rows are range-sorted by (key, order) once, and the windows run per (partition, key)
with the runs that cross partition boundaries completed from a per-partition summary
(see :func:`sequence_versions`).  Every shuffle is keyed by something that spreads a hot
key: the sort order, the (partition, key) pair, or the key after map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.readers import timestamp_literal, utc_instant
from lakeprep.operators.dedup import latest_per_key
from lakeprep.operators.records import null_safe_equal

_PID = "__pid"
_LOCAL = "__local"


def plain_value(value: Column, kind: T.DataType) -> Column:
    """Timestamps as microseconds: Python's local datetimes can't tell the hour that a change from
    summer time repeats."""
    return F.unix_micros(value) if isinstance(kind, T.TimestampType) else value


def plain_type(kind: T.DataType) -> T.DataType:
    return T.LongType() if isinstance(kind, T.TimestampType) else kind


def typed_value(value: Column, kind: T.DataType) -> Column:
    return F.timestamp_micros(value) if isinstance(kind, T.TimestampType) else value


def sequence_versions(
    versions: DataFrame,
    key: str,
    order: Sequence[str],
    carry_next: Sequence[str] = (),
    carry_prev: Sequence[str] = (),
) -> DataFrame:
    """Number each key's versions in ascending ``order`` and attach neighbour values.

    Adds ``version_no`` (from 1), ``next_<c>`` for each column in ``carry_next`` and
    ``prev_<c>`` for each column in ``carry_prev`` (NULL at the ends of a key's history).
    ``versions`` must hold distinct rows with a non-NULL ``key``.

    The rows are sorted once by (key, order) with range partitioning and checkpointed, so
    each key's versions form a contiguous run that may span several partitions but never
    crowds one.  Version numbers and neighbours are then windows per (partition, key),
    whose groups are bounded by the partition size however hot a key is; the runs that
    cross a partition boundary are completed from a summary with one row per partition
    (first and last row, run lengths), which is small enough to compute on the driver.
    One shuffle redistributes the sorted rows for the windows.
    """
    spark = versions.sparkSession
    carry = list(dict.fromkeys([*carry_next, *carry_prev]))
    sorted_rows = versions.orderBy(F.col(key).asc(), *[F.col(c).asc() for c in order], F.rand(seed=17)).checkpoint(
        eager=True
    )
    tagged = sorted_rows.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
    )
    types = {f.name: f.dataType for f in versions.schema.fields}
    edge = F.struct(F.col(key).alias("k"), *[plain_value(F.col(c), types[c]).alias(c) for c in carry])
    # A partition is sorted by key, so its first key is the smallest and its last key the
    # largest; ordering rows by (key, -local) finds where those keys' runs end and start.
    by_key_then_last = F.struct(F.col(key), -F.col(_LOCAL))
    summary = tagged.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(edge, F.col(_LOCAL)).alias("first"),
        F.max_by(edge, F.col(_LOCAL)).alias("last"),
        (F.count(F.lit(1)) - F.max_by(F.col(_LOCAL), by_key_then_last)).alias("last_run"),
    )
    parts = sorted(summary.collect(), key=lambda r: r[_PID])
    boundary_rows = []
    carried_base = {}
    for i, p in enumerate(parts):
        prev = parts[i - 1] if i > 0 else None
        nxt = parts[i + 1] if i + 1 < len(parts) else None
        continues = prev is not None and prev["last"]["k"] == p["first"]["k"]
        base = 0
        if continues:
            base = prev["last_run"] + (carried_base[i - 1] if prev["first"]["k"] == p["first"]["k"] else 0)
        carried_base[i] = base
        next_continues = nxt is not None and nxt["first"]["k"] == p["last"]["k"]
        boundary_rows.append(
            (
                p[_PID],
                p["n"],
                p["first"]["k"],
                continues,
                base,
                next_continues,
                *[prev["last"][c] if continues else None for c in carry_prev],
                *[nxt["first"][c] if next_continues else None for c in carry_next],
            )
        )
    schema = T.StructType(
        [
            T.StructField(_PID, T.IntegerType()),
            T.StructField("__n", T.LongType()),
            T.StructField("__first_key", types[key]),
            T.StructField("__continues", T.BooleanType()),
            T.StructField("__base", T.LongType()),
            T.StructField("__next_continues", T.BooleanType()),
            *[T.StructField("__bprev_" + c, plain_type(types[c])) for c in carry_prev],
            *[T.StructField("__bnext_" + c, plain_type(types[c])) for c in carry_next],
        ]
    )
    # One row per non-empty partition: the size of this broadcast is bounded by the
    # partition count, not by the data.
    boundaries = spark.createDataFrame(boundary_rows, schema)
    joined = tagged.join(F.broadcast(boundaries), _PID)
    w = Window.partitionBy(_PID, key).orderBy(_LOCAL)
    continued_run = F.col("__continues") & (F.col(key) == F.col("__first_key"))
    columns = [F.col(c) for c in versions.columns]
    columns.append(
        (F.row_number().over(w) + F.when(continued_run, F.col("__base")).otherwise(F.lit(0))).cast("int").alias("version_no")
    )
    no_previous = F.lag(_LOCAL).over(w).isNull()
    no_next = F.lead(_LOCAL).over(w).isNull()
    for c in carry_next:
        boundary = F.when((F.col(_LOCAL) == F.col("__n") - 1) & F.col("__next_continues"), typed_value(F.col("__bnext_" + c), types[c]))
        columns.append(F.when(no_next, boundary).otherwise(F.lead(c).over(w)).alias("next_" + c))
    for c in carry_prev:
        boundary = F.when((F.col(_LOCAL) == 0) & F.col("__continues"), typed_value(F.col("__bprev_" + c), types[c]))
        columns.append(F.when(no_previous, boundary).otherwise(F.lag(c).over(w)).alias("prev_" + c))
    return joined.select(*columns)


def validity_history(versions: DataFrame, key: str, ts: str, tiebreakers: Sequence[str]) -> DataFrame:
    """Each version with ``version_no``, ``valid_from`` (its time), ``valid_to`` (the next
    version's time, NULL for the last) and ``is_current``."""
    seq = sequence_versions(versions, key, [ts, *tiebreakers], carry_next=[ts])
    return seq.select(
        key,
        "version_no",
        *tiebreakers,
        F.col(ts).alias("valid_from"),
        F.col("next_" + ts).alias("valid_to"),
        F.col("next_" + ts).isNull().alias("is_current"),
    )


def changed_columns(versions: DataFrame, key: str, order: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """For each version after a key's first, the ``compare`` columns whose values differ
    from the previous version (NULL equals NULL), listed in ``compare`` order."""
    seq = sequence_versions(versions, key, order, carry_prev=list(compare))
    flags = [F.when(~F.col(c).eqNullSafe(F.col("prev_" + c)), F.lit(c)) for c in compare]
    return seq.filter(F.col("version_no") > 1).select(
        key, "version_no", F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("changed")
    )


def superseded_rows(
    df: DataFrame, key: str, order: Sequence[Column], carry: Sequence[str], winner_prefix: str = "winner_"
) -> DataFrame:
    """Every row except exactly one per ``key`` (NULL keys form one group): the first in ``order``.

    Output columns: ``carry`` of the superseded row, then those of its key's winner prefixed
    with ``winner_prefix``.  Full copies of a winner other than the winner itself are
    superseded too, so output rows plus distinct keys equals input rows.

    The rows are range-sorted by (key, order) once and checkpointed, so the winner is the first
    row of its key's run.  A run that began in an earlier partition takes its winner from a
    summary with one row per partition, so no task holds more than a partition however many
    rows one key has.
    """
    sorted_rows = df.orderBy(F.col(key).asc_nulls_first(), *order, F.rand(seed=17))
    narrow = sorted_rows.select(F.col(key).alias("__key"), F.struct(*carry).alias("__row")).checkpoint(eager=True)
    tagged = narrow.withColumn(_PID, F.spark_partition_id()).withColumn(_LOCAL, F.monotonically_increasing_id())
    by_partition = Window.orderBy(_PID)
    summary = tagged.groupBy(_PID).agg(
        F.min_by(F.struct("__key"), _LOCAL).alias("first"),
        F.max_by(F.struct("__key", "__row"), F.struct("__key", -F.col(_LOCAL))).alias("last"),
    )
    continues = F.lag("last").over(by_partition).isNotNull() & F.lag("last.__key").over(by_partition).eqNullSafe(F.col("first.__key"))
    # The last run of a partition began there, unless one run from before fills the partition.
    began_here = ~(F.col("__continues") & F.col("first.__key").eqNullSafe(F.col("last.__key")))
    carried = F.last(F.when(began_here, F.col("last.__row")), ignorenulls=True)
    # One row per non-empty partition: the size of this broadcast is bounded by the partition count.
    edges = summary.withColumn("__continues", continues).select(
        _PID,
        "__continues",
        F.col("first.__key").alias("__first_key"),
        carried.over(by_partition.rowsBetween(Window.unboundedPreceding, -1)).alias("__carried"),
    )
    run = Window.partitionBy(_PID, "__key").orderBy(_LOCAL)
    continued = F.col("__continues") & F.col("__key").eqNullSafe(F.col("__first_key"))
    return (
        tagged.join(F.broadcast(edges), _PID)
        .select(
            "__row",
            F.when(continued, F.col("__carried")).otherwise(F.first("__row").over(run)).alias("__winner"),
            (continued | (F.row_number().over(run) > 1)).alias("__superseded"),
        )
        .where("__superseded")
        .select(*[F.col(f"__row.{c}").alias(c) for c in carry], *[F.col(f"__winner.{c}").alias(winner_prefix + c) for c in carry])
    )


def running_max_before(df: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: per ``key``, the greatest ``value`` among rows with a strictly smaller
    ``order`` (NULL when there is none).  ``df`` holds one row per (key, order) with a
    non-NULL numeric ``order``.

    Like :func:`sequence_versions`, the rows are range-sorted by (key, order) once and
    checkpointed; the running maximum is a window per (partition, key), and the maximum a
    key carries in from earlier partitions comes from a summary with one row per
    partition, so no task holds more than a partition however many rows one key has.
    """
    spark = df.sparkSession
    sorted_rows = df.orderBy(F.col(key).asc(), F.col(order).asc()).checkpoint(eager=True)
    tagged = sorted_rows.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
    )
    # Sorted by key: the last key is the largest, and the greatest (key, value) pair holds
    # the largest value of the last key's run (NULL values sort first and never win).
    types = {f.name: f.dataType for f in df.schema.fields}
    tails = tagged.groupBy(_PID).agg(
        F.min_by(F.col(key), F.col(_LOCAL)).alias("fk"),
        F.max_by(F.col(key), F.col(_LOCAL)).alias("lk"),
        plain_value(F.max_by(F.col(value), F.struct(F.col(key), F.col(value))), types[value]).alias("last_run_max"),
    )
    parts = sorted(tails.collect(), key=lambda r: r[_PID])
    carried: dict[int, object] = {}
    boundary_rows = []
    for i, p in enumerate(parts):
        prev = parts[i - 1] if i > 0 else None
        continues = prev is not None and prev["lk"] == p["fk"]
        incoming = None
        if continues:
            candidates = [prev["last_run_max"], carried[i - 1] if prev["fk"] == p["fk"] else None]
            present = [c for c in candidates if c is not None]
            incoming = max(present) if present else None
        carried[i] = incoming
        boundary_rows.append((p[_PID], p["fk"], continues, incoming))
    schema = T.StructType(
        [
            T.StructField(_PID, T.IntegerType()),
            T.StructField("__first_key", types[key]),
            T.StructField("__continues", T.BooleanType()),
            T.StructField("__carried", plain_type(types[value])),
        ]
    )
    # One row per non-empty partition: bounded by the partition count.
    boundaries = spark.createDataFrame(boundary_rows, schema)
    earlier = Window.partitionBy(_PID, key).orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    carried_in = F.when(F.col("__continues") & (F.col(key) == F.col("__first_key")), typed_value(F.col("__carried"), types[value]))
    return tagged.join(F.broadcast(boundaries), _PID).select(
        *[F.col(c) for c in df.columns], F.greatest(F.max(value).over(earlier), carried_in).alias(out)
    )


def late_arrivals(rows: DataFrame, key: str, ts: str, arrival: str) -> DataFrame:
    """Rows whose ``ts`` is older than the newest ``ts`` of the same key among rows that
    arrived strictly earlier, with that newest time as ``newer_ts``.

    The rows are first reduced to one per (key, arrival) with the newest time, which
    map-side aggregation does before any shuffle; the newest time over earlier arrivals
    comes from :func:`running_max_before`, which never puts one key's arrivals in a single
    task, and the result is joined back on (key, arrival), a pair that splits a hot key
    by arrival.
    """
    per_arrival = rows.groupBy(key, arrival).agg(F.max(ts).alias("__max_ts")).withColumn(
        "__arrival_us", F.unix_micros(utc_instant(rows, arrival))
    )
    prior = running_max_before(per_arrival, key, "__arrival_us", "__max_ts", "newer_ts").select(
        key, arrival, "newer_ts"
    )
    return rows.join(prior, [key, arrival]).filter(F.col(ts) < F.col("newer_ts"))


def rows_landed_by(rows: DataFrame, drops: DataFrame, moment: str, landed: str = "landed_at") -> DataFrame:
    """Rows of drops that had landed at or before ``moment`` (a timestamp literal)."""
    landed_ids = drops.filter(F.col(landed) <= timestamp_literal(drops, landed, moment)).select("drop_id")
    return rows.join(landed_ids, "drop_id", "left_semi")


def snapshot_as_of(
    rows: DataFrame, drops: DataFrame, moment: str, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """The latest-per-key snapshot as it stood at ``moment``: only landed drops count."""
    return latest_per_key(rows_landed_by(rows, drops, moment), keys, order)


def snapshot_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Keys of ``new`` that are absent from ``old`` ('added') or whose ``compare`` columns
    differ ('changed'), with both winners' ``drop_id`` and ``line_no``."""
    joined = new.alias("n").join(old.alias("o"), null_safe_equal("n", "o", list(keys)), "left")
    same = None
    for c in compare:
        term = F.col("n." + c).eqNullSafe(F.col("o." + c))
        same = term if same is None else same & term
    absent = F.col("o.drop_id").isNull()
    return joined.filter(absent | ~same).select(
        *[F.col("n." + k).alias(k) for k in keys],
        F.when(absent, F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        F.col("o.drop_id").alias("old_drop_id"),
        F.col("o.line_no").alias("old_line_no"),
        F.col("n.drop_id").alias("new_drop_id"),
        F.col("n.line_no").alias("new_line_no"),
    )


def landing_ranks(rows: DataFrame, drops: DataFrame) -> DataFrame:
    """``drop_id`` and ``landing``, the place in landing order from 1, of each drop that has rows; those
    missing from ``drops`` come last.  The table has one row per drop."""
    seen = rows.select("drop_id").distinct().join(drops.select("drop_id", "landed_at"), "drop_id", "left")
    order = Window.orderBy(F.col("landed_at").asc_nulls_last(), "drop_id")
    return seen.select("drop_id", F.row_number().over(order).cast("long").alias("landing"))


def snapshot_changes_by_drop(rows: DataFrame, drops: DataFrame, key: str, ts: str) -> DataFrame:
    """What each drop changed in the latest-per-``key`` snapshot, drops taken in landing order.

    One row per drop and key (NULL keys form one) whose current row is new: that row, ``change``
    ('insert' for a new key, else 'update'), and the row it replaced as ``old_drop_id`` and ``old_line_no``.

    A drop's rows are first reduced to its best one per key, before the shuffle too.  A best row is a change
    if it is newer than all from earlier drops; that running maximum is carried over partition borders, so
    no task holds more than a partition however many drops bring one key (see :func:`running_max_before`).
    """
    order = [F.col(ts).desc_nulls_last(), F.col("drop_id").desc(), F.col("line_no").desc()]
    best = latest_per_key(rows, [key, "drop_id"], order).join(landing_ranks(rows, drops), "drop_id")
    # Versions as numbers that compare alike; an unreadable time is older than any.
    version = F.struct(F.coalesce(F.unix_micros(ts), F.lit(-(2**63))).alias("ts"), F.col("drop_id").alias("drop"), F.col("line_no").alias("line"))
    named = best.withColumn("__key", F.coalesce(F.concat(F.lit("="), F.col(key)), F.lit(""))).withColumn("__version", version)
    seen = running_max_before(named, "__key", "landing", "__version", "__before")
    return seen.where(F.col("__before").isNull() | (F.col("__version") > F.col("__before"))).select(
        *rows.columns,
        F.when(F.col("__before").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        F.col("__before.drop").alias("old_drop_id"),
        F.col("__before.line").alias("old_line_no"),
    )
