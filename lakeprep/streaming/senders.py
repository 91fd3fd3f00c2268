"""Alerts for sending systems that fall silent, raised while drops stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeprep.functions.readers import utc_instant
from lakeprep.streaming.jobs import parquet_stream, run_stream, stored_rows

DROP_SCHEMA = "drop_id bigint, file_name string, landed_at timestamp, source string, declared_rows bigint"
ALERT_SCHEMA = "drop_id bigint, source string, landed_at timestamp, due_at timestamp"
#: Per source: its last drop, with times in microseconds, its first landing and number of drops.
STATE_SCHEMA = "source string, drop_id bigint, landed bigint, first_landed bigint, n_drops bigint, alerted boolean"

SILENT_SENDERS_SQL = """
WITH d AS (
  SELECT *, epoch_us(landed_at) AS t, epoch_us(min(landed_at) OVER (PARTITION BY source)) AS t0,
         row_number() OVER w AS n, lead(epoch_us(landed_at)) OVER w AS next_t, max(epoch_us(landed_at)) OVER () AS clock
  FROM load_drops WINDOW w AS (PARTITION BY source ORDER BY landed_at, drop_id)),
a AS (SELECT *, t + 2 * (t - t0) // (n - 1) AS due FROM d WHERE n > 1)
SELECT drop_id, source, landed_at, make_timestamp(due) AS due_at FROM a WHERE coalesce(next_t, clock) > due
"""


def judged_drops(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """The last known drop of each source and those that arrived, with ``due`` and whether it has passed.

    A drop's ``due`` is its landing plus twice the source's mean interval so far.  It passes when the next
    drop of the source lands later, or, as long as there is none, when any drop lands later."""
    fresh = arrived.select("source", "drop_id", "landed", F.lit(None).alias("first_landed"), F.lit(None).alias("n_drops"), F.lit(False).alias("alerted"))
    drops = known.unionByName(fresh)
    in_order = Window.partitionBy("source").orderBy("landed", "drop_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    counted = drops.select(
        "source",
        "drop_id",
        "landed",
        F.min(F.coalesce("first_landed", "landed")).over(so_far).alias("first_landed"),
        F.sum(F.coalesce("n_drops", F.lit(1))).over(so_far).alias("n_drops"),
        "alerted",
        F.lead("landed").over(in_order).alias("next_landed"),
    )
    interval = F.expr("2 * (landed - first_landed) div (n_drops - 1)")
    clock = F.lit(drops.agg(F.max("landed")).first()[0]).cast("long")
    timed = counted.withColumn("due", F.when(F.col("n_drops") > 1, F.col("landed") + interval))
    return timed.withColumn("passed", F.coalesce(F.coalesce("next_landed", clock) > F.col("due"), F.lit(False)))


def silent_senders(
    spark: SparkSession, source_dir: str, alerts_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Append an alert when a source stays silent for twice its usual interval.

    Manifest rows of drops (``drop_id``, ``landed_at``, ``source``) arrive as Parquet files below
    ``source_dir`` in landing order.  An alert names the last drop before the silence and is raised in the
    micro-batch that brings any later drop, without waiting for the source's next one.  How the drops are
    cut into micro-batches changes nothing.

    Beside the checkpoint, ``senders`` keeps one row per source, written anew with each micro-batch, so
    that a batch reads no more than the last state.  A replayed batch starts from the state before it, and
    raises no alert twice.
    """
    states_dir = f"{checkpoint_dir}/senders"

    def judge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Copies of a state's rows come from a replayed batch.
        known = stored_rows(session, f"{states_dir}/batch={batch_id - 1}", STATE_SCHEMA).distinct()
        arrived = batch.select("drop_id", "source", F.unix_micros(utc_instant(batch, "landed_at")).alias("landed"))
        judged = judged_drops(known, arrived).checkpoint(eager=True)
        alerts = judged.where("passed and not alerted").select("drop_id", "source", *(F.timestamp_micros(c).alias(n) for c, n in (("landed", "landed_at"), ("due", "due_at"))))
        raised = stored_rows(session, alerts_dir, ALERT_SCHEMA).select("drop_id")
        alerts.join(raised, "drop_id", "left_anti").write.mode("append").parquet(alerts_dir)
        last = judged.where("next_landed is null").withColumn("alerted", F.col("alerted") | F.col("passed"))
        last.select("source", "drop_id", "landed", "first_landed", "n_drops", "alerted").write.mode("append").parquet(f"{states_dir}/batch={batch_id}")

    stream = parquet_stream(spark, DROP_SCHEMA, source_dir, files_per_trigger)
    running = run_stream(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(judge), trigger)
    return running if running is not None else stored_rows(spark, alerts_dir, ALERT_SCHEMA)
