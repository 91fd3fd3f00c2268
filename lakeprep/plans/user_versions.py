"""Jobs over the versioned user records: current snapshot, history, duplicates, ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators import dedup, history, ordering
from lakeprep.operators.records import (
    DATA_COLUMNS,
    KEY,
    USER_COLUMNS,
    VERSION_TS,
    newest_first_order,
    with_version_ts,
)
from lakeprep.plans.sql_text import USER_COLUMNS_SQL, read_ts
from lakeprep.session import new_work_dir
from lakeprep.sources.io import read_table, write_parquet

# Moments of the point-in-time snapshots.
AS_OF_MOMENT = "2024-07-01 00:00:00"
DIFF_FROM = "2024-07-01 00:00:00"
DIFF_TO = "2025-01-01 00:00:00"


_TS = read_ts("update_date")

LATEST_PER_KEY_SQL = f"""
SELECT {USER_COLUMNS_SQL} FROM user_records
QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY {_TS} DESC NULLS LAST, drop_id DESC, line_no DESC) = 1
"""

# The keys distinct_on_key keeps (which row survives per key is open).
DISTINCT_USER_IDS_SQL = "SELECT DISTINCT id FROM user_records"

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT drop_id, line_no, id, name, email, phone, address, age, create_date, update_date,
       count(*) AS n_copies
FROM user_records GROUP BY ALL HAVING count(*) > 1
"""

DROP_EXACT_DUPLICATES_SQL = f"SELECT DISTINCT {USER_COLUMNS_SQL} FROM user_records"

RESENT_RECORDS_SQL = """
SELECT id, name, email, phone, address, age, create_date, update_date,
       count(DISTINCT drop_id) AS n_drops, count(*) AS n_rows,
       min(drop_id) AS first_drop_id, max(drop_id) AS last_drop_id
FROM user_records GROUP BY ALL HAVING count(DISTINCT drop_id) >= 2
"""

SUPERSEDED_VERSIONS_SQL = f"""
WITH ranked AS (
  SELECT drop_id, line_no, id,
         row_number() OVER w AS rn,
         first_value(drop_id) OVER w AS winner_drop_id,
         first_value(line_no) OVER w AS winner_line_no
  FROM user_records
  WINDOW w AS (PARTITION BY id ORDER BY {_TS} DESC NULLS LAST, drop_id DESC, line_no DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT drop_id, line_no, id, winner_drop_id, winner_line_no FROM ranked WHERE rn > 1
"""

_VERSIONS_SQL = f"""
  SELECT DISTINCT id, {_TS} AS ts, drop_id, line_no, name, email, phone, address, age,
         create_date, update_date
  FROM user_records WHERE id IS NOT NULL AND {_TS} IS NOT NULL
"""

VERSION_HISTORY_SQL = f"""
WITH v AS ({_VERSIONS_SQL})
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version_no, drop_id, line_no,
       ts AS valid_from, lead(ts) OVER w AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY ts, drop_id, line_no)
"""

CHANGED_COLUMNS_SQL = f"""
WITH v AS ({_VERSIONS_SQL}),
s AS (
  SELECT *, row_number() OVER w AS version_no,
    lag(name) OVER w AS p_name, lag(email) OVER w AS p_email, lag(phone) OVER w AS p_phone,
    lag(address) OVER w AS p_address, lag(age) OVER w AS p_age,
    lag(create_date) OVER w AS p_create_date, lag(update_date) OVER w AS p_update_date
  FROM v WINDOW w AS (PARTITION BY id ORDER BY ts, drop_id, line_no))
SELECT id, CAST(version_no AS INTEGER) AS version_no,
  list_filter([
    CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END,
    CASE WHEN email IS DISTINCT FROM p_email THEN 'email' END,
    CASE WHEN phone IS DISTINCT FROM p_phone THEN 'phone' END,
    CASE WHEN address IS DISTINCT FROM p_address THEN 'address' END,
    CASE WHEN age IS DISTINCT FROM p_age THEN 'age' END,
    CASE WHEN create_date IS DISTINCT FROM p_create_date THEN 'create_date' END,
    CASE WHEN update_date IS DISTINCT FROM p_update_date THEN 'update_date' END], lambda x: x IS NOT NULL)
  AS changed
FROM s WHERE version_no > 1
"""

LATE_VERSIONS_SQL = f"""
WITH r AS (
  SELECT u.drop_id, u.line_no, u.id, {read_ts("u.update_date")} AS ts, d.landed_at
  FROM user_records u JOIN load_drops d USING (drop_id)
  WHERE u.id IS NOT NULL AND {read_ts("u.update_date")} IS NOT NULL),
l AS (
  SELECT a.drop_id, a.line_no, a.id, a.ts AS update_ts, max(b.ts) AS newer_ts
  FROM r a JOIN r b ON a.id = b.id AND b.landed_at < a.landed_at AND b.ts > a.ts
  GROUP BY ALL)
SELECT DISTINCT drop_id, line_no, id, update_ts, newer_ts FROM l
"""


def _as_of_sql(moment: str) -> str:
    return f"""
  SELECT {USER_COLUMNS_SQL} FROM user_records
  WHERE drop_id IN (SELECT drop_id FROM load_drops WHERE landed_at <= TIMESTAMP '{moment}')
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY {_TS} DESC NULLS LAST, drop_id DESC, line_no DESC) = 1
"""


AS_OF_SNAPSHOT_SQL = _as_of_sql(AS_OF_MOMENT)

SNAPSHOT_DIFF_SQL = f"""
WITH o AS ({_as_of_sql(DIFF_FROM)}), n AS ({_as_of_sql(DIFF_TO)})
SELECT n.id, CASE WHEN o.drop_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.drop_id AS old_drop_id, o.line_no AS old_line_no,
       n.drop_id AS new_drop_id, n.line_no AS new_line_no
FROM n LEFT JOIN o ON n.id IS NOT DISTINCT FROM o.id
WHERE o.drop_id IS NULL
   OR (n.id, n.name, n.email, n.phone, n.address, n.age, n.create_date, n.update_date)
      IS DISTINCT FROM (o.id, o.name, o.email, o.phone, o.address, o.age, o.create_date, o.update_date)
"""

# The state after each drop, ranked anew for every drop of an id.
SNAPSHOT_CHANGE_FEED_SQL = f"""
WITH d AS (
  SELECT drop_id, row_number() OVER (ORDER BY landed_at NULLS LAST, drop_id) AS landing
  FROM (SELECT DISTINCT drop_id FROM user_records) LEFT JOIN load_drops USING (drop_id)),
r AS (SELECT DISTINCT u.*, {_TS} AS ts, landing FROM user_records u JOIN d USING (drop_id)),
s AS (
  SELECT r.*, n.landing AS state FROM (SELECT DISTINCT id, landing FROM r) n
  JOIN r ON r.id IS NOT DISTINCT FROM n.id AND r.landing <= n.landing
  QUALIFY row_number() OVER (PARTITION BY n.id, n.landing ORDER BY ts DESC NULLS LAST, drop_id DESC, line_no DESC) = 1),
c AS (
  SELECT *, lag(drop_id) OVER w AS old_drop_id, lag(line_no) OVER w AS old_line_no
  FROM s WINDOW w AS (PARTITION BY id ORDER BY state))
SELECT drop_id, line_no, CASE WHEN old_drop_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       id, name, email, phone, address, age, create_date, update_date, old_drop_id, old_line_no
FROM c WHERE (drop_id, line_no) IS DISTINCT FROM (old_drop_id, old_line_no)
"""

NEWEST_FIRST_SQL = f"""
SELECT row_number() OVER (ORDER BY {_TS} DESC NULLS LAST, drop_id DESC, line_no DESC) AS position,
       {USER_COLUMNS_SQL}
FROM user_records
"""

PREVIEW_NEWEST_SQL = NEWEST_FIRST_SQL + " ORDER BY position LIMIT 20"


def user_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "user_records").select(*USER_COLUMNS)


def load_drops(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "load_drops")


def current_raw_snapshot(rows: DataFrame) -> DataFrame:
    """Latest version per id as read (NULL ids one key), all values left as strings."""
    return dedup.latest_per_key(with_version_ts(rows), [KEY], newest_first_order()).select(*USER_COLUMNS)


def latest_per_key(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The whole most recent row per user id; versions compared as time, not text."""
    return current_raw_snapshot(user_records(spark, lake_dir))


def distinct_on_key(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One arbitrary whole row per user id."""
    return dedup.distinct_on(user_records(spark, lake_dir), [KEY])


def exact_duplicate_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows delivered more than once in full, with the number of copies."""
    rows = user_records(spark, lake_dir).select("drop_id", "line_no", *DATA_COLUMNS)
    return dedup.exact_duplicate_rows(rows)


def drop_exact_duplicates(spark: SparkSession, lake_dir: str, destination: str | None = None) -> DataFrame:
    """Each distinct user row once, written as Parquet and read back."""
    destination = destination or new_work_dir(spark, "users-deduplicated")
    write_parquet(dedup.drop_exact_duplicates(user_records(spark, lake_dir)), destination)
    return spark.read.parquet(destination).select(*USER_COLUMNS)


def resent_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Identical user content shipped in two or more drops."""
    return dedup.resent_content(user_records(spark, lake_dir), DATA_COLUMNS)


def superseded_versions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every row the latest-per-key rule discards, with the row that replaced it."""
    rows = with_version_ts(user_records(spark, lake_dir))
    out = history.superseded_rows(rows, KEY, newest_first_order(), ["drop_id", "line_no", KEY])
    return out.select("drop_id", "line_no", KEY, "winner_drop_id", "winner_line_no")


def _dated_versions(spark: SparkSession, lake_dir: str, extra: list[str]) -> DataFrame:
    rows = with_version_ts(user_records(spark, lake_dir))
    # Rows sharing (drop_id, line_no) are full copies, so a distinct over the selected
    # columns keeps each version once (a hash aggregate, no sort).
    return (
        rows.filter(F.col(KEY).isNotNull() & F.col(VERSION_TS).isNotNull())
        .select(KEY, VERSION_TS, "drop_id", "line_no", *extra)
        .distinct()
    )


def version_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each dated user version with the span during which it was current."""
    versions = _dated_versions(spark, lake_dir, [])
    return history.validity_history(versions, KEY, VERSION_TS, ["drop_id", "line_no"])


def changed_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per version after a user's first, the data columns that changed."""
    compare = [c for c in DATA_COLUMNS if c != KEY]
    versions = _dated_versions(spark, lake_dir, compare)
    return history.changed_columns(versions, KEY, [VERSION_TS, "drop_id", "line_no"], compare)


def late_versions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Versions that arrived after a newer version of the same user had landed."""
    rows = with_version_ts(user_records(spark, lake_dir)).filter(
        F.col(KEY).isNotNull() & F.col(VERSION_TS).isNotNull()
    )
    landed = rows.join(load_drops(spark, lake_dir).select("drop_id", "landed_at"), "drop_id")
    late = history.late_arrivals(landed, KEY, VERSION_TS, "landed_at")
    # Rows sharing (drop_id, line_no) are full copies, so their alerts are identical;
    # a plain distinct (hash aggregate on all columns) keeps one.
    return late.select("drop_id", "line_no", KEY, F.col(VERSION_TS).alias("update_ts"), "newer_ts").distinct()


def as_of_snapshot(spark: SparkSession, lake_dir: str, moment: str = AS_OF_MOMENT) -> DataFrame:
    """The latest-per-user snapshot as it stood at ``moment``."""
    rows = with_version_ts(user_records(spark, lake_dir))
    snap = history.snapshot_as_of(rows, load_drops(spark, lake_dir), moment, [KEY], newest_first_order())
    return snap.select(*USER_COLUMNS)


def snapshot_diff(spark: SparkSession, lake_dir: str, t1: str = DIFF_FROM, t2: str = DIFF_TO) -> DataFrame:
    """Users added or changed between the snapshots at ``t1`` and ``t2``."""
    old = as_of_snapshot(spark, lake_dir, t1)
    new = as_of_snapshot(spark, lake_dir, t2)
    return history.snapshot_changes(old, new, [KEY], DATA_COLUMNS)


def newest_first(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All user rows, newest first, numbered by their place in that order."""
    rows = with_version_ts(user_records(spark, lake_dir))
    return ordering.newest_first(rows, newest_first_order()).select("position", *USER_COLUMNS)


def preview_newest(spark: SparkSession, lake_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` newest user rows as a small numbered table."""
    rows = with_version_ts(user_records(spark, lake_dir))
    return ordering.preview(rows, newest_first_order(), n).select("position", *USER_COLUMNS)


def snapshot_change_feed(spark: SparkSession, lake_dir: str, destination: str | None = None) -> DataFrame:
    """What each drop changed in the latest-per-user snapshot, for copies that follow drop by drop.

    The changes are written to ``destination``, a folder per drop, and read back: a reader that filters on
    ``drop_id`` opens the files of these drops only.
    """
    rows = with_version_ts(user_records(spark, lake_dir))
    changes = history.snapshot_changes_by_drop(rows, load_drops(spark, lake_dir), KEY, VERSION_TS).drop(VERSION_TS)
    destination = destination or new_work_dir(spark, "users-changes")
    # Rows of a drop go together, or each task would write a file for every drop; a very large drop is split.
    write_parquet(changes.hint("rebalance", "drop_id"), destination, partition_by=["drop_id"])
    stored = spark.read.parquet(destination).withColumn("drop_id", F.col("drop_id").cast("long"))
    return stored.select("drop_id", "line_no", "change", *DATA_COLUMNS, "old_drop_id", "old_line_no")
