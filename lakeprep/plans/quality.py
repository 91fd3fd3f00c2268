"""Data-quality jobs over the raw user records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.readers import read_int, read_timestamp, utc_instant
from lakeprep.operators import dependencies, drift, monitoring, profiling
from lakeprep.operators.records import DATA_COLUMNS, KEY
from lakeprep.plans.sql_text import read_int as sql_read_int
from lakeprep.plans.sql_text import read_ts
from lakeprep.plans.user_versions import load_drops, user_records
from lakeprep.session import new_work_dir
from lakeprep.sources.io import write_parquet

HOT_KEYS_SQL = """
WITH c AS (SELECT id, count(*) AS n_rows FROM user_records WHERE id IS NOT NULL GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, id) AS INTEGER) AS rank, id, n_rows,
       n_rows / (SELECT count(*) FROM user_records) AS share
FROM c ORDER BY n_rows DESC, id LIMIT 10
"""

# Exact shares of the keys the heavy-hitter report must find, for checking its bounds.
EXACT_HOT_KEY_SHARES_SQL = """
SELECT id, count(*) / (SELECT count(*) FROM user_records) AS share
FROM user_records WHERE id IS NOT NULL GROUP BY id
HAVING count(*) >= 0.009 * (SELECT count(*) FROM user_records)
"""

VERSIONS_PER_KEY_HISTOGRAM_SQL = """
WITH v AS (SELECT id, count(DISTINCT (drop_id, line_no)) AS n_versions
           FROM user_records WHERE id IS NOT NULL GROUP BY id)
SELECT n_versions, count(*) AS n_keys FROM v GROUP BY n_versions
"""

INVALID_KEY_ROWS_SQL = """
SELECT drop_id, line_no, id,
  CASE WHEN id IS NULL THEN 'null'
       WHEN regexp_full_match(id, '\\s*') THEN 'blank'
       WHEN regexp_matches(id, '^\\s|\\s$') THEN 'padded'
       WHEN NOT regexp_full_match(id, '[0-9]+') THEN 'not_digits'
       WHEN length(id) > 1 AND starts_with(id, '0') THEN 'leading_zero' END AS reason
FROM user_records WHERE reason IS NOT NULL
"""

KEY_FORMAT_COLLISIONS_SQL = """
WITH t AS (SELECT id, regexp_replace(id, '^\\s+|\\s+$', '', 'g') AS tid FROM user_records WHERE id IS NOT NULL),
d AS (SELECT id, CASE WHEN ltrim(tid, '0') = '' THEN '0' ELSE ltrim(tid, '0') END AS norm_id
      FROM t WHERE regexp_full_match(tid, '[0-9]+'))
SELECT norm_id, list_sort(list(DISTINCT id)) AS spellings, count(*) AS n_rows
FROM d GROUP BY norm_id HAVING count(DISTINCT id) >= 2
"""

KEYS_WITHOUT_VALID_VERSION_SQL = f"""
SELECT id, count(*) AS n_rows FROM user_records GROUP BY id
HAVING count({read_ts("update_date")}) = 0
"""

_PROFILE_PARTS = []
for _c in ["id", "name", "email", "phone", "address", "age", "create_date", "update_date", "drop_id", "line_no"]:
    _text = _c not in ("drop_id", "line_no")
    _len = f"length({_c})" if _text else "NULL"
    _PROFILE_PARTS.append(
        f"SELECT '{_c}' AS column_name, count(*) AS n_rows, count(*) - count({_c}) AS n_null, "
        f"count(DISTINCT {_c}) AS n_distinct, CAST(min({_len}) AS INTEGER) AS min_length, "
        f"CAST(max({_len}) AS INTEGER) AS max_length FROM user_records"
    )
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_PROFILE_PARTS)

_DOUBLE_SQL = "[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?"
_INFER_PARTS = []
for _c in ["id", "name", "email", "phone", "address", "age", "create_date", "update_date"]:
    _n = f"count({_c})"
    _shares = {
        "int": f"count({sql_read_int(_c)}) / {_n}",
        "bigint": f"count({sql_read_int(_c, 'BIGINT')}) / {_n}",
        "double": f"count(CASE WHEN regexp_full_match(trim({_c}), '{_DOUBLE_SQL}') THEN 1 END) / {_n}",
        "timestamp": f"count({read_ts(_c)}) / {_n}",
    }
    _case_t = " ".join(f"WHEN {_n} > 0 AND {s} >= 0.95 THEN '{t}'" for t, s in _shares.items())
    _case_s = " ".join(f"WHEN {_n} > 0 AND {s} >= 0.95 THEN {s}" for t, s in _shares.items())
    _INFER_PARTS.append(
        f"SELECT '{_c}' AS column_name, CASE {_case_t} ELSE 'string' END AS inferred_type, "
        f"{_n} AS n_values, CAST(CASE {_case_s} ELSE 1.0 END AS DOUBLE) AS share FROM user_records"
    )
INFER_TYPE_MAPPING_SQL = "\nUNION ALL\n".join(_INFER_PARTS)

DROP_MANIFEST_CHECK_SQL = """
WITH a AS (SELECT drop_id, count(*) AS actual_rows FROM user_records GROUP BY drop_id)
SELECT coalesce(d.drop_id, a.drop_id) AS drop_id, d.declared_rows,
       coalesce(a.actual_rows, 0) AS actual_rows,
       CASE WHEN d.drop_id IS NULL THEN 'missing_manifest'
            WHEN d.declared_rows IS NULL THEN 'undeclared'
            WHEN d.declared_rows <> coalesce(a.actual_rows, 0) THEN 'mismatch'
            ELSE 'ok' END AS status
FROM load_drops d FULL OUTER JOIN a ON d.drop_id = a.drop_id
"""

DAILY_INGEST_STATS_SQL = """
WITH d AS (SELECT drop_id, CAST(landed_at AS DATE) AS landing_day, source FROM load_drops),
g AS (SELECT landing_day, source, count(*) AS n_drops FROM d GROUP BY ALL),
r AS (SELECT landing_day, source, count(*) AS n_rows, count(DISTINCT u.id) AS n_distinct_ids,
             count(*) - count(u.id) AS n_null_ids
      FROM user_records u JOIN d USING (drop_id) GROUP BY ALL)
SELECT g.landing_day, g.source, g.n_drops, coalesce(r.n_rows, 0) AS n_rows,
       coalesce(r.n_distinct_ids, 0) AS n_distinct_ids, coalesce(r.n_null_ids, 0) AS n_null_ids
FROM g LEFT JOIN r USING (landing_day, source)
"""

CAST_COLUMN_NULL_ON_ERROR_SQL = f"""
SELECT drop_id, line_no, age AS age_raw, {sql_read_int("age")} AS age FROM user_records
"""

DROP_QUALITY_SUMMARY_SQL = f"""
WITH r AS (
  SELECT drop_id, count(*) AS n_rows, count(*) - count(DISTINCT line_no) AS n_repeated_rows,
         count(*) - count(id) AS n_null_ids,
         count(CASE WHEN id IS NOT NULL AND NOT (regexp_full_match(id, '[0-9]+')
                     AND NOT (length(id) > 1 AND starts_with(id, '0'))) THEN 1 END) AS n_unclean_ids,
         count(*) - count(update_date) AS n_null_update,
         count(CASE WHEN update_date IS NOT NULL AND {read_ts("update_date")} IS NULL THEN 1 END)
           AS n_unreadable_update
  FROM user_records GROUP BY drop_id)
SELECT coalesce(d.drop_id, r.drop_id) AS drop_id, d.landed_at, d.source, d.declared_rows,
       coalesce(r.n_rows, 0) AS n_rows, coalesce(r.n_repeated_rows, 0) AS n_repeated_rows,
       coalesce(r.n_null_ids, 0) AS n_null_ids, coalesce(r.n_unclean_ids, 0) AS n_unclean_ids,
       coalesce(r.n_null_update, 0) AS n_null_update,
       coalesce(r.n_unreadable_update, 0) AS n_unreadable_update
FROM load_drops d FULL OUTER JOIN r ON d.drop_id = r.drop_id
"""

# Exact counterparts of the estimating jobs, for checking their error bounds.
EXACT_DISTINCT_IDS_PER_DROP_SQL = """
SELECT drop_id, CAST(count(DISTINCT id) AS DOUBLE) AS exact_ids FROM user_records GROUP BY drop_id
"""

FRESHNESS_LAGS_SQL = f"""
SELECT d.source, epoch_us(d.landed_at) / 1e6 - epoch_us({read_ts("u.update_date")}) / 1e6 AS lag
FROM user_records u JOIN load_drops d USING (drop_id)
WHERE {read_ts("u.update_date")} IS NOT NULL
"""


def hot_keys(spark: SparkSession, lake_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` user ids with the most rows and their share of all rows."""
    return profiling.top_keys_by_rows(user_records(spark, lake_dir), KEY, n)


def approx_hot_keys(spark: SparkSession, lake_dir: str, min_share: float = 0.01) -> DataFrame:
    """User ids holding at least ``min_share`` of all rows, found in one bounded-memory pass."""
    return profiling.heavy_hitters(user_records(spark, lake_dir), KEY, min_share)


def versions_per_key_histogram(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many user ids have one, two, three or more versions."""
    return profiling.versions_per_key(user_records(spark, lake_dir), KEY, ["drop_id", "line_no"])


def invalid_key_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows whose id is missing or not a clean decimal number, with the reason."""
    return profiling.invalid_keys(user_records(spark, lake_dir), KEY, ["drop_id", "line_no"])


def key_format_collisions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct raw ids that denote the same number."""
    return profiling.numeric_key_collisions(user_records(spark, lake_dir), KEY)


def keys_without_valid_version(spark: SparkSession, lake_dir: str) -> DataFrame:
    """User ids none of whose versions has a readable update time."""
    return profiling.keys_without_readable_time(user_records(spark, lake_dir), KEY, "update_date")


def column_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Nulls, distinct values and text lengths of every raw user column."""
    return profiling.column_profile(user_records(spark, lake_dir))


def infer_type_mapping(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A proposed type per raw user data column: the narrowest most values read as."""
    return profiling.infer_types(user_records(spark, lake_dir), DATA_COLUMNS)


def drop_manifest_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each drop's declared record count against the rows received."""
    return monitoring.manifest_reconciliation(user_records(spark, lake_dir), load_drops(spark, lake_dir))


def daily_ingest_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Drops, rows and distinct users per landing day and sending system."""
    return monitoring.daily_arrivals(user_records(spark, lake_dir), load_drops(spark, lake_dir), KEY)


def approx_distinct_ids_per_drop(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimated distinct user ids per drop."""
    return monitoring.approx_distinct_per_group(user_records(spark, lake_dir), "drop_id", KEY)


def approx_freshness_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Median, p90 and p99 delay between update time and landing, per sending system."""
    return monitoring.freshness_quantiles(user_records(spark, lake_dir), load_drops(spark, lake_dir))


def cast_column_null_on_error(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ``age`` column read as int in place; unreadable values become NULL."""
    rows = user_records(spark, lake_dir)
    return rows.select("drop_id", "line_no", F.col("age").alias("age_raw"), read_int("age").alias("age"))


def drop_quality_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One health line per drop: rows, full repeats, bad keys and unreadable update times
    next to the manifest's landing time, source and declared count."""
    return monitoring.drop_health(user_records(spark, lake_dir), load_drops(spark, lake_dir), KEY, "update_date")


def drop_drift(spark: SparkSession, lake_dir: str, destination: str | None = None) -> DataFrame:
    """How far the values of each drop stray from those of all earlier drops.

    Compared are ages, creation times and the delay from a row's update to its landing.  A small summary per
    drop and measure is written to ``destination``, and only these summaries are compared, so a new drop
    needs no old rows.
    """
    drops = load_drops(spark, lake_dir)
    landed = drops.select("drop_id", F.unix_micros(utc_instant(drops, "landed_at")).alias("landed"))
    measures = {
        "age": read_int("age"),
        "create_date": F.unix_micros(read_timestamp("create_date")),
        "delay": F.col("landed") - F.unix_micros(read_timestamp("update_date")),
    }
    summaries = drift.value_summaries(user_records(spark, lake_dir).join(landed, "drop_id"), "drop_id", measures)
    destination = destination or new_work_dir(spark, "drop-summaries")
    write_parquet(summaries.join(landed, "drop_id"), destination)
    compared = drift.drift_from_earlier(spark.read.parquet(destination), ["landed", "drop_id"])
    return compared.select("drop_id", "measure", "n_values", "n_before", "distance")


def column_dependencies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """User columns that nearly determine others, for choosing keys and finding contradictory records."""
    rows = user_records(spark, lake_dir).dropDuplicates(["drop_id", "line_no"])
    return dependencies.column_dependencies(rows, [c for c in DATA_COLUMNS if c != "update_date"])
