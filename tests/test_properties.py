"""Property tests on generated rows (all values made up), checked against plain Python."""

import datetime as dt
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from lakeprep.plans import quality, user_versions
from lakeprep.plans.user_versions import current_raw_snapshot
from lakeprep.sources.io import write_parquet
from tests.fixtures import USER_COLUMNS

# Spellings of update_date and the instant each one reads as (None: does not read).
TIMES = {
    "2024-01-01 08:00:00": dt.datetime(2024, 1, 1, 8),
    "2024-1-1 08:00:00": dt.datetime(2024, 1, 1, 8),
    "2024-01-01T08:00:00Z": dt.datetime(2024, 1, 1, 8),
    " 2024-10-01 08:00:00 ": dt.datetime(2024, 10, 1, 8),
    "2024-9-1 08:00:00": dt.datetime(2024, 9, 1, 8),
    "2024-09-01": dt.datetime(2024, 9, 1),
    "2024-09-01 00:00:00.000001": dt.datetime(2024, 9, 1, 0, 0, 0, 1),
    "2024-02-30 00:00:00": None,
    "01/09/2024 08:00": None,
    "n/a": None,
    None: None,
}
IDS = ["1", "01", " 1 ", "2", None, "é", "10"]

row_strategy = st.tuples(st.sampled_from(IDS), st.sampled_from(list(TIMES)), st.text(max_size=3))


def build(spark, raw_rows, copies):
    rows = []
    for n, (key, when, name) in enumerate(raw_rows):
        rows.append((key, name, None, None, None, None, None, when, n % 3, n))
    rows += [rows[i % len(rows)] for i in copies] if rows else []
    schema = ", ".join(f"{c} {'bigint' if c in ('drop_id', 'line_no') else 'string'}" for c in USER_COLUMNS)
    return rows, spark.createDataFrame(rows, schema)


def expected_winners(rows):
    best = {}
    for r in rows:
        rank = (TIMES[r[7]] is not None, TIMES[r[7]] or dt.datetime.min, r[8], r[9])
        if r[0] not in best or rank > best[r[0]][0]:
            best[r[0]] = (rank, r)
    return sorted((v[1] for v in best.values()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw_rows=st.lists(row_strategy, min_size=1, max_size=25), copies=st.lists(st.integers(0, 30), max_size=5))
def test_latest_per_key_matches_python(spark, raw_rows, copies):
    rows, df = build(spark, raw_rows, copies)
    got = sorted(map(tuple, current_raw_snapshot(df.repartition(3)).collect()), key=repr)
    assert got == expected_winners(rows)
    again = sorted(map(tuple, current_raw_snapshot(current_raw_snapshot(df)).collect()), key=repr)
    assert again == got


def test_sql_expressible_jobs_run_no_python(spark):
    lake = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    jobs = [
        user_versions.latest_per_key,
        user_versions.superseded_versions,
        user_versions.late_versions,
        user_versions.snapshot_diff,
        quality.hot_keys,
        quality.column_profile,
        quality.infer_type_mapping,
        quality.daily_ingest_stats,
        quality.drop_quality_summary,
    ]
    for job in jobs:
        plan = job(spark, lake)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
