"""Each job with a SQL statement of its result matches it, over the lake tables."""

import os

import numpy as np
import pytest

from lakeprep.plans import quality, user_versions
from tests.compare import assert_same, duck


def lake(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize(
    "job",
    ["latest_per_key", "superseded_versions", "version_history", "changed_columns", "late_versions", "snapshot_diff", "newest_first", "snapshot_change_feed"],
)
def test_versioned_jobs_on_odd_tables(spark, job):
    folder = lake("odd")
    assert_same(getattr(user_versions, job)(spark, folder), duck(folder), getattr(user_versions, job.upper() + "_SQL"))


def test_distinct_on_key_keeps_every_key_once_with_an_input_row(spark):
    folder = lake("sf0.01")
    out = user_versions.distinct_on_key(spark, folder)
    assert_same(out.select("id"), duck(folder), user_versions.DISTINCT_USER_IDS_SQL)
    assert out.subtract(user_versions.user_records(spark, folder)).count() == 0


def test_approx_distinct_ids_within_five_percent(spark):
    folder = lake("sf0.01")
    exact = {r[0]: r[1] for r in duck(folder).sql(quality.EXACT_DISTINCT_IDS_PER_DROP_SQL).fetchall()}
    approx = {r["drop_id"]: r["approx_ids"] for r in quality.approx_distinct_ids_per_drop(spark, folder).collect()}
    assert set(approx) == set(exact)
    within = [abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact]
    assert sum(within) >= 0.95 * len(within)
    assert all(approx[d] == 0 for d in exact if exact[d] == 0)


def test_freshness_quantiles_within_rank_error(spark):
    folder = lake("sf0.01")
    lags = duck(folder).sql(quality.FRESHNESS_LAGS_SQL).df()
    out = {r["source"]: r for r in quality.approx_freshness_quantiles(spark, folder).collect()}
    assert set(out) == set(lags["source"])
    for source, group in lags.groupby("source"):
        values = np.sort(group["lag"].to_numpy())
        n = len(values)
        assert out[source]["n_rows"] == n

        def exact(q):
            return values[max(int(np.ceil(q * n)) - 1, 0)]

        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            low, high = exact(max(q - 0.01, 0)), exact(min(q + 0.01, 1))
            assert low - 1e-6 <= out[source][name] <= high + 1e-6, (source, name)


def test_approx_hot_keys_within_bounds(spark):
    for name in ("sf0.01", "odd"):
        folder = lake(name)
        exact = {r[0]: r[1] for r in duck(folder).sql(quality.EXACT_HOT_KEY_SHARES_SQL).fetchall()}
        got = {r["id"]: r["approx_share"] for r in quality.approx_hot_keys(spark, folder).collect()}
        assert {k for k, v in exact.items() if v >= 0.01} <= set(got)
        assert all(exact.get(k, 0) >= 0.009 for k in got)
        assert all(abs(got[k] - exact[k]) <= 0.001 for k in got)
