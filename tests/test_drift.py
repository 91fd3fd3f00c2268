"""Drift from small summaries against the exact distance over all values.  Small inputs are made up."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeprep.operators import drift
from lakeprep.plans import quality
from tests.compare import duck
from lakeprep.plans.sql_text import read_int, read_ts

VALUES_SQL = f"""
SELECT drop_id, landed_at, {read_int("age")} AS age, epoch_us({read_ts("create_date")}) AS create_date,
       epoch_us(landed_at) - epoch_us({read_ts("update_date")}) AS delay
FROM user_records JOIN load_drops USING (drop_id)
"""


def exact_distance(own, before):
    values = np.union1d(own, before)
    return np.abs(np.searchsorted(np.sort(own), values, "right") / len(own) - np.searchsorted(np.sort(before), values, "right") / len(before)).max()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_of_drops_within_a_hundredth(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    table = duck(folder).sql(VALUES_SQL).df()
    order = table.groupby("drop_id").landed_at.first().reset_index().sort_values(["landed_at", "drop_id"]).drop_id.tolist()
    expected = {}
    for measure in ("age", "create_date", "delay"):
        seen = np.empty(0)
        for drop in order:
            own = table.loc[table.drop_id == drop, measure].dropna().to_numpy(float)
            if len(own) and len(seen):
                expected[drop, measure] = (len(own), len(seen), exact_distance(own, seen))
            seen = np.concatenate([seen, own])
    found = {(r["drop_id"], r["measure"]): r for r in quality.drop_drift(spark, folder).collect()}
    assert set(found) == set(expected)
    for key, (n_values, n_before, distance) in expected.items():
        assert (found[key]["n_values"], found[key]["n_before"]) == (n_values, n_before)
        assert abs(found[key]["distance"] - distance) <= 0.01


def test_large_groups_with_common_values(spark):
    rows = spark.range(600_000).select((F.col("id") % 3).alias("g"), F.when(F.col("id") % 5 < F.col("id") % 3, 7).otherwise(F.hash("id") % 1000).alias("v"))
    own = rows.toPandas()
    summaries = drift.value_summaries(rows, "g", {"v": F.col("v"), "none": F.lit(None)})
    found = {r["g"]: r["distance"] for r in drift.drift_from_earlier(summaries, ["g"]).collect()}
    assert set(found) == {1, 2}
    for g, distance in found.items():
        assert abs(distance - exact_distance(own.v[own.g == g].to_numpy(), own.v[own.g < g].to_numpy())) <= 0.01
