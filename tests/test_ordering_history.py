import collections
import os
import random
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeprep.operators import history, ordering


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Small partitions stay apart, so that runs of one key cross them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.fixture
def summer_time_zone():
    """Python reads local times in a zone where an hour repeats each autumn."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_sorted_rows_span_partitions(spark):
    df, _ = made_up_versions(spark)
    assert df.orderBy("id", "ts").select(F.spark_partition_id()).distinct().count() > 1


def test_times_in_a_repeated_hour_survive_partition_borders(spark, summer_time_zone):
    # Made-up versions of one key, a minute apart, around the end of summer time in 2024.
    start = 1_730_606_400
    df = spark.range(600).selectExpr(
        "'a' as id", f"timestamp_seconds({start} + id * 60) as ts", f"timestamp_seconds({start} + id * 60) as landed_at", "id as line_no"
    )
    spans = history.validity_history(df, "id", "ts", ["line_no"])
    assert spans.where("unix_micros(valid_to) - unix_micros(valid_from) != 60000000").count() == 0
    assert spans.where("valid_to is null").count() == 1
    late = df.withColumn("ts", F.expr("ts - make_dt_interval(0, 0, 2 * line_no % 7)"))
    newest = {}
    rows = sorted(late.selectExpr("line_no", "unix_micros(ts)").collect())
    best = None
    for line, moment in rows:
        if best is not None and moment < best:
            newest[line] = best
        best = moment if best is None else max(best, moment)
    found = history.late_arrivals(late, "id", "ts", "landed_at").selectExpr("line_no", "unix_micros(newer_ts)").collect()
    assert {r[0]: r[1] for r in found} == newest


def made_up_versions(spark, n=3000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(200)}"
        rows.append((key, rng.randrange(50), rng.randrange(4), i, rng.choice(["a", "b", None])))
    return spark.createDataFrame(rows, "id string, ts int, drop_id int, line_no int, name string"), rows


def test_with_position_numbers_rows_densely(spark):
    df, rows = made_up_versions(spark)
    copies = df.unionByName(df.filter("line_no % 7 = 0"))
    out = ordering.with_position(copies.repartition(6), [F.col("ts").desc(), F.col("line_no").asc()]).collect()
    assert sorted(r["position"] for r in out) == list(range(1, len(out) + 1))
    ordered = sorted(out, key=lambda r: r["position"])
    keys = [(-r["ts"], r["line_no"]) for r in ordered]
    assert keys == sorted(keys)


def test_sequence_versions_against_pandas(spark):
    df, rows = made_up_versions(spark)
    out = history.sequence_versions(
        df.repartition(5), "id", ["ts", "drop_id", "line_no"], carry_next=["ts"], carry_prev=["name"]
    ).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "ts", "drop_id", "line_no", "name"]).sort_values(["id", "ts", "drop_id", "line_no"])
    pdf["version_no"] = pdf.groupby("id").cumcount() + 1
    pdf["next_ts"] = pdf.groupby("id")["ts"].shift(-1)
    pdf["prev_name"] = pdf.groupby("id")["name"].shift(1)
    got = out.sort_values(["id", "version_no"]).reset_index(drop=True)
    want = pdf.reset_index(drop=True)
    assert list(got["version_no"]) == list(want["version_no"])
    assert list(got["line_no"]) == list(want["line_no"])
    assert [None if pd.isna(x) else int(x) for x in got["next_ts"]] == [None if pd.isna(x) else int(x) for x in want["next_ts"]]
    assert [None if pd.isna(x) else x for x in got["prev_name"]] == [None if pd.isna(x) else x for x in want["prev_name"]]


def test_preview_is_a_top_k(spark):
    df, rows = made_up_versions(spark)
    top = ordering.preview(df, [F.col("ts").desc(), F.col("line_no").desc()], 20).collect()
    want = sorted(rows, key=lambda r: (-r[1], -r[3]))[:20]
    assert [r["line_no"] for r in top] == [w[3] for w in want]
    assert [r["position"] for r in top] == list(range(1, 21))
    plan = ordering.preview(df, [F.col("ts").desc()], 20)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_late_arrivals(spark):
    rows = spark.createDataFrame(
        [
            ("a", 10, "2024-01-01 00:00:00", 1, 1),
            ("a", 5, "2024-01-02 00:00:00", 2, 1),
            ("a", 7, "2024-01-02 00:00:00", 3, 1),
            ("a", 8, "2024-01-03 00:00:00", 4, 1),
            ("b", 1, "2024-01-01 00:00:00", 1, 2),
            ("b", 9, "2024-01-01 00:00:00", 1, 3),
        ],
        "id string, ts int, landed_at string, drop_id int, line_no int",
    ).withColumn("landed_at", F.to_timestamp("landed_at"))
    out = history.late_arrivals(rows, "id", "ts", "landed_at").collect()
    assert sorted((r["drop_id"], r["ts"], r["newer_ts"]) for r in out) == [(2, 5, 10), (3, 7, 10), (4, 8, 10)]


def test_sequence_versions_when_one_key_fills_whole_partitions(spark):
    rows = [("hot", i % 97, 0, i, str(i % 5)) for i in range(4000)] + [(f"k{i}", i, 0, i, None) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, ts int, drop_id int, line_no int, name string")
    out = history.sequence_versions(df, "id", ["ts", "drop_id", "line_no"], carry_next=["ts"], carry_prev=["name"])
    hot = out.filter("id = 'hot'").orderBy("version_no").collect()
    assert [r["version_no"] for r in hot] == list(range(1, 4001))
    expected = sorted(rows[:4000], key=lambda r: (r[1], r[3]))
    assert [r["line_no"] for r in hot] == [e[3] for e in expected]
    assert [r["prev_name"] for r in hot] == [None] + [e[4] for e in expected[:-1]]
    assert [r["next_ts"] for r in hot] == [e[1] for e in expected[1:]] + [None]


def test_running_max_before_when_one_key_spans_partitions(spark):
    rng = random.Random(11)
    rows = [("hot", i, rng.randrange(1000)) for i in range(3000)] + [(f"k{i % 40}", i, rng.randrange(1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "id string, t long, v long")
    out = {(r["id"], r["t"]): r["prior"] for r in history.running_max_before(df, "id", "t", "v", "prior").collect()}
    best: dict = {}
    for key, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        assert out[(key, t)] == best.get(key)
        best[key] = v if best.get(key) is None else max(best[key], v)


def test_superseded_rows_across_partitions(spark):
    """One key and the rows without a key each fill several partitions; some rows are full copies."""
    rng = random.Random(11)
    rows = [(rng.choice(["a"] * 6 + [None] * 4 + ["b", "c", "d", ""]), rng.randrange(900), rng.randrange(3)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "id string, ts int, line_no int").repartition(5)
    order = [F.col("ts").desc(), F.col("line_no").desc()]
    found = history.superseded_rows(df, "id", order, ["id", "ts", "line_no"]).collect()
    winners = {}
    for key, *version in rows:
        winners[key] = max(winners.get(key, version), version)
    expected = collections.Counter((k, ts, n, k, *winners[k]) for k, ts, n in rows)
    expected.subtract((k, *w, k, *w) for k, w in winners.items())
    assert collections.Counter(map(tuple, found)) == +expected


def test_no_superseded_rows_in_an_empty_table(spark):
    empty = spark.createDataFrame([], "id string, ts int")
    assert history.superseded_rows(empty, "id", [F.col("ts").desc()], ["id", "ts"]).count() == 0
