"""Mapping-document and end-to-end jobs against brute-force Python over the lake tables."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from lakeprep.plans import bronze
from tests.test_bronze_jobs import brute_bronze
from tests.test_reader_properties import python_int, python_timestamp

USER_COLUMNS = ["id", "name", "email", "phone", "address", "age", "create_date", "update_date", "drop_id", "line_no"]
PRIMITIVE = re.compile(
    r"(boolean|tinyint|byte|smallint|short|int|integer|bigint|long|float|real|double|string|date|timestamp|"
    r"timestamp_ntz|timestamp_ltz|binary|(decimal|dec|numeric)(\(\s*[0-9]+\s*(,\s*[0-9]+\s*)?\))?)"
)
NESTED = re.compile(r"(array|map|struct)\s*<.*>")
SYNONYMS = {"integer": "int", "long": "bigint", "short": "smallint", "byte": "tinyint", "real": "float", "timestamp_ltz": "timestamp"}


@pytest.fixture(params=["sf0.01", "odd"])
def lake(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def docs_of(lake):
    return pq.read_table(os.path.join(lake, "type_mappings.parquet")).to_pylist()


def classify(doc):
    if doc is None:
        return "missing", None
    try:
        pairs = json.loads(doc, object_pairs_hook=lambda p: ("obj", p))
    except ValueError:
        return "malformed", None
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return "not_object", None
    pairs = pairs[1]
    names = [k for k, _ in pairs]
    if len(set(names)) != len(names):
        return "duplicate_column", None
    if any(n not in USER_COLUMNS for n in names):
        return "unknown_column", None
    types = [v.strip().lower() if isinstance(v, str) else None for _, v in pairs]
    if any(t is None or not (PRIMITIVE.fullmatch(t) or NESTED.fullmatch(t)) for t in types):
        return "unknown_type", None
    if any(NESTED.fullmatch(t) for t in types):
        return "not_castable", None
    return "ok", pairs


def canonical(t):
    t = re.sub(r"\s+", "", t.lower())
    base = re.match(r"[a-z_]+", t).group(0)
    base = SYNONYMS.get(base, base)
    if base in ("decimal", "dec", "numeric"):
        nums = re.findall(r"[0-9]+", t)
        return f"decimal({nums[0] if nums else 10},{nums[1] if len(nums) > 1 else 0})"
    return base


def test_csv_to_typed_snapshot(spark, lake):
    rows = brute_bronze(lake)
    best = {}
    for r in rows:
        ts = python_timestamp(r[9])
        rank = (ts is not None, ts or dt.datetime.min, r[0], r[1])
        if r[2] not in best or rank > best[r[2]][0]:
            best[r[2]] = (rank, r)
    want = sorted(
        (
            (r[2], r[3], r[4], r[5], r[6], python_int(r[7]), python_timestamp(r[8]), python_timestamp(r[9]), r[0], r[1])
            for _, r in best.values()
        ),
        key=repr,
    )
    out = bronze.csv_to_typed_snapshot(spark, lake)
    got = sorted(
        (tuple(x if not isinstance(x, dt.datetime) else x.replace(tzinfo=None) for x in row) for row in out.collect()),
        key=repr,
    )
    assert got == want
