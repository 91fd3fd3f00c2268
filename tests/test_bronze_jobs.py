"""The raw-file jobs against a brute-force reading of the same files in plain Python."""

import csv
import io
import os
import uuid

import pyarrow.parquet as pq
import pytest

from lakeprep.plans import bronze
from lakeprep.session import shared_root

EXPECTED = ["id", "name", "email", "phone", "address", "age", "create_date", "update_date"]


def files_of(lake):
    table = pq.read_table(os.path.join(lake, "load_files.parquet"), columns=["file_id", "content"])
    return list(zip(table.column("file_id").to_pylist(), table.column("content").to_pylist()))


def parse(content):
    text = content[1:] if content.startswith("\ufeff") else content
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return (rows[0], rows[1:]) if rows else ([], [])


def brute_bronze(lake, columns=EXPECTED, accept=lambda header, records: True):
    out = []
    for file_id, content in files_of(lake):
        header, records = parse(content)
        if not accept(header, records):
            continue
        for no, rec in enumerate(records, start=1):
            values = []
            for c in columns:
                v = rec[header.index(c)] if c in header and header.index(c) < len(rec) else None
                values.append(v if v != "" else None)
            out.append((file_id, no, *values))
    return sorted(out, key=repr)


@pytest.fixture(params=["sf0.01", "odd"])
def lake(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_raw_to_bronze(spark, lake):
    assert rows_of(bronze.raw_to_bronze(spark, lake)) == brute_bronze(lake)


def test_raw_to_bronze_strict(spark, lake):
    def accept(header, records):
        return header == EXPECTED and all(len(r) == len(EXPECTED) for r in records)

    assert rows_of(bronze.raw_to_bronze_strict(spark, lake)) == brute_bronze(lake, accept=accept)


def test_raw_to_bronze_schema_merge(spark, lake):
    extras = []
    for _, content in sorted(files_of(lake)):
        for name in parse(content)[0]:
            if name not in EXPECTED and name not in extras:
                extras.append(name)
    out = bronze.raw_to_bronze_schema_merge(spark, lake)
    assert out.columns == ["file_id", "record_no", *EXPECTED, *extras]
    assert rows_of(out) == brute_bronze(lake, EXPECTED + extras)


def test_csv_malformed_records(spark, lake):
    want = sorted(
        (file_id, no, len(rec), len(header))
        for file_id, content in files_of(lake)
        for header, records in [parse(content)]
        for no, rec in enumerate(records, start=1)
        if len(rec) != len(header)
    )
    assert sorted(map(tuple, bronze.csv_malformed_records(spark, lake).collect())) == want


def test_csv_file_audit(spark, lake):
    got = {r["file_id"]: r for r in bronze.csv_file_audit(spark, lake).collect()}
    for file_id, content in files_of(lake):
        header, records = parse(content)
        r = got[file_id]
        assert r["header"] == header
        assert r["missing_columns"] == [c for c in EXPECTED if c not in header]
        assert r["extra_columns"] == [c for c in header if c not in EXPECTED]
        assert r["reordered"] == ([c for c in header if c in EXPECTED] != [c for c in EXPECTED if c in header])
        assert r["n_records"] == len(records)
        assert r["n_short"] == sum(len(x) < len(header) for x in records)
        assert r["n_long"] == sum(len(x) > len(header) for x in records)
        assert r["has_bom"] == content.startswith("\ufeff")
        first_line = content.lstrip("\ufeff").split("\n", 1)[0]
        assert r["crlf"] == ("\n" in content and first_line.endswith("\r"))


def test_schema_merge_keeps_earlier_files_readable(spark):
    lake = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    destination = f"{shared_root(spark)}/tests/merged-{uuid.uuid4().hex}"
    # Earlier bronze files, written before any file carried an extra column (made up).
    earlier = spark.createDataFrame(
        [(1, 1, "7", "Old", None, None, None, None, None, None)],
        "file_id bigint, record_no bigint, " + ", ".join(f"{c} string" for c in EXPECTED),
    )
    earlier.write.parquet(destination)
    out = bronze.raw_to_bronze_schema_merge(spark, lake, destination=destination)
    assert "country" in out.columns
    old = out.filter("file_id = 1 and record_no = 1").collect()
    assert [(r["id"], r["name"], r["country"]) for r in old] == [("7", "Old", None)]
    assert out.count() == len(brute_bronze(lake)) + 1
