"""From CSV drops and a mapping file to a typed snapshot, and strict snapshots of a small made-up lake."""

import json
import os
import uuid

import pytest
from lakeprep.plans import bronze
from lakeprep.session import shared_root
from tests.fixtures import USER_COLUMNS

MAPPING = {"age": "int", "update_date": "timestamp"}
UNREADABLE_WINNERS = {"5": ["age", "update_date"], " 6 ": ["age", "update_date"]}


def folder(spark, name):
    return f"{shared_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def land(path, **texts):
    path = path.removeprefix("file:")
    os.makedirs(path)
    for name, text in texts.items():
        with open(os.path.join(path, name.replace("_", ".")), "w", encoding="utf-8", newline="") as handle:
            handle.write(text)


def lake_of(spark, rows):
    lake = folder(spark, "lake")
    rows.write.parquet(f"{lake}/user_records.parquet")
    docs = [(1, "bronze.users", 1, json.dumps(MAPPING))]
    spark.createDataFrame(docs, "mapping_id bigint, target string, version int, doc string").write.parquet(f"{lake}/type_mappings.parquet")
    return lake


def as_rows(df):
    return sorted(map(tuple, df.select(*USER_COLUMNS).collect()), key=repr)


def test_snapshot_from_files(spark):
    raw, header = folder(spark, "raw"), ",".join(USER_COLUMNS)
    land(
        f"{raw}/drops",
        first_csv=f'{header}\n1,"Reis, J",,,"Road 1\r\nFlat ""2\\""",7,,2024-9-1,1,9\n,Old,,,,1,,2024-01-01,1,10\n',
        second_csv=f"{header}\n1,Reis,,,,x,,2024-08-01,2,1\n,New,,,,x,,2024-01-01,2,2\n",
    )
    land(f"{raw}/mapping", types_json=json.dumps(MAPPING, indent=2))
    out = bronze.typed_snapshot_from_files(spark, f"{raw}/drops", f"{raw}/mapping/types.json", f"{raw}/bronze", f"{raw}/users")
    got = {r["id"]: (r["name"], r["address"], r["age"], str(r["update_date"]), r["drop_id"], r["line_no"]) for r in out.collect()}
    assert got == {
        "1": ("Reis, J", 'Road 1\r\nFlat "2\\"', 7, "2024-09-01 00:00:00", 1, 9),
        None: ("New", None, None, "2024-01-01 00:00:00", 2, 2),
    }
    assert spark.read.parquet(f"{raw}/bronze").count() == 4
