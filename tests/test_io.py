import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from lakeprep.sources import io as lake_io
from lakeprep.session import shared_root
from tests.fixtures import USER_COLUMNS, user_rows


def folder(spark, name):
    return f"{shared_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def write_text(path, text):
    os.makedirs(os.path.dirname(local(path)), exist_ok=True)
    with open(local(path), "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_read_csv_awkward_rows(spark):
    # Made-up CSV: short, long, empty, quoted-space and doubled-quote rows.
    path = folder(spark, "csv") + "/a.csv"
    write_text(path, 'k,a,b\n2,x\n3,x,y,z\n4,,""\n5," p ","q,r"\n6,"say ""hi""",y\n')
    rows = {r["k"]: (r["a"], r["b"]) for r in lake_io.read_csv(spark, path).collect()}
    assert rows == {"2": ("x", None), "3": ("x", "y"), "4": (None, None), "5": (" p ", "q,r"), "6": ('say "hi"', "y")}
    df = lake_io.read_csv(spark, path)
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields)
    with pytest.raises(Exception):
        lake_io.read_csv(spark, path, mode="FAILFAST").collect()


def test_read_csv_multiline(spark):
    path = folder(spark, "csvml") + "/a.csv"
    write_text(path, 'id,address\n1,"Rua A\nCasa 2"\n2,plain\n')
    assert lake_io.read_csv(spark, path).count() == 3
    assert lake_io.read_csv(spark, path, multiLine=True).count() == 2


@pytest.mark.parametrize("codec", ["snappy", "gzip", "zstd", "lz4", "lz4_raw", "none"])
def test_parquet_codecs_round_trip(spark, codec):
    rows = user_rows(spark)
    path = folder(spark, f"pq-{codec}")
    lake_io.write_parquet(rows, path, compression=codec)
    back = lake_io.read_parquet(spark, path)
    assert back.columns == USER_COLUMNS
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    part = next(f for f in os.listdir(local(path)) if f.endswith(".parquet"))
    if codec == "lz4":
        # Hadoop-framed LZ4, which pyarrow's metadata does not name; Spark tags the file.
        assert part.endswith(".lz4hadoop.parquet")
    else:
        used = pq.ParquetFile(os.path.join(local(path), part)).metadata.row_group(0).column(0).compression
        assert used == {"snappy": "SNAPPY", "gzip": "GZIP", "zstd": "ZSTD", "lz4_raw": "LZ4", "none": "UNCOMPRESSED"}[codec]


def test_write_refuses_existing_folder_by_default(spark):
    rows = user_rows(spark)
    path = folder(spark, "pq-exists")
    lake_io.write_parquet(rows, path)
    with pytest.raises(AnalysisException):
        lake_io.write_parquet(rows, path)
    lake_io.write_parquet(rows, path, mode="overwrite")
    with pytest.raises(ValueError):
        lake_io.write_parquet(rows, folder(spark, "bad"), compression="lzo")


def test_publish_table(spark):
    rows = user_rows(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS testlayer LOCATION '{folder(spark, 'db')}'")
    name = f"testlayer.users_{uuid.uuid4().hex[:8]}"
    back = lake_io.publish_table(rows, name, folder(spark, "tbl"))
    assert back.count() == rows.count()
    assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == rows.count()
    with pytest.raises(lake_io.TableExistsError):
        lake_io.publish_table(rows, name, folder(spark, "tbl2"))
    first_files = back.inputFiles()
    assert lake_io.publish_table(rows.limit(3), name, folder(spark, "tbl3"), replace=True).count() == 3
    # replacing re-points the name; the earlier files are untouched
    assert all(os.path.exists(local(f)) for f in first_files)


def test_read_json_multiline(spark):
    path = folder(spark, "json") + "/m.json"
    write_text(path, '{\n  "age": "int",\n  "update_date": "timestamp"\n}\n')
    row = lake_io.read_json(spark, path).first()
    assert (row["age"], row["update_date"]) == ("int", "timestamp")
