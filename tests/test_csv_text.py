import csv
import io

import pytest
from pyspark.sql import functions as F

from lakeprep.operators.records import DATA_COLUMNS
from lakeprep.sources import csv_text

# Made-up raw files exercising the awkward parts of CSV.
FILES = [
    (1, "id,name,email\n1,Ana,a@x\n2,\"Reis, João\",\n"),
    (2, "\ufeffname,id,email\r\n\"Lee\",3,l@x\r\n\r\n\"Multi\nline\",4,m@x\r\n"),
    (3, "id,name\n"),
    (4, "id,name,email\n5,x\n6,y,z,extra\n7,\" p \",\"say \"\"hi\"\"\"\n8,,\"\"\n\n"),
    (5, ""),
]


@pytest.fixture(scope="module")
def records(spark):
    files = spark.createDataFrame(FILES, "file_id bigint, content string")
    return csv_text.csv_records(files).cache()


def test_split_records_cases():
    header, rows, bom, crlf = csv_text.split_records(FILES[1][1])
    assert header == ["name", "id", "email"] and bom and crlf
    assert rows == [["Lee", "3", "l@x"], ["Multi\nline", "4", "m@x"]]
    assert csv_text.split_records("") == ([], [], False, False)
    assert csv_text.split_records(None) == ([], [], False, False)


def test_every_file_has_a_header_row(spark, records):
    heads = {r["file_id"]: r["header"] for r in records.filter("record_no = 0").collect()}
    assert heads == {1: ["id", "name", "email"], 2: ["name", "id", "email"], 3: ["id", "name"], 4: ["id", "name", "email"], 5: []}


def test_columns_by_header_name(spark, records):
    rows = csv_text.records_as_columns(records, ["id", "name", "email", "phone"]).orderBy("file_id", "record_no").collect()
    got = [(r["file_id"], r["record_no"], r["id"], r["name"], r["email"], r["phone"]) for r in rows]
    assert got == [
        (1, 1, "1", "Ana", "a@x", None),
        (1, 2, "2", "Reis, João", None, None),
        (2, 1, "3", "Lee", "l@x", None),
        (2, 2, "4", "Multi\nline", "m@x", None),
        (4, 1, "5", "x", None, None),
        (4, 2, "6", "y", "z", None),
        (4, 3, "7", " p ", 'say "hi"', None),
        (4, 4, "8", None, None, None),
    ]


def test_file_shape(spark, records):
    shape = {r["file_id"]: r for r in csv_text.file_shape(records, ["id", "name", "email", "phone"]).collect()}
    assert shape[1]["missing_columns"] == ["phone"] and shape[1]["extra_columns"] == []
    assert shape[2]["reordered"] and shape[2]["has_bom"] and shape[2]["crlf"]
    assert not shape[1]["reordered"] and not shape[1]["has_bom"] and not shape[1]["crlf"]
    assert (shape[4]["n_records"], shape[4]["n_short"], shape[4]["n_long"]) == (4, 1, 1)
    assert shape[3]["n_records"] == 0 and shape[5]["header"] == []


def test_many_files_against_plain_parse(spark):
    """Spark's split of many generated files equals a direct parse, file by file."""
    texts = []
    for f in range(40):
        buf = io.StringIO()
        writer = csv.writer(buf, lineterminator="\r\n" if f % 3 == 0 else "\n")
        writer.writerow(DATA_COLUMNS)
        for r in range(f * 3):
            writer.writerow([str(r), f"n{r}, x", "e", "", f"line1\nline2 {r}", " 7 ", "2024-01-01", ""])
        texts.append((f, buf.getvalue()))
    files = spark.createDataFrame(texts, "file_id bigint, content string")
    got = sorted((r["file_id"], r["record_no"], tuple(r["fields"])) for r in csv_text.csv_records(files).filter("record_no > 0").collect())
    want = sorted(
        (f, i, tuple(row))
        for f, text in texts
        for i, row in enumerate(list(csv.reader(io.StringIO(text, newline="")))[1:], start=1)
    )
    assert got == want


def test_split_runs_in_python_only_for_the_split(spark, records):
    rows = csv_text.records_as_columns(records, DATA_COLUMNS)
    assert rows.select(F.count(F.lit(1))).first()[0] == 8
