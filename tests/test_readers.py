import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeprep.functions.readers import (
    read_bigint,
    read_double,
    read_int,
    read_timestamp,
    reader_for,
    timestamp_literal,
    utc_instant,
)

# Made-up spellings of times and numbers, many invalid on purpose.
TS_CASES = [
    ("2024-01-01 08:00:00", dt.datetime(2024, 1, 1, 8, 0, 0)),
    ("2024-9-1 08:00:00", dt.datetime(2024, 9, 1, 8, 0, 0)),
    ("2024-10-01T08:00:00", dt.datetime(2024, 10, 1, 8, 0, 0)),
    ("2024-10-01T08:00:00Z", dt.datetime(2024, 10, 1, 8, 0, 0)),
    (" 2024-10-01 08:00:00 ", dt.datetime(2024, 10, 1, 8, 0, 0)),
    ("2024-03-27 03:59:38.506156", dt.datetime(2024, 3, 27, 3, 59, 38, 506156)),
    ("2024-03-27 03:59:38.5", dt.datetime(2024, 3, 27, 3, 59, 38, 500000)),
    ("2024-03-29", dt.datetime(2024, 3, 29)),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2023-02-29", None),
    ("2024-02-30", None),
    ("0000-00-00 00:00:00", None),
    ("0000-01-01", None),
    ("31/01/2024 10:00", None),
    ("n/a", None),
    ("yesterday", None),
    ("2024-01-01 24:00:00", None),
    ("2024-01-01 8:00:00", None),
    ("2024-01-01 08:00:00.1234567", None),
    ("2024-01-01T10:00:00-03:00", None),
    ("", None),
    (None, None),
]

INT_CASES = [
    (" 42 ", 42),
    ("007", 7),
    ("+5", 5),
    ("-1", -1),
    ("2147483647", 2147483647),
    ("2147483648", None),
    ("-2147483649", None),
    ("4.7", None),
    ("1e3", None),
    ("abc", None),
    ("", None),
    ("３０", None),
    ("n/a", None),
    (None, None),
]


def test_read_timestamp(spark):
    df = spark.createDataFrame([(s,) for s, _ in TS_CASES], "s string")
    got = [r[0] for r in df.select(read_timestamp("s")).collect()]
    want = [w.replace(tzinfo=dt.timezone.utc) if w else None for _, w in TS_CASES]
    got = [g.replace(tzinfo=None).replace(tzinfo=dt.timezone.utc) if g else None for g in got]
    assert got == want


def test_read_timestamp_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2024-06-01 12:00:00",), ("2024-06-01T12:00:00Z",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        micros = [r[0] for r in df.select(F.unix_micros(read_timestamp("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = int(dt.datetime(2024, 6, 1, 12, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert micros == [expected, expected]


def test_read_timestamp_ntz(spark):
    df = spark.createDataFrame([("2024-9-1 08:00:00Z",), ("bad",)], "s string")
    rows = df.select(read_timestamp("s", ntz=True).alias("t"))
    assert rows.schema["t"].dataType.simpleString() == "timestamp_ntz"
    assert [r[0] for r in rows.collect()] == [dt.datetime(2024, 9, 1, 8), None]


def test_read_int(spark):
    df = spark.createDataFrame([(s,) for s, _ in INT_CASES], "s string")
    assert [r[0] for r in df.select(read_int("s")).collect()] == [w for _, w in INT_CASES]


def test_read_bigint_and_double(spark):
    df = spark.createDataFrame([("2147483648",), (" 41.3 ",), ("1e3",), ("x",)], "s string")
    rows = df.select(read_bigint("s"), read_double("s")).collect()
    assert [tuple(r) for r in rows] == [(2147483648, 2147483648.0), (None, 41.3), (None, 1000.0), (None, None)]


@pytest.mark.parametrize(
    "type_name, raw, expected",
    [
        ("int", " 12 ", 12),
        ("INTEGER", "12", 12),
        (" bigint ", "9999999999", 9999999999),
        ("smallint", "40000", None),
        ("boolean", "yes", True),
        ("string", " keep ", " keep "),
        ("decimal(5,2)", "1.005", Decimal("1.01")),
    ],
)
def test_reader_for(spark, type_name, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(reader_for(type_name)(F.col("s"))).first()[0] == expected


def test_utc_instant_ignores_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 7, 1, 0, 0),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        micros = df.select(F.unix_micros(utc_instant(df, "t"))).first()[0]
        kept = df.filter(F.col("t") <= timestamp_literal(df, "t", "2024-07-01 00:00:00")).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == int(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert kept == 1
