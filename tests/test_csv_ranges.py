"""A CSV file is read alike however it is divided.  All values are made up."""

import random
import uuid

import pytest

from lakeprep.plans import bronze
from lakeprep.session import shared_root
from lakeprep.sources.csv_ranges import read_large_csv

PIECES = ["a", "é", '"', ",", "\n", "\r\n", " ", "\\", "x", "\r", "\n\n"]


def made_up_file(draw, line_end, count):
    """The text of a file and its rows."""

    def spelled(value):
        if value is None:
            return draw.choice(["", '""'])
        quoted = any(c in value for c in '",\r\n') or draw.random() < 0.3
        return '"' + value.replace('"', '""') + '"' if quoted else value

    rows = [["".join(draw.choice(PIECES) for _ in range(draw.randrange(6))) or None for _ in range(3)] + [str(i)] for i in range(count)]
    lines = [",".join(map(spelled, row)) + line_end + (line_end if draw.random() < 0.02 else "") for row in rows]
    return "p,q r,s.t,n" + line_end + "".join(lines), rows


def stored(spark, text):
    path = f"{shared_root(spark)}/tests/{uuid.uuid4().hex}.csv"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(text.encode()))
    out.close()
    return path


@pytest.fixture
def ranges_of(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum"]
    before = {n: spark.conf.get(n, None) for n in names}

    def choose(size):
        for name, value in zip(names, (size, 0, 1), strict=True):
            spark.conf.set(name, str(value))

    yield choose
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("size", [41, 700, 1 << 20])
def test_records_do_not_depend_on_the_ranges(spark, ranges_of, line_end, size):
    text, rows = made_up_file(random.Random(size), line_end, 400)
    path = stored(spark, text.rstrip("\r\n") if size == 700 else text)
    ranges_of(size)
    found = read_large_csv(spark, path)
    assert found.columns == ["record_no", "p", "q r", "s.t", "n"]
    assert sorted(map(tuple, found.collect())) == [(i, *row) for i, row in enumerate(rows, 1)]


def test_a_value_over_many_ranges(spark, ranges_of):
    value = "line, with \"quotes\"\n\n" * 300
    quoted = value.replace('"', '""')
    path = stored(spark, f'a,b\n1,"{quoted}"\n2,x\n')
    ranges_of(200)
    assert sorted(map(tuple, read_large_csv(spark, path).collect())) == [(1, "1", value), (2, "2", "x")]


def test_header_only_and_conversion(spark):
    assert read_large_csv(spark, stored(spark, "a,b\n")).count() == 0
    path = stored(spark, 'a,b\n1,"x\ny"\n2,\n')
    back = bronze.convert_large_csv(spark, path, f"{shared_root(spark)}/tests/{uuid.uuid4().hex}")
    assert sorted(map(tuple, back.collect())) == [(1, "1", "x\ny"), (2, "2", None)]
