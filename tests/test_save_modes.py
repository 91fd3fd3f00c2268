"""Save modes, name clashes and the edges of the value patterns."""

import uuid

import pytest

from lakeprep.functions import readers
from lakeprep.plans import bronze
from lakeprep.session import shared_root
from lakeprep.sources.io import TableExistsError


def folder(spark, name):
    return f"{shared_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_append_and_ignore_on_an_existing_folder(spark):
    path, rows = folder(spark, "modes"), spark.range(5)
    assert bronze.write_checked(rows, path, "append").count() == 5
    assert bronze.write_checked(rows, path, "append").count() == 10
    assert bronze.write_checked(rows, path, "ignore").count() == 10
    assert bronze.write_checked(rows, folder(spark, "modes"), "ignore").count() == 5


def test_values_that_end_in_a_line_break_do_not_read(spark):
    row = spark.sql("select '42\\n' as i, '4.5\\n' as d, '2024-01-02\\n' as t")
    read = row.select(readers.read_int("i"), readers.read_double("d"), readers.read_timestamp("t")).first()
    assert tuple(read) == (None, None, None)


def test_header_names_that_differ_in_case_are_refused():
    bronze.require_distinct_names(["id", "email", "country"])
    with pytest.raises(ValueError, match="Email"):
        bronze.require_distinct_names(["id", "email", "Email"])
