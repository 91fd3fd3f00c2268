"""Split raw CSV files, held as text, into records.

A raw file is a header line and comma-separated records; double-quoted fields may hold
commas, doubled quotes and line breaks.  Files differ in header order and width, so
values are matched to columns by header name, which Spark's CSV reader (matching by
position) cannot do per file.

The split itself runs in Python workers on Arrow batches (``mapInArrow``), one file at a
time with the standard ``csv`` module, and yields bounded output batches.  Everything
after the split (header matching, NULLs, audits, quarantine) is Spark expressions.  A
file is the unit of work: records with quoted line breaks cannot be split across tasks
without reading the file from its start.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.shipping import ship_with_functions

ship_with_functions(sys.modules[__name__])

BOM = "\ufeff"  # the byte-order mark
# Records emitted per Arrow batch by the splitter.
OUTPUT_BATCH_ROWS = 8192

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("has_bom", T.BooleanType()),
        T.StructField("crlf", T.BooleanType()),
    ]
)

_ARROW_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("record_no", pa.int64()),
        ("header", pa.list_(pa.string())),
        ("fields", pa.list_(pa.string())),
        ("has_bom", pa.bool_()),
        ("crlf", pa.bool_()),
    ]
)


def iter_records(text: str | None) -> tuple[list[str], Iterator[list[str]], bool, bool]:
    """(header, records, has_bom, crlf) of one file's text, the records as a lazy iterator.

    A leading byte-order mark is dropped; CRLF and LF both end records; blank lines are
    not records; fields keep their text exactly (empty fields stay empty strings).
    """
    if text is None:
        return [], iter(()), False, False
    has_bom = text.startswith(BOM)
    if has_bom:
        text = text[1:]
    first_break = text.find("\n")
    crlf = first_break > 0 and text[first_break - 1] == "\r"
    rows = (r for r in csv.reader(io.StringIO(text, newline=""), strict=False) if r)
    header = next(rows, [])
    return header, rows, has_bom, crlf


def split_records(text: str | None) -> tuple[list[str], list[list[str]], bool, bool]:
    """:func:`iter_records` with the records in a list."""
    header, rows, has_bom, crlf = iter_records(text)
    return header, list(rows), has_bom, crlf


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    cols: dict[str, list] = {name: [] for name in _ARROW_SCHEMA.names}

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)
        for values in cols.values():
            values.clear()
        return batch

    for batch in batches:
        ids, contents = batch.column(0), batch.column(1)
        for i in range(batch.num_rows):
            # One file's text at a time is turned into a Python string.
            file_id, text = ids[i].as_py(), contents[i].as_py()
            header, records, has_bom, crlf = iter_records(text)
            for record_no, fields in enumerate(itertools.chain([header], records)):
                cols["file_id"].append(file_id)
                cols["record_no"].append(record_no)
                cols["header"].append(header)
                cols["fields"].append(fields)
                cols["has_bom"].append(has_bom)
                cols["crlf"].append(crlf)
                if len(cols["file_id"]) >= OUTPUT_BATCH_ROWS:
                    yield flush()
    if cols["file_id"]:
        yield flush()


def csv_records(
    files: DataFrame, id_col: str = "file_id", content_col: str = "content", tasks: int | None = None
) -> DataFrame:
    """One row per line-record of every file: ``file_id``, ``record_no`` (0 for the header,
    then records from 1), the file's ``header`` names, the record's raw ``fields`` and the
    file's ``has_bom`` and ``crlf`` flags.  Every file yields its header row, even when it
    has no records.

    ``tasks`` deals the files out by id to that many tasks first, for tables stored in fewer
    splits than the cluster can work on at once; without it they are split where they lie.
    """
    source = files.select(F.col(id_col).cast("long").alias("file_id"), F.col(content_col))
    if tasks is not None:
        source = source.repartition(tasks, "file_id")
    return source.mapInArrow(_split_batches, RECORDS_SCHEMA)


def field_by_name(name: str) -> Column:
    """The record's field under header ``name``; NULL when the header lacks it, the record
    is too short, or the field is empty."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.nullif(F.get(F.col("fields"), (pos - 1).cast("int")), F.lit(""))


def records_as_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Data records (``record_no`` from 1) as ``file_id``, ``record_no`` and one string
    column per name in ``columns``, matched by header name."""
    return records.filter(F.col("record_no") > 0).select(
        "file_id", "record_no", *[field_by_name(c).alias(c) for c in columns]
    )


def file_shape(records: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Per file: ``header``, ``missing_columns``, ``extra_columns``, ``reordered``,
    ``n_records``, ``n_short``, ``n_long``, ``has_bom`` and ``crlf`` against the expected
    column list.  One aggregation over the records; the header rides along on every row."""
    exp = F.array(*[F.lit(c) for c in expected])
    per_file = records.groupBy("file_id").agg(
        F.first("header").alias("header"),
        F.count(F.when(F.col("record_no") > 0, 1)).alias("n_records"),
        F.count(F.when((F.col("record_no") > 0) & (F.size("fields") < F.size("header")), 1)).alias("n_short"),
        F.count(F.when((F.col("record_no") > 0) & (F.size("fields") > F.size("header")), 1)).alias("n_long"),
        F.first("has_bom").alias("has_bom"),
        F.first("crlf").alias("crlf"),
    )
    header = F.col("header")
    present_in_header_order = F.filter(header, lambda x: F.array_contains(exp, x))
    present_in_expected_order = F.filter(exp, lambda x: F.array_contains(header, x))
    return per_file.select(
        "file_id",
        "header",
        F.filter(exp, lambda x: ~F.array_contains(header, x)).alias("missing_columns"),
        F.filter(header, lambda x: ~F.array_contains(exp, x)).alias("extra_columns"),
        (present_in_header_order != present_in_expected_order).alias("reordered"),
        "n_records",
        "n_short",
        "n_long",
        "has_bom",
        "crlf",
    )
