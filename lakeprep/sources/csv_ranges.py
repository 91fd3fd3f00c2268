"""One large CSV file read by all tasks at once, although quoted fields hold line breaks.

Spark deals the file out by byte ranges and gives whole lines.  Whether a line break ends a record depends on
the quotes before it: it does if their number is even.  So a first pass counts the quotes of each range,
and the records that begin in it for either case; adding these up from range to range tells
how many quotes and records stand before each.  In the second pass every task then cuts its range into
numbered records by itself.  Records that cross borders arrive in parts and are joined.  The division
into ranges changes nothing in the result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.shipping import ship_with_functions
from lakeprep.sources.io import read_csv

ship_with_functions(sys.modules[__name__])

PARTS = pa.schema([("record_no", pa.int64()), ("part", pa.int64()), ("whole", pa.bool_()), ("record", pa.string())])
PARTS_TYPE = "record_no long, part long, whole boolean, record string"
#: Quotes inside values are doubled; values keep their text, and empty ones are NULL.
RECORD_OPTIONS = {"escape": '"', "nullValue": "", "emptyValue": "", "multiLine": "true", "maxCharsPerColumn": "-1", "mode": "PERMISSIVE"}


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file with the ``start`` of their byte range; carriage returns stay."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("start"), "value")


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """Lines of one range at a time: a task may have several ranges."""
    for batch in batches:
        starts = batch.column("start").to_numpy()
        borders = [0, *(np.flatnonzero(starts[1:] != starts[:-1]) + 1).tolist(), len(starts)]
        for low, high in zip(borders, borders[1:]):
            if low < high:
                yield int(starts[low]), batch.column("value").slice(low, high - low)


def quotes_before(lines: pa.Array, before: int) -> np.ndarray:
    """The number of quotes before each line, and before the one that follows them."""
    return np.cumsum(np.append(before, pc.count_substring(lines, '"').to_numpy().astype(np.int64)))


def has_text(lines: pa.Array) -> np.ndarray:
    """A line without text is no record, unless it stands in quotes."""
    return pc.greater(pc.binary_length(pc.utf8_rtrim(lines, "\r")), 0).to_numpy(zero_copy_only=False)


def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, list[int]] = {}
    for start, lines in runs(batches):
        own = found.setdefault(start, [0, 0, 0])
        quotes = quotes_before(lines, own[0])
        text = has_text(lines)
        own[0] = int(quotes[-1])
        for case in (0, 1):
            own[1 + case] += int((text & (quotes[:-1] % 2 == case)).sum())
    columns = zip(*([start, *own] for start, own in found.items()), strict=True) if found else [[]] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "quotes", "even", "odd"])


def range_states(lines: DataFrame) -> dict[int, tuple[int, int]]:
    """For each byte range, whether it begins inside quotes, and the records that begin before it.

    One row a range comes to the driver, a few bytes for over 100 MB of the file."""
    states, inside, records = {}, 0, 0
    found = lines.mapInArrow(summarize, "start long, quotes long, even long, odd long").collect()
    for row in sorted(found, key=lambda r: r["start"]):
        states[row["start"]] = (inside, records)
        records += row["odd"] if inside else row["even"]
        inside = (inside + row["quotes"]) % 2
    return states


def numbered_records(lines: DataFrame) -> DataFrame:
    """``record_no``, from 0 for the first, and ``record``, the text of each record of a file."""
    states = range_states(lines)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(first: int, records: pa.Array, whole: np.ndarray) -> pa.RecordBatch:
            numbers = np.arange(first, first + len(records))
            return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(np.full(len(records), current)), pa.array(whole), records], schema=PARTS)

        current, quotes, number = -1, 0, 0
        unfinished = pa.array([], pa.string())  # the record at hand, if quotes are open
        from_before = False  # whether that record began in an earlier range
        for start, lines in runs(batches):
            if start != current:
                if len(unfinished):
                    yield rows(number - 1, unfinished, np.array([False]))
                current, unfinished = start, unfinished[:0]
                quotes, number = states[start]
                from_before = quotes == 1
            before = quotes_before(lines, quotes)
            quotes = int(before[-1]) % 2
            outside = before[:-1] % 2 == 0
            kept = ~outside | has_text(lines)
            pieces = pa.concat_arrays([unfinished, lines.filter(pa.array(kept))])
            if not len(pieces):
                continue
            begins = np.append(np.zeros(len(unfinished), bool), outside[kept])
            goes_on = not begins[0]
            begins[0] = True
            borders = np.append(np.flatnonzero(begins), len(pieces)).astype(np.int32)
            records = pc.binary_join(pa.ListArray.from_arrays(borders, pieces), "\n")
            whole = np.ones(len(records), bool)
            whole[0] = not (goes_on and from_before)
            first = number - 1 if goes_on else number
            number = first + len(records)
            ended = len(records) - quotes
            if ended:
                yield rows(first, records[:ended], whole[:ended])
                from_before = False
            unfinished = records[ended:]
        if len(unfinished):
            yield rows(number - 1, unfinished, np.array([False]))

    parts = lines.mapInArrow(cut, PARTS_TYPE)
    whole = parts.where("whole").select("record_no", "record")
    joined = parts.where("not whole").groupBy("record_no").agg(F.array_sort(F.collect_list(F.struct("part", "record"))).alias("parts"))
    return whole.unionByName(joined.select("record_no", F.array_join("parts.record", "\n").alias("record")))


def read_large_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The records of one CSV file: ``record_no``, from 1 after the header, and the columns as text.

    Line breaks, quotes and spaces in quoted values are kept; empty values, quoted or not, are NULL.
    Lines without text are no records.  The header must be one line.  A quote that is never closed makes the
    rest of the file one record.
    """
    columns: Sequence[str] = read_csv(spark, path, sep).columns
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    records = numbered_records(file_lines(spark, path)).where("record_no > 0")
    ended = F.regexp_replace("record", r"\r\z", "")
    return records.select("record_no", F.from_csv(ended, schema, {"sep": sep, **RECORD_OPTIONS}).alias("row")).select("record_no", "row.*")
