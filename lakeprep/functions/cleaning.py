"""Put names and contact data into one form."""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeprep.functions.shipping import ship_with_functions

ship_with_functions(sys.modules[__name__])


def composed(text: Column) -> Column:
    """Text in composed Unicode form, which Spark has no function for."""

    @F.arrow_udf("string")
    def compose(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else unicodedata.normalize("NFC", v) for v in values.to_pylist()], pa.string())

    return compose(text)


def filled(text: Column) -> Column:
    """NULL for empty text."""
    return F.nullif(text, F.lit(""))


def one_line(text: Column | str) -> Column:
    """Composed text with single spaces for all runs of spaces, tabs and line breaks, none at the ends."""
    return F.trim(F.regexp_replace(composed(F.col(text) if isinstance(text, str) else text), r"[ \t\r\n]+", " "))


def clean_name(name: Column | str) -> Column:
    """A name on one line; 'Last, First' becomes 'First Last'."""
    line = one_line(name)
    halves = F.split(line, ",")
    turned = F.trim(F.concat_ws(" ", F.trim(F.get(halves, F.lit(1))), F.trim(F.get(halves, F.lit(0)))))
    return filled(F.when(F.size(halves) == 2, turned).otherwise(line))


def clean_email(email: Column | str) -> Column:
    """An address in lower case, with the sign that some write as a word."""
    return filled(F.replace(F.lower(one_line(email)), F.lit(" at "), F.lit("@")))


def clean_phone(phone: Column | str, country_code: str = "+55") -> Column:
    """The ASCII digits of a number, without a leading ``country_code``."""
    return filled(F.regexp_replace(F.regexp_replace(one_line(phone), rf"^\Q{country_code}\E", ""), "[^0-9]", ""))
