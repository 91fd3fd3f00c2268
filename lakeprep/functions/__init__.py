"""Column expressions shared by the operators."""

from lakeprep.functions.readers import (
    read_bigint,
    read_double,
    read_int,
    read_timestamp,
    reader_for,
)

__all__ = ["read_bigint", "read_double", "read_int", "read_timestamp", "reader_for"]
