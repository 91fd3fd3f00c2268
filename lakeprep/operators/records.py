"""Layout of the user-record tables and the version order shared by the operators.

A user row carries eight data columns, all raw strings, and two lineage columns: the drop
that delivered it and its record number inside that drop.  A user's versions are ordered
by ``update_date`` read as a timestamp, then by drop and record number; an unreadable
``update_date`` ranks below every readable one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.readers import read_timestamp

DATA_COLUMNS = ["id", "name", "email", "phone", "address", "age", "create_date", "update_date"]
LINEAGE_COLUMNS = ["drop_id", "line_no"]
USER_COLUMNS = DATA_COLUMNS + LINEAGE_COLUMNS
KEY = "id"
VERSION_TS = "update_ts"


def with_version_ts(df: DataFrame, source: str = "update_date", name: str = VERSION_TS) -> DataFrame:
    """Add ``name``: ``source`` read as a UTC timestamp (NULL when it does not read)."""
    return df.withColumn(name, read_timestamp(source))


def newest_first_order(ts: str = VERSION_TS, tiebreakers: tuple[str, ...] = ("drop_id", "line_no")) -> list[Column]:
    """Descending version order: timestamp with NULL last, then the tie-breakers descending."""
    return [F.col(ts).desc_nulls_last()] + [F.col(c).desc() for c in tiebreakers]


def oldest_first_order(ts: str = VERSION_TS, tiebreakers: tuple[str, ...] = ("drop_id", "line_no")) -> list[Column]:
    """Ascending version order: timestamp, then the tie-breakers ascending."""
    return [F.col(ts).asc_nulls_first()] + [F.col(c).asc() for c in tiebreakers]


def null_safe_equal(left: str, right: str, cols: list[str]) -> Column:
    """Join condition equating ``cols`` of two aliased frames, NULL equal to NULL."""
    cond = None
    for c in cols:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond
