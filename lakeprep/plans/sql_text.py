"""SQL fragments for the plain-SQL statements of the jobs' results.

Each job module keeps, beside its code, a SQL statement (``*_SQL``) that states the same
result over tables registered under their own names, in a portable dialect (DuckDB's).
The tests run them as an independent check of the Spark plans.  These helpers spell the
value-reading rules in that dialect.
"""

from __future__ import annotations

TS_PATTERN = (
    r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?Z?"
)


def read_ts(col: str) -> str:
    """The timestamp reading rule as a SQL expression (NULL when the text does not read)."""
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{TS_PATTERN}') AND NOT starts_with({t}, '0000') "
        f"THEN try_cast(replace(replace({t}, 'T', ' '), 'Z', '') AS TIMESTAMP) END)"
    )


def read_int(col: str, sql_type: str = "INTEGER") -> str:
    """The integer reading rule as a SQL expression."""
    t = f"trim({col})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS {sql_type}) END)"


USER_COLUMNS_SQL = "id, name, email, phone, address, age, create_date, update_date, drop_id, line_no"
