"""Read raw strings as typed values, with a NULL for anything that does not read.

Raw layers hold every value as text.  These readers define exactly which spellings are
accepted, instead of relying on ``CAST`` (whose rules change with ANSI mode and accept
things like ``'4.7'`` or full-width digits on some paths).  Each reader is a single
built-in expression tree, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp spelling: year-month-day with a four-digit year and one- or two-digit month
# and day, optionally a space or 'T' and hour:minute:second, an optional fraction of up
# to six digits and an optional trailing 'Z'.  A date alone means midnight.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?Z?\z"
)
# Integer spelling: an optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal spelling: optional sign, digits, optional fraction, optional exponent.
DOUBLE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

INT_NAMES = {"int", "integer"}
BIGINT_NAMES = {"bigint", "long"}
SMALLINT_NAMES = {"smallint", "short"}
TINYINT_NAMES = {"tinyint", "byte"}
TIMESTAMP_NAMES = {"timestamp", "timestamp_ltz"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integral(c: Column | str, spark_type: str) -> Column:
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(spark_type))


def read_int(c: Column | str) -> Column:
    """Trimmed optional sign and ASCII digits within 32-bit range, else NULL."""
    return _integral(c, "int")


def read_bigint(c: Column | str) -> Column:
    """Trimmed optional sign and ASCII digits within 64-bit range, else NULL."""
    return _integral(c, "bigint")


def read_double(c: Column | str) -> Column:
    """Trimmed decimal or scientific notation, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def read_timestamp(c: Column | str, ntz: bool = False) -> Column:
    """Read a timestamp in UTC (or as a zone-less ``timestamp_ntz``), else NULL.

    The pattern check decides which spellings are accepted; the value itself comes from
    Spark's native string-to-timestamp cast of a normalized spelling (date-only values
    get midnight, and an explicit ``Z`` pins UTC whatever the session zone).  The cast
    validates the calendar, so February 30 gives NULL, and it needs no exceptions or
    regex splitting per row.
    """
    text = F.trim(_col(c))
    without_zone = F.when(text.endswith("Z"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    with_time = F.when(F.instr(without_zone, ":") == 0, F.concat(without_zone, F.lit(" 00:00:00"))).otherwise(
        without_zone
    )
    value = with_time.try_cast("timestamp_ntz") if ntz else F.concat(with_time, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(TIMESTAMP_PATTERN) & ~text.startswith("0000"), value)


EPOCH_NTZ = "1970-01-01 00:00:00"


def utc_instant(df, name: str) -> Column:
    """Column ``name`` of ``df`` as an instant, reading a zone-less ``timestamp_ntz`` as UTC.

    Casting ``timestamp_ntz`` to ``timestamp`` would read it in the session time zone;
    counting microseconds from the epoch keeps the result independent of the session.
    """
    c = F.col(name)
    if df.schema[name].dataType.typeName() == "timestamp_ntz":
        return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), c))
    return c


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def timestamp_literal(df, name: str, moment: str) -> Column:
    """The moment ``moment`` (UTC wall clock) typed like column ``name`` of ``df``."""
    if df.schema[name].dataType.typeName() == "timestamp_ntz":
        return F.lit(moment).cast("timestamp_ntz")
    return F.lit(moment + "Z").cast("timestamp")


def normalize_type_name(name: str) -> str:
    """Lower-case a type name and drop spaces, so ``' Decimal(5, 2) '`` is ``decimal(5,2)``."""
    return "".join(name.split()).lower()


def reader_for(type_name: str):
    """Return a function Column -> Column reading raw text as ``type_name``.

    Integral and timestamp types use the strict spellings above.  Other primitive types
    fall back to ``try_cast`` of the trimmed text, which never raises.
    """
    t = normalize_type_name(type_name)
    if t in INT_NAMES:
        return read_int
    if t in BIGINT_NAMES:
        return read_bigint
    if t in SMALLINT_NAMES:
        return lambda c: _integral(c, "smallint")
    if t in TINYINT_NAMES:
        return lambda c: _integral(c, "tinyint")
    if t in TIMESTAMP_NAMES:
        return read_timestamp
    if t == "timestamp_ntz":
        return lambda c: read_timestamp(c, ntz=True)
    if t in {"double", "float", "real"}:
        target = "double" if t == "double" else "float"
        return lambda c: read_double(c).try_cast(target)
    if t == "date":
        return lambda c: F.to_date(read_timestamp(c, ntz=True))
    if t == "string":
        return _col
    return lambda c: F.trim(_col(c)).try_cast(t)
