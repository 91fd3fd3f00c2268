"""Small inputs built by the tests.  All names, values and files here are made up."""

from __future__ import annotations

USER_COLUMNS = ["id", "name", "email", "phone", "address", "age", "create_date", "update_date", "drop_id", "line_no"]

# Versioned user rows: (id, name, age, update_date, drop_id, line_no); other columns NULL.
VERSIONED = [
    ("1", "Ana", "n/a", "2024-01-01 08:00:00", 1, 1),
    ("1", "Ana", "4", "2024-03-01 08:00:00", 1, 2),
    ("2", "Reis, João", "7", "2024-10-01 08:00:00", 1, 3),
    ("2", "Reis, João", "6", "2024-9-1 08:00:00", 1, 4),
    ("3", "Kim", "1", "2024-05-05 00:00:00", 2, 9),
    ("3", "Kim", "2", "2024-05-05 00:00:00", 2, 10),
    ("03", "Lee", "3", "2024-01-01 00:00:00", 2, 11),
    ("4", "Sam", "8", "2024-02-02 00:00:00", 2, 12),
    ("4", "Sam", "9", None, 2, 13),
    ("5", "Noa", None, None, 3, 14),
    ("5", "Noa", "x", "garbage", 3, 15),
    (None, "Old", "1", "2024-01-01 00:00:00", 3, 16),
    (None, "New", "2", "2024-01-02 00:00:00", 3, 17),
    (" 6 ", "Pad", "６", "2024-02-30 00:00:00", 4, 1),
    (" 6 ", "Pad", "６", "2024-02-30 00:00:00", 4, 1),
]

# The winner per key of VERSIONED: key -> (drop_id, line_no).
VERSIONED_WINNERS = {
    "1": (1, 2),
    "2": (1, 3),
    "3": (2, 10),
    "03": (2, 11),
    "4": (2, 12),
    "5": (3, 15),
    None: (3, 17),
    " 6 ": (4, 1),
}


def user_rows(spark, rows=VERSIONED):
    full = [(i, n, None, None, None, a, None, u, d, l) for i, n, a, u, d, l in rows]
    schema = ", ".join(f"{c} {'bigint' if c in ('drop_id', 'line_no') else 'string'}" for c in USER_COLUMNS)
    return spark.createDataFrame(full, schema)
