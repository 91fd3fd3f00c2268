"""Linked ids, recovered ids and merged profiles on small rows.  All people here are made up."""

import os
import random

import pytest

from lakeprep.operators import dedup, identity


def union_find(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted([find(a), find(b)])
        parent[high] = low
    return {x: find(x) for x in list(parent)}


def test_linked_ids_compare_addresses_without_case_and_spaces(spark):
    rows = [
        ("3", "Ana@x.org"), ("03", " ana@X.org "), ("7", "b@x.org"), ("7", "ana@x.org"), ("8", "b@x.org"), ("9", None), ("10", "  "),
        ("11", ""), (None, "b@x.org"), ("12", "alone@x.org"), ("12", "alone@x.org"), ("x", "two@x.org"), ("y", "two@x.org"),
    ]
    found = {r["id"]: (r["group_id"], r["n_ids"]) for r in identity.linked_ids(spark.createDataFrame(rows, "id string, email string")).collect()}
    assert found == {**dict.fromkeys(["3", "03", "7", "8"], ("03", 4)), **dict.fromkeys("xy", ("x", 2))}


def test_recovered_ids(spark):
    rows = [
        ("03", "a@x"), (" 3 ", "A@x"), ("5", "b@x"), ("x5", "b@x"), (None, "a@x "), ("", "b@x"), ("  ", "nobody@x"), (None, None), (None, None),
        ("000", "zero@x"), (None, "zero@x"),
    ]
    table = spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], "id string, email string, n long")
    found = {r["n"]: (r["recovered_id"], r["n_candidates"]) for r in identity.recover_ids(table).collect()}
    assert found == {4: ("3", 1), 5: (None, 2), 6: (None, 0), 7: (None, 0), 8: (None, 0), 10: ("0", 1)}


def test_merged_versions(spark):
    rows = [("1", 3, None, "x", "new"), ("1", 2, "b", "y", "old"), ("1", None, "c", "z", "oldest"), ("2", None, None, None, "only"), ("1", 3, None, "x", "new")]
    merged = dedup.merge_versions(spark.createDataFrame(rows, "id string, ts long, p string, q string, note string"), ["id"], ["ts"], ["p", "q"], ["note"])
    assert {tuple(map(str, r)) for r in merged.collect()} == {("1", "b", "x", "new", "['p']"), ("2", "None", "None", "only", "[]")}
