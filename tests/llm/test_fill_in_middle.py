"""The fill-in-the-middle transformation against a plain statement of it.  All texts are made up."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeprep.llm import fill_in_middle, queries

PIECES = st.sampled_from(["a", "Bc", "é", "🙂", " ", "\n", "<", ">", "P", "<S", "<M>", "\x00", "中"])


def plainly(text, draws):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return n, "plain", None, None, text
    first, second = sorted(d % (n + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if draws[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=500, deadline=None)
@given(st.lists(PIECES, max_size=14).map("".join), st.tuples(*[st.integers(0, 2**32 - 1)] * 4))
def test_moves_and_restores_any_text(text, draws):
    moved = fill_in_middle.move_middle(text, draws, 10, 20)
    assert tuple(moved) == plainly(text, draws)
    assert fill_in_middle.restore(moved.output, moved.form) == text


def test_columns_of_odd_rows(spark):
    long_text = "word é " * 300_000
    rows = [(1, "One two, three."), (2, None), (3, ""), (None, "No id here"), (1, "One two, three."), (4, long_text), (5, "Has <P> in it")]
    docs = spark.createDataFrame([(*r, "old", "old") for r in rows], "doc_id long, text string, moved string, restored string")
    out = fill_in_middle.restore_texts(fill_in_middle.move_middles(docs)).collect()
    assert len(out) == len(rows)
    for row in out:
        digest = hashlib.sha256(f"1:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()
        draws = tuple(int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        assert tuple(row["moved"]) == plainly(row["text"] or "", draws)
        assert row["restored"] == (row["text"] or "")
    assert fill_in_middle.move_middles(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share, form", [(100, "plain"), (0, "psm")])
def test_shares_of_the_forms(spark, share, form):
    docs = spark.createDataFrame([(i, "some words to cut") for i in range(50)], "doc_id long, text string")
    moved = fill_in_middle.move_middles(docs, plain_percent=share, suffix_first_percent=0)
    assert {r["form"] for r in moved.select("moved.form").collect()} == {form}


def test_digests_of_documents(spark, odd):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    found = queries.fill_in_middle_digests(spark, odd).collect()
    assert len(found) == len(texts)
    for row in found:
        digest = hashlib.sha256(f"1:{row['doc_id']}".encode()).hexdigest()
        n, form, prefix, middle, output = plainly(texts[row["doc_id"]], [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)])
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"]) == (n, form, prefix, middle)
        assert row["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert row["restored_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
