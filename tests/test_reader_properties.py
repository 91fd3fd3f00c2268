"""The Spark readers agree with a plain Python statement of the reading rules on
generated spellings (all made up): valid, near-valid and invalid."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeprep.functions.readers import read_int, read_timestamp

RULE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?)?Z?")


def python_timestamp(text):
    if text is None:
        return None
    m = RULE.fullmatch(text.strip(" "))
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def python_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def digits(lo, hi):
    return st.integers(lo, hi).map(str)


spelling = st.one_of(
    st.tuples(
        st.sampled_from(["", " ", "  "]),
        st.integers(0, 9999).map(lambda y: f"{y:04d}"),
        st.sampled_from(["-"]),
        st.one_of(digits(0, 13), digits(0, 13).map(lambda m: m.zfill(2))),
        st.sampled_from(["-", "/"]),
        st.one_of(digits(0, 32), digits(0, 32).map(lambda d: d.zfill(2))),
        st.one_of(
            st.just(""),
            st.tuples(
                st.sampled_from([" ", "T", "  "]),
                digits(0, 25).map(lambda h: h.zfill(2)),
                digits(0, 61).map(lambda m: m.zfill(2)),
                digits(0, 61).map(lambda s: s.zfill(2)),
                st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=8).map(lambda f: "." + f)),
            ).map(lambda t: f"{t[0]}{t[1]}:{t[2]}:{t[3]}{t[4]}"),
        ),
        st.sampled_from(["", "Z", "z", " "]),
    ).map(lambda p: "".join(p)),
    st.text(max_size=12),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(spelling, min_size=20, max_size=60))
def test_read_timestamp_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(read_timestamp("s", ntz=True)).collect()]
    assert got == [python_timestamp(v) for v in values]


int_spelling = st.one_of(
    st.integers(-(2**33), 2**33).map(str),
    st.tuples(st.sampled_from(["", " ", "+", "-", "0", " 00"]), st.text("0123456789", min_size=1, max_size=12), st.sampled_from(["", " ", ".5", "e3"])).map("".join),
    st.text(max_size=6),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(int_spelling, min_size=20, max_size=60))
def test_read_int_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(read_int("s")).collect()]
    assert got == [python_int(v) for v in values]
