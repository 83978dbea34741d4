"""Property tests: the column expressions against plain Python statements of
the same rules, on generated lines (each example is a batch of lines run as
one DataFrame)."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from keywise.sources.feeds import message_parts, metric_readings

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHITE = " \t\n\r\f\v"

metric_piece = st.sampled_from(["a", "bc", "7", "-", "+", ".", "e", "E", "5", "12", "0.5", "1e3", "NaN", "\t", " ", ""])
metric_line = st.lists(metric_piece, max_size=6).map("".join)
tagged_piece = st.sampled_from(["7", " ", "\t", "//", "/", "Ab", "ithos", ",", ".", "x y", ""])
tagged_line = st.lists(tagged_piece, max_size=8).map("".join)


def metric_rule(line: str):
    fields = line.split(" ")
    if len(fields) < 2 or fields[0] == "" or not DECIMAL.fullmatch(fields[1]):
        return None
    value = float(fields[1])
    return None if math.isinf(value) else (fields[0], value)


def tagged_rule(line: str):
    if "//" not in line:
        return None
    sender, body = line.split("//", 1)
    sender, body = sender.strip(WHITE), body.strip(WHITE)
    return (sender, body) if sender else None


@settings(max_examples=15, deadline=None)
@given(st.lists(metric_line, min_size=1, max_size=150))
def test_metric_parse_matches_split_rule(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r.i: ((r.name, r.value) if r.valid else None) for r in metric_readings(df).collect()}
    assert got == {i: metric_rule(x) for i, x in enumerate(lines)}


@settings(max_examples=15, deadline=None)
@given(st.lists(tagged_line, min_size=1, max_size=150))
def test_tagged_split_matches_python(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r.i: ((r.sender, r.body) if r.valid else None) for r in message_parts(df).collect()}
    assert got == {i: tagged_rule(x) for i, x in enumerate(lines)}


speed = st.integers(min_value=290, max_value=400).map(lambda n: n / 100)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 12).map(float)), min_size=1, max_size=120),
)
def test_smallest_distinct_matches_brute_force(spark, rows):
    from keywise.operators.topk import smallest_distinct

    df = spark.createDataFrame(rows, "name string, value double")
    got = [(r.rank, r.value, r.name) for r in smallest_distinct(df, 3, "value", "name").collect()]
    values = sorted({v for _, v in rows})[:3]
    want = [(i + 1, v, min(n for n, x in rows if x == v)) for i, v in enumerate(values)]
    assert sorted(got) == want


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "x", "y"]), st.one_of(st.none(), st.just(float("nan")), st.floats(0, 9))),
        min_size=1,
        max_size=200,
    )
)
def test_top_k_per_group_matches_brute_force(spark, rows):
    from keywise.operators.topk import Order, top_k_per_group

    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    order = [Order("v", ascending=False)]

    got = sorted((r.g, r.position, repr(r.v)) for r in top_k_per_group(df, ["g"], order, 3).collect())
    # Largest first: NaN above every number, null last.
    rank = {True: lambda v: (0, 0.0), False: lambda v: (2, 0.0) if v is None else (1, -v)}
    want = []
    for g in {g for g, _ in rows}:
        values = sorted((v for x, v in rows if x == g), key=lambda v: rank[v is not None and math.isnan(v)](v))
        want += [(g, i + 1, repr(v)) for i, v in enumerate(values[:3])]
    assert [(g, i, v.replace("-0.0", "0.0")) for g, i, v in got] == sorted((g, i, v.replace("-0.0", "0.0")) for g, i, v in want)


key = st.one_of(st.none(), st.integers(0, 5))


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(key, st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é"]))), max_size=30),
    st.lists(st.tuples(key, st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 5))), max_size=30),
)
def test_cogroup_matches_brute_force(spark, names, scores):
    from keywise.operators.cogroup import cogroup

    left = spark.createDataFrame(names or [(0, None)], "k int, n string")
    right = spark.createDataFrame(scores or [(0, None)], "k int, s double")
    names = names or [(0, None)]
    scores = scores or [(0, None)]
    got = {
        r.k: (tuple(r.n), tuple("NaN" if math.isnan(x) else x for x in r.s))
        for r in cogroup({"n": (left, "n"), "s": (right, "s")}, "k").collect()
    }

    def order(x):
        return (1, 0.0) if math.isnan(x) else (0, x)

    keys = {k for k, _ in names} | {k for k, _ in scores}
    want = {
        k: (
            tuple(sorted(v for kk, v in names if kk == k and v is not None)),
            tuple("NaN" if math.isnan(x) else x for x in sorted((v for kk, v in scores if kk == k and v is not None), key=order)),
        )
        for k in keys
    }
    assert got == want
