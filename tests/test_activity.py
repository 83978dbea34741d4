"""Overlapping orders; the orders are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from keywise.plans import activity


def test_orders_open_for_years_are_repeated_little(spark, monkeypatch):
    start, sizes, join = datetime(2020, 1, 1), [], activity.salted_join
    monkeypatch.setattr(activity, "salted_join", lambda a, b, on: sizes.append(a.count() + b.count()) or join(a, b, on))
    since = {key: start + timedelta(days=key * 97 % 1500) for key in range(1, 41)}
    until = {key: day + timedelta(days=600 + key * 31 % 300) for key, day in since.items()}
    orders = spark.createDataFrame([(key, 1, day) for key, day in since.items()], "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz")
    lines = spark.createDataFrame(list(until.items()), "l_orderkey long, l_shipdate timestamp_ntz")
    got = sorted(map(tuple, activity.open_together(orders, lines).collect()))
    both = lambda a, b: (max(since[a], since[b]), min(until[a], until[b]))
    assert got == [(1, a, b, *both(a, b)) for a in since for b in since if a < b and both(a, b)[0] <= both(a, b)[1]]
    assert sizes[0] <= 4 * len(since)
