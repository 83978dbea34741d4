"""Comparing stored copies, profiling columns, set-aside rows and the comedy report on odd records.

All rows are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta

import pytest
from keywise.plans import exam_history, messages, metrics, upkeep


def test_copies_differ_only_where_rows_do(spark, tmp_path):
    rows = [(i, float(i % 7) if i % 5 else None, math.nan if i % 11 == 0 else 1.0) for i in range(300)] + [(1, 1.0, 1.0)] * 2
    schema = "i int, a double, b double"
    first = spark.createDataFrame(rows, schema)
    second = spark.createDataFrame([r for r in rows[::-1] if r[0] != 44][:-1] + [(5, 0.0, 1.0)], schema)
    for name, df in (("first", first), ("same", first.repartition(5)), ("second", second)):
        upkeep.store_copy(df, f"{tmp_path}/{name}", leaves=40)
    assert upkeep.compare_copies(spark, f"{tmp_path}/first", f"{tmp_path}/same").count() == 0
    found = {tuple(r)[:2] + tuple(r)[3:] for r in upkeep.compare_copies(spark, f"{tmp_path}/first", f"{tmp_path}/second").collect()}
    assert found == {(44, 2.0, 1, 0), (0, None, 1, 0), (5, 0.0, 0, 1)}


def test_column_profile(spark):
    df = spark.createDataFrame([(1, "a", math.nan), (1, "A", math.nan), (None, "", None), (2, None, 0.5), (1, "a", 1.0)], "k int, t string, d double")
    expected = [("d", 5, 1, 3, 2), ("k", 5, 1, 2, 3), ("t", 5, 1, 3, 2)]
    assert sorted(tuple(r) for r in upkeep.column_profile(df).collect()) == expected
    assert sorted(tuple(r) for r in upkeep.column_profile(df.limit(0)).collect()) == [(c, 0, 0, 0, 0) for c in "dkt"]


@pytest.mark.parametrize(
    ("ingest", "column", "good", "bad"),
    [
        (metrics.ingest_metrics, "line", ["abc 1.5", "abc 1.5"], ["abc", "", "abc n/a", "abc NaN"]),
        (messages.ingest_messages, "line", ["7 // Hello there."], ["no sender", ""]),
    ],
)
def test_rejected_rows_are_set_aside_whole(spark, tmp_path, ingest, column, good, bad):
    written = ingest(spark.createDataFrame([(t,) for t in good + bad], f"{column} string"), f"{tmp_path}/out")
    assert written.valid(spark).count() == len(good)
    assert sorted(r[column] for r in written.quarantine(spark).collect()) == sorted(bad)


def test_known_results_leave_out_the_own_score(spark):
    rng = random.Random(9)
    start = datetime(2026, 1, 5)
    rows = set()
    for _ in range(300):
        taken = start + timedelta(hours=rng.randrange(30))
        rows.add((rng.choice([1, 1, 1, 2]), rng.choice([None, 3.0, 7.0, 9.0]), taken, taken + timedelta(hours=rng.choice([-2, 0, 0, 1, 9]))))
    df = spark.createDataFrame(list(rows) * 2, "student_id long, score double, taken_at timestamp_ntz, received_at timestamp_ntz")
    expected = set()
    for row in rows:
        known = [r[1] for r in rows if r != row and r[0] == row[0] and r[1] is not None and r[3] <= row[2]]
        expected.add((*row, len(known), max(known, default=None)))
    assert {tuple(r) for r in exam_history.known_at_attempt(df.repartition(4)).collect()} == expected
