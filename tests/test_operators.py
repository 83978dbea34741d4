"""Small hand-built cases for the operators, including awkward rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from keywise.operators.graph import components
from keywise.operators.sketches import frequent_items
from keywise.operators.topk import Order, number_within_groups, running_totals, smallest_distinct, top_k, top_k_per_group
from keywise.plans import exams, messages
from keywise.sources.writers import read_delimited


def _laptop_frames(spark):
    laptops_df = spark.createDataFrame(
        [("A", "M", "X", 3.0), ("B", "M", "X", 3.2), ("C", "M", "X", 3.8), ("D", "M", "Y", 3.2), ("B", "M", "X", 3.2)],
        "registration string, make string, model string, proc_speed double",
    )
    offers = spark.createDataFrame(
        [("M", "X", 3.0, 1000.0), ("M", "X", 3.1, 1200.0), ("M", "X", 3.2, 1400.0), ("M", "X", 3.3, 1900.0),
         ("M", "Y", 3.2, 700.0), ("M", "X", 3.0, None), ("M", None, 3.0, 5.0)],
        "make string, model string, proc_speed double, sale_price double",
    )
    return laptops_df, offers


def test_text_stats_trimmed_and_raw(spark):
    # Made-up message lines for the test.
    lines = spark.createDataFrame(
        [("1 // Imperdiet imperdiet, imperdiet sed.",), ("1 // Ut a.",), ("2 // Sollicitudin, imperdiet.",),
         ("no tag here",), ("  // empty sender",), ("3 //",)],
        "line string",
    )
    trimmed = {r.sender: tuple(r)[1:] for r in messages.sender_stats(lines, "imperdiet").collect()}
    assert trimmed == {"1": (2, 6, 10, 1), "2": (1, 2, 13, 0), "3": (1, 0, 0, 0)}
    raw = {r.sender: tuple(r)[1:] for r in messages.sender_stats_raw(lines, "imperdiet").collect()}
    assert raw["1 "] == (2, 8, 10, 1)
    assert raw["2 "] == (1, 3, 13, 0)
    assert raw["3 "] == (1, 1, 0, 0)
    assert raw["  "] == (1, 3, 6, 0)


def test_top_k_keeps_ties_and_distinct_mode_collapses_them(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 0.5), ("d", 2.0), ("e", 3.0)], "name string, value double")
    rows = top_k(df, 3, ["value", "name"]).orderBy("rank").collect()
    assert [r.name for r in rows] == ["c", "a", "b"]
    distinct = smallest_distinct(df.repartition(3), 3, "value", "name").orderBy("rank").collect()
    assert [(r.value, r.name) for r in distinct] == [(0.5, "c"), (1.0, "a"), (2.0, "d")]


def test_top_k_per_group_matches_brute_force_with_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.5 else f"g{rng.randint(0, 9)}",
             rng.choice([None, float("nan"), round(rng.random() * 100, 1)])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = top_k_per_group(df, ["g"], [Order("v", ascending=False)], 3).collect()
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)

    def key(v):
        # Spark's descending order: NaN first, then numbers, nulls last.
        if v is None:
            return (2, 0)
        if math.isnan(v):
            return (0, 0)
        return (1, -v)

    expected = {(g, i + 1): vs for g, vals in by_group.items() for i, vs in enumerate(sorted(vals, key=key)[:3])}
    actual = {(r.g, r.position): r.v for r in got}
    assert set(actual) == set(expected)
    for k, v in expected.items():
        a = actual[k]
        assert (v is None and a is None) or (v is not None and math.isnan(v) and math.isnan(a)) or a == v


def test_number_within_groups_spans_tasks(spark):
    rng = random.Random(7)
    rows = [("p0" if rng.random() < 0.4 else f"p{rng.randint(1, 30)}", float(rng.randint(0, 500))) for _ in range(5000)]
    df = spark.createDataFrame(rows, "person string, value double")
    got = number_within_groups(df, ["person"], ["value"], partitions=6).collect()
    assert len(got) == len(rows)
    per = {}
    for r in got:
        per.setdefault(r.person, []).append((r.position, r.value))
    for person, items in per.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert [v for _, v in items] == sorted(v for q, v in rows if q == person)


def test_frequent_items_of_a_vocabulary_larger_than_the_sketch(spark):
    rng = random.Random(11)
    words = [f"w{min(int(rng.expovariate(0.05)), 30)}" if i % 2 else f"rare{i}" for i in range(20000)]
    df = spark.createDataFrame([(w,) for w in [*words, None]], "word string").repartition(4)
    exact = Counter(words)
    got = frequent_items(df, "word", 10, 1024).collect()
    assert len(got) == 10
    assert all(abs(r.estimate - exact[r.word]) <= 4 * len(words) / 1024 for r in got)
    assert {w for w, n in exact.most_common(10) if n > exact.most_common(11)[10][1] + 80} <= {r.word for r in got}


def test_read_delimited_error_modes(spark, tmp_path):
    path = str(tmp_path / "lines")
    with open(path, "w") as fh:
        fh.write("1 9.1\n2 3.0 extra\n3\nx 1.0\n")
    schema = "id bigint, score double"
    lenient = sorted(map(tuple, read_delimited(spark, path, schema, on_error="null").collect()), key=repr)
    assert lenient == sorted([(1, 9.1), (2, 3.0), (3, None), (None, 1.0)], key=repr)
    assert sorted(map(tuple, read_delimited(spark, path, schema, on_error="drop").collect())) == [(1, 9.1), (2, 3.0)]
    with pytest.raises(Exception):
        read_delimited(spark, path, schema, on_error="fail").collect()


def _exam_frames(spark):
    students = spark.createDataFrame(
        [(1, "ann"), (2, "bob"), (3, "cy"), (4, "di"), (6, "fay"), (8, None)], "student_id bigint, name string"
    )
    scores = spark.createDataFrame(
        [(1, 9.1), (1, 4.0), (2, 9.0), (2, 8.9), (3, 2.5), (5, 9.9), (6, 9.5), (6, 9.5), (8, float("nan")),
         (8, 10.5), (3, None)],
        "student_id bigint, score double",
    )
    # Made-up addresses for the test.
    emails = spark.createDataFrame(
        [(1, "ann@example.com"), (2, "bob@example.com"), (3, "cy@example.com"), (4, "di@example.com"),
         (5, "eve@example.com"), (7, "gus@example.com"), (3, "cy2@example.com")],
        "student_id bigint, email string",
    )
    return students, emails, scores


def test_pass_plans_agree(spark):
    students, _, scores = _exam_frames(spark)
    expected = [(1, "ann", 9.1), (6, "fay", 9.5), (8, None, 10.5)]
    for plan in ("prefilter", "preaggregate", "join_first"):
        for partitions in (None, 3):
            got = sorted(map(tuple, exams.passed(students, scores, plan=plan, partitions=partitions).collect()))
            assert got == expected, (plan, partitions)
    assert exams.count_passed(students, scores).collect()[0].passed == 3


def test_notices_inner_and_outer(spark):
    students, emails, scores = _exam_frames(spark)
    inner = sorted(map(tuple, exams.notices_for_all_sources(students, emails, scores).collect()))
    assert inner == [
        (1, "ann@example.com", "PASSED"), (2, "bob@example.com", "PASSED"),
        (3, "cy2@example.com", "FAILED"), (3, "cy@example.com", "FAILED"),
    ]
    outer = {r.student_id: (r.email, r.notice) for r in exams.notices_for_any_source(students, emails, scores).collect()}
    assert outer == {
        1: ("ann@example.com", "PASSED"), 2: ("bob@example.com", "PASSED"), 3: ("cy2@example.com", "FAILED"),
        4: (None, None), 5: ("eve@example.com", "PASSED"), 6: (None, None), 7: (None, None), 8: (None, None),
    }


def test_smallest_readings_plan_is_take_ordered(spark, sf001):
    from keywise.plans import metrics

    df = metrics.readings(metrics.feed(spark, sf001)).orderBy("value", "name").limit(10)
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString()


def test_parquet_scan_prunes_columns(spark, sf001):
    plan = exams.max_score_per_student(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "taken_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_environment_names_data_folder():
    assert os.environ.get("TEST_DATA_DIR")


def test_metric_line_validity_edge_cases(spark):
    from keywise.sources.feeds import lenient_metric_readings, metric_readings

    # Made-up feed lines for the test.
    lines = ["a 5", "a 5\n", "a 5 x\ny", "a\t5", "a  5", "b +1.5e3", "c .5", "d 1e400", "e NaN", "", "f -2 extra",
             " 3", "g 1.2E-05", "7 8"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: (r.valid, r.name, r.value) for r in metric_readings(df).collect()}
    valid = {k for k, v in got.items() if v[0]}
    assert valid == {"a 5", "a 5 x\ny", "b +1.5e3", "c .5", "f -2 extra", "g 1.2E-05", "7 8"}
    assert got["b +1.5e3"][1:] == ("b", 1500.0)
    assert got["g 1.2E-05"][2] == 1.2e-05
    lenient = [tuple(r) for r in lenient_metric_readings(df).collect()]
    assert lenient[3] == ("a\t5", None) and lenient[9] == (None, None) and lenient[11] == (None, 3.0)


def test_bucketed_tables_join_without_exchange(spark, sf001):
    import tempfile as _tempfile

    students = spark.read.parquet(f"{sf001}/students.parquet")
    scores = spark.read.parquet(f"{sf001}/exam_scores.parquet")
    root = _tempfile.mkdtemp(prefix="buckets-") + "/store-abc"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = exams.passed_from_buckets(spark, students, scores, root)
        plan = result._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan
    assert result.count() == exams.passed(students, scores).count()


def test_cogroup_shuffles_once(spark, sf001):
    plan = exams.student_exam_cogroup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_threshold_label_and_capitalisation(spark):
    from keywise.functions import capitalize_first, threshold_label

    df = spark.createDataFrame([(9.0,), (8.9,), (None,), (9.5,)], "v double")
    inclusive = [r[0] for r in df.select(threshold_label(F.col("v"), 9.0, "PASSED", "FAILED")).collect()]
    strict = [r[0] for r in df.select(threshold_label(F.col("v"), 9.0, "PASSED", "FAILED", inclusive=False)).collect()]
    assert inclusive == ["PASSED", "FAILED", None, "PASSED"]
    assert strict == ["FAILED", "FAILED", None, "PASSED"]
    words = spark.createDataFrame([("élan vital",), ("x",), ("",)], "w string")
    assert [r[0] for r in words.select(capitalize_first(F.col("w"))).collect()] == ["Élan vital", "X", ""]


@pytest.mark.parametrize("job", [
    exams.passed_students, exams.student_report_card,
    messages.sender_text_stats, messages.sender_top_words,
])
def test_results_do_not_depend_on_partition_count(spark, sf0001, job):
    from tests.conftest import rows_of

    results = []
    for partitions in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(rows_of(job(spark, sf0001).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_ranking_does_not_depend_on_partition_count(spark, sf0001):
    from keywise.plans import encounters
    from tests.conftest import rows_of

    present = spark.read.parquet(f"{sf0001}/encounters.parquet").where(F.col("approach_value").isNotNull())
    a = rows_of(number_within_groups(present, ["person_id"], ["approach_value"], partitions=2).collect())
    b = rows_of(number_within_groups(present, ["person_id"], ["approach_value"], partitions=9).collect())
    assert a == b == rows_of(encounters.encounter_ranked_readings(spark, sf0001).select(
        "person_id", "approach_value", "position").collect())


def test_smallest_distinct_with_heavy_repeats_stays_exact(spark):
    rows = [("z", 5.0)] * 3000 + [("a", 7.0), ("b", 6.0), ("c", 5.0)]
    df = spark.createDataFrame(rows, "name string, value double").repartition(4)
    got = [(r.value, r.name) for r in smallest_distinct(df, 3, "value", "name").orderBy("rank").collect()]
    assert got == [(5.0, "c"), (6.0, "b"), (7.0, "a")]


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (95, 90)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {i: 1 for i in range(1, 41)} | {90: 90, 95: 90, 100: 90}


def test_running_totals_of_a_group_cut_into_many_slices(spark):
    rng = random.Random(3)
    rows = [("hot" if i % 3 else f"g{i % 5}", i * 7 % 601, rng.randrange(9)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, at int, n int")
    got = running_totals(df, ["g"], ["at"], F.col("n"), partitions=7).collect()
    expected = {
        (g, at, n, sum(m for h, b, m in rows if h == g and b < at), sum(m for h, _, m in rows if h == g)) for g, at, n in rows
    }
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected
