"""Generated tables: exact sizes, value ranges, skew, and the same rows
whatever the partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keywise.sources import synth


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_table_columns_and_ranges(spark):
    cols = {"d": ("double", 10.0), "l": ("long", 5), "i": ("int_between", 3, 6), "s": ("text", 4), "c": ("code", 7)}
    t = synth.table(spark, 2000, cols, seed=1)
    r = t.agg(F.min("d"), F.max("d"), F.min("l"), F.max("l"), F.min("i"), F.max("i"),
              F.max(F.length("s")), F.count_distinct("c")).collect()[0]
    assert 0 <= r[0] and r[1] < 10 and (r[2], r[3]) == (0, 4) and (r[4], r[5]) == (3, 5)
    assert r[6] == 4 and r[7] == 2000
    with pytest.raises(ValueError):
        synth.table(spark, 1, {"x": ("int_between", 2, 2)})


def test_generation_ignores_partitioning(spark):
    a = synth.laptops(spark, 500, seed=4)
    b = synth.laptops(spark, 500, seed=4).repartition(7)
    assert _same(a, b)


def test_laptops_and_offers_are_skewed_and_on_grid(spark):
    laps = synth.laptops(spark, 20000, seed=2, skew=0.5)
    share = laps.where(F.col("model") == synth.DEFAULT_CATALOGUE[0][1]).count() / 20000
    assert abs(share - (0.5 + 0.5 / len(synth.DEFAULT_CATALOGUE))) < 0.02
    assert laps.select("registration").distinct().count() == 20000
    speeds = {r[0] for r in laps.select("proc_speed").distinct().collect()}
    assert speeds == {round(3.0 + 0.1 * i, 1) for i in range(9)}
    offers = synth.laptop_offers(spark, 5000, seed=2)
    r = offers.agg(F.min("sale_price"), F.max("sale_price")).collect()[0]
    assert r[0] >= 500 and r[1] <= 1999


def test_metric_lines_parse_back(spark):
    from keywise.sources.feeds import valid_metric_readings

    lines = synth.metric_lines(spark, 3000, seed=5)
    readings = valid_metric_readings(lines)
    assert readings.count() == 3000
    r = readings.agg(F.min("value"), F.max("value"), F.max(F.length("name"))).collect()[0]
    assert r[0] >= 0 and r[1] < 1e6 and r[2] == 17


def test_exam_tables_relate(spark):
    t = synth.exam_tables(spark, 1000, 5, seed=6)
    assert t["students"].count() == 1000 and t["students"].select("student_id").distinct().count() == 1000
    per = t["exam_scores"].groupBy("student_id").agg(F.count("*").alias("n"), F.count_distinct("score").alias("d"))
    r = per.agg(F.min("n"), F.max("n"), F.sum(F.col("n") - F.col("d"))).collect()[0]
    assert r[0] >= 1 and r[1] <= 5 and r[2] == 0
    assert t["student_emails"].join(t["students"], "student_id", "left_anti").count() == 0


def test_encounters_hot_person(spark):
    e = synth.encounters(spark, 100, 20, seed=8, skew=0.3)
    assert e.count() == 2000
    hot = e.where(F.col("person_id") == "person_0").count() / 2000
    assert abs(hot - 0.3) < 0.05
