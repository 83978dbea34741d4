"""Approximate answers within their stated error, round trips of the
writers, the movie jobs and the text generator."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keywise.plans import encounters, exams, messages, metrics
from keywise.sources.synth import text_corpus
from tests.conftest import duck


def test_approx_distinct_names_within_three_percent(spark, sf001):
    got = metrics.approx_distinct_metric_names(spark, sf001).collect()[0].names
    exact = duck(sf001, f"SELECT count(DISTINCT name) FROM ({metrics.INGESTED_READINGS_SQL})", ["metric_lines"])[0][0]
    assert abs(got - exact) <= 0.03 * exact


def test_approx_attempting_students_within_five_percent(spark, sf001):
    got = {r.week_start: r.students for r in exams.approx_attempting_students(spark, sf001).collect()}
    exact = dict(duck(sf001, "SELECT date_trunc('week', taken_at)::DATE, count(DISTINCT student_id) FROM exam_scores "
                             "GROUP BY ROLLUP (1)", ["exam_scores"]))
    assert set(got) == set(exact)
    for week, n in exact.items():
        assert abs(got[week] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    values = sorted(r[1] for r in duck(sf001, metrics.INGESTED_READINGS_SQL, ["metric_lines"]))
    n = len(values)
    for row in metrics.approx_metric_quantiles(spark, sf001).collect():
        lo = sum(v < row.value for v in values)
        hi = sum(v <= row.value for v in values)
        target = row.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_median_per_person_within_rank_error(spark, sf001):
    got = {r.person_id: (r.readings, r.median) for r in encounters.approx_median_approach_per_person(spark, sf001).collect()}
    rows = duck(sf001, "SELECT person_id, approach_value FROM encounters WHERE approach_value IS NOT NULL", ["encounters"])
    per = {}
    for p, v in rows:
        per.setdefault(p, []).append(v)
    assert set(got) == set(per)
    for p, vals in per.items():
        vals.sort()
        n, median = got[p]
        assert n == len(vals)
        lo = sum(v < median for v in vals) + 1
        hi = sum(v <= median for v in vals)
        slack = max(1, 0.01 * n)
        assert lo - slack <= n / 2 <= hi + slack


def test_approx_top_words_within_bound(spark, sf001):
    got = {r.word: r.occurrences for r in messages.approx_top_words(spark, sf001).collect()}
    exact = dict(duck(sf001, "SELECT word, occurrences FROM (" + messages.WORD_FREQUENCIES_SQL + ")", ["message_lines"]))
    total = sum(exact.values())
    assert len(got) == 20
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    for w, n in exact.items():
        if n > twentieth + 0.002 * total:
            assert w in got


def test_closest_encounters_match_sql(spark, sf001):
    from tests.conftest import assert_same

    assert_same(encounters.closest_encounters_per_person(spark, sf001),
                duck(sf001, encounters.CLOSEST_READINGS_SQL, ["encounters"]))


def test_metric_export_round_trip_is_exact(spark, sf001):
    back = metrics.export_metrics_delimited(spark, sf001)
    original = metrics.readings(metrics.feed(spark, sf001))
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_text_corpus_is_seeded_and_shaped(spark, sf001):
    vocab = spark.read.parquet(f"{sf001}/vocabulary.parquet")
    corpus = text_corpus(spark, vocab, 100_000, 10_000, n_senders=5, seed=3)
    assert corpus.count() == 10_000
    stats = corpus.select(
        F.sum(F.size(F.split("text", " "))).alias("words"),
        F.min(F.col("sender").cast("int")).alias("lo"),
        F.max(F.col("sender").cast("int")).alias("hi"),
    ).collect()[0]
    assert abs(stats.words - 100_000) <= 0.02 * 100_000
    assert (stats.lo, stats.hi) == (1, 5)
    again = text_corpus(spark, vocab.repartition(5), 100_000, 10_000, n_senders=5, seed=3)
    assert corpus.exceptAll(again).count() == 0
    first = corpus.select("text").first().text
    assert first[0].isupper() and first.endswith(".")


def test_command_line_lists_and_runs_jobs(spark, sf0001, capsys):
    from keywise.__main__ import jobs, main

    assert "passed_students_count" in jobs() and "feed" not in jobs()
    assert main(["--list"]) == 0
    assert "sender_text_stats" in capsys.readouterr().out
    assert main(["passed_students_count", sf0001, "--rows", "1"]) == 0
    assert "passed" in capsys.readouterr().out


def test_command_line_writes_output_once(spark, sf0001, tmp_path):
    from keywise.__main__ import main

    out = str(tmp_path / "passed")
    assert main(["passed_students", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == exams.passed_students(spark, sf0001).count()
    with pytest.raises(Exception):
        main(["passed_students", sf0001, "--output", out])


def test_csv_keeps_text_as_it_is(spark, tmp_path):
    """Padding, empty text, quotes and line breaks, all made up for the test."""
    from keywise.sources.writers import read_csv, write_csv

    rows = [(" padded ", 1.0), ("", 2.0), (None, 3.0), ('say "hi", you', None), ("two\nlines", 4.0), ("a\rb", 5.0), ("c\r\nd\\", 6.0), ("#x", 7.0)]
    df = spark.createDataFrame(rows, "id string, v double")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), "id string, v double").collect()), key=repr) == sorted(rows, key=repr)


def test_movie_records_are_judged_apart_from_their_fields(spark):
    """Records made up for the test."""
    from keywise.sources.feeds import movie_catalogue

    good = {
        '{"Title":"a","IMDB_Rating":"N/A","US_Gross":1.5E7}': ("a", None, 15_000_000),
        '{"Title":1941,"IMDB_Rating":7,"US_Gross":"Unknown"}': ("1941", 7.0, None),
        ' {"IMDB_Rating":7.5} ': (None, 7.5, None),
        "{}": (None, None, None),
    }
    bad = ['{"Title":"a"} xyz', '{"Title":"a"}{"Title":"b"}', '{"Title":"a"},{"Title":"b"}', '[{"Title":"a"}]', "{'Title':1}", '{"Title":"a"', "7", "", None]
    rows = movie_catalogue(spark.createDataFrame([(r,) for r in [*good, *bad]], "record string")).collect()
    assert {r.record: (r.title, r.imdb_rating, r.us_gross) for r in rows if r.valid} == good
    assert sum(not r.valid for r in rows) == len(bad)
