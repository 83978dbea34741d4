"""Restartable jobs: streams resumed from their checkpoint and the daily
upsert store resumed from its commit log give the same final tables."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from keywise.plans import exam_history, upsert
from keywise.plans.upsert import BestScoreStore, upsert_by_day
from tests.conftest import data_dir, rows_of

EXAM_SCHEMA = "student_id bigint, score double, taken_at timestamp_ntz, received_at timestamp_ntz"


def _land(df, folder, parts):
    for i, part in enumerate(parts):
        df.where(part).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"f{i:03d}"))


def test_upsert_resumes_and_replays_without_change(spark, monkeypatch):
    monkeypatch.setattr(upsert, "WHOLE_EVERY", 4)
    folder = data_dir("sf0.001")
    scores = spark.read.parquet(f"{folder}/exam_scores.parquet").where(
        F.col("received_at") < F.lit("2026-02-05").cast("timestamp_ntz")
    )
    root = tempfile.mkdtemp(prefix="upsert-")
    days = sorted(r[0] for r in scores.select(F.to_date("received_at").cast("string")).distinct().collect())
    store = BestScoreStore(spark, root)
    # A first run stops half way through the days.
    for day in days[: len(days) // 2]:
        batch = scores.where(F.to_date("received_at").cast("string") == day)
        store.merge(day, batch, "2025-12-01")
    final = upsert_by_day(spark, scores, root)
    expected = (
        scores.where(F.col("score").isNotNull() & ~F.isnan("score"))
        .groupBy("student_id")
        .agg(
            F.max("score"),
            F.count_distinct("score", "taken_at"),
            F.max("taken_at"),
        )
    )
    assert rows_of(final.collect()) == rows_of(expected.collect())
    # Re-running a committed batch changes nothing.
    store.merge(days[0], scores, "2025-12-01")
    assert rows_of(BestScoreStore(spark, root).table().collect()) == rows_of(expected.collect())
    assert [b[:10] for b in BestScoreStore(spark, root).committed()] == days


def test_upsert_takes_rows_that_arrive_later_on_the_newest_day(spark):
    schema = "student_id long, score double, taken_at timestamp_ntz, received_at timestamp_ntz"
    moment = lambda text: datetime.fromisoformat(f"2026-02-{text}")
    morning = [(1, 4.0, moment("01 08:00"), moment("01 09:00")), (1, 5.0, moment("02 08:00"), moment("02 09:00"))]
    evening = [(1, 9.5, moment("02 18:00"), moment("02 19:00")), (2, 3.0, moment("02 18:00"), moment("02 19:00"))]
    root = tempfile.mkdtemp(prefix="upsert-")
    upsert_by_day(spark, spark.createDataFrame(morning, schema), root)
    for rows in (morning + evening, morning + evening, morning + evening + [(2, 4.0, moment("03 08:00"), moment("03 09:00"))]):
        table = upsert_by_day(spark, spark.createDataFrame(rows, schema), root)
        best = {r.student_id: (r.best_score, r.attempts) for r in table.collect()}
        assert best == {1: (9.5, 3), 2: (4.0, 2) if len(rows) > 4 else (3.0, 1)}


def test_upsert_merges_waiting_days_together_and_counts_repeats_once(spark, monkeypatch):
    start, calls, merge = datetime(2026, 1, 1), [], BestScoreStore.merge_in_order
    monkeypatch.setattr(BestScoreStore, "merge_in_order", lambda self, batches, *rest: calls.append(len(batches)) or merge(self, batches, *rest))
    # One attempt a day, and one dated after all of them that arrives every day again.
    ahead = start + timedelta(days=90)
    rows = [(1, float(d % 7), start + timedelta(days=d), start + timedelta(days=d)) for d in range(40)]
    rows += [(2, 5.0, ahead, start + timedelta(days=d)) for d in range(40)]
    root = tempfile.mkdtemp(prefix="upsert-")
    table = upsert_by_day(spark, spark.createDataFrame(rows, EXAM_SCHEMA), root)
    assert sorted(map(tuple, table.collect())) == [(1, 6.0, 40, rows[39][2]), (2, 5.0, 1, ahead)]
    assert calls == [32, 8]
    assert len(BestScoreStore(spark, root).committed()) == 40


def _best(scores):
    return rows_of(scores.where(~F.isnan("score")).groupBy("student_id").agg(F.max("score")).where("max(score) IS NOT NULL").collect())


def test_notice_log_takes_only_newly_due_notices(spark):
    scores = spark.read.parquet(f"{data_dir('sf0.001')}/exam_scores.parquet")
    students = spark.read.parquet(f"{data_dir('sf0.001')}/students.parquet")
    emails = spark.read.parquet(f"{data_dir('sf0.001')}/student_emails.parquet")
    log = os.path.join(tempfile.mkdtemp(prefix="notices-"), "log")
    early = scores.where(F.col("received_at") < F.lit("2026-03-15").cast("timestamp_ntz"))
    first = rows_of(exam_history.log_due_notices(students, emails, early, log).collect())
    second = rows_of(exam_history.log_due_notices(students, emails, scores, log).collect())
    assert len(second) > len(first) and set(first) < set(second)
    assert second == rows_of(exam_history.due_notices(students, emails, scores).select("student_id", "notice", "due_at", "email").collect())
    assert rows_of(exam_history.log_due_notices(students, emails, scores, log).collect()) == second


def test_archive_takes_a_week_again_and_leaves_other_days_alone(spark):
    moment = lambda text: datetime.fromisoformat(f"2026-02-{text}")
    rows = [
        (1, 4.0, moment("02 08:00"), moment("02 09:00")),
        (1, 4.0, moment("02 08:00"), moment("02 09:00")),
        (2, float("nan"), moment("03 08:00"), moment("04 09:00")),
        (3, None, moment("03 08:00"), moment("10 09:00")),
    ]
    late = (4, 9.0, moment("01 08:00"), moment("04 10:00"))
    archive = os.path.join(tempfile.mkdtemp(prefix="archive-"), "attempts")
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(archive) for f in names if f.endswith(".parquet")}
    assert exam_history.archive_by_exam_day(spark.createDataFrame(rows, EXAM_SCHEMA), archive).count() == 3
    before = files()
    assert exam_history.archive_by_exam_day(spark.createDataFrame(rows, EXAM_SCHEMA), archive).count() == 3
    assert files() == before
    again = exam_history.archive_by_exam_day(spark.createDataFrame([*rows, late], EXAM_SCHEMA), archive)
    assert rows_of(again.select("student_id").collect()) == [(1,), (2,), (3,), (4,)]
    assert before < files() and all("exam_day=2026-02-01" in f for f in files() - before)
