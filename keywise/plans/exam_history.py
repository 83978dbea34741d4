"""Exam attempts over time: retakes, a log of the notices that fell due, an
archive by exam day, and registrations that may belong to one person.

The inputs are those of ``keywise.plans.exams``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keywise.functions.calendar import day_of, week_start
from keywise.operators.graph import components
from keywise.operators.topk import number_within_groups, running_maximum, running_totals
from keywise.plans.exams import ID, NOTICE_MARK, PASS_MARK, counted
from keywise.sources.tables import read_table
from keywise.workspace import exists, new_folder

ATTEMPT = [ID, "score", "taken_at", "received_at"]
NOTICE_SCHEMA = "student_id bigint, notice string, due_at timestamp_ntz, email string"
ARCHIVE_SCHEMA = "student_id bigint, score double, taken_at timestamp_ntz, received_at timestamp_ntz"


# --------------------------------------------------------------------------
# Retakes


ATTEMPT = [ID, "score", "taken_at", "received_at"]


def retakes(students: DataFrame, scores: DataFrame) -> DataFrame:
    """Per attempt number: students with such an attempt, their mean score,
    how many did better than the time before, and how many passed for the
    first time.  Equal rows count once."""
    known = counted(scores).select(*ATTEMPT).distinct().join(students.select(ID), ID, "left_semi")
    numbered = number_within_groups(known, [ID], ["taken_at", "received_at", "score"], "attempt")
    # An attempt meets the one before it by grouping, which a student with
    # very many attempts does not slow down.
    own = numbered.select(ID, "attempt", "score", F.lit(None).cast("double").alias("_last"))
    last = numbered.select(ID, F.col("attempt") + 1, F.lit(None).cast("double"), "score")
    pairs = own.union(last).groupBy(ID, "attempt").agg(F.max("score").alias("score"), F.max("_last").alias("_last"))
    per_number = pairs.where(F.col("score").isNotNull()).groupBy("attempt").agg(
        F.count(F.lit(1)).alias("students"),
        F.avg("score").alias("avg_score"),
        F.count_if(F.col("score") > F.col("_last")).alias("improved"),
    )
    first = numbered.where(F.col("score") > PASS_MARK).groupBy(ID).agg(F.min("attempt").alias("attempt"))
    passes = first.groupBy("attempt").agg(F.count(F.lit(1)).alias("first_passes"))
    return per_number.join(passes, "attempt", "left").na.fill(0, ["first_passes"])


def retake_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether taking the exam again helps, per attempt number."""
    return retakes(read_table(spark, tables_dir, "students"), read_table(spark, tables_dir, "exam_scores"))


# --------------------------------------------------------------------------
# Log of notices


def due_notices(students: DataFrame, emails: DataFrame, scores: DataFrame) -> DataFrame:
    """Every notice a registered student was due so far: the first one, and
    PASSED once a FAILED student reaches the mark."""
    moments = counted(scores).groupBy(ID).agg(
        F.min("received_at").alias("_first"),
        F.min(F.when(F.col("score") >= NOTICE_MARK, F.col("received_at"))).alias("_passed"),
    )
    failed = F.when(F.col("_passed").isNull() | (F.col("_first") < F.col("_passed")), F.col("_first"))
    message = F.explode(F.array(_message("FAILED", failed), _message("PASSED", F.col("_passed"))))
    due = moments.join(students.select(ID), ID, "left_semi").select(ID, message.alias("_m")).where("_m.due_at IS NOT NULL")
    address = emails.groupBy(ID).agg(F.min("email").alias("email"))
    return due.select(ID, "_m.notice", "_m.due_at").join(address, ID, "left")


def _message(notice: str, due_at: Column) -> Column:
    return F.struct(F.lit(notice).alias("notice"), due_at.alias("due_at"))


def log_due_notices(students: DataFrame, emails: DataFrame, scores: DataFrame, log: str) -> DataFrame:
    """Add to the table at ``log`` the notices it does not have yet and return
    it.  ``scores`` holds all attempts received so far.  Rows are only ever
    added, so a run that stopped half way is completed by the next."""
    spark = students.sparkSession
    due = due_notices(students, emails, scores)
    if exists(spark, log):
        due = due.join(spark.read.schema(NOTICE_SCHEMA).parquet(log), [ID, "notice"], "left_anti")
    due.select(ID, "notice", "due_at", "email").write.mode("append").parquet(log)
    return spark.read.schema(NOTICE_SCHEMA).parquet(log)


def exam_notice_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every notice that fell due as attempts arrived, each one once."""
    return log_due_notices(
        read_table(spark, tables_dir, "students"),
        read_table(spark, tables_dir, "student_emails"),
        read_table(spark, tables_dir, "exam_scores"),
        new_folder(spark, "notice_log"),
    )


# --------------------------------------------------------------------------
# Archive by exam day


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived attempts with their ``exam_day``; a filter on it reads
    only the folders of those days."""
    schema = ARCHIVE_SCHEMA + ", exam_day date, arrival_week date"
    if not exists(spark, archive):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(archive)


def archive_week(scores: DataFrame, week: str, archive: str) -> None:
    """Add the distinct attempts received in the week from Monday ``week``.

    Equal attempts arrive at the same moment, so they can only be in the
    archive under the same week.  What is there already is left out, and
    nothing is ever rewritten: adding a week again, or after a stop, adds
    just the missing rows."""
    spark = scores.sparkSession
    start = F.lit(week).cast("date")
    arrived = F.col("received_at")
    batch = scores.where((arrived >= start.cast("timestamp_ntz")) & (arrived < (start + 7).cast("timestamp_ntz")))
    batch = batch.select(*ATTEMPT).distinct().withColumns({"exam_day": day_of(F.col("taken_at")), "arrival_week": start})
    there = read_archive(spark, archive).where(F.col("arrival_week") == start)
    there = there.select(*[F.col(c).alias(f"_{c}") for c in ATTEMPT])
    new = batch.join(there, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ATTEMPT], "left_anti")
    # Tasks take whole days, and split a day only where it is large.
    new.hint("rebalance", "exam_day").write.mode("append").partitionBy("exam_day", "arrival_week").parquet(archive)


def archive_by_exam_day(scores: DataFrame, archive: str) -> DataFrame:
    """Add all attempts to ``archive``, one week of arrival after the other,
    and return it."""
    weeks = scores.select(week_start(F.col("received_at")).cast("string").alias("week")).distinct().orderBy("week")
    for (week,) in weeks.collect():
        archive_week(scores, week, archive)
    return read_archive(scores.sparkSession, archive).select(*ATTEMPT, "exam_day")


def exam_day_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct attempts, stored by exam day as they arrived week by week."""
    return archive_by_exam_day(read_table(spark, tables_dir, "exam_scores"), new_folder(spark, "exam_archive"))


# --------------------------------------------------------------------------
# Registrations of one person


def known_at_attempt(scores: DataFrame) -> DataFrame:
    """Each distinct attempt with what its student knew when taking it:
    ``known_results`` other scores had arrived by then, ``known_best`` at most.

    Arrivals and attempts are put on one time axis per student, and an attempt
    sees the arrivals ahead of it.  Its own score may be among them (if it
    arrived at once); where that is the best one, the second best counts.
    """
    rows = scores.select(*ATTEMPT).distinct()
    result = F.when(F.col("score").isNotNull() & ~F.isnan("score"), F.col("score"))
    attempts = rows.select("*", F.col("taken_at").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("double").alias("result"))
    arrivals = rows.select("*", F.col("received_at").alias("at"), F.lit(0).alias("kind"), result.alias("result"))
    axis, order = attempts.unionByName(arrivals.where("result is not null")), ["at", "kind"]
    axis = running_maximum(axis, [ID], order, "result", "best")
    # The second best so far: the best of all scores that a better one stood before or pushed aside.
    axis = axis.withColumn("lesser", F.when(F.col("best").isNotNull() & F.col("result").isNotNull(), F.least("best", "result")))
    axis = running_maximum(axis, [ID], order, "lesser", "second")
    axis = running_totals(axis, [ID], order, F.col("result").isNotNull().cast("long"), "known", "all")
    own = result.isNotNull() & (F.col("received_at") <= F.col("taken_at"))
    return axis.where("kind = 1").select(
        *ATTEMPT,
        (F.col("known") - own.cast("long")).alias("known_results"),
        F.when(own & (F.col("score") == F.col("best")), F.col("second")).otherwise(F.col("best")).alias("known_best"),
    )


def best_score_known_at_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best score each student knew of when taking an exam, given that results arrive later."""
    return known_at_attempt(read_table(spark, tables_dir, "exam_scores"))


def same_person(students: DataFrame, emails: DataFrame) -> DataFrame:
    """Students linked by an equal name or address, directly or through others:
    the group's smallest id and its size.  Surrounding blanks and case do not
    count; students linked to nobody are left out."""

    def marks(df: DataFrame, kind: str) -> DataFrame:
        text = F.lower(F.btrim(F.col(kind), F.lit(" \t\r\n")))
        return df.select(ID, F.lit(kind).alias("kind"), text.alias("mark")).where(F.col("mark") != "")

    known = emails.join(students.select(ID), ID, "left_semi")
    shared = marks(students, "name").unionByName(marks(known, "email")).distinct()
    # Everybody with a mark is linked to the first who has it.
    first = shared.groupBy("kind", "mark").agg(F.min(ID).alias("b"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    links = shared.join(first, ["kind", "mark"]).select(F.col(ID).alias("a"), "b")
    found = components(links)
    sizes = found.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    return found.join(sizes, "root").select(F.col("node").alias(ID), F.col("root").alias("group_id"), "members")


def duplicate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of exam registrations that may belong to one person."""
    return same_person(read_table(spark, tables_dir, "students"), read_table(spark, tables_dir, "student_emails"))


# --------------------------------------------------------------------------
# The same results stated as SQL over the tables (DuckDB dialect).

RETAKES_SQL = """
WITH d AS (SELECT DISTINCT student_id, score, taken_at, received_at FROM exam_scores
           WHERE score IS NOT NULL AND NOT isnan(score) AND student_id IN (SELECT student_id FROM students)),
     n AS (SELECT *, row_number() OVER w AS attempt, lag(score) OVER w AS last,
                  count(*) FILTER (WHERE score > 9.0) OVER (w ROWS UNBOUNDED PRECEDING) AS passes
           FROM d WINDOW w AS (PARTITION BY student_id ORDER BY taken_at, received_at, score))
SELECT attempt, count(*) AS students, avg(score) AS avg_score, count(*) FILTER (WHERE score > last) AS improved,
       count(*) FILTER (WHERE score > 9.0 AND passes = 1) AS first_passes
FROM n GROUP BY attempt
"""

NOTICE_LOG_SQL = """
WITH r AS (SELECT student_id, received_at, max(max(score)) OVER (PARTITION BY student_id ORDER BY received_at) AS best
           FROM exam_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2),
     n AS (SELECT student_id, CASE WHEN best >= 9.0 THEN 'PASSED' ELSE 'FAILED' END AS notice, min(received_at) AS due_at
           FROM r GROUP BY 1, 2),
     e AS (SELECT student_id, min(email) AS email FROM student_emails GROUP BY 1)
SELECT n.student_id, n.notice, n.due_at, e.email
FROM n SEMI JOIN students USING (student_id) LEFT JOIN e USING (student_id)
"""

ARCHIVE_SQL = """
SELECT DISTINCT student_id, score, taken_at, received_at, taken_at::DATE AS exam_day FROM exam_scores
"""

SAME_PERSON_SQL = """
WITH RECURSIVE
     m AS (SELECT student_id, 'name' AS kind, lower(trim(name, ' ' || chr(9) || chr(10) || chr(13))) AS mark FROM students
           UNION
           SELECT student_id, 'email', lower(trim(email, ' ' || chr(9) || chr(10) || chr(13)))
           FROM student_emails SEMI JOIN students USING (student_id)),
     links AS (SELECT DISTINCT a.student_id AS a, b.student_id AS b FROM m a JOIN m b USING (kind, mark) WHERE mark != ''),
     reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS student_id, min(b) AS group_id, count(*) AS members FROM reach GROUP BY a HAVING count(*) > 1
"""

KNOWN_AT_ATTEMPT_SQL = """
WITH attempts AS (SELECT DISTINCT * FROM exam_scores), numbered AS (SELECT *, row_number() OVER () AS i FROM attempts)
SELECT a.student_id, a.score, a.taken_at, a.received_at, count(b.i) AS known_results, max(b.score) AS known_best
FROM numbered a LEFT JOIN numbered b
  ON a.student_id = b.student_id AND a.i != b.i AND b.received_at <= a.taken_at AND b.score IS NOT NULL AND NOT isnan(b.score)
GROUP BY a.i, a.student_id, a.score, a.taken_at, a.received_at
"""
