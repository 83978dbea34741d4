"""Exam results: who passed, which notice each candidate gets, and reports
on the attempts table.

Inputs are ``students(student_id, name)`` with unique ids,
``student_emails(student_id, email)`` (zero, one or several rows per id, ids
that may be unknown) and ``exam_scores(student_id, score, taken_at,
received_at)`` (several attempts per id, null and NaN scores, repeated rows).
A score counts when it is neither null nor NaN; unless a job says so, scores
are taken as given with no range check.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keywise.functions.calendar import day_of, week_start
from keywise.functions.numbers import nan_to_null, threshold_label
from keywise.functions.text import trim_space
from keywise.operators.cogroup import cogroup, cogroup_reduce
from keywise.operators.keyed import best_row_per_key, copartition, max_per_key
from keywise.operators.layout import save_bucketed
from keywise.sources.tables import read_table
from keywise.sources.writers import write_split
from keywise.workspace import new_folder, report


ID = "student_id"
# Best score at or above which a notice says PASSED (9.0 itself passes).
NOTICE_MARK = 9.0
# Best score strictly above which a student counts as passed.
PASS_MARK = 9.0
# Scores a valid attempt may hold.
SCORE_RANGE = (0.0, 9.9)


def counted(scores: DataFrame) -> DataFrame:
    """Attempts whose score is neither null nor NaN."""
    return scores.where(F.col("score").isNotNull() & ~F.isnan("score"))


def notice_of(best: Column, mark: float = NOTICE_MARK) -> Column:
    """'PASSED' at or above the mark, 'FAILED' below it, null without a score."""
    return threshold_label(best, mark, "PASSED", "FAILED", inclusive=True)


# --------------------------------------------------------------------------
# Who passed


def passed(
    students: DataFrame,
    scores: DataFrame,
    threshold: float = PASS_MARK,
    plan: str = "passing_first",
    partitions: int | None = None,
) -> DataFrame:
    """Registered students whose best score is strictly above ``threshold``:
    ``student_id``, ``name`` as stored, ``best_score``.

    All plans return the same rows; they differ in how much data moves.

    * ``passing_first`` (default): keep only attempts above the threshold, take
      the maximum per id, then join the names.  A student passes exactly when
      some attempt is above the threshold, and then that attempt's maximum is
      the best score, so the aggregate sees only passing attempts.
    * ``prefilter``: maximum per id over all attempts, threshold, join.
    * ``preaggregate``: maximum per id, join, threshold.
    * ``join_first``: join every attempt to its student, then reduce.
    * ``partitions=n`` first hash-partitions both inputs alike on the id, so
      the aggregate and the join that follow reuse that layout.
    """
    if partitions:
        students, scores = copartition([students, scores], ID, partitions)
    names = students.select(ID, "name")
    valid = counted(scores)
    if plan == "passing_first":
        best = max_per_key(valid.where(F.col("score") > threshold), ID, "score", "best_score")
        return best.join(names, ID).select(ID, "name", "best_score")
    if plan in ("prefilter", "preaggregate"):
        best, passing = max_per_key(valid, ID, "score", "best_score"), F.col("best_score") > threshold
        joined = best.where(passing).join(names, ID) if plan == "prefilter" else best.join(names, ID).where(passing)
        return joined.select(ID, "name", "best_score")
    if plan == "join_first":
        joined = valid.select(ID, "score").join(names, ID)
        best = joined.groupBy(ID, "name").agg(F.max("score").alias("best_score"))
        return best.where(F.col("best_score") > threshold).select(ID, "name", "best_score")
    raise ValueError(f"unknown plan {plan!r}")


def count_passed(students: DataFrame, scores: DataFrame, threshold: float = PASS_MARK) -> DataFrame:
    """One row: ``passed``, the number of registered students whose best
    score is above ``threshold``.  Only ids of passing attempts reach the
    semi-join with the registry."""
    passing = counted(scores).where(F.col("score") > threshold).select(ID).distinct()
    registered = passing.join(students.select(ID), ID, "left_semi")
    return registered.agg(F.count(F.lit(1)).alias("passed"))


def passed_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered students whose best exam score is above 9.0, with name."""
    return passed(read_table(spark, tables_dir, "students"), read_table(spark, tables_dir, "exam_scores"))


#: Name of each plan, with the arguments of ``passed``.
PASS_PLANS = {
    "join_first": {"plan": "join_first"},
    "preaggregate": {"plan": "preaggregate"},
    "prefilter": {"plan": "prefilter"},
    "copartitioned": {"plan": "join_first", "partitions": 10},
    "combined": {"plan": "prefilter", "partitions": 10},
}


def passed_students_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pass list by each of five plans, run one after the other; the
    time each took is reported."""
    path, result = new_folder(spark, "passed_by_plan"), None
    for name, settings in PASS_PLANS.items():
        rows = passed(read_table(spark, tables_dir, "students"), read_table(spark, tables_dir, "exam_scores"), **settings)
        start = time.perf_counter()
        rows.select(F.lit(name).alias("plan"), "*").write.parquet(f"{path}/{name}")
        report(f"plan {name} took {time.perf_counter() - start:.2f} s")
        written = spark.read.parquet(f"{path}/{name}")
        result = written if result is None else result.unionByName(written)
    return result


def passed_students_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many registered students have a best exam score above 9.0."""
    return count_passed(read_table(spark, tables_dir, "students"), read_table(spark, tables_dir, "exam_scores"))


# --------------------------------------------------------------------------
# Notices


def notices_for_all_sources(students: DataFrame, emails: DataFrame, scores: DataFrame) -> DataFrame:
    """A notice for every e-mail row of students found in all three tables.

    Two address rows give two notices; e-mails are kept as stored.  Scores
    are reduced to one best score per id before any join.
    """
    best = max_per_key(counted(scores), ID, "score", "best_score")
    qualified = best.join(students.select(ID), ID, "left_semi")
    return emails.select(ID, "email").join(qualified, ID).select(
        ID, "email", notice_of(F.col("best_score")).alias("notice")
    )


def notices_for_any_source(students: DataFrame, emails: DataFrame, scores: DataFrame) -> DataFrame:
    """One notice per id found in any of the three tables.

    The first (smallest) non-null address and the best score are gathered in
    one shuffle over all three inputs; without both, e-mail and notice are
    null.
    """
    frames = {
        "_registered": (students.select(ID, F.lit(True).alias("_registered")), "_registered"),
        "_email": (emails.select(ID, F.col("email").alias("_email")), "_email"),
        "_best": (scores.select(ID, nan_to_null(F.col("score")).alias("_best")), "_best"),
    }
    per_id = cogroup_reduce(frames, ID, {"_registered": "max", "_email": "min", "_best": "max"})
    complete = F.col("_email").isNotNull() & F.col("_best").isNotNull()
    return per_id.select(
        ID,
        F.when(complete, F.col("_email")).alias("email"),
        F.when(complete, notice_of(F.col("_best"))).alias("notice"),
    )


def exam_notices_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PASSED or FAILED notice per e-mail row of students in all three tables."""
    return notices_for_all_sources(
        read_table(spark, tables_dir, "students"),
        read_table(spark, tables_dir, "student_emails"),
        read_table(spark, tables_dir, "exam_scores"),
    )


def exam_notices_any_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notice (or null) per student id found in any exam table."""
    return notices_for_any_source(
        read_table(spark, tables_dir, "students"),
        read_table(spark, tables_dir, "student_emails"),
        read_table(spark, tables_dir, "exam_scores"),
    )


def student_exam_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student id, its names, addresses and scores from each table as
    sorted arrays (empty when a table has nothing for the id)."""
    students = read_table(spark, tables_dir, "students")
    emails = read_table(spark, tables_dir, "student_emails")
    scores = read_table(spark, tables_dir, "exam_scores")
    grouped = cogroup(
        {
            "names": (students.select(ID, F.col("name").alias("names")), "names"),
            "emails": (emails.select(ID, F.col("email").alias("emails")), "emails"),
            "scores": (scores.select(ID, F.col("score").alias("scores")), "scores"),
        },
        ID,
    )
    return grouped.select(ID, "names", "emails", "scores")


# --------------------------------------------------------------------------
# Per-student summaries


def distinct_attempts(scores: DataFrame) -> DataFrame:
    """Attempts with identical repeated rows counted once.  The rows are
    spread by all columns, so no student's attempts meet in one task."""
    return scores.dropDuplicates()


def report_cards(students: DataFrame, emails: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per student: name, first address, attempts, best and mean
    score and notice; identical repeated attempts count once."""
    contact = emails.groupBy(ID).agg(F.min("email").alias("email"))
    stats = (
        distinct_attempts(counted(scores))
        .groupBy(ID)
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max("score").alias("best_score"),
            F.avg("score").alias("mean_score"),
        )
    )
    joined = students.select(ID, "name").join(contact, ID, "left").join(stats, ID, "left")
    return joined.select(
        ID,
        "name",
        "email",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "best_score",
        "mean_score",
        notice_of(F.col("best_score")).alias("notice"),
    )


def student_report_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary row per registered student."""
    return report_cards(
        read_table(spark, tables_dir, "students"),
        read_table(spark, tables_dir, "student_emails"),
        read_table(spark, tables_dir, "exam_scores"),
    )


def max_score_per_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest counted score per student id in the attempts (null if none)."""
    scores = read_table(spark, tables_dir, "exam_scores")
    return max_per_key(scores, ID, "score", "max_score")


def best_attempt_per_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole best attempt of each student: highest score, then earliest
    taken_at, then earliest received_at."""
    scores = counted(read_table(spark, tables_dir, "exam_scores"))
    order = [-F.col("score"), F.col("taken_at"), F.col("received_at")]
    return best_row_per_key(scores, ID, order, [ID, "score", "taken_at", "received_at"])


def attempt_histogram(students: DataFrame, scores: DataFrame) -> DataFrame:
    """How many registered students made each number of distinct attempts,
    zero included; attempts of unknown ids are ignored."""
    per_id = distinct_attempts(scores).groupBy(ID).agg(F.count(F.lit(1)).alias("attempts"))
    per_student = students.select(ID).join(per_id, ID, "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")
    return per_student.select(attempts).groupBy("attempts").agg(F.count(F.lit(1)).alias("students"))


def attempt_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of registered students per number of exam attempts."""
    return attempt_histogram(read_table(spark, tables_dir, "students"), read_table(spark, tables_dir, "exam_scores"))


def several_emails(emails: DataFrame) -> DataFrame:
    """Ids with at least two distinct addresses after trimming and
    lower-casing; nulls ignored."""
    norm = F.lower(trim_space(F.col("email")))
    per_id = emails.where(F.col("email").isNotNull()).groupBy(ID).agg(F.array_sort(F.collect_set(norm)).alias("emails"))
    return per_id.where(F.size("emails") >= 2).select(ID, F.size("emails").cast("bigint").alias("addresses"), "emails")


def students_with_several_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student ids with more than one distinct e-mail address on file."""
    return several_emails(read_table(spark, tables_dir, "student_emails"))


def orphan_report(students: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows and distinct ids not registered in ``students``, and
    all rows.  The tables are stacked and reduced to one row per (table, id)
    in one grouping, and the registry is joined once."""
    stacked = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"), ID)
        stacked = part if stacked is None else stacked.unionByName(part)
    per_id = stacked.groupBy("table_name", ID).agg(F.count(F.lit(1)).alias("_rows"))
    marked = per_id.join(students.select(ID, F.lit(True).alias("_known")), ID, "left")
    orphan = F.col("_known").isNull()
    counted = marked.groupBy("table_name").agg(
        F.sum(F.when(orphan, F.col("_rows"))).cast("bigint").alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).alias("orphan_ids"),
        F.sum("_rows").cast("bigint").alias("total_rows"),
    )
    # An empty table has its row too.
    names = students.sparkSession.createDataFrame([(name,) for name in tables], "table_name string")
    return names.join(counted, "table_name", "left").na.fill(0)


def orphan_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the e-mail and score tables whose student is not registered."""
    return orphan_report(
        read_table(spark, tables_dir, "students"),
        {
            "student_emails": read_table(spark, tables_dir, "student_emails"),
            "exam_scores": read_table(spark, tables_dir, "exam_scores"),
        },
    )


# --------------------------------------------------------------------------
# Attempt-table reports


def score_bucket(score: Column) -> Column:
    """The score printed with one decimal, or 'null', 'NaN', 'out_of_range'."""
    lo, hi = SCORE_RANGE
    return (
        F.when(score.isNull(), F.lit("null"))
        .when(F.isnan(score), F.lit("NaN"))
        .when((score < lo) | (score > hi), F.lit("out_of_range"))
        .otherwise(F.format_string("%.1f", score))
    )


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct students per printed score value, with null, NaN
    and out-of-range scores in buckets of their own."""
    scores = read_table(spark, tables_dir, "exam_scores")
    per_pair = scores.groupBy(score_bucket(F.col("score")).alias("bucket"), ID).agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("bucket").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("students")
    )


def weekly_pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exam week (Monday start): counted attempts, distinct students and
    the share of attempts above 9.0."""
    scores = counted(read_table(spark, tables_dir, "exam_scores"))
    per_pair = scores.groupBy(week_start(F.col("taken_at")).alias("week_start"), ID).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("score") > PASS_MARK, 1)).alias("_pass")
    )
    return per_pair.groupBy("week_start").agg(
        F.sum("_n").cast("bigint").alias("attempts"),
        F.count(F.lit(1)).alias("students"),
        (F.sum("_pass") / F.sum("_n")).alias("pass_share"),
    )


# HyperLogLog sketch size for student counts: 2 ** 14 registers, about 0.8%
# relative standard error.
STUDENT_SKETCH_LG_K = 14


def approx_attempting_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct students with an attempt per exam week, plus a
    whole-table row with a null week: one rollup over HyperLogLog sketches
    (about 0.8% relative standard error), merged map-side."""
    scores = read_table(spark, tables_dir, "exam_scores")
    weeks = scores.select(week_start(F.col("taken_at")).alias("week_start"), ID)
    sketch = F.hll_sketch_agg(ID, STUDENT_SKETCH_LG_K)
    return weeks.rollup("week_start").agg(F.hll_sketch_estimate(sketch).alias("students"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exam day: rows, rows received more than 24 hours after the
    attempt, and the longest delay in whole seconds."""
    scores = read_table(spark, tables_dir, "exam_scores")
    delay_us = F.timestamp_diff("MICROSECOND", F.col("taken_at"), F.col("received_at"))
    delay_s = F.timestamp_diff("SECOND", F.col("taken_at"), F.col("received_at"))
    return scores.groupBy(day_of(F.col("taken_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay_us > 24 * 3600 * 1_000_000, 1)).alias("late_rows"),
        F.max(delay_s).cast("bigint").alias("max_delay_seconds"),
    )


# --------------------------------------------------------------------------
# Validation and storage


def rejection_reason(scores: DataFrame, known: Column) -> Column:
    """First failing check: null score, NaN score, out of range, unknown id."""
    s = F.col("score")
    lo, hi = SCORE_RANGE
    return (
        F.when(s.isNull(), F.lit("null score"))
        .when(F.isnan(s), F.lit("NaN score"))
        .when((s < lo) | (s > hi), F.lit("out of range"))
        .when(known.isNull(), F.lit("unknown student"))
    )


def clean_scores(students: DataFrame, scores: DataFrame, path: str):
    """Validate attempts in one pass over the table and write both outcomes
    below ``path``: the distinct valid attempts and, with a reason, every
    rejected row.  Returns the written ``SplitTables``."""
    known = students.select(ID, F.lit(True).alias("_known"))
    marked = scores.join(known, ID, "left")
    reason = rejection_reason(marked, F.col("_known"))
    # Equal rows are counted, and only rejected ones are repeated again.
    columns = [ID, "score", "taken_at", "received_at"]
    counted = marked.select(*columns, reason.alias("reason")).groupBy(*columns, "reason").agg(F.count(F.lit(1)).alias("_n"))
    copies = F.when(F.col("reason").isNull(), F.lit(1)).otherwise(F.col("_n"))
    deduped = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(*columns, "reason")
    return write_split(deduped, F.col("reason").isNull(), path)


def clean_exam_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct in-range attempts of known students; the rest is written to
    a quarantine with its reason.  Returns the clean attempts table."""
    written = clean_scores(
        read_table(spark, tables_dir, "students"),
        read_table(spark, tables_dir, "exam_scores"),
        new_folder(spark, "clean_exam_scores"),
    )
    return written.valid(spark).select(ID, "score", "taken_at", "received_at")


def store_bucketed(spark: SparkSession, tables: dict[str, DataFrame], root: str, buckets: int = 10) -> DataFrame:
    """Store each table unchanged, bucketed by student id into ``buckets``
    buckets with one shared layout, and report the stored row counts."""
    suffix = uuid.uuid4().hex[:12]
    counts = []
    for name, df in tables.items():
        stored = save_bucketed(df, f"{name}_by_student_{suffix}", f"{root}/{name}", ID, buckets)
        counts.append(stored.agg(F.count(F.lit(1)).alias("stored_rows")).select(F.lit(name).alias("table_name"), "*"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def passed_from_buckets(spark: SparkSession, students: DataFrame, scores: DataFrame, root: str, buckets: int = 10):
    """Store the registry and the attempts bucketed alike by student id, then
    find the passed students on the stored layout: the per-student maximum
    and the join read matching buckets together, with no exchange."""
    suffix = uuid.uuid4().hex[:12]
    stored_students = save_bucketed(students, f"students_by_student_{suffix}", f"{root}/students", ID, buckets)
    stored_scores = save_bucketed(scores, f"exam_scores_by_student_{suffix}", f"{root}/exam_scores", ID, buckets)
    return passed(stored_students, stored_scores, plan="prefilter")


def passed_students_copartitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passed students computed on tables stored bucketed by student id."""
    return passed_from_buckets(
        spark,
        read_table(spark, tables_dir, "students"),
        read_table(spark, tables_dir, "exam_scores"),
        new_folder(spark, "passed_buckets"),
    )


def copartitioned_exam_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the three exam tables bucketed alike by student id (10 buckets)."""
    names = ["students", "student_emails", "exam_scores"]
    tables = {n: read_table(spark, tables_dir, n) for n in names}
    return store_bucketed(spark, tables, new_folder(spark, "exam_tables"))


# --------------------------------------------------------------------------
# The same results stated as SQL over the tables (DuckDB dialect), used to
# check the jobs against an independent engine.

BEST_PER_STUDENT_SQL = """
    SELECT student_id, max(score) AS best
    FROM exam_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY student_id"""

PASSED_COUNT_SQL = f"""
WITH best AS ({BEST_PER_STUDENT_SQL})
SELECT count(*) AS passed FROM students s JOIN best b USING (student_id) WHERE b.best > 9.0
"""

PASSED_STUDENTS_SQL = f"""
WITH best AS ({BEST_PER_STUDENT_SQL})
SELECT s.student_id, s.name, b.best AS best_score FROM students s JOIN best b USING (student_id) WHERE b.best > 9.0
"""

PASSED_BY_PLAN_SQL = f"""
WITH passed AS ({PASSED_STUDENTS_SQL})
SELECT plan, passed.* FROM passed
CROSS JOIN (VALUES ('join_first'), ('preaggregate'), ('prefilter'), ('copartitioned'), ('combined')) AS plans(plan)
"""

NOTICES_ALL_SOURCES_SQL = f"""
WITH best AS ({BEST_PER_STUDENT_SQL})
SELECT e.student_id, e.email, CASE WHEN b.best >= 9.0 THEN 'PASSED' ELSE 'FAILED' END AS notice
FROM student_emails e JOIN best b USING (student_id)
WHERE e.student_id IN (SELECT student_id FROM students)
"""

NOTICES_ANY_SOURCE_SQL = f"""
WITH ids AS (SELECT student_id FROM students UNION SELECT student_id FROM student_emails
             UNION SELECT student_id FROM exam_scores),
     em AS (SELECT student_id, min(email) AS email FROM student_emails GROUP BY student_id),
     best AS ({BEST_PER_STUDENT_SQL})
SELECT i.student_id,
       CASE WHEN em.email IS NOT NULL AND b.best IS NOT NULL THEN em.email END AS email,
       CASE WHEN em.email IS NOT NULL AND b.best IS NOT NULL
            THEN CASE WHEN b.best >= 9.0 THEN 'PASSED' ELSE 'FAILED' END END AS notice
FROM ids i LEFT JOIN em USING (student_id) LEFT JOIN best b USING (student_id)
"""

EXAM_COGROUP_SQL = """
WITH ids AS (SELECT student_id FROM students UNION SELECT student_id FROM student_emails
             UNION SELECT student_id FROM exam_scores),
     n AS (SELECT student_id, list_sort(list(name)) AS v FROM students WHERE name IS NOT NULL GROUP BY 1),
     e AS (SELECT student_id, list_sort(list(email)) AS v FROM student_emails WHERE email IS NOT NULL GROUP BY 1),
     s AS (SELECT student_id, list_sort(list(score)) AS v FROM exam_scores WHERE score IS NOT NULL GROUP BY 1)
SELECT i.student_id, coalesce(n.v, []::VARCHAR[]) AS names, coalesce(e.v, []::VARCHAR[]) AS emails,
       coalesce(s.v, []::DOUBLE[]) AS scores
FROM ids i LEFT JOIN n USING (student_id) LEFT JOIN e USING (student_id) LEFT JOIN s USING (student_id)
"""

REPORT_CARD_SQL = """
WITH em AS (SELECT student_id, min(email) AS email FROM student_emails GROUP BY 1),
     d AS (SELECT DISTINCT student_id, score, taken_at, received_at FROM exam_scores
           WHERE score IS NOT NULL AND NOT isnan(score)),
     st AS (SELECT student_id, count(*) AS attempts, max(score) AS best_score, avg(score) AS mean_score
            FROM d GROUP BY 1)
SELECT s.student_id, s.name, em.email, coalesce(st.attempts, 0) AS attempts, st.best_score, st.mean_score,
       CASE WHEN st.best_score >= 9.0 THEN 'PASSED' WHEN st.best_score < 9.0 THEN 'FAILED' END AS notice
FROM students s LEFT JOIN em USING (student_id) LEFT JOIN st USING (student_id)
"""

MAX_SCORE_SQL = """
SELECT student_id, max(CASE WHEN isnan(score) THEN NULL ELSE score END) AS max_score
FROM exam_scores GROUP BY student_id
"""

BEST_ATTEMPT_SQL = """
SELECT student_id, score, taken_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY score DESC, taken_at, received_at) AS rn
  FROM exam_scores WHERE score IS NOT NULL AND NOT isnan(score)) WHERE rn = 1
"""

ATTEMPT_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT student_id, score, taken_at, received_at FROM exam_scores),
     c AS (SELECT student_id, count(*) AS n FROM d GROUP BY 1)
SELECT coalesce(c.n, 0) AS attempts, count(*) AS students
FROM students s LEFT JOIN c USING (student_id) GROUP BY 1
"""

SEVERAL_EMAILS_SQL = """
WITH a AS (SELECT DISTINCT student_id,
                  lower(trim(email, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS a
           FROM student_emails WHERE email IS NOT NULL)
SELECT student_id, count(*) AS addresses, list_sort(list(a)) AS emails FROM a GROUP BY 1 HAVING count(*) >= 2
"""

ORPHAN_ROWS_SQL = """
SELECT 'student_emails' AS table_name,
       count(*) FILTER (WHERE s.student_id IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN s.student_id IS NULL THEN t.student_id END) AS orphan_ids,
       count(*) AS total_rows
FROM student_emails t LEFT JOIN students s ON s.student_id = t.student_id
UNION ALL
SELECT 'exam_scores', count(*) FILTER (WHERE s.student_id IS NULL),
       count(DISTINCT CASE WHEN s.student_id IS NULL THEN t.student_id END), count(*)
FROM exam_scores t LEFT JOIN students s ON s.student_id = t.student_id
"""

SCORE_DISTRIBUTION_SQL = """
SELECT CASE WHEN score IS NULL THEN 'null' WHEN isnan(score) THEN 'NaN'
            WHEN score < 0 OR score > 9.9 THEN 'out_of_range' ELSE printf('%.1f', score) END AS bucket,
       count(*) AS rows, count(DISTINCT student_id) AS students
FROM exam_scores GROUP BY 1
"""

WEEKLY_PASS_RATES_SQL = """
SELECT date_trunc('week', taken_at)::DATE AS week_start, count(*) AS attempts,
       count(DISTINCT student_id) AS students, count(*) FILTER (WHERE score > 9.0) / count(*) AS pass_share
FROM exam_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1
"""

LATE_ARRIVALS_SQL = """
SELECT taken_at::DATE AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(taken_at) > 86400000000) AS late_rows,
       max((epoch_us(received_at) - epoch_us(taken_at)) // 1000000) AS max_delay_seconds
FROM exam_scores GROUP BY 1
"""

CLEAN_SCORES_SQL = """
SELECT DISTINCT student_id, score, taken_at, received_at FROM exam_scores
WHERE score IS NOT NULL AND NOT isnan(score) AND score >= 0 AND score <= 9.9
  AND student_id IN (SELECT student_id FROM students)
"""

STORED_ROWS_SQL = """
SELECT 'students' AS table_name, count(*) AS stored_rows FROM students
UNION ALL SELECT 'student_emails', count(*) FROM student_emails
UNION ALL SELECT 'exam_scores', count(*) FROM exam_scores
"""

BEST_SCORE_STORE_SQL = """
SELECT student_id, max(score) AS best_score, count(DISTINCT (score, taken_at)) AS attempts,
       max(taken_at) AS last_taken_at
FROM exam_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY student_id
"""
