"""A stored best-score table kept up to date by merging daily batches.

Attempts arrive over time; each calendar day of ``received_at`` is one batch,
merged in order into a table with one row per student: best score, number of
distinct (score, taken_at) attempts, latest taken_at.

Layout below the store folder::

    pairs/taken_week=<monday>/batch=<day>/   distinct attempts first seen in a batch
    best/batch=<day>/                  new rows of the students a batch changed
    whole/<day>                        marker: that batch wrote all students
    _commits/<day>                     marker: the batch is committed

Readers take each student's newest row since the last batch that wrote all
students, which every 32nd does.  So a batch costs what it changes, and a
reader never opens more than 32 batches.

Days that wait together are merged up to 32 at a time: running totals over
each student's days give the row that every one of these batches stores, so a
backlog costs a few Spark jobs and not a few for each day.

A batch writes only folders named after itself and is committed by its
marker, written last.  The newest day may still be filling, so the next run
merges it once more, as batch ``<day>+1`` and so on; that batch replaces the
earlier ones of its day.  Days before it are sealed.  Re-running a batch
rewrites the same folders, so a restarted job ends with the same table.

Telling a repeated attempt from a new one needs the attempts already seen;
they are stored by the week they were taken, and a batch opens only the
folders of the weeks it can touch (from its earliest taken day on).  The
attempts are selected by a ``received_at`` range that the Parquet reader
prunes with.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keywise.functions.calendar import day_of, week_start
from keywise.sources.tables import read_table
from keywise.workspace import hadoop_fs, new_folder

ID = "student_id"
PAIR_SCHEMA = "student_id bigint, score double, taken_at timestamp_ntz"
BEST_SCHEMA = "student_id bigint, best_score double, attempts bigint, last_taken_at timestamp_ntz"
# Every so many batches, one writes all students; as many are merged at once.
WHOLE_EVERY = 32


def _day_and_run(batch: str) -> tuple[str, int]:
    day, _, run = batch.partition("+")
    return day, int(run or 0)


class BestScoreStore:
    """The stored table and its commit log in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs, _ = hadoop_fs(spark, self.root)
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._committed = sorted(self._markers("_commits"), key=_day_and_run)
        self._whole = set(self._markers("whole"))

    def _markers(self, kind: str) -> list[str]:
        folder = self._path(f"{self.root}/{kind}")
        if not self._fs.exists(folder):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(folder)]

    def committed(self) -> list[str]:
        """The last committed batch of each day, oldest first (read once,
        then kept current)."""
        return list({_day_and_run(batch)[0]: batch for batch in self._committed}.values())

    def reopened(self) -> str | None:
        """The name under which the newest committed day is merged again."""
        if not self._committed:
            return None
        day, run = _day_and_run(self._committed[-1])
        return f"{day}+{run + 1}"

    def commit(self, batch: str) -> None:
        self._fs.create(self._path(f"{self.root}/_commits/{batch}"), True).close()
        self._committed = sorted(set(self._committed) | {batch}, key=_day_and_run)

    def _since_whole(self, before: str | None = None) -> list[str]:
        """Committed batches of days before ``before``, from the last one that
        wrote all students."""
        done = [b for b in self.committed() if before is None or _day_and_run(b)[0] < before]
        return done[max((i for i, b in enumerate(done) if b in self._whole), default=0) :]

    def table(self, before: str | None = None) -> DataFrame:
        """The stored table, or what it was before the day ``before``."""
        folders = [f"{self.root}/best/batch={b}" for b in self._since_whole(before)]
        folders = [f for f in folders if self._fs.exists(self._path(f))]  # a batch may change nobody
        if not folders:
            return self.spark.createDataFrame([], BEST_SCHEMA)
        rows = self.spark.read.schema(BEST_SCHEMA + ", batch string").option("basePath", f"{self.root}/best").parquet(*folders)
        values = ["best_score", "attempts", "last_taken_at"]
        newest = rows.groupBy(ID).agg(F.max_by(F.struct(*values), "batch").alias("_row"))
        return newest.select(ID, *[F.col(f"_row.{v}").alias(v) for v in values])

    def seen_pairs(self, before: str, first_taken_day: str) -> DataFrame:
        """Attempts stored by committed batches earlier than ``before`` and
        taken in the week of ``first_taken_day`` or later; only those weeks'
        folders are listed."""
        schema = PAIR_SCHEMA + ", taken_week string, batch string"
        day = _day_and_run(before)[0]
        start = date.fromisoformat(first_taken_day)
        monday = (start - timedelta(days=start.weekday())).isoformat()
        weeks = [w for w in self._markers("pairs") if w.startswith("taken_week=")]
        present = [f"{self.root}/pairs/{w}" for w in weeks if w.partition("=")[2] >= monday]
        if not present:
            return self.spark.createDataFrame([], schema)
        pairs = self.spark.read.option("basePath", f"{self.root}/pairs").schema(schema).parquet(*present)
        return pairs.where(F.col("batch").isin([b for b in self.committed() if _day_and_run(b)[0] < day]))

    def merge(self, batch: str, attempts: DataFrame, first_taken_day: str) -> None:
        """Merge one batch of attempts, none taken before
        ``first_taken_day``; committed batches are skipped."""
        if batch not in self.committed():
            self.merge_in_order([batch], attempts.withColumn("batch", F.lit(batch)), first_taken_day)

    def merge_in_order(self, batches: Sequence[str], attempts: DataFrame, first_taken_day: str) -> None:
        """Merge uncommitted ``batches``, oldest first, each into the table that
        the one before it leaves; ``batch`` names the batch of each attempt."""
        counted = attempts.where(F.col("score").isNotNull() & ~F.isnan("score"))
        # A repeated attempt counts in the batch that brings it first.
        pairs = counted.groupBy(ID, "score", "taken_at").agg(F.min("batch").alias("batch")).withColumn(
            "taken_week", week_start(F.col("taken_at")).cast("string")
        )
        seen = self.seen_pairs(batches[0], first_taken_day).drop("batch")
        new = pairs.join(seen, [ID, "score", "taken_at", "taken_week"], "left_anti")

        day = _day_and_run(batches[0])[0]
        before = self._since_whole(day)
        whole = bool(before) and len(before) + len(batches) > WHOLE_EVERY
        added = new.select(ID, "batch", F.col("score").alias("best_score"), F.lit(1).cast("bigint").alias("attempts"),
                           F.col("taken_at").alias("last_taken_at"), F.lit(True).alias("changed"))
        stored = self.table(day).withColumn("batch", F.lit(batches[0])).withColumn("changed", F.lit(whole))
        steps = added.unionByName(stored).groupBy(ID, "batch").agg(
            F.max("best_score").alias("best_score"),
            F.sum("attempts").alias("attempts"),
            F.max("last_taken_at").alias("last_taken_at"),
            F.bool_or("changed").alias("changed"),
        )
        so_far = Window.partitionBy(ID).orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        merged = steps.select(
            ID,
            F.max("best_score").over(so_far).alias("best_score"),
            F.sum("attempts").over(so_far).alias("attempts"),
            F.max("last_taken_at").over(so_far).alias("last_taken_at"),
            "batch",
            "changed",
        ).where("changed").drop("changed")

        def write(rows: DataFrame, kind: str, *folders: str) -> None:
            # Replaces only these batches' folders when they are merged again.
            (
                rows.hint("rebalance", *folders)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*folders)
                .parquet(f"{self.root}/{kind}")
            )

        # The two writes are independent Spark jobs over the same inputs; they
        # run side by side, and the batches are committed only after both.
        with ThreadPoolExecutor(max_workers=2) as pool:
            writes = [pool.submit(write, new, "pairs", "taken_week", "batch"), pool.submit(write, merged, "best", "batch")]
            for done in writes:
                done.result()
        if whole:
            self._fs.create(self._path(f"{self.root}/whole/{batches[0]}"), True).close()
            self._whole.add(batches[0])
        for batch in batches:
            self.commit(batch)


def upsert_by_day(spark: SparkSession, scores: DataFrame, root: str) -> DataFrame:
    """Merge attempts into the store at ``root`` in batches of one
    ``received_at`` day, oldest first, resuming with the last committed day,
    which may have got more rows since.  Returns the stored table."""
    store = BestScoreStore(spark, root)
    again = store.reopened()
    arrival = day_of(F.col("received_at")).cast("string")
    # One row per arrival day: the list of batches is small and ordered.
    days = (
        scores.groupBy(arrival.alias("d"))
        .agg(F.min(day_of(F.col("taken_at"))).cast("string").alias("first"))
        .orderBy("d")
        .collect()
    )
    names = {day: again if again and day == _day_and_run(again)[0] else day for day, _ in days}
    committed = set(store.committed())
    waiting = [(day, first) for day, first in days if names[day] not in committed]
    for i in range(0, len(waiting), WHOLE_EVERY):
        part = waiting[i : i + WHOLE_EVERY]
        start, end = F.lit(part[0][0]).cast("timestamp_ntz"), (F.lit(part[-1][0]).cast("date") + 1).cast("timestamp_ntz")
        arrived = scores.where((F.col("received_at") >= start) & (F.col("received_at") < end))
        arrived = arrived.where(arrival.isin([day for day, _ in part]))
        batch = F.when(arrival == part[0][0], names[part[0][0]]).otherwise(arrival)
        store.merge_in_order([names[day] for day, _ in part], arrived.withColumn("batch", batch), min(first for _, first in part))
    return store.table()


def best_score_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored best-score table after merging every day's arriving attempts."""
    scores = read_table(spark, tables_dir, "exam_scores")
    return upsert_by_day(spark, scores, new_folder(spark, "best_score_store"))
