"""Proximity readings per person: ``encounters(person_id, approach_value)``.

``person_0`` holds a large share of all readings, so per-person jobs never
sort or collect a whole person's readings in one task: statistics and
medians use map-side aggregate buffers, the three closest readings use a
per-task bounded selection, and the full ranking numbers range-partitioned
slices of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keywise.operators.topk import number_within_groups, top_k_per_group
from keywise.sources.tables import read_table
from keywise.sources.writers import read_csv, write_csv
from keywise.workspace import new_folder

CLOSEST = 3
# Accuracy of the approximate median: rank error at most n / accuracy.
MEDIAN_ACCURACY = 1000


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "encounters")


def encounter_stats_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: readings, missing values, smallest, largest, mean."""
    return readings(spark, tables_dir).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("approach_value").isNull()).alias("missing"),
        F.min("approach_value").alias("min_value"),
        F.max("approach_value").alias("max_value"),
        F.avg("approach_value").alias("avg_value"),
    )


def closest_encounters_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three smallest readings of each person, repeats counted apart."""
    present = readings(spark, tables_dir).where(F.col("approach_value").isNotNull())
    best = top_k_per_group(present, ["person_id"], ["approach_value"], CLOSEST)
    return best.select("person_id", "position", "approach_value")


def encounter_ranked_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null reading numbered within its person by ascending
    distance (a secondary sort), the hot person included."""
    present = readings(spark, tables_dir).where(F.col("approach_value").isNotNull())
    ranked = number_within_groups(present, ["person_id"], ["approach_value"])
    return ranked.select("person_id", "position", "approach_value")


def approx_median_approach_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and approximate median distance per person, from mergeable
    percentile summaries of bounded size."""
    present = readings(spark, tables_dir).where(F.col("approach_value").isNotNull())
    return present.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("approach_value", 0.5, MEDIAN_ACCURACY).alias("median"),
    )


def export_encounters(spark: SparkSession, encounters: DataFrame, path: str) -> DataFrame:
    """Write readings as CSV with the header ``personId,approachValue`` and
    read them back by that header."""
    out = encounters.select(F.col("person_id").alias("personId"), F.col("approach_value").alias("approachValue"))
    write_csv(out, path)
    return read_csv(spark, path, "personId string, approachValue double")


def export_encounters_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the encounter readings through CSV with a header."""
    return export_encounters(spark, readings(spark, tables_dir), new_folder(spark, "encounters_csv"))


# --------------------------------------------------------------------------
# The same results stated as SQL over the tables (DuckDB dialect).

PERSON_STATS_SQL = """
SELECT person_id, count(*) AS readings, count(*) FILTER (WHERE approach_value IS NULL) AS missing,
       min(approach_value) AS min_value, max(approach_value) AS max_value, avg(approach_value) AS avg_value
FROM encounters GROUP BY person_id
"""

CLOSEST_READINGS_SQL = """
SELECT person_id, position, approach_value FROM (
  SELECT person_id, approach_value,
         row_number() OVER (PARTITION BY person_id ORDER BY approach_value) AS position
  FROM encounters WHERE approach_value IS NOT NULL)
WHERE position <= 3
"""

RANKED_READINGS_SQL = """
SELECT person_id, row_number() OVER (PARTITION BY person_id ORDER BY approach_value) AS position, approach_value
FROM encounters WHERE approach_value IS NOT NULL
"""

CSV_ROUND_TRIP_SQL = "SELECT person_id AS personId, approach_value AS approachValue FROM encounters"
