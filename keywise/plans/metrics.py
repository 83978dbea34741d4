"""The raw metric feed: ``name value`` text lines, one reading per line.

A line is valid when, split at each single space, its first field is
non-empty and its second is a decimal number (sign and exponent allowed;
NaN and Infinity are not).  Invalid lines are set aside, never silently
dropped, by the ingest jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keywise.operators.sketches import quantiles
from keywise.operators.topk import Order, smallest_distinct, top_k
from keywise.sources.feeds import lenient_metric_readings, metric_readings, valid_metric_readings
from keywise.sources.tables import read_table
from keywise.sources.writers import SplitTables, read_delimited, write_delimited, write_split
from keywise.workspace import new_folder, report

# Number of readings in the top-k reports.
TOP = 10
# Probabilities reported by the quantile summary.
QUANTILE_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]


def readings(lines: DataFrame) -> DataFrame:
    """Valid readings as ``(name, value)``, repeats kept."""
    return valid_metric_readings(lines)


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    # One pattern per line is too little work to repay spreading a small
    # feed over more tasks first (unlike the message feed).
    return read_table(spark, tables_dir, "metric_lines")


def ingest_metrics(lines: DataFrame, path: str) -> SplitTables:
    """Parse the feed once and write typed readings and the quarantine of
    invalid lines (full text) below ``path``."""
    rejected = F.when(~F.col("valid"), F.col("line")).alias("line")
    parsed = metric_readings(lines).select(rejected, "name", "value", "valid")
    return write_split(parsed, F.col("valid"), path)


def ingest_counts(spark: SparkSession, written: SplitTables) -> DataFrame:
    """Counts of valid and invalid lines in a written ingest."""
    all_rows = spark.read.schema(written.schema).parquet(written.path)
    return all_rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def ingest_metric_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``(name, value)`` rows of the metric feed; malformed lines go
    to a quarantine table with their text."""
    written = ingest_metrics(feed(spark, tables_dir), new_folder(spark, "ingest_metric_lines"))
    for outcome, lines in ingest_counts(spark, written).orderBy("outcome").collect():
        report(f"metric lines, {outcome}: {lines}")
    return written.valid(spark).select("name", "value")


def metric_lines_null_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line, null where the name or the value is unusable."""
    return lenient_metric_readings(feed(spark, tables_dir))


def smallest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 smallest readings, ties broken by name."""
    ranked = top_k(readings(feed(spark, tables_dir)), TOP, ["value", "name"])
    return ranked.select("rank", "name", "value")


def largest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 largest readings, ties broken by name."""
    ranked = top_k(readings(feed(spark, tables_dir)), TOP, [Order("value", ascending=False), "name"])
    return ranked.select("rank", "name", "value")


def smallest_distinct_metric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 smallest distinct values, each with its smallest name."""
    return smallest_distinct(readings(feed(spark, tables_dir)), TOP, "value", "name")


def metric_name_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: readings, smallest, largest and mean value."""
    return readings(feed(spark, tables_dir)).groupBy("name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )


def duplicate_metric_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lines occurring more than once, with how often."""
    per_line = feed(spark, tables_dir).groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"))
    return per_line.where(F.col("occurrences") > 1)


# HyperLogLog sketch size: 2 ** 16 registers, about 0.4% relative standard error.
DISTINCT_SKETCH_LG_K = 16


def approx_distinct_metric_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct names among valid lines, from
    HyperLogLog sketches merged across tasks (about 0.4% relative standard
    error)."""
    sketch = F.hll_sketch_agg("name", DISTINCT_SKETCH_LG_K)
    return readings(feed(spark, tables_dir)).agg(F.hll_sketch_estimate(sketch).alias("names"))


def approx_metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the readings at 1, 25, 50, 75 and 99%."""
    return quantiles(readings(feed(spark, tables_dir)), "value", QUANTILE_PROBABILITIES)


def export_metrics(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write valid readings as ``name value`` lines and read them back with
    a fixed schema."""
    write_delimited(readings(lines), path, ["name", "value"], " ")
    return read_delimited(spark, path, "name string, value double", " ", on_error="fail")


def export_metrics_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the valid readings through space-delimited text."""
    return export_metrics(spark, feed(spark, tables_dir), new_folder(spark, "metrics_text"))


# --------------------------------------------------------------------------
# The same results stated as SQL over the tables (DuckDB dialect).

_READINGS = r"""
    SELECT name, v AS value FROM (
      SELECT string_split(line, ' ')[1] AS name,
             CASE WHEN regexp_full_match(string_split(line, ' ')[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(string_split(line, ' ')[2] AS DOUBLE) END AS v
      FROM metric_lines)
    WHERE length(name) > 0 AND v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)"""

INGESTED_READINGS_SQL = f"SELECT name, value FROM ({_READINGS})"

LENIENT_READINGS_SQL = r"""
SELECT CASE WHEN length(f[1]) > 0 THEN f[1] END AS name,
       CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND NOT isinf(TRY_CAST(f[2] AS DOUBLE)) THEN TRY_CAST(f[2] AS DOUBLE) END AS value
FROM (SELECT string_split(line, ' ') AS f FROM metric_lines)
"""

SMALLEST_READINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY value, name) AS rank, name, value
FROM ({_READINGS}) ORDER BY value, name LIMIT 10
"""

LARGEST_READINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY value DESC, name) AS rank, name, value
FROM ({_READINGS}) ORDER BY value DESC, name LIMIT 10
"""

SMALLEST_DISTINCT_VALUES_SQL = f"""
SELECT row_number() OVER (ORDER BY value) AS rank, value, name FROM (
  SELECT value, min(name) AS name FROM ({_READINGS}) GROUP BY value ORDER BY value LIMIT 10)
"""

NAME_SUMMARY_SQL = f"""
SELECT name, count(*) AS readings, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM ({_READINGS}) GROUP BY name
"""

DUPLICATE_LINES_SQL = """
SELECT line, count(*) AS occurrences FROM metric_lines GROUP BY line HAVING count(*) > 1
"""
