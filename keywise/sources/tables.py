"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    The read is lazy; Catalyst prunes the columns and pushes filters of the
    query that uses it into the Parquet scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
