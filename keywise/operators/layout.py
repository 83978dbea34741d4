"""Stored layouts that spare later jobs a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int, files_per_bucket: int = 1) -> DataFrame:
    """Store ``df`` unchanged as an external table bucketed by ``key``.

    Spark assigns a row to bucket ``pmod(murmur3(key), buckets)`` whatever
    the table, so tables saved with the same key type and bucket count share
    one layout: a join or aggregate on ``key`` between them reads matching
    buckets together and needs no exchange.  Rows are first spread by the same
    hash, so a task writes one file of one bucket; give large tables several
    files a bucket.  Fails if the table or its folder exists.
    """
    (
        df.repartition(buckets * files_per_bucket, key)
        .write.mode("errorifexists")
        .format("parquet")
        .option("path", path)
        .bucketBy(buckets, key)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)
