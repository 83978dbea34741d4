"""Approximate answers in bounded memory.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), frequent items
``approx_top_k`` and quantiles ``percentile_approx``.  All are built-in
aggregates whose buffers merge map-side, so a hot group costs one small buffer
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, item: str, k: int, capacity: int = 10_000) -> DataFrame:
    """``(item, estimate)`` for the ``k`` most frequent non-null values.

    The sketch keeps ``capacity`` counters; with no more distinct values than
    three quarters of that the counts are exact."""
    present = df.where(F.col(item).isNotNull())
    top = present.agg(F.call_function("approx_top_k", F.col(item), F.lit(k), F.lit(capacity)).alias("top")).select(F.explode("top").alias("top"))
    return top.select(F.col("top.item").alias(item), F.col("top.count").alias("estimate"))


def quantiles(df: DataFrame, value: str, probabilities: list[float], accuracy: int = 10000) -> DataFrame:
    """One row per probability ``p`` with an approximate quantile ``value``:
    its rank lies within ``N / accuracy`` of ``p * N``."""
    qs = F.percentile_approx(F.col(value), probabilities, accuracy)
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return df.select(F.explode(F.arrays_zip(ps.alias("p"), qs.alias("value"))).alias("q")).select("q.p", "q.value")
