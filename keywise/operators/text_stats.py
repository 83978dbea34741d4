"""Text statistics per key in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keywise.functions.text import longest_token, token_hits


def text_stats(df: DataFrame, by: str | Sequence[str], tokens: str, word: str) -> DataFrame:
    """Per key: ``lines`` (rows), ``words`` (tokens), ``longest`` (largest
    token length in code points, 0 without tokens) and ``hits`` (tokens
    exactly equal to ``word``).

    The per-line measures are computed inside the scan stage; the four sums
    and maxima combine map-side, so a hot key costs one partial row per
    task in the shuffle.
    """
    keys = [by] if isinstance(by, str) else list(by)
    t = F.col(tokens)
    per_line = df.select(
        *keys,
        F.size(t).alias("_words"),
        longest_token(t).alias("_longest"),
        token_hits(t, word).alias("_hits"),
    )
    return per_line.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_words").cast("bigint").alias("words"),
        F.max("_longest").cast("bigint").alias("longest"),
        F.sum("_hits").cast("bigint").alias("hits"),
    )
