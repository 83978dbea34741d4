"""Per-key reductions and the joins built on them.

Reducing before joining is the main lever here: Catalyst pushes filters below
joins on its own, but it never moves an aggregate below a join, so a
reduce-then-join plan shuffles one row per key instead of every fact row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keywise.functions.numbers import nan_to_null


def max_per_key(df: DataFrame, key: str | Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Largest non-null, non-NaN ``value`` per key (null when a key has none).

    Plans as a partial and a final hash aggregate: each task combines its
    rows per key before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.max(nan_to_null(F.col(value))).alias(alias or value))


def best_row_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The whole row with the smallest ``order`` tuple per key.

    ``order`` is a list of columns compared left to right; negate a numeric
    column to prefer large values.  Rows where the first order column is null
    are never chosen, and ties beyond the listed columns go to the smallest
    remaining columns, so the choice is fixed.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns or [c for c in df.columns])
    rest = [c for c in cols if c not in keys]
    ranking = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    chosen = F.min_by(F.struct(*[F.col(c) for c in rest]), ranking).alias("_best")
    return (
        df.where(order[0].isNotNull())
        .groupBy(*keys)
        .agg(chosen)
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
    )


def copartition(frames: Sequence[DataFrame], on: str | Sequence[str], partitions: int) -> list[DataFrame]:
    """Hash-partition every input alike on ``on`` so that joins and
    aggregates on that key that follow need no further shuffle."""
    keys = [on] if isinstance(on, str) else list(on)
    return [f.repartition(partitions, *keys) for f in frames]
