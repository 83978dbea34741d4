"""Top-k selection and ranking that hold up under hot groups.

* ``top_k``: the k first rows in a total order.  Spark plans
  ``orderBy().limit()`` as ``TakeOrderedAndProject``: each task keeps its own
  k best rows, and only those are merged; there is no full sort.
* ``smallest_distinct``: the k smallest distinct values with one chosen row
  each, from the k smallest values of every slice of the rows.
* ``top_k_per_group``: the k first rows of every group.  Spark keeps k rows
  per group in each task before the shuffle (``WindowGroupLimit``), so a hot
  group costs no more than ``k`` rows per task.
* ``running_totals`` and ``number_within_groups``: sums over the rows ahead of
  each row in its group, and positions 1, 2, 3 ...  Rows are range-partitioned
  on (group, order), so a hot group is cut into many slices; every slice is
  summed by itself and shifted by the total of the slices before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keywise.workspace import shared_dir


@dataclass(frozen=True)
class Order:
    """One sort key: column name, direction, and where nulls go."""

    column: str
    ascending: bool = True
    nulls_last: bool | None = None

    def nulls_go_last(self) -> bool:
        # Spark's default: nulls first when ascending, last when descending.
        return (not self.ascending) if self.nulls_last is None else self.nulls_last

    def spark(self) -> Column:
        c = F.col(self.column)
        if self.ascending:
            return c.asc_nulls_last() if self.nulls_go_last() else c.asc_nulls_first()
        return c.desc_nulls_last() if self.nulls_go_last() else c.desc_nulls_first()


def _as_orders(order: Sequence[Order | str]) -> list[Order]:
    return [o if isinstance(o, Order) else Order(o) for o in order]


def top_k(df: DataFrame, k: int, order: Sequence[Order | str], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.  List enough
    order columns for a total order, or ties are broken arbitrarily."""
    orders = _as_orders(order)
    best = df.orderBy(*[o.spark() for o in orders]).limit(k)
    # The window sees only the k rows that survived the limit.
    w = Window.orderBy(*[o.spark() for o in orders])
    return best.withColumn(rank, F.row_number().over(w).cast("int"))


def smallest_distinct(df: DataFrame, k: int, value: str, pick: str, rank: str = "rank") -> DataFrame:
    """The ``k`` smallest distinct non-null ``value``s, ascending, each with
    the smallest ``pick`` among its rows, ranked 1..k.

    The rows are cut into slices, and only the ``k`` smallest values of each
    are grouped: a value among the smallest of all is among those of every
    slice that holds it.  Slices mix the ``pick`` with the reading task, so
    that repeats of one row spread over several.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    src = df.select(value, pick).where(F.col(value).isNotNull())
    sliced = src.withColumn("_slice", F.pmod(F.hash(pick, F.spark_partition_id()), F.lit(slices)))
    w = Window.partitionBy("_slice").orderBy(value)
    lowest = sliced.withColumn("_place", F.dense_rank().over(w)).where(F.col("_place") <= k)
    merged = lowest.groupBy(value).agg(F.min(pick).alias(pick))
    return top_k(merged, k, [value], rank).select(rank, value, pick)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Order | str], k: int, position: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in
    ``position``.  Equal rows may fill several positions."""
    w = Window.partitionBy(*group).orderBy(*[o.spark() for o in _as_orders(order)])
    return df.withColumn(position, F.row_number().over(w).cast("int")).where(F.col(position) <= k)


def _slices(df: DataFrame, group: Sequence[str], order: Sequence[str], partitions: int | None) -> DataFrame:
    """The rows in (group, order) slices of even size.  Equal values are cut
    apart by the task that read them."""
    ranged = df.withColumn("_task", F.spark_partition_id())
    by = [*group, *order, "_task"]
    ranged = ranged.repartitionByRange(partitions, *by) if partitions else ranged.repartitionByRange(*by)
    # Written to the shared checkpoint folder: the slices are read twice
    # and must not be cut differently the second time.
    shared_dir(df.sparkSession)
    return ranged.drop("_task").withColumn("_slice", F.spark_partition_id()).checkpoint()


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    amount: Column,
    before: str = "before",
    total: str = "total",
    partitions: int | None = None,
) -> DataFrame:
    """Add the sum of ``amount`` over the rows ahead of each row in its group,
    in ascending ``order``, and over the whole group (non-null group and order
    values expected).  No group has to fit in one task."""
    group_cols, order_cols = list(group), list(order)
    slices = _slices(df.withColumn("_amount", amount), group_cols, order_cols, partitions)
    whole = Window.partitionBy(*group_cols)
    earlier = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # A group has at most one row per slice here.
    sums = slices.groupBy("_slice", *group_cols).agg(F.sum("_amount").alias("_sum"))
    sums = sums.select(
        "_slice",
        *group_cols,
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"),
        F.sum("_sum").over(whole).alias(total),
    )
    ahead = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = slices.withColumn("_local", F.coalesce(F.sum("_amount").over(ahead), F.lit(0)))
    placed = local.join(sums, ["_slice", *group_cols])
    return placed.select(*df.columns, (F.col("_local") + F.col("_earlier")).alias(before), total)


def running_maximum(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, before: str = "before") -> DataFrame:
    """Add the largest ``value`` over the rows ahead of each row in its group,
    in ascending ``order``; null where there is none.  As for totals, no group
    has to fit in one task."""
    slices = _slices(df, group, order, None)
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    tops = slices.groupBy("_slice", *group).agg(F.max(value).alias("_top"))
    tops = tops.select("_slice", *group, F.max("_top").over(earlier).alias("_earlier"))
    ahead = Window.partitionBy("_slice", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = slices.withColumn("_local", F.max(value).over(ahead)).join(tops, ["_slice", *group])
    return placed.select(*df.columns, F.greatest("_local", "_earlier").alias(before))


def number_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    position: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Number every row 1, 2, 3 ... within its group, in ascending ``order``
    (non-null group and order values expected).  No group has to fit in
    one task."""
    placed = running_totals(df, group, order, F.lit(1), "_before", "_rows", partitions)
    return placed.select(*df.columns, (F.col("_before") + 1).alias(position))
