"""N-way cogroup with one shuffle.

Chained full outer joins shuffle the intermediate result once more for every
input.  Instead each input is projected to the common key plus one column of
its own, the projections are unioned, and a single ``groupBy`` gathers every
input's values per key.  Spark's own ``GroupedData.cogroup`` takes one other
input and runs through Python workers, so it does not serve here.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stacked(frames: Mapping[str, tuple[DataFrame, str]], on: str) -> DataFrame:
    types = {name: df.schema[value].dataType for name, (df, value) in frames.items()}
    parts = []
    for name, (df, value) in frames.items():
        cols = [F.col(on).alias(on)]
        for other, dtype in types.items():
            src = F.col(value) if other == name else F.lit(None).cast(dtype)
            cols.append(src.alias(other))
        parts.append(df.select(*cols))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked


def cogroup(frames: Mapping[str, tuple[DataFrame, str]], on: str) -> DataFrame:
    """One row per key found in any input, with one array per input.

    ``frames`` maps an output column name to ``(df, value_column)``.  Each
    array holds that input's non-null values for the key, one element per
    row, sorted ascending (NaN after all numbers); it is empty, not null,
    when the input has nothing for the key.  Null keys form one group.
    The values of one key must fit in a task's memory.
    """
    stacked = _stacked(frames, on)
    aggs = [F.array_sort(F.collect_list(name)).alias(name) for name in frames]
    return stacked.groupBy(on).agg(*aggs)


def cogroup_reduce(frames: Mapping[str, tuple[DataFrame, str]], on: str, reducers: Mapping[str, str]) -> DataFrame:
    """One row per key found in any input, each input reduced to one value.

    ``reducers`` names an aggregate per output column ('min', 'max' or
    'count'); to record presence, give an input a constant ``true`` column
    and reduce it with 'max'.  Being built-in aggregates, they combine map-side before the
    single shuffle, so even a hot key moves one row per task.
    """
    stacked = _stacked(frames, on)
    fns = {"min": F.min, "max": F.max, "count": F.count}
    aggs: list[Column] = [fns[reducers.get(name, "min")](name).alias(name) for name in frames]
    return stacked.groupBy(on).agg(*aggs)
