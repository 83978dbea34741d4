"""Steps shared by the operations: global order without a global task, and
joins that broadcast only what is small."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keywise.workspace import stored

#: Rows of a lookup table that may be sent to every executor.
BROADCAST_ROWS = 200_000
_FILTER_DIGITS = 26


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """Store ``df`` with a distinct number for each row, which stays the same
    however often it is read.  Returns the rows and the new column's name,
    which differs from all others."""
    taken = {c.lower() for c in df.columns}
    name = "_row"
    while name in taken:
        name += "_"
    return stored(df.select("*", F.monotonically_increasing_id().alias(name)), "numbered"), name


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join with ``lookup`` (stored, unique keys).  It is broadcast only
    after its rows have been counted; a larger one is joined by shuffling."""
    if lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    return df.join(lookup, list(keys), "left")


def key_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A filter of the long column ``key`` in 8 MB, however many keys there
    are: two bits for each, found by different digits of it (see ``in_filter``)."""
    digits = F.explode(F.array(F.col(key), F.shiftright(key, _FILTER_DIGITS))).alias("digits")
    place = F.pmod("digits", F.lit(1 << _FILTER_DIGITS)) + 1
    rows = keys.select(digits).groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect()
    bits = np.zeros((1 << _FILTER_DIGITS) // 8, np.uint8)
    for bucket, part in rows:
        bits[(bucket - 1) * len(part) : bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit ``keys`` may be in the filter: all that are, and few others while it is sparse."""
    found = np.ones(len(keys), bool)
    for shift in (0, _FILTER_DIGITS):
        place = keys >> np.uint64(shift) & np.uint64((1 << _FILTER_DIGITS) - 1)
        found &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def totals_before(rows: DataFrame, part: str, amount: Column) -> tuple[DataFrame, int]:
    """``(part, before)``: the total ``amount`` in all lower-numbered parts of
    ``rows``, and the grand total.  Parts are partitions of a finished write,
    so the driver sees one number per task."""
    sums = sorted(rows.groupBy(part).agg(F.sum(amount).cast("long").alias("n")).collect())
    before, total = [], 0
    for row in sums:
        before.append({part: row[part], "before": total})
        total += row["n"] or 0
    # Rows of an Arrow table become part of the plan; a list would start Python workers of its own.
    table = pa.Table.from_pylist(before, pa.schema([(part, pa.int64()), ("before", pa.int64())]))
    return F.broadcast(rows.sparkSession.createDataFrame(table)), total


def in_order(df: DataFrame, order: Sequence[str], name: str) -> tuple[DataFrame, int]:
    """Store ``df`` sorted by ``order`` and number its rows from 0 in
    ``position``.  Returns the rows and their count.

    Range partitions are sorted by themselves; a row's position is its place
    in the partition plus the rows of the partitions before it.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(ranged.select("*", F.monotonically_increasing_id().alias("_at")), name)
    rows = rows.withColumn("_part", F.shiftright("_at", 33))
    before, total = totals_before(rows, "_part", F.lit(1))
    place = F.col("before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(before, "_part").select(*df.columns, place.alias("position")), total
