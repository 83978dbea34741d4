"""Sharding along a Hilbert curve through the documents' metadata.

Each dimension is cut into cells of about equal weight, a document's cells
are turned into its place on the curve, and the order along the curve is cut
into runs of equal length.  Neighbours on the curve agree in most dimensions,
so a file covers a narrow range of every one of them, and a filter on any
dimension skips most files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keywise.llm.storage import in_order, join_lookup
from keywise.operators.topk import running_totals
from keywise.workspace import stored


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (values below 2**bits).

    Works from the highest bit down.  A cube's half is picked by the Gray code
    of the bits so far; the axes are then flipped or swapped so that the
    curve enters the half where it left the last one.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            upper = (x[d] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flips
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            place = place << 1 | (x[d] >> level) & 1
    return place


def text_cells(rows: DataFrame, column: str, cells: int) -> DataFrame:
    """Replace a text ``column`` by the cell of its value.  Whole values are
    put in order and cut so that cells hold about equally many rows; null is
    in the first one."""
    values = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
    ordered = running_totals(values.withColumn("_all", F.lit(0)), ["_all"], [column], F.col("_n"), "_before", "_total")
    placed = ordered.select(column, F.floor(F.col("_before") * cells / F.col("_total")).cast("double").alias("_placed"))
    found = join_lookup(rows, stored(placed, "value-cells"), [column])
    return found.withColumn(column, F.coalesce("_placed", F.lit(0.0))).drop("_placed")


def shard_by_curve(
    docs: DataFrame,
    shards: int = 16,
    dimensions: Sequence[str] = ("source", "lang", "n_chars"),
    bits: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: ``key``, size, text_crc32, curve, shard, slot.

    Shards hold equally many documents, give or take one; ``slot`` counts a
    shard's documents from 0 along the curve.  ``size`` is the text's UTF-8
    bytes plus one.  Documents at one place of the curve are ordered by text
    checksum, so copies with the same metadata lie together.  Dimensions may
    be text, numbers or null.
    """
    kinds = dict(docs.dtypes)
    texts = [f"d{i}" for i, d in enumerate(dimensions) if kinds[d] == "string"]
    numbers = [f"d{i}" for i, d in enumerate(dimensions) if kinds[d] != "string"]
    codes = [
        (docs[d] if kinds[d] == "string" else F.coalesce(docs[d].cast("double"), F.lit(float("-inf")))).alias(f"d{i}")
        for i, d in enumerate(dimensions)
    ]
    whole = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(
        docs[key].alias("key"),
        (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        *codes,
    )
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    borders = {name: np.arange(1.0, 1 << bits) for name in texts}  # they are numbers of cells already
    if numbers:
        found = rows.agg(*[F.percentile_approx(name, shares).alias(name) for name in numbers]).first()
        borders |= {name: np.unique(np.array(found[name] or [], dtype=float)) for name in numbers}
    for name in texts:
        rows = text_cells(rows, name, 1 << bits)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [np.searchsorted(borders[f"d{i}"], batch[f"d{i}"].to_numpy(), side="right") for i in range(len(borders))]
            curve = hilbert_index(np.stack(cells, axis=1), bits)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["size"], batch["text_crc32"], pa.array(curve)], ["key", "size", "text_crc32", "curve"]
            )

    placed = rows.mapInArrow(place, f"key {kinds[key]}, size long, text_crc32 long, curve long")
    ordered, total = in_order(placed, ["curve", "text_crc32", "key"], "curve")
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select(
        F.col("key").alias(key), "size", "text_crc32", "curve", F.col("shard").cast("int").alias("shard"),
        (F.col("position") - first).alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", **settings) -> None:
    """Write whole documents as one folder ``shard=N`` of Parquet per shard,
    in curve order.  Keys must be distinct and not null, and the documents
    must have no columns ``shard`` and ``slot`` of their own."""
    plan = shard_by_curve(docs, key=key, **settings).select(F.col(key).alias("_key"), "shard", "slot")
    placed = docs.join(plan, docs[key] == plan["_key"]).select(*[docs[c] for c in docs.columns], "shard", "slot")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
