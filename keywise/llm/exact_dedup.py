"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition is a run of text digests.  In each round a run swaps
slices of the digest range with its partners, 16 runs at a time, and merges
what it gets: equal digests become one entry with their count and the row to
keep.  After log16(runs) rounds each run holds one slice of the range from
the whole input.  A text with very many copies has at most one entry per run
in any round, so no task ever gets all of its copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keywise.workspace import stored

_BITS = 4
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def text_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the SHA-256 of the text with A-Z lower-cased, and its bytes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t.translate(_FOLD) for t in (x.as_py() for x in batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"],
                    pa.array([hashlib.sha256(t).digest() for t in found], pa.binary()),
                    pa.array([len(t) for t in found], pa.int64()),
                ],
                ["key", "digest", "n_bytes"],
            )

    kind = dict(docs.dtypes)[key]
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(digest, f"key {kind}, digest binary, n_bytes long")


def merge_runs(entries: DataFrame, runs: int) -> DataFrame:
    """Merge ``entries`` (run, digest, n_bytes, best, copies) until every digest has one.

    Of two entries the one with the larger ``best`` wins.  Entries merge only
    if the byte counts agree as well as the digests.
    """
    slice_of = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    rounds = max(1, -(-max(runs - 1, 1).bit_length() // _BITS))
    for level in range(rounds):
        digit = ((1 << _BITS) - 1) << (_BITS * level)
        owner = F.col("run").bitwiseAND(F.lit(~digit)).bitwiseOR(slice_of.bitwiseAND(F.lit(digit)))
        entries = (
            entries.withColumn("run", owner)
            .groupBy("run", "digest", "n_bytes")
            .agg(F.max("best").alias("best"), F.sum("copies").alias("copies"))
        )
    return entries.drop("run")


def mark_duplicates(docs: DataFrame, keep: str = "largest", key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical after lower-casing A-Z.  Of equal
    texts the row with the ``keep`` ("largest" or "smallest") key stays; a null
    key loses against any other, and of rows with the same key one stays.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    rows = stored(text_digests(docs, key, text).withColumn("row", F.monotonically_increasing_id()), "digests")
    rank = F.col("key") if keep == "largest" else -F.col("key")
    run = F.shiftright("row", 33)
    entries = rows.select(
        run.alias("run"), "digest", "n_bytes", F.struct(rank.alias("rank"), "row", "key").alias("best"), F.lit(1).alias("copies")
    )
    runs = (rows.agg(F.max(run)).first()[0] or 0) + 1
    groups = merge_runs(entries, runs)
    return rows.join(groups, ["digest", "n_bytes"]).select(
        F.col("key").alias(key),
        F.col("best.key").alias("keep_id"),
        F.col("copies").cast("long").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, keep: str = "largest", key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay; keys must be distinct."""
    kept = mark_duplicates(docs, keep, key, text).where("kept").select(F.col(key).alias("_kept"))
    return docs.join(kept, docs[key] == kept["_kept"], "left_semi")
