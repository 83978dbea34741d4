"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but no
source is repeated more than ``max_epochs`` times.  What a capped source
cannot take is shared among the others by weight, until none is above its
cap.  With the sources sorted by cap per weight this needs no loop: those
below the final water level are capped, and running totals give the level.

A source's documents are then taken whole as often as its target holds them;
the rest of the target is filled with one more copy of seeded-random
documents.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keywise.llm.storage import numbered
from keywise.workspace import stored

_CELLS = 1 << 16


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size), which has one row per source.

    Sources in code-point order, null last, take ``weights`` in turn; the
    targets add up to the size of all sources, unless every source is capped.
    """
    turn = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    caps = sizes.withColumn("_place", place).select(
        "*",
        F.element_at(turn, (F.col("_place") % len(weights) + 1).cast("int")).alias("_weight"),
        (F.col("source_size") * float(max_epochs)).alias("_cap"),
    )
    # The water level if every source before this one is full and no other is.
    by_fullness = Window.orderBy(F.col("_cap") / F.col("_weight"), "_place")
    before, rest = by_fullness.rowsBetween(Window.unboundedPreceding, -1), by_fullness.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    levels = caps.select("*", (left / F.sum("_weight").over(rest)).alias("_level"))
    # The level that holds is that of the first source which it does not fill.
    unfilled = F.when(F.col("_level") * F.col("_weight") < F.col("_cap"), F.col("_level"))
    settled = levels.withColumn(
        "_final", F.first(unfilled, ignorenulls=True).over(by_fullness.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    target = F.least("_cap", F.coalesce(F.col("_final") * F.col("_weight"), "_cap"))
    return settled.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: float = 3,
    seed: int = 17,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    row: str | None = None,
) -> DataFrame:
    """One row per document: ``key``, source, size, source_size, target, copies, taken.

    ``copies`` says how often the mix holds the document and ``taken`` how
    many words that is.  Within a source, the documents with one more copy
    are the first in a seeded random order that fill the target, so the words
    taken miss it by at most half a document.  Rows that agree in key, source
    and size get the same number of copies, unless ``row`` names a column that
    numbers the rows: then each counts by itself, and the result has that
    column too.  A null source is a source of its own, and an empty document
    adds no words.
    """
    number = [docs[row].alias("_row")] if row else []
    # Hashes pass over nulls: only rows without a key are ordered by their text.
    unnamed = [F.when(docs[key].isNull(), F.xxhash64(docs[text])).alias("_unnamed")] if row else []
    rows = docs.select(docs[key].alias("key"), docs[source].alias("source"), word_count(docs[text]).alias("size"), *number, *unnamed)
    order = F.xxhash64(F.lit(seed), "key", "size", *(["_unnamed"] if row else []))
    rows = stored(rows.select("*", order.alias("_order"), F.pmod(order, F.lit(_CELLS)).alias("_cell")), "sizes")

    # A source's random order is cut into cells.  Totals per cell give each
    # cell's place in the order, so that only a cell's own rows are sorted.
    cells = stored(rows.groupBy("source", "_cell").agg(F.sum("size").alias("_words")), "cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(epochs + 1e-9)
    targets = targets.select(
        F.col("source").alias("_source"), "source_size", "target", whole.alias("_whole"),
        (F.col("target") - whole * F.col("source_size")).alias("_rest"),
    )
    earlier_cells = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.select(
        F.col("source").alias("_in"), F.col("_cell").alias("_at"),
        F.coalesce(F.sum("_words").over(earlier_cells), F.lit(0)).alias("_before"),
    )
    placed = placed.join(targets, F.col("_in").eqNullSafe(F.col("_source")))

    in_cell = Window.partitionBy("source", "_cell").orderBy("_order", "key", *(["_row"] if row else []))
    upto = F.sum("size").over(in_cell.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    mixed = rows.withColumn("_upto", upto).join(
        placed, F.col("source").eqNullSafe(F.col("_in")) & (F.col("_cell") == F.col("_at"))
    )
    once_more = F.col("_before") + F.col("_upto") - F.col("size") / 2 < F.col("_rest")
    copies = (F.col("_whole") + once_more.cast("int")).cast("long")
    return mixed.select(
        F.col("key").alias(key), "source", "size", "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"), *([F.col("_row").alias(row)] if row else []),
    )


def mixed_documents(docs: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The mix itself: ``docs`` with each row repeated as often as it is taken.

    Keys may repeat or be null: rows are matched by a number of their own."""
    rows, row = numbered(docs)
    copies = mix_sources(rows, key=key, row=row, **settings).where("copies > 0").select(F.col(row).alias("_key"), "copies")
    names = [f"c{i}" for i in range(len(docs.columns))]
    joined = rows.toDF(*names, "_number").join(copies, F.col("_number") == F.col("_key"))
    repeated = joined.select(*names, F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*names).toDF(*docs.columns)
