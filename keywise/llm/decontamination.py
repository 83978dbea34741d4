"""Benchmark passages in training documents, by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  Words are ranked
by how often they occur in the whole corpus, and a window is indexed by its
rarest word alone: a text that holds the window must hold that word, so all
other places of the text are never looked at.  At such a place the word's
position in the window fixes where the window would begin and end, and its
words are compared there, which makes every hit exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keywise.llm.words import NON_ALPHANUMERIC, words_in_pieces
from keywise.workspace import stored

#: Benchmark words held in one index; a larger benchmark is searched in parts.
_WORDS_IN_INDEX = 1_000_000


@dataclass
class Windows:
    """Benchmark windows: word hashes in ``words[start:start + size]``."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray  # number of the item in ``names``
    names: list[str]


def item_windows(rows: list, length: int) -> Windows:
    """Windows of ``length`` words of (item_id, text) rows; a shorter item is one window."""
    names, words, starts, sizes, items, used = [], [], [], [], [], 0
    for first, _, w in words_in_pieces(pa.array([r[1] for r in rows], pa.string()), NON_ALPHANUMERIC):
        for i in range(len(w.bounds) - 1):
            own = w.hashes[w.bounds[i] : w.bounds[i + 1]]
            size = min(length, len(own))
            if size:
                at = np.arange(len(own) - size + 1)
                starts.append(at + used)
                sizes.append(np.full(len(at), size))
                items.append(np.full(len(at), len(names)))
            words.append(own)
            used += len(own)
            names.append(rows[first + i][0])
    none = [np.zeros(0, np.int64)]
    words = np.concatenate(words or [np.zeros(0, np.uint64)])
    return Windows(words, *(np.concatenate(x or none) for x in (starts, sizes, items)), names)


class PassageIndex:
    """Windows by their rarest word."""

    def __init__(self, windows: Windows, vocabulary: np.ndarray, frequency: np.ndarray):
        self.windows, w = windows, windows
        rank = np.zeros(len(w.words), np.int64)
        if len(vocabulary):
            rank = frequency[np.searchsorted(vocabulary, w.words)]
        self.offset = np.zeros(len(w.starts), np.int64)
        best = np.full(len(w.starts), np.iinfo(np.int64).max)
        for k in range(int(w.sizes.max(initial=0))):
            there = k < w.sizes
            value = np.where(there, rank[np.minimum(w.starts + k, len(rank) - 1)], np.iinfo(np.int64).max)
            self.offset = np.where(value < best, k, self.offset)
            best = np.minimum(best, value)
        anchor = w.words[w.starts + self.offset] if len(w.starts) else np.zeros(0, np.uint64)
        order = np.argsort(anchor, kind="stable")
        self.order = order
        self.anchors, self.first, self.count = np.unique(anchor[order], return_index=True, return_counts=True)
        bits = np.zeros(1 << 20, bool)
        bits[(self.anchors & np.uint64(len(bits) - 1)).astype(np.int64)] = True
        self.maybe = bits

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of a window in a run of texts: its first word's
        position, its size and its item."""
        nothing = np.zeros(0, np.int64)
        at = np.flatnonzero(self.maybe[(hashes & np.uint64(len(self.maybe) - 1)).astype(np.int64)])
        if not len(at) or not len(self.anchors):
            return nothing, nothing, nothing
        slot = np.minimum(np.searchsorted(self.anchors, hashes[at]), len(self.anchors) - 1)
        real = self.anchors[slot] == hashes[at]
        at, slot = at[real], slot[real]
        text = np.searchsorted(bounds, at, side="right") - 1
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        # The k-th window of every anchor at once; the rarest words have few.
        for k in range(int(self.count[slot].max(initial=0))):
            more = self.count[slot] > k
            at, slot, text = at[more], slot[more], text[more]
            window = self.order[self.first[slot] + k]
            start, size = at - self.offset[window], self.windows.sizes[window]
            fits = (start >= bounds[text]) & (start + size <= bounds[text + 1])
            start, size, window = start[fits], size[fits], window[fits]
            for step in range(int(size.max(initial=0))):
                ahead = np.minimum(step, size - 1)
                same = hashes[start + ahead] == self.windows.words[self.windows.starts[window] + ahead]
                start, size, window = start[same], size[same], window[same]
            found.append((start, size, self.windows.items[window]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (nothing, nothing, nothing)


def _parts(benchmark: DataFrame, item: str, text: str, length: int) -> Iterator[Windows]:
    """The benchmark in parts of bounded size, one at a time on the driver."""
    rows, size = [], 0
    for row in benchmark.select(benchmark[item].cast("string"), benchmark[text]).toLocalIterator():
        rows.append(tuple(row))
        size += len(row[1] or "") // 4 + 1
        if size >= _WORDS_IN_INDEX:
            yield item_windows(rows, length)
            rows, size = [], 0
    if rows:
        yield item_windows(rows, length)


def _frequencies(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word hash of the sorted ``vocabulary`` occurs in all ``texts``."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts = np.zeros(len(known), np.int64)
        maybe = np.zeros(1 << 20, bool)
        maybe[(known & np.uint64(len(maybe) - 1)).astype(np.int64)] = True
        for batch in batches:
            for _, _, w in words_in_pieces(batch["text"], NON_ALPHANUMERIC):
                found = w.hashes[maybe[(w.hashes & np.uint64(len(maybe) - 1)).astype(np.int64)]]
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                counts += np.bincount(at[known[at] == found], minlength=len(known))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["word", "n"])

    out = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        for row in texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
            out[row[0]] = row[1]
    return out


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    length: int = 10,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per document: ``key``, n_words, n_hit, spans, items.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased.  A document word is hit if it lies in any occurrence of
    ``length`` consecutive words of an item, or of the whole item if it is
    shorter.  ``spans`` are the word ranges of the occurrences and ``items``
    the ids, as text, of the items they belong to.  A null text or item has
    no words and hits nothing.
    """
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    parts = _parts(benchmark, item, item_text, length)
    first, second = next(parts, item_windows([], length)), next(parts, None)
    if second:  # searched part by part, and put together by row
        texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "texts")
    else:
        texts = texts.withColumn("row", F.lit(0).cast("long"))
    kind = dict(docs.dtypes)[key]
    schema = f"key {kind}, row long, n_words long, spans array<struct<first:long,end:long>>, items array<string>"
    span_type = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))

    def searched(windows: Windows) -> DataFrame:
        vocabulary = np.unique(windows.words)
        index = PassageIndex(windows, vocabulary, _frequencies(texts, vocabulary))
        shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by the size of a part

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            names = index.windows.names
            for batch in batches:
                n_words, spans, items = [], [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
                for first, _, w in words_in_pieces(batch["text"], NON_ALPHANUMERIC):
                    n_words.append(np.diff(w.bounds))
                    starts, sizes, which = index.find(w.hashes, w.bounds)
                    of = np.searchsorted(w.bounds, starts, side="right") - 1
                    for i, a, n, k in zip(of.tolist(), (starts - w.bounds[of]).tolist(), sizes.tolist(), which.tolist()):
                        spans[first + i].append({"first": a, "end": a + n})
                        items[first + i].append(names[k])
                counts = pa.array(np.concatenate(n_words) if n_words else [], pa.int64())
                columns = [batch["key"], batch["row"], counts, pa.array(spans, span_type), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "row", "n_words", "spans", "items"])

        return texts.mapInArrow(search, schema)

    found = searched(first)
    if second:
        found = stored(found, "passages")
        for windows in chain([second], parts):
            more = searched(windows).where(F.size("spans") > 0)
            found = found.unionByName(stored(more, "passages"))
        flat = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items")]
        found = found.groupBy("row").agg(F.first("key").alias("key"), F.max("n_words").alias("n_words"), *flat)
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["end"], span["first"]))).alias("n"),
            F.greatest(seen["end"], span["end"]).alias("end"),
        ),
    )
    return found.select(
        F.col("key").alias(key), "n_words", covered["n"].alias("n_hit"), "spans", F.array_sort(F.array_distinct("items")).alias("items")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The documents without any benchmark passage, judged row by row whatever their keys."""
    names = docs.columns
    kept = docs.toDF(*["text" if c == text else f"c{i}" for i, c in enumerate(names)])
    for windows in _parts(benchmark, item, item_text, length):
        vocabulary = np.unique(windows.words)
        index = PassageIndex(windows, vocabulary, _frequencies(kept, vocabulary))
        kept = kept.mapInArrow(_without_passages(docs.sparkSession.sparkContext.broadcast(index)), kept.schema)
    return kept.toDF(*names)


def _without_passages(shared):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(len(batch), bool)
            for first, _, w in words_in_pieces(batch["text"], NON_ALPHANUMERIC):
                starts, _, _ = shared.value.find(w.hashes, w.bounds)
                clean[first + np.searchsorted(w.bounds, starts, side="right") - 1] = False
            yield batch.filter(pa.array(clean))

    return keep
