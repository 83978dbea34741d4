"""Choosing good texts by importance resampling.

Two generative models draw a text's words and word pairs independently from
hashed buckets: one is counted over all documents, the other over documents
known to be good.  A text's weight is the ratio of its likelihoods under the
two.  Adding Gumbel noise to the log weights and taking the top k draws k
texts without replacement, each with a chance in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keywise.llm.storage import in_order
from keywise.llm.words import WHITE_SPACE, mix, words_in_pieces
from keywise.workspace import stored

_BUCKETS = 1 << 16


def hashed_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Buckets of each text's words and neighbouring word pairs."""
    for _, _, w in words_in_pieces(texts, WHITE_SPACE):
        words = mix(w.hashes + np.uint64(1)) % np.uint64(_BUCKETS)
        pairs = mix(mix(w.hashes[:-1]) + w.hashes[1:]) % np.uint64(_BUCKETS)
        for a, b in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist()):
            yield np.concatenate([words[a:b], pairs[a : max(a, b - 1)]]).astype(np.int64)


def bucket_counts(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Occurrences of each bucket in all ``docs`` (key, text) and in the ``good`` ones (good_key)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, _BUCKETS), np.int64)
        for batch in batches:
            for grams, is_good in zip(hashed_ngrams(batch["text"]), batch["good"].to_pylist()):
                counts = np.bincount(grams, minlength=_BUCKETS) if len(grams) > 2000 else None
                for row in (0, 1) if is_good else (0,):
                    if counts is None:
                        np.add.at(totals[row], grams, 1)
                    else:
                        totals[row] += counts
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])], ["bucket", "n", "n_good"])

    marked = docs.join(F.broadcast(good), F.col("key") == F.col("good_key"), "left").select("text", F.col("good_key").isNotNull().alias("good"))
    out = np.zeros((2, _BUCKETS), np.int64)
    summed = marked.mapInArrow(count, "bucket long, n long, n_good long").groupBy("bucket").agg(F.sum("n"), F.sum("n_good"))
    for bucket, n, n_good in summed.collect():  # as many rows as buckets
        out[:, bucket] = n, n_good
    return out


def resample(
    docs: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    sample: int = 50_000,
    seed: int = 5,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> DataFrame:
    """The documents drawn: ``key``, log_weight and priority, best first.

    ``share`` of all documents is drawn; by default the share of good ones
    among the labels (half without labels).  The good model learns from at most
    ``sample`` documents with label 1; the other one from all documents.  The
    weight is the ratio of the text's likelihoods under the two, so longer texts
    are told apart more surely.  An empty text has weight 1.  Ties fall to the
    smaller key; repeated rows and null keys are drawn like others.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    known = labels.select(labels[key].alias("good_key"), labels[label].alias("label")).dropna()
    known = stored(known.groupBy("good_key").agg(F.min("label").alias("label")), "quality-labels")
    if share is None:
        share = known.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0]
        share = 0.5 if share is None else share
    good = known.where("label = 1").orderBy(F.xxhash64("good_key")).limit(sample).select("good_key")
    counts = bucket_counts(rows, good) + 1.0
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    shared = docs.sparkSession.sparkContext.broadcast(ratio)  # one number per bucket

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(shared.value[g].sum()) for g in hashed_ngrams(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(weights, pa.float64())], ["key", "log_weight"])

    weighed = rows.mapInArrow(weigh, f"key {dict(docs.dtypes)[key]}, log_weight double")
    uniform = (F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = weighed.withColumn("priority", F.col("log_weight") - F.log(-F.log(uniform))).withColumn("_last", -F.col("priority"))
    ranked, total = in_order(drawn, ["_last", "key"], "drawn")
    return ranked.where(F.col("position") < round(share * total)).select(F.col("key").alias(key), "log_weight", "priority")
