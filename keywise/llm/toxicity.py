"""Toxic texts by boosted trees over a few dense features.

Words and word beginnings that labelled toxic texts use far more than others
form a lexicon; beginnings catch the endings of inflected languages.  A text's
features are its lexicon density, how often lexicon words stand near a second
person, and its rates of capitals, punctuation and disguised spellings.
Gradient-boosted trees turn them into a score, which isotonic regression on
rows kept apart from the trees turns into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keywise.llm.words import NON_ALPHANUMERIC, Words, hash_words, words_in_pieces
from keywise.workspace import stored

_BEGINNINGS = (0, 4, 5, 6)  # 0: the whole word
_NEAR = 5
_FEATURES = (
    "lexicon_density", "lexicon_words", "lexicon_weight", "near_second_person", "capitals", "exclamations", "punctuation",
    "disguised", "drawn_out", "log_words",
)

#: Second-person pronouns of the languages in the corpus.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu toi te ton ta tes vous votre vos"
    " usted ustedes ti tuyo vosotros"
).split()


def _ascii(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in chars]] = True
    return table


_UPPER = _ascii("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _ascii("abcdefghijklmnopqrstuvwxyz")
_MARKS = _ascii("!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~")
_IN_DISGUISE = _ascii("0134578@$*#!")


@dataclass
class Lexicon:
    """Sorted hashes of words and beginnings, with their weights."""

    entries: np.ndarray
    weights: np.ndarray

    def weigh(self, w: Words) -> np.ndarray:
        """Each word's largest weight; 0 outside the lexicon."""
        out = np.zeros(len(w.hashes))
        if len(self.entries):
            for size in _BEGINNINGS:
                hashes = w.beginnings(size) if size else w.hashes
                at = np.minimum(np.searchsorted(self.entries, hashes), len(self.entries) - 1)
                np.maximum(out, np.where(self.entries[at] == hashes, self.weights[at], 0), out=out)
        return out


def text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row of ``_FEATURES`` per text; all 0 for an empty one."""
    pronouns = " ".join(SECOND_PERSON).encode()
    pronouns = np.sort(hash_words(np.frombuffer(pronouns, np.uint8), np.array([0, len(pronouns)]), b" ").hashes)
    found = [np.zeros((0, len(_FEATURES)))]
    for _, _, w in words_in_pieces(texts, NON_ALPHANUMERIC):
        weight = lexicon.weigh(w)
        hit = weight > 0
        you = pronouns[np.minimum(np.searchsorted(pronouns, w.hashes), len(pronouns) - 1)] == w.hashes
        text_of = np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))
        near = np.zeros(len(hit), bool)
        for step in range(1, _NEAR + 1):
            same = text_of[step:] == text_of[:-step]
            near[step:] |= you[:-step] & same
            near[:-step] |= you[step:] & same
        data = w.data
        letter = _LETTER[data]
        disguised, drawn = np.zeros(len(data), bool), np.zeros(len(data), bool)
        disguised[1:-1] = letter[:-2] & _IN_DISGUISE[data[1:-1]] & letter[2:]
        drawn[2:] = letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])
        total = lambda values, at: np.diff(np.concatenate([[0], np.cumsum(values, dtype=float)])[at])
        words, letters, size = np.diff(w.bounds), total(letter, w.offsets), np.diff(w.offsets)
        words1, letters1, size1 = (np.maximum(x, 1) for x in (words, letters, size))
        hits = total(hit, w.bounds)
        columns = [
            hits / words1, hits, total(weight, w.bounds), total(hit & near, w.bounds) / words1, total(_UPPER[data], w.offsets) / letters1,
            total(data == ord("!"), w.offsets) / size1, total(_MARKS[data], w.offsets) / size1, total(disguised, w.offsets) / words1,
            total(drawn, w.offsets) / words1, np.log1p(words),
        ]
        found.append(np.stack(columns, axis=1))
    return np.concatenate(found)


def learn_lexicon(rows: DataFrame, least_evidence: float = 14.0) -> Lexicon:
    """Entries that the toxic ones of ``rows`` (text, label) hold more often.

    An entry needs a log-likelihood ratio of ``least_evidence`` between its
    shares of toxic and other texts; its weight is the log of their ratio.
    """

    def documents_with(texts: DataFrame, only: np.ndarray | None) -> dict[int, int]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                seen = [np.zeros(0, np.uint64)]
                for _, _, w in words_in_pieces(batch["text"], NON_ALPHANUMERIC):
                    entries = np.stack([w.beginnings(size) if size else w.hashes for size in _BEGINNINGS], axis=1)
                    for a, b in zip(w.bounds[:-1], w.bounds[1:]):
                        own = np.unique(entries[a:b])
                        seen.append(own if only is None else own[np.isin(own, only, assume_unique=True)])
                entry, n = np.unique(np.concatenate(seen), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(entry.astype(np.int64)), pa.array(n)], ["entry", "n"])

        counted = texts.select("text").mapInArrow(count, "entry long, n long").groupBy("entry").agg(F.sum("n").alias("n"))
        return {e: n for e, n in counted.where("n >= 3 and entry != 0" if only is None else "entry != 0").collect()}

    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic = documents_with(rows.where("label = 1"), None)
    entries = np.sort(np.array(list(toxic), np.int64).astype(np.uint64))
    clean = documents_with(rows.where("label = 0"), entries)
    keys = entries.astype(np.int64).tolist()
    a, b = np.array([toxic[k] for k in keys], float), np.array([clean.get(k, 0) for k in keys], float)
    n, m = sizes.get(1, 0), sizes.get(0, 0)
    if not n or not m or not len(a):
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    share = (a + b) / (n + m)
    evidence = 2 * (a * np.log(a / (n * share)) + b * np.log(np.maximum(b, 1e-9) / (m * share)))
    ratio = np.log((a + 0.5) / (n + 1)) - np.log((b + 0.5) / (m + 1))
    good = (evidence >= least_evidence) & (ratio > 1)
    return Lexicon(entries[good], ratio[good])


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``toxicity`` between 0 and 1 as an added last column."""
        names = [f"c{i}" for i in range(len(docs.columns))]
        plain = docs.toDF(*names)
        if self.trees is None:
            return plain.withColumn("toxicity", F.lit(self.prior)).toDF(*docs.columns, "toxicity")
        scored = self.trees.transform(with_features(plain, names[docs.columns.index(text)], self.lexicon))
        scored = self.calibration.transform(scored.withColumn("raw", vector_to_array("probability")[1]))
        # Isotonic steps make ties; the trees' own score orders them.
        score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.999 * F.col("calibrated") + 0.001 * F.col("raw")))
        return scored.select(*names, score.alias("toxicity")).toDF(*docs.columns, "toxicity")


def with_features(docs: DataFrame, text: str, lexicon: Lexicon) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # bounded by the training sample

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_features(batch[text], shared.value)
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * len(_FEATURES), pa.int32()), pa.array(values.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, rows], [*batch.schema.names, "values"])

    schema = docs.withColumn("values", F.array(F.lit(0.0))).schema
    return docs.mapInArrow(add, schema).withColumn("features", array_to_vector("values")).drop("values")


def held_out(key: Column) -> Column:
    """Every fifth row by the checksum of its key; never learned from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5, F.lit(1)) == 0


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = 20_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Learn from at most ``sample`` labelled rows that are not held out.

    A quarter of them calibrates, the rest gives the lexicon and the trees.
    Null labels are ignored; a key labelled twice counts as toxic if either
    label says so.  Without labels of both kinds every text gets the share of
    toxic labels as its score.
    """
    known = labels.select(labels[key].alias("_key"), labels[label].cast("double").alias("label")).dropna()
    known = known.where(~held_out(F.col("_key"))).groupBy("_key").agg(F.max("label").alias("label"))
    chosen = stored(known.orderBy(F.xxhash64("_key")).limit(sample), "chosen-labels")
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    rows = texts.join(F.broadcast(chosen), F.col("key") == F.col("_key")).select(
        "text", "label", (F.pmod(F.xxhash64("key", F.lit(1)), F.lit(4)) == 0).alias("calibrates")
    )
    rows = stored(rows, "labelled-texts")
    counts = {(r["label"], r["calibrates"]): r["count"] for r in rows.groupBy("label", "calibrates").count().collect()}
    if len(counts) < 4:
        toxic = sum(n for (y, _), n in counts.items() if y == 1)
        return ToxicityModel(Lexicon(np.zeros(0, np.uint64), np.zeros(0)), None, None, toxic / max(1, sum(counts.values())))
    lexicon = learn_lexicon(rows.where("not calibrates"))
    featured = with_features(rows, "text", lexicon).drop("text").cache()
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=1, subsamplingRate=1.0).fit(featured.where("not calibrates"))
    scored = trees.transform(featured.where("calibrates")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(scored)
    featured.unpersist()
    return ToxicityModel(lexicon, trees, calibration, 0.0)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text: str = "text") -> DataFrame:
    """The documents with a score below ``limit``."""
    scored = model.score(docs, text)
    names = [f"c{i}" for i in range(len(docs.columns))]
    return scored.toDF(*names, "toxicity").where(F.col("toxicity") < limit).select(*names).toDF(*docs.columns)
