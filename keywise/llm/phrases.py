"""Collocations: phrases whose words occur together more than apart.

No n-gram travels as text.  Numpy prefix polynomials give every run of words a
64-bit fingerprint, and a shuffle adds up the fingerprints, each with a pointer
to one of its occurrences.  Only the frequent ones are then read back from the
texts at their pointers, and everything after that works on a small table of
phrases.

1. The fingerprints of words and pairs are counted first.  A longer phrase can
   only be frequent if its parts are, so the passes for three words and more
   count few others, by a filter of fixed size.
2. The last of these passes adds the pointers, for frequent phrases only.
   There every occurrence also carries a second, independent check value.  Where one
   fingerprint has several, different phrases share it, and these are counted
   again by their text.
3. The frequent phrases are scored against their parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keywise.llm.storage import in_filter, key_filter
from keywise.llm.words import Words, mix, powers, words_in_pieces
from keywise.operators.topk import Order, top_k_per_group
from keywise.workspace import stored

#: Characters that end a piece; no phrase crosses them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_SEPARATORS = b" \t" + PIECE_ENDS
_ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Occurrences that a task sorts and adds up before Spark sees them.
_AT_ONCE = 1 << 20
#: Input splits that one task reads where it adds to the same sums all along.
_SPLITS_PER_TASK = 4

_WORD_BASE, _CHECK_BASE = 0xD1342543DE82EF95, 0xAF251AF3B0F025B5
_CHECK_VALUES = np.random.default_rng(11_047).integers(1, 2**63, 256, dtype=np.uint64)[np.frombuffer(_FOLD, np.uint8)]


def run_values(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A value for each run ``values[start:end]``, equal for equal runs: the
    difference of two prefix polynomials, moved to the power 0."""
    size = max(20, len(values).bit_length())
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, size)[: len(values)], out=prefix[1:])
    return (prefix[ends] - prefix[starts]) * powers(pow(base, -1, 2**64), size)[starts]


@dataclass
class Grams:
    """All runs of one to ``longest`` words in consecutive texts that stay in one piece."""

    words: Words
    text: np.ndarray  # of each word: the number of its text
    group: np.ndarray  # of each word: the hash of its language
    at: np.ndarray  # of each word: a pointer to its place in the corpus
    bits: int

    def __post_init__(self) -> None:
        w = self.words
        self.piece = np.cumsum(_ENDS_PIECE[w.data])[w.starts] + self.text if len(w.starts) else w.starts
        self.checks = mix(run_values(_CHECK_VALUES[w.data], _CHECK_BASE, w.starts, w.ends))

    def starts(self, size: int) -> np.ndarray:
        """The first word of each run of ``size`` words."""
        last = len(self.piece) - size + 1
        return np.flatnonzero(self.piece[: max(last, 0)] == self.piece[size - 1 :]) if last > 0 else np.zeros(0, np.int64)

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of runs in a language; the last three bits are the size."""
        value = mix(run_values(self.words.hashes, _WORD_BASE, starts, starts + size) ^ self.group[starts])
        return value >> np.uint64(64 - self.bits) << np.uint64(3) | np.uint64(size)

    def within(self, starts: np.ndarray, size: int, parts: np.ndarray) -> np.ndarray:
        """Which runs have both of their parts that are one word shorter in the filter ``parts``."""
        return in_filter(parts, self.fingerprints(starts, size - 1)) & in_filter(parts, self.fingerprints(starts + 1, size - 1))

    def texts(self) -> tuple[np.ndarray, np.ndarray]:
        """The first word of each text that has one, and the number of its words."""
        n = np.diff(self.words.bounds)
        return self.words.bounds[:-1][n > 0], n[n > 0]

    def check_values(self, starts: np.ndarray, size: int) -> np.ndarray:
        return mix(run_values(self.checks, _CHECK_BASE, starts, starts + size) + self.group[starts])


def _grams(batch: pa.RecordBatch, bits: int) -> Iterator[tuple[int, Grams]]:
    group = batch["group"].to_numpy().astype(np.uint64)
    place = batch["place"].to_numpy().astype(np.uint64)
    for first, last, w in words_in_pieces(batch["text"], _SEPARATORS):
        sizes = np.diff(w.bounds)
        text = np.repeat(np.arange(last - first), sizes)
        at = np.repeat(place[first:last], sizes) + (np.arange(len(text)) - w.bounds[text]).astype(np.uint64)
        yield first, Grams(w, text, group[first:last][text], at, bits)


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where each different key of a sorted array begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])


def frequent_runs(texts: DataFrame, sizes: tuple[int, ...], least: int, bits: int, parts: np.ndarray | None = None) -> DataFrame:
    """Fingerprints of the runs of ``sizes`` words with ``least`` or more
    occurrences.  With ``parts``, both runs that are one word shorter have to be in that filter."""
    shared = texts.sparkSession.sparkContext.broadcast(parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = [np.zeros(0, np.uint64)], 0

        def summed() -> pa.RecordBatch:
            found = np.sort(np.concatenate(keys))
            first = _firsts(found)
            n = np.diff(first, append=len(found))
            return pa.RecordBatch.from_arrays([pa.array(found[first].astype(np.int64)), pa.array(n)], ["fingerprint", "n"])

        for batch in batches:
            for _, g in _grams(batch, bits):
                for size in sizes:
                    starts = g.starts(size)
                    if shared.value is not None:
                        starts = starts[g.within(starts, size, shared.value)]
                    keys.append(g.fingerprints(starts, size))
                    held += len(starts)
                if held >= 4 * _AT_ONCE:
                    yield summed()
                    keys, held = [], 0
        if held:
            yield summed()

    # Tasks have added up what they can; another partial sum on their side would only take memory.
    counts = texts.select("text", "group", "place").mapInArrow(count, "fingerprint long, n long").repartition("fingerprint")
    return stored(counts.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("fingerprint"), "frequent")


def _summed(rows: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """One entry per fingerprint: its count, lowest and highest check value, and first pointer."""
    keys, *columns = zip(*rows)
    key = np.concatenate(keys)
    order = np.argsort(key)
    key = key[order]
    first = _firsts(key)
    if not len(first):
        return tuple(row for row in rows[0])
    sums = zip((np.add, np.minimum, np.maximum, np.minimum), columns)
    return key[first], *(f.reduceat(np.concatenate(c)[order], first) for f, c in sums)


def in_fewer_tasks(texts: DataFrame) -> DataFrame:
    """``texts`` read by a quarter of the tasks, but by no fewer than can run at
    once.  Every task sends one row for each frequent phrase it holds, so fewer
    tasks send fewer rows."""
    splits = (texts.select(F.spark_partition_id().alias("split")).agg(F.max("split")).first()[0] or 0) + 1
    return texts.coalesce(max(texts.sparkSession.sparkContext.defaultParallelism, -(-splits // _SPLITS_PER_TASK)))


def count_grams(texts: DataFrame, frequent: np.ndarray, longest: int, least: int, bits: int) -> DataFrame:
    """All fingerprints with ``least`` or more occurrences: fingerprint, n,
    low, high, at.  Size 0 stands for all words of a language.  Runs outside
    the filter ``frequent`` are left out, and the ``longest`` ones if their parts are."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, summed = [], 0, 0  # most phrases come again, so a task keeps adding to the same sums
        for batch in batches:
            for _, g in _grams(batch, bits):
                for size in range(longest + 1):
                    if size == 0:
                        starts, n = g.texts()
                    else:
                        starts = g.starts(size)
                        filtered = g.within(starts, size, shared.value) if 2 < size == longest else in_filter(shared.value, g.fingerprints(starts, size))
                        starts = starts[filtered]
                        n = np.ones(len(starts), np.int64)
                    check = g.check_values(starts, size).astype(np.int64)  # signed, as Spark compares them
                    rows.append((g.fingerprints(starts, size), n, check, check, g.at[starts].astype(np.int64)))
                    held += len(starts)
                if held >= max(_AT_ONCE, summed):
                    rows = [_summed(rows)]
                    held, summed = 0, len(rows[0][0])
                    if summed >= 2 * _AT_ONCE:
                        yield _batch(rows[0])
                        rows, summed = [], 0
        if rows:
            yield _batch(_summed(rows))

    def _batch(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["fingerprint", "n", "low", "high", "at"])

    columns = in_fewer_tasks(texts.select("text", "group", "place"))
    counts = columns.mapInArrow(count, "fingerprint long, n long, low long, high long, at long")
    summed = counts.repartition("fingerprint").groupBy("fingerprint").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.min("at").alias("at")
    )
    return stored(summed.where(F.col("n") >= least), "fingerprints")


def spell(texts: DataFrame, wanted: DataFrame, longest: int, bits: int, everywhere: bool) -> DataFrame:
    """Read the phrases of the ``wanted`` fingerprints from the texts:
    fingerprint, low (the check value), at, n, lang, phrase.  That is at their pointers, or at all
    their occurrences if ``everywhere``.  A few unwanted rows are among them."""
    key = F.col("fingerprint") if everywhere else F.col("fingerprint").bitwiseXOR(F.col("at"))
    shared = texts.sparkSession.sparkContext.broadcast(key_filter(wanted.select(key.alias("key")), "key"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, g in _grams(batch, bits):
                w, raw = g.words, g.words.data.tobytes().translate(_FOLD)
                for size in range(longest + 1):
                    starts = g.starts(size) if size else g.texts()[0]
                    keys = g.fingerprints(starts, size)
                    hit = in_filter(shared.value, keys if everywhere else keys ^ g.at[starts])
                    starts, keys = starts[hit], keys[hit]
                    phrases = [b" ".join([raw[w.starts[j] : w.ends[j]] for j in range(i, i + size)]) for i in starts.tolist()]
                    n = np.ones(len(starts), np.int64) if size else np.diff(w.bounds)[g.text[starts]]
                    numbers = [pa.array(c.astype(np.int64)) for c in (keys, g.check_values(starts, size), g.at[starts], n)]
                    lang = batch["lang"].take(pa.array(first + g.text[starts]))
                    yield pa.RecordBatch.from_arrays(
                        [*numbers, lang, pa.array(phrases, pa.binary()).cast(pa.string())], ["fingerprint", "low", "at", "n", "lang", "phrase"]
                    )

    return texts.select("text", "lang", "group", "place").mapInArrow(read, "fingerprint long, low long, at long, n long, lang string, phrase string")


def frequent_phrases(
    docs: DataFrame, longest: int = 4, least: int = 30, key: str = "doc_id", text: str = "text", lang: str = "lang", bits: int = 61
) -> DataFrame:
    """``lang``, phrase, size, n: every run of up to ``longest`` words that
    occurs ``least`` times or more in a language, overlaps included.  The empty
    phrase stands for all words.  ``bits`` is the length of the fingerprints;
    shorter ones collide more often and give the same result."""
    language = F.coalesce(docs[lang], F.lit("und"))
    texts = docs.select(
        docs[text].alias("text"), language.alias("lang"), F.xxhash64(language).alias("group"), F.xxhash64(docs[key]).alias("place")
    )
    frequent = frequent_runs(texts, (1, 2), least, bits)
    for size in range(3, longest):
        frequent = frequent.unionByName(frequent_runs(texts, (size,), least, bits, key_filter(frequent, "fingerprint")))
    counted = count_grams(texts, key_filter(frequent, "fingerprint"), longest, least, bits)
    one = counted.where("low = high")
    spelled = spell(texts, one, longest, bits, everywhere=False).drop("n")
    phrases = spelled.join(one, ["fingerprint", "low", "at"]).dropDuplicates(["fingerprint"]).select("lang", "phrase", "n")
    several = counted.where("low != high")
    if not several.isEmpty():
        again = spell(texts, several, longest, bits, everywhere=True).join(several.select("fingerprint"), "fingerprint", "left_semi")
        phrases = phrases.unionByName(again.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return phrases.select("lang", "phrase", size.alias("size"), "n")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, percent: int = 80, **settings) -> DataFrame:
    """The ``top`` phrases of each language that most look like one expression:
    lang, rank, phrase, a, l, r, n, score.

    A phrase of two or more words occurs ``a`` times.  Cut in two, its parts
    occur ``l`` and ``r`` times, and the cut scores 2,000,000 * a / (l + r),
    rounded down; the cut with the lowest score counts, the first of equal
    ones.  ``n`` is the number of words in the language.  A phrase is left out
    if a longer one holds it and occurs ``percent`` hundredths as often.

    A-Z are lower-cased.  Null languages count as ``und``, null texts as empty;
    repeated rows count each time.  Ties are ordered by ``a``, then by phrase.
    """
    phrases = stored(frequent_phrases(docs, longest, least, **settings), "phrases")
    words = phrases.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n"))
    cuts = words.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size")).alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("cast(2000000 as decimal(20, 0)) * a div (l + r)")  # the product may not fit 64 bits
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    spans = F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )
    held = words.where("size > 2").select("lang", F.explode(spans).alias("phrase"), "a")
    held = held.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    absorbed = F.expr(f"cast(100 as decimal(20, 0)) * longer >= cast({percent} as decimal(20, 0)) * a")
    free = scored.join(held, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
    free = free.select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    order = [Order("score", ascending=False), Order("a", ascending=False), "phrase"]
    best = top_k_per_group(free, ["lang"], order, top, "rank").join(counts.where("part = ''").select("lang", "n"), "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
