"""Seeded, distributed generation of placeholder text.

Every random draw is a hash of ``(seed, purpose, row, position)``, not a
stateful generator, so the same parameters give the same rows however Spark
partitions the work, and no task needs to see another task's draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keywise.functions.text import capitalize_first
from keywise.operators.topk import number_within_groups

# Shortest and longest sentence, in words.
SENTENCE_MIN, SENTENCE_MAX = 2, 13
# Chance that a word inside a sentence is followed by a comma.
COMMA_RATE = 0.2
_SCALE = float(2**52)


def uniform(seed: int, purpose: str, *parts: Column) -> Column:
    """A draw in [0, 1) determined by the seed, a purpose tag and the given
    columns (52 bits of a 64-bit hash)."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *parts)
    return F.pmod(h, F.lit(2**52)).cast("double") / _SCALE


def indexed_words(vocabulary: DataFrame, word: str = "word") -> DataFrame:
    """Distinct words numbered 1..V in word order, numbered in parallel."""
    words = vocabulary.select(F.col(word).alias("word")).where(F.col("word").isNotNull()).distinct()
    numbered = number_within_groups(words.withColumn("_all", F.lit(0)), ["_all"], ["word"], position="idx")
    return numbered.select("idx", "word")


def _sentence_ends(length: Column, seed: int, paragraph: Column) -> Column:
    """Word positions (1-based, cumulative) where sentences end.  Lengths are
    drawn uniformly from 2 to 13, never leaving a one-word remainder; a
    paragraph shorter than two words is one sentence."""
    steps = F.sequence(F.lit(0), F.greatest(length / 2, F.lit(0)).cast("int"))
    init = F.struct(F.lit(0).alias("pos"), F.array().cast("array<int>").alias("ends"))

    def step(acc: Column, j: Column) -> Column:
        pos = acc["pos"]
        left = length - pos
        top = F.least(F.lit(SENTENCE_MAX), left)
        span = top - F.lit(SENTENCE_MIN) + 1
        drawn = F.lit(SENTENCE_MIN) + F.floor(uniform(seed, "sentence", paragraph, j) * span).cast("int")
        size = (
            F.when(left < SENTENCE_MIN, left)
            .when(left - drawn == 1, F.when(left <= SENTENCE_MAX, left).otherwise(drawn - 1))
            .otherwise(drawn)
        )
        grow = left > 0
        new_pos = F.when(grow, pos + size).otherwise(pos)
        new_ends = F.when(grow, F.array_append(acc["ends"], pos + size)).otherwise(acc["ends"])
        return F.struct(new_pos.alias("pos"), new_ends.alias("ends"))

    return F.aggregate(steps, init, step)["ends"]


def text_corpus(
    spark: SparkSession,
    vocabulary: DataFrame,
    n_words: int,
    n_paragraphs: int,
    n_senders: int = 0,
    seed: int = 0,
) -> DataFrame:
    """``n_paragraphs`` rows of placeholder text: ``sender``, ``text`` and
    ``line`` (``sender // text``, or the text alone without senders).

    Paragraph lengths are drawn independently and uniformly between half and
    1.5 times ``n_words / n_paragraphs``, so the word total is close to
    ``n_words``.  Sentences hold 2 to 13 words, start with a capital letter
    (first letter only) and end with a full stop; each inner word is
    followed by a comma with probability 1/5.  Words are drawn uniformly
    from the vocabulary.
    """
    if n_paragraphs <= 0:
        raise ValueError("n_paragraphs must be positive")
    words = indexed_words(vocabulary)
    size = words.count()
    if size == 0:
        raise ValueError("the vocabulary is empty")
    mean = n_words / n_paragraphs
    lo = max(1, int(round(0.5 * mean)))
    hi = max(lo, int(round(1.5 * mean)))

    para = F.col("id")
    paragraphs = spark.range(n_paragraphs).select(
        para.alias("paragraph"),
        (F.lit(lo) + F.floor(uniform(seed, "length", para) * (hi - lo + 1)).cast("int")).alias("length"),
    )
    paragraphs = paragraphs.withColumn("ends", _sentence_ends(F.col("length"), seed, F.col("paragraph")))

    slots = paragraphs.select(
        "paragraph", "ends", F.explode(F.sequence(F.lit(1), F.col("length"))).alias("pos"), "length"
    ).where(F.col("pos") <= F.col("length"))
    slots = slots.withColumn(
        "idx", (F.lit(1) + F.floor(uniform(seed, "word", F.col("paragraph"), F.col("pos")) * size)).cast("long")
    )
    placed = slots.join(words, "idx")
    starts = (F.col("pos") == 1) | F.array_contains("ends", F.col("pos") - 1)
    ends = F.array_contains("ends", F.col("pos"))
    w = F.col("word")
    capital = F.when(starts, capitalize_first(w)).otherwise(w)
    comma = uniform(seed, "comma", F.col("paragraph"), F.col("pos")) < COMMA_RATE
    token = F.concat(capital, F.when(ends, F.lit(".")).when(comma, F.lit(",")).otherwise(F.lit("")))
    tokens = placed.select("paragraph", F.struct("pos", token.alias("token")).alias("t"))
    texts = tokens.groupBy("paragraph").agg(F.array_sort(F.collect_list("t")).alias("ts")).select(
        "paragraph", F.array_join(F.transform("ts", lambda t: t["token"]), " ").alias("text")
    )
    if n_senders > 0:
        sender = (F.lit(1) + F.floor(uniform(seed, "sender", F.col("paragraph")) * n_senders).cast("int")).cast("string")
    else:
        sender = F.lit(None).cast("string")
    out = texts.select(sender.alias("sender"), "text")
    line = F.when(F.col("sender").isNotNull(), F.concat("sender", F.lit(" // "), "text")).otherwise(F.col("text"))
    return out.withColumn("line", line)


# --------------------------------------------------------------------------
# Tables of random columns and the skewed workload tables built from them.

LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"
LETTERS_AND_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
# Invented make/model catalogue used when none is given.
DEFAULT_CATALOGUE = [
    ("Arvelo", "Quill 13"),
    ("Arvelo", "Quill 15"),
    ("Brenmark", "Slate"),
    ("Brenmark", "Slate Pro"),
    ("Corvid", "Nimbus"),
    ("Dunmere", "Atlas 2"),
    ("Elstow", "Kite"),
]
# Multiplier and offset that spread row ids into identifiers one-to-one.
_ID_MULTIPLIER = 1_000_003
_ID_OFFSET = 7_777_777


def random_text(seed: int, purpose: str, row: Column, length: int, alphabet: str = LOWER_CASE) -> Column:
    """``length`` characters drawn uniformly from ``alphabet``."""
    if length <= 0:
        return F.lit("")
    letters = F.lit(alphabet)
    picks = F.transform(
        F.sequence(F.lit(1), F.lit(length)),
        lambda i: F.substr(letters, (F.floor(uniform(seed, purpose, row, i) * len(alphabet)) + 1).cast("int"), F.lit(1)),
    )
    return F.array_join(picks, "")


def spread_id(row: Column) -> Column:
    """A distinct identifier per row id (a fixed affine map, so no two rows
    share one)."""
    return row * F.lit(_ID_MULTIPLIER) + F.lit(_ID_OFFSET)


def code_of(row: Column, width: int = 7, alphabet: str = LETTERS_AND_DIGITS) -> Column:
    """A ``width``-character code that differs for every row id below
    ``len(alphabet) ** width``: the spread id written in base ``len(alphabet)``."""
    base = len(alphabet)
    value = F.pmod(spread_id(row), F.lit(base**width))
    letters = F.lit(alphabet)
    digits = [
        F.substr(letters, (F.pmod(F.floor(value / F.lit(base**k)), F.lit(base)) + 1).cast("int"), F.lit(1))
        for k in range(width)
    ]
    return F.concat(*digits)


def skewed_choice(seed: int, purpose: str, row: Column, n_items: int, skew: float) -> Column:
    """Index 0 with probability ``skew``, otherwise uniform over all
    ``n_items`` (so item 0's share is ``skew + (1 - skew) / n_items``)."""
    pick = F.floor(uniform(seed, purpose + ":item", row) * n_items).cast("int")
    return F.when(uniform(seed, purpose + ":hot", row) < skew, F.lit(0)).otherwise(pick)


def table(spark: SparkSession, n: int, columns: dict[str, tuple], seed: int = 0) -> DataFrame:
    """``n`` rows (``row`` 0..n-1) with one random column per entry of
    ``columns``:

    * ``("double", limit)``: uniform in [0, limit)
    * ``("long", limit)`` / ``("int", limit)``: whole numbers in [0, limit)
    * ``("int_between", low, high)``: whole numbers in [low, high)
    * ``("text", length)``: lower-case letters
    * ``("code", width)``: letters and digits, distinct per row
    """
    row = F.col("id")
    out = [row.alias("row")]
    for name, spec in columns.items():
        kind = spec[0]
        u = uniform(seed, name, row)
        if kind == "double":
            col = u * spec[1]
        elif kind in ("long", "int"):
            col = F.floor(u * spec[1]).cast("bigint" if kind == "long" else "int")
        elif kind == "int_between":
            low, high = spec[1], spec[2]
            if high <= low:
                raise ValueError(f"empty range [{low}, {high}) for column {name}")
            col = (F.lit(low) + F.floor(u * (high - low))).cast("int")
        elif kind == "text":
            col = random_text(seed, name, row, spec[1])
        elif kind == "code":
            col = code_of(row, spec[1])
        else:
            raise ValueError(f"unknown column kind {kind!r}")
        out.append(col.alias(name))
    return spark.range(n).select(*out)


def _catalogue_pick(seed: int, purpose: str, row: Column, catalogue, skew: float) -> tuple[Column, Column]:
    index = skewed_choice(seed, purpose, row, len(catalogue), skew)
    makes = F.array(*[F.lit(m) for m, _ in catalogue])
    models = F.array(*[F.lit(m) for _, m in catalogue])
    return F.get(makes, index), F.get(models, index)


def laptops(spark: SparkSession, n: int, seed: int = 0, skew: float = 0.5, catalogue=None) -> DataFrame:
    """Laptops: a distinct 7-character registration, make and model (the
    first catalogue entry hot with probability ``skew``) and a speed of
    3.0 to 3.8 GHz in steps of 0.1."""
    cat = catalogue or DEFAULT_CATALOGUE
    row = F.col("id")
    make, model = _catalogue_pick(seed, "laptop", row, cat, skew)
    speed = (F.lit(30) + F.floor(uniform(seed, "laptop:speed", row) * 9)) / 10.0
    return spark.range(n).select(
        code_of(row).alias("registration"), make.alias("make"), model.alias("model"), speed.alias("proc_speed")
    )


def laptop_offers(spark: SparkSession, n: int, seed: int = 0, skew: float = 0.5, catalogue=None) -> DataFrame:
    """Offers: make and model with the same skew, a speed of 3.0 to 3.8 GHz
    and a whole price from 500 to 1999."""
    cat = catalogue or DEFAULT_CATALOGUE
    row = F.col("id")
    make, model = _catalogue_pick(seed, "offer", row, cat, skew)
    speed = (F.lit(30) + F.floor(uniform(seed, "offer:speed", row) * 9)) / 10.0
    price = (F.lit(500) + F.floor(uniform(seed, "offer:price", row) * 1500)).cast("double")
    return spark.range(n).select(make.alias("make"), model.alias("model"), speed.alias("proc_speed"), price.alias("sale_price"))


def metric_lines(spark: SparkSession, n: int, seed: int = 0, name_length: int = 17, limit: float = 1e6) -> DataFrame:
    """``name value`` lines: a random lower-case name and a value in
    [0, limit), printed so it reads back as the same double."""
    row = F.col("id")
    name = random_text(seed, "metric:name", row, name_length)
    value = uniform(seed, "metric:value", row) * limit
    return spark.range(n).select(F.concat(name, F.lit(" "), value.cast("string")).alias("line"))


def exam_tables(
    spark: SparkSession, n_students: int, n_attempts: int = 5, seed: int = 0, domain: str = "example.com"
) -> dict[str, DataFrame]:
    """Three related tables: ``students(student_id, name)``,
    ``student_emails(student_id, email)`` and ``exam_scores(student_id,
    score)`` with 1 to ``n_attempts`` distinct scores of 0.0 to 9.9 per
    student."""
    row = F.col("id")
    base = spark.range(n_students).select(
        spread_id(row).alias("student_id"), random_text(seed, "student:name", row, 17).alias("name"), row.alias("row")
    )
    students = base.select("student_id", "name")
    emails = base.select("student_id", F.concat("name", F.lit("@" + domain)).alias("email"))
    tries = base.select(
        "student_id", "row", F.explode(F.sequence(F.lit(1), F.lit(max(1, n_attempts)))).alias("attempt")
    )
    score = F.floor(uniform(seed, "student:score", F.col("row"), F.col("attempt")) * 100) / 10.0
    scores = tries.select("student_id", score.alias("score")).dropDuplicates(["student_id", "score"])
    return {"students": students, "student_emails": emails, "exam_scores": scores}


def encounters(
    spark: SparkSession, n_people: int, n_values_per_person: int, seed: int = 0, skew: float = 0.0
) -> DataFrame:
    """``n_people * n_values_per_person`` readings: ``person_0`` with
    probability ``skew``, otherwise a person from 1 to ``n_people``; a
    distance in [0, 10000)."""
    row = F.col("id")
    other = F.lit(1) + F.floor(uniform(seed, "person", row) * n_people).cast("int")
    person = F.when(uniform(seed, "person:hot", row) < skew, F.lit(0)).otherwise(other)
    value = uniform(seed, "approach", row) * 10000.0
    return spark.range(n_people * n_values_per_person).select(
        F.concat(F.lit("person_"), person.cast("string")).alias("person_id"), value.alias("approach_value")
    )
