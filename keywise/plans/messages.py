"""The tagged text feed: ``sender // body`` lines.

Lines are split at the first ``//``; sender and body are trimmed of
surrounding white space, and lines without ``//`` or with an empty sender
are not messages.  Tokens are the non-empty pieces of the body between
single spaces; words are tokens without trailing commas and full stops,
lower-cased.  Sender ``7`` carries about a tenth of the feed, so every
per-sender job aggregates map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keywise.functions.text import all_pieces, non_empty_tokens
from keywise.operators.sketches import frequent_items
from keywise.operators.text_stats import text_stats
from keywise.operators.topk import Order, top_k, top_k_per_group
from keywise.sources.feeds import message_parts, raw_message_parts
from keywise.sources.tables import read_table
from keywise.sources.writers import SplitTables, read_tagged, write_split, write_tagged
from keywise.workspace import new_folder

# The word whose exact hits the text statistics count.
HIT_WORD = "ithos"
# Number of rows in the frequent-word and longest-paragraph reports.
TOP_WORDS = 20
TOP_PARAGRAPHS = 10
TOP_WORDS_PER_SENDER = 3


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "message_lines")


def messages(lines: DataFrame) -> DataFrame:
    """Valid messages as ``(sender, body)``."""
    return message_parts(lines).where("valid").select("sender", "body")


def tokenised(lines: DataFrame) -> DataFrame:
    """Valid messages with their ``tokens``."""
    return messages(lines).withColumn("tokens", non_empty_tokens(F.col("body")))


def sender_words(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: ``(sender, word)``.  Each body is
    lower-cased once, its pieces are exploded, and each piece loses its
    trailing commas and full stops in flat generated code."""
    lowered = messages(lines).select("sender", F.lower(F.col("body")).alias("_body"))
    pieces = lowered.select("sender", F.explode(F.split(F.col("_body"), " ", -1)).alias("_piece"))
    words = pieces.where(F.col("_piece") != "").select("sender", F.rtrim(F.col("_piece"), F.lit(",.")).alias("word"))
    return words.where(F.col("word") != "")


def ingest_messages(lines: DataFrame, path: str) -> SplitTables:
    """Write ``(sender, body)`` rows and, unchanged, the lines without a tag
    in one pass below ``path``."""
    rejected = F.when(~F.col("valid"), F.col("line")).alias("line")
    parsed = message_parts(lines).select(rejected, "sender", "body", "valid")
    return write_split(parsed, F.col("valid"), path)


def ingest_message_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender and body of every tagged line; the rest go to a quarantine."""
    written = ingest_messages(feed(spark, tables_dir), new_folder(spark, "ingest_message_lines"))
    return written.valid(spark).select("sender", "body")


def sender_stats(lines: DataFrame, word: str = HIT_WORD) -> DataFrame:
    """Lines, words, longest word and hits of ``word`` per sender."""
    return text_stats(tokenised(lines), "sender", "tokens", word)


def sender_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: lines, words, longest word and hits of 'ithos'."""
    return sender_stats(feed(spark, tables_dir))


def sender_stats_raw(lines: DataFrame, word: str = HIT_WORD) -> DataFrame:
    """Text statistics counted as a plain ``split`` reader counts them:
    untrimmed senders, bodies ending at a second ``//``, and empty pieces
    counted as words."""
    parts = raw_message_parts(lines).where("valid")
    return text_stats(parts.withColumn("tokens", all_pieces(F.col("body"))), "sender", "tokens", word)


def sender_text_stats_raw_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender statistics with untrimmed keys and empty tokens counted."""
    return sender_stats_raw(feed(spark, tables_dir))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences and distinct senders per word.  The (word, sender)
    reduction runs map-side first, so the per-word shuffle moves one row
    per word and sender at most."""
    per_pair = sender_words(lines).groupBy("word", "sender").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("word").agg(
        F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("senders")
    )


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word occurs across all message bodies."""
    return word_counts(feed(spark, tables_dir))


def sender_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent words of each sender."""
    counts = sender_words(feed(spark, tables_dir)).groupBy("sender", "word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    # One row per sender and distinct word: a sender's group is bounded by
    # the distinct words, not by the size of the feed, so a window suffices.
    best = top_k_per_group(
        counts, ["sender"], [Order("occurrences", ascending=False), "word"], TOP_WORDS_PER_SENDER,
    )
    return best.select("sender", "position", "word", "occurrences")


def words_of(body: Column) -> Column:
    """A body's words as an array, built with native array functions only: it
    is lower-cased, trailing commas and full stops are cut from every piece by
    one pattern, and empty pieces are removed."""
    cleaned = F.regexp_replace(F.lower(body), r"[,.]+(?= |\z)", "")
    return F.array_remove(F.split(cleaned, " ", -1), "")


def line_words(lines: DataFrame) -> DataFrame:
    """One row per message with its ``words`` array."""
    return messages(lines).select(words_of(F.col("body")).alias("words"))


def vocabulary_use(vocabulary: DataFrame, lines: DataFrame) -> DataFrame:
    """For each listed word: occurrences in all bodies and the number of
    message rows containing it, 0 when unused.  Occurrences come from the
    flat word rows; line hits from each message's distinct words.  Both are
    reduced per word map-side, then joined to the word list."""
    occurrences = sender_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    hits = (
        line_words(lines)
        .select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    joined = vocabulary.select("word").join(occurrences, "word", "left").join(hits, "word", "left")
    return joined.select(
        "word",
        F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint").alias("occurrences"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def vocabulary_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every vocabulary word in the feed, unused words too."""
    return vocabulary_use(read_table(spark, tables_dir, "vocabulary"), feed(spark, tables_dir))


def longest_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 messages with the most tokens."""
    sized = tokenised(feed(spark, tables_dir)).select("sender", "body", F.size("tokens").cast("bigint").alias("words"))
    ranked = top_k(sized, TOP_PARAGRAPHS, [Order("words", ascending=False), "sender", "body"])
    return ranked.select("rank", "sender", "words", "body")


def sender_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per sender and each sender's share of all message lines."""
    per_sender = messages(feed(spark, tables_dir)).groupBy("sender").agg(F.count(F.lit(1)).alias("lines"))
    total = per_sender.select(F.sum("lines")).scalar()
    return per_sender.select("sender", "lines", (F.col("lines") / total).alias("share"))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent words with estimated counts, from one
    bounded sketch per task."""
    estimates = frequent_items(sender_words(feed(spark, tables_dir)), "word", TOP_WORDS)
    ranked = top_k(estimates, TOP_WORDS, [Order("estimate", ascending=False), "word"])
    return ranked.select("word", F.col("estimate").alias("occurrences"))


def export_messages(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write messages as ``sender // body`` lines and parse them back."""
    write_tagged(messages(lines), path)
    return read_tagged(spark, path)


def export_tagged_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the parsed messages through the tagged line format."""
    return export_messages(spark, feed(spark, tables_dir), new_folder(spark, "messages_text"))


def synth_text_corpus(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded placeholder paragraphs drawn from the vocabulary, shaped like
    the message feed: as many paragraphs and words as its messages, tagged
    with as many senders."""
    from keywise.sources.synth import text_corpus

    shape = tokenised(feed(spark, tables_dir)).agg(
        F.count(F.lit(1)).alias("paragraphs"),
        F.sum(F.size("tokens")).alias("words"),
        F.count_distinct("sender").alias("senders"),
    ).collect()[0]
    return text_corpus(
        spark,
        read_table(spark, tables_dir, "vocabulary"),
        n_words=int(shape["words"] or 0),
        n_paragraphs=max(1, int(shape["paragraphs"])),
        n_senders=int(shape["senders"]),
        seed=seed,
    )


# --------------------------------------------------------------------------
# The same results stated as SQL over the tables (DuckDB dialect).

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_MESSAGES = f"""
    SELECT sender, body, list_filter(string_split(body, ' '), lambda t: t <> '') AS tokens FROM (
      SELECT trim(substr(line, 1, instr(line, '//') - 1), {_WS}) AS sender,
             trim(substr(line, instr(line, '//') + 2), {_WS}) AS body
      FROM message_lines WHERE instr(line, '//') > 0)
    WHERE length(sender) > 0"""
_WORDS = f"""
    SELECT sender, unnest(list_filter(list_transform(tokens, lambda t: lower(regexp_replace(t, '[,.]+$', ''))),
                                      lambda w: w <> '')) AS word
    FROM ({_MESSAGES})"""

WORDS_OF_MESSAGES_SQL = f"""
SELECT sender, body, list_filter(list_transform(tokens, lambda t: lower(regexp_replace(t, '[,.]+$', ''))), lambda w: w <> '') AS words
FROM ({_MESSAGES})
"""

MESSAGES_SQL = f"SELECT sender, body FROM ({_MESSAGES})"

SENDER_STATS_SQL = f"""
SELECT sender, count(*) AS lines, sum(len(tokens)) AS words,
       max(coalesce(list_max(list_transform(tokens, lambda t: length(t))), 0)) AS longest,
       sum(len(list_filter(tokens, lambda t: t = 'ithos'))) AS hits
FROM ({_MESSAGES}) GROUP BY sender
"""

SENDER_STATS_RAW_SQL = """
WITH p AS (
  SELECT substr(line, 1, instr(line, '//') - 1) AS sender,
         rtrim(split_part(substr(line, instr(line, '//') + 2), '//', 1), ' ') AS body
  FROM message_lines WHERE instr(line, '//') > 0),
t AS (SELECT sender, string_split(body, ' ') AS pieces FROM p)
SELECT sender, count(*) AS lines, sum(len(pieces)) AS words,
       max(coalesce(list_max(list_transform(pieces, lambda x: length(x))), 0)) AS longest,
       sum(len(list_filter(pieces, lambda x: x = 'ithos'))) AS hits
FROM t GROUP BY sender
"""

WORD_FREQUENCIES_SQL = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT sender) AS senders FROM ({_WORDS}) GROUP BY word
"""

SENDER_TOP_WORDS_SQL = f"""
SELECT sender, position, word, occurrences FROM (
  SELECT sender, word, occurrences,
         row_number() OVER (PARTITION BY sender ORDER BY occurrences DESC, word) AS position
  FROM (SELECT sender, word, count(*) AS occurrences FROM ({_WORDS}) GROUP BY ALL))
WHERE position <= 3
"""

VOCABULARY_USAGE_SQL = f"""
WITH m AS (SELECT row_number() OVER () AS line_no, * FROM ({_MESSAGES})),
     w AS (SELECT line_no, unnest(list_filter(list_transform(tokens, lambda t: lower(regexp_replace(t, '[,.]+$', ''))),
                                              lambda x: x <> '')) AS word FROM m),
     c AS (SELECT word, count(*) AS occurrences, count(DISTINCT line_no) AS lines FROM w GROUP BY word)
SELECT v.word, coalesce(c.occurrences, 0) AS occurrences, coalesce(c.lines, 0) AS lines
FROM vocabulary v LEFT JOIN c USING (word)
"""

LONGEST_PARAGRAPHS_SQL = f"""
SELECT row_number() OVER (ORDER BY words DESC, sender, body) AS rank, sender, words, body FROM (
  SELECT sender, len(tokens) AS words, body FROM ({_MESSAGES}) ORDER BY words DESC, sender, body LIMIT 10)
"""

SENDER_LINES_SQL = f"""
SELECT sender, count(*) AS lines, count(*) / sum(count(*)) OVER () AS share FROM ({_MESSAGES}) GROUP BY sender
"""
