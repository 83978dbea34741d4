"""Full-text search over the message feed.

``store_index`` reads the feed and writes four tables below a folder:

* ``messages``: each distinct message with its length in words, numbered in
  the order of sender and body, so that equal scores are ordered by number
* ``postings``: which message holds which word how often, sorted by word, so
  that a search reads only the parts of the files that hold its words
* ``words``: in how many messages each word occurs
* ``totals``: the number of messages and their mean length

``search`` answers from these tables alone.  It ranks by BM25: a word counts
more the rarer it is, and less in a long message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keywise.operators.topk import Order, top_k_per_group
from keywise.plans.messages import WORDS_OF_MESSAGES_SQL, feed, messages, words_of
from keywise.workspace import new_folder, shuffle_partitions

SEARCHES = ("ithos", "norva kasi", "quen daoska lumi")
PLACES = 10
#: Text that one task sorts.
BYTES_IN_PART = 16 << 20
#: How fast repeats of a word stop counting, and how much a message's length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def store_index(lines: DataFrame, folder: str) -> None:
    """Write the word index of a tagged feed below ``folder``, which must not exist yet."""
    spark = lines.sparkSession
    size = lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    # A larger feed is sorted in more parts, not in larger ones.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BYTES_IN_PART))
    with shuffle_partitions(spark, parts):
        ordered = messages(lines).distinct().repartitionByRange(parts, "sender", "body").sortWithinPartitions("sender", "body")
        numbered = ordered.select(F.monotonically_increasing_id().alias("message"), "sender", "body")
        numbered.withColumn("length", F.size(words_of(F.col("body")))).write.parquet(f"{folder}/messages")
    stored = spark.read.parquet(f"{folder}/messages")
    stored.agg(F.count("*").alias("messages"), F.avg("length").alias("mean_length")).write.parquet(f"{folder}/totals")

    # Equal words of a message stand side by side once sorted, so they are counted where the message is.
    sorted_words = stored.where("length > 0").select("message", "length", F.array_sort(words_of(F.col("body"))).alias("words"))
    ends = sorted_words.withColumn("ends", F.expr("filter(sequence(1, length), i -> i = length or words[i - 1] != get(words, i))"))
    counted = F.expr("transform(ends, (e, k) -> struct(words[e - 1] AS word, e - coalesce(get(ends, k - 1), 0) AS times))")
    postings = ends.select("message", "length", F.inline(counted)).select("word", "message", "length", F.col("times").cast("long").alias("times"))
    # Ranges of word and message: a word that most messages hold is spread over many files.
    postings.repartitionByRange(parts, "word", "message").sortWithinPartitions("word", "message").write.parquet(f"{folder}/postings")
    held = spark.read.parquet(f"{folder}/postings").groupBy("word").agg(F.count("*").alias("holders"))
    held.write.parquet(f"{folder}/words")


def search(spark: SparkSession, folder: str, searches: Sequence[str], places: int = PLACES) -> DataFrame:
    """The best matches of each search: search, place, sender, body, score.

    A message matches if it holds any word of the search; case does not
    matter.  Scores are compared to six decimals, and equal ones are ordered
    by sender and body.  A search without words or matches gives no row.
    """
    words = [(s, w) for s in dict.fromkeys(searches) for w in {p.rstrip(",.") for p in s.lower().split(" ")} if w]
    asked = F.broadcast(spark.createDataFrame(words, "search string, word string"))
    wanted = F.col("word").isin(sorted({w for _, w in words}))
    total, mean = spark.read.parquet(f"{folder}/totals").first()

    postings = spark.read.parquet(f"{folder}/postings").where(wanted)
    holders = spark.read.parquet(f"{folder}/words").where(wanted)
    rarity = F.log(1 + (total - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean)
    weight = rarity * F.col("times") * (SATURATION + 1) / (F.col("times") + SATURATION * length)
    scored = postings.join(F.broadcast(holders), "word").join(asked, "word").groupBy("search", "message").agg(F.sum(weight).alias("score"))
    order = [Order("rounded", ascending=False), "message"]
    best = top_k_per_group(scored.withColumn("rounded", F.round("score", 6)), ["search"], order, places, "place")

    # At most ``places`` rows a search, so that only their messages are read.
    rows = best.select("search", F.col("place").cast("int"), "message", "score").collect()
    top = spark.createDataFrame(rows, "search string, place int, message long, score double")
    texts = spark.read.parquet(f"{folder}/messages").where(F.col("message").isin([r["message"] for r in rows]))
    return texts.join(F.broadcast(top), "message").select("search", "place", "sender", "body", "score")


def message_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of three searches, answered from a stored word index of the feed."""
    folder = new_folder(spark, "message_search")
    store_index(feed(spark, tables_dir), folder)
    return search(spark, folder, SEARCHES)


# The same result stated as SQL over the feed (DuckDB dialect).

MESSAGE_SEARCH_SQL = f"""
WITH m AS (SELECT DISTINCT sender, body, words FROM ({WORDS_OF_MESSAGES_SQL})),
     total AS (SELECT count(*) AS messages, avg(len(words)) AS mean FROM m),
     held AS (SELECT sender, body, size, word, count(*) AS times
              FROM (SELECT sender, body, len(words) AS size, unnest(words) AS word FROM m) GROUP BY ALL),
     holders AS (SELECT word, count(*) AS n FROM held GROUP BY word),
     asked AS (SELECT search, unnest(string_split(search, ' ')) AS word FROM (SELECT unnest({list(SEARCHES)}) AS search)),
     scored AS (
       SELECT search, sender, body,
              sum(ln(1 + (messages - n + 0.5) / (n + 0.5)) * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * size / mean))) AS score
       FROM asked JOIN held USING (word) JOIN holders USING (word), total GROUP BY ALL)
SELECT search, place, sender, body, score FROM (
  SELECT *, row_number() OVER (PARTITION BY search ORDER BY round(score, 6) DESC, sender, body) AS place FROM scored)
WHERE place <= 10
"""
