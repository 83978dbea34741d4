"""Each corpus operation on the stored tables, with its default settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keywise.llm import decontamination, exact_dedup, html_text, mixing, near_dedup, pair_index, phrases, quality, sharding, tokens, toxicity, urls
from keywise.sources.tables import read_table
from keywise.workspace import new_folder, stored

END_OF_DOCUMENT = 2

SITE_RULES = (
    urls.Rule(urls.ALLOW, "com"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which web pages to read, judged by their addresses."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return exact_dedup.mark_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix of sources weighted 1, 2, 3."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.link_near_duplicates(read_table(spark, tables_dir, "documents"), length=2)


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and slot along a curve through its metadata."""
    placed = sharding.shard_by_curve(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def resampled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn to resemble those labelled as good."""
    drawn = quality.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return drawn.withColumn("kept", F.lit(True))


def toxic_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels")).score(docs)
    return scored.select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def token_store(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, store the ids packed, and list what the store holds."""
    path = new_folder(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer, END_OF_DOCUMENT, by_word=True)
    return tokens.read_token_index(spark, path)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten or more consecutive words of a benchmark item."""
    found = decontamination.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of up to four words that most look like one expression, by language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def encoded_and_decoded(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token ids, and the text they stand for, as digests."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Stored in between, so that no task runs the workers of both steps at once.
    encoded = stored(pair_index.encode_texts(read_table(spark, tables_dir, "documents"), tokenizer), "ids")
    return pair_index.decode_ids(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
