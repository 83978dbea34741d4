"""From raw documents to a packed token store, in five stages.

Each stage takes the documents that the stage before it kept, decides on all
of them and returns those that go on, with the columns of ``documents``; the
last one returns what the token store holds.  Between stages the documents
are written as Parquet, so a lost executor costs only work of its own stage.
Stages that read texts in Python limit the session's Arrow batches to 4 MB,
unless it has a limit already.

    python corpus_pipeline.py TABLES_DIR
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from keywise.llm import decontamination, mixing, near_dedup, tokens, toxicity
from keywise.llm.queries import END_OF_DOCUMENT
from keywise.sources.tables import read_table
from keywise.workspace import new_folder, small_batches, stored


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, lets pass."""
    small_batches(spark)
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    small_batches(spark)
    return near_dedup.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no ten words of a benchmark item."""
    small_batches(spark)
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The packed token store's index: one row per stored document."""
    small_batches(spark)
    path = new_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_tokens(docs, path, tokenizer, END_OF_DOCUMENT, by_word=True)
    return tokens.read_token_index(spark, path)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmarks),
    ("source mix", mixed),
    ("token store", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents`` and return the last result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus pipeline").config("spark.ui.enabled", "false").getOrCreate()
    run(session, sys.argv[1]).show()
