"""The five stages of the corpus pipeline one after the other, on made-up documents."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sto", "vil") for c in ("da", "mo", "se", "")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row_number int, _row string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(5)
    folder = str(tmp_path_factory.mktemp("tables"))

    def prose(n):
        return " ".join(rng.choice(WORDS) for _ in range(n)) + "."

    # Made-up toxic texts for the classifier: insults aimed at the reader.
    texts = {i: prose(60) for i in range(200)} | {i: " ".join(["you stupid idiot, shut up you moron!!", prose(4)] * 4) for i in range(200, 300)}
    labels = [(i, 1, int(i >= 200)) for i in texts]
    item = prose(15)
    texts |= {300: texts[7] + " more", 301: f"{prose(30)} {item} {prose(30)}"}
    rows = [(i, t, "en", f"s{i % 3}", len(t), 1, "x") for i, t in texts.items()]
    rows.append((None, f"{prose(40)} {item}", "en", "s0", 1, 1, "x"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.skipif(not os.path.exists(FILE), reason="no tokenizer file")
def test_each_stage_removes_what_it_should(spark, tables):
    import corpus_pipeline

    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns or name == "token store"
    clean = set(range(200))
    toxic_left = kept["toxicity"] & set(range(200, 300))
    assert len(toxic_left) <= 5 and len(clean - kept["toxicity"]) <= 5
    assert kept["toxicity"] - kept["near duplicates"] >= {300} and len(clean & kept["toxicity"] - kept["near duplicates"]) == 0
    assert kept["near duplicates"] - kept["benchmark passages"] == {301, None}
    assert kept["source mix"] <= kept["benchmark passages"] and kept["token store"] == kept["source mix"]


def test_texts_reach_python_in_small_batches(spark, monkeypatch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")

    def batch_sizes(docs):
        def sizes(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

        return docs.mapInArrow(sizes, "size long")

    monkeypatch.setattr(corpus_pipeline.near_dedup, "drop_near_duplicates", batch_sizes)

    def handed_over(session):
        docs = session.range(0, 9000, 1, 1).select(F.repeat(F.lit("word "), 500).alias("text"))
        return [r["size"] for r in corpus_pipeline.without_near_duplicates(session, docs, "").collect()]

    sizes = handed_over(spark.newSession())
    assert sum(sizes) > 22_000_000 and max(sizes) < 5_000_000
    own = spark.newSession()
    own.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "10m")
    assert max(handed_over(own)) > 9_000_000
