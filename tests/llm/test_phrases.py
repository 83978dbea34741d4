"""Collocations against a plain count of all phrases.  The texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from keywise.llm import phrases

FOLD = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, n long, phrase string, at int"


def expected(rows, least, top, percent=80, longest=4):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    often = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    found = []
    for (lang, words), a in often.items():
        size = len(words)
        longer = [
            b for (other, w), b in often.items()
            if other == lang and len(w) > size and any(w[i : i + size] == words for i in range(len(w) - size + 1))
        ]
        if any(100 * b >= percent * a for b in longer):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, size)]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        place[lang] += 1
        if place[lang] <= top:
            out.append((lang, place[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    words = ["new", "York", "été", "a", "the", "of", "STATE", "x-y", "日本", "big"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" "] * 6 + ["\t ", ". ", ",", "\n"]) for _ in range(60)), rng.choice(["en", "fr", None])) for i in range(40)]
    rows += [(7, "to be or not to be", "en")] * 9 + [(None, "to be or not to be!", "en")] * 4
    return rows + [(90, None, "en"), (91, "", None), (92, " .\t", "de"), (93, "same " * 5000, "de"), (94, "und words", "und")]


def run(spark, rows, **settings):
    docs = spark.createDataFrame([(*r, 1, "p", 2) for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in phrases.collocations(docs, **settings).collect())


@pytest.mark.parametrize("bits", [61, 6])
def test_collocations_match_a_plain_count(spark, corpus, bits):
    """Six bits make most fingerprints collide, so phrases are counted by their text."""
    assert run(spark, corpus, least=5, top=60, bits=bits) == expected(corpus, 5, 60)


def test_runs_spread_over_many_batches(spark, corpus, monkeypatch):
    monkeypatch.setattr(phrases, "_AT_ONCE", 50)
    assert run(spark, corpus, least=3, top=25) == expected(corpus, 3, 25)


def test_fewer_tasks_read_many_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    for splits, tasks in [(1, 1), (cores + 1, cores), (8 * cores, 2 * cores)]:
        texts = spark.range(splits * 10).repartition(splits)
        assert phrases.in_fewer_tasks(texts).rdd.getNumPartitions() == tasks


def test_no_documents(spark):
    assert run(spark, []) == []
