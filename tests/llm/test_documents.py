"""Corpus operations on documents, against plain restatements of their rules.

The texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from keywise.llm import decontamination, exact_dedup, mixing, near_dedup, quality, sharding, tokens, toxicity

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, key string, row int, copies int, _gone int"
FOLD = {c: c + 32 for c in range(65, 91)}


def documents(spark, rows):
    """Rows of (doc_id, text, source) with further columns whose names the operations use themselves."""
    full = [(i, t, s, "en", None if t is None else len(t), "k", 1, 2, 3) for i, t, s in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.choice([1, 3, 30, 80]))]
        rows.append([i, " ".join(text), f"s{i % 4}"])
        for j in range(i % 3):
            near = list(text)
            near[rng.randrange(len(near))] = "changed"
            rows.append([100 + 3 * i + j, "\t".join(near).upper() if j else " ".join(near), "s0"])
    rows += [[400, None, None], [401, "", "s1"], [402, " \n ", None], [403, "one", "s1"], [404, "ONE", "s1"], [405, "word " * 50_000, "s2"]]
    rows += [[500 + i, "the same copy of a text", "s0"] for i in range(40)]
    rows += [[600, "a repeated row with words", "s1"]] * 2 + [[None, "no id at all", "s1"]]
    return [tuple(r) for r in rows]


def test_exact_duplicates(spark, corpus):
    groups = defaultdict(list)
    for i, t, _ in corpus:
        groups[(t or "").translate(FOLD)].append(i)
    got = exact_dedup.mark_duplicates(documents(spark, corpus)).collect()
    assert len(got) == len(corpus)
    expected = Counter()
    for text, ids in groups.items():
        best = max((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[i, best, len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_digest_runs_merge_in_several_rounds(spark):
    rows = [(run, bytes([d, run % 2, 7, 9]) * 8, 1, run * 100 + d, 1) for run in range(40) for d in range(20)]
    entries = spark.createDataFrame(rows, "run long, digest binary, n_bytes long, best long, copies long")
    got = exact_dedup.merge_runs(entries, 40).collect()
    assert len(got) == 40 and all(r.copies == 20 for r in got)
    assert {r.best for r in got} == {r * 100 + d for r in (38, 39) for d in range(20)}


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    size = min(length, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if size else frozenset()


def brute_components(rows, length, percent):
    sets = [shingles(t, length) for _, t, _ in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    least = defaultdict(list)
    for i, (key, _, _) in enumerate(rows):
        if key is not None:
            least[root(i)].append(key)
    return Counter((key, len(sets[i]), min(least[root(i)], default=None)) for i, (key, _, _) in enumerate(rows))


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates(spark, corpus, length):
    got = near_dedup.link_near_duplicates(documents(spark, corpus), length=length).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_components(corpus, length, 80)


@pytest.mark.parametrize("changed", [0.01, 0.03, 0.05])
def test_crowded_nodes_and_large_clusters(spark, monkeypatch, changed):
    """One family of near copies beyond the limits of a node and of a block:
    nearly all linked, in one large and many small components, or hardly linked."""
    monkeypatch.setattr(near_dedup, "_SMALL_NODE", 8)
    monkeypatch.setattr(near_dedup, "_BLOCK_SETS", 10)
    rng = random.Random(1)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(w if rng.random() > changed else f"x{rng.random()}" for w in base), "s") for i in range(70)]
    got = near_dedup.link_near_duplicates(documents(spark, rows), length=2).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_components(rows, 2, 80)


def test_similar_sets_meet_below_crowded_nodes(spark, monkeypatch):
    """Pairs that agree in 51 of 64 tokens, with every shared node too large to compare."""
    monkeypatch.setattr(near_dedup, "_SMALL_NODE", 1)
    rng, rows = np.random.default_rng(5), []
    for i in range(2000):
        tokens = rng.integers(0, 2**32, 64, dtype=np.uint32)
        rows.append((2 * i, tokens.tobytes()))
        tokens[rng.permutation(64)[:13]] = rng.integers(0, 2**32, 13, dtype=np.uint32)
        rows.append((2 * i + 1, tokens.tobytes()))
    links = near_dedup.loose_links(spark.createDataFrame(rows, "set_key long, tokens binary"), 4, 40)
    met = {r.b // 2 for r in links.distinct().collect() if r.a // 2 == r.b // 2}
    assert len(met) >= 1998


def test_copies_send_their_set_once(spark):
    docs = documents(spark, [(i, f"text number {i % 2} in many copies", "s") for i in range(60)])
    keys = near_dedup.set_profiles(docs, 2, "doc_id", "text").select("set_key").distinct()
    assert near_dedup.full_sets(docs, keys, 2, "text").count() == 2


def test_dropping_duplicates_keeps_columns(spark):
    docs = documents(spark, [(1, "a b c d e f", "s"), (2, "A b c d e f", "s"), (3, "something else entirely", "s")])
    for kept, ids in ((near_dedup.drop_near_duplicates(docs), [1, 3]), (exact_dedup.drop_duplicates(docs), [2, 3])):
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == ids


def test_source_mix(spark, corpus):
    got = mixing.mix_sources(documents(spark, corpus)).collect()
    assert len(got) == len(corpus)
    sizes, taken, target, largest = Counter(), Counter(), {}, Counter()
    for i, t, s in corpus:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    for r in got:
        assert r.source_size == sizes[r.source] and r.taken == r.copies * r.size and r.copies <= 3
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        target[r.source] = r.target
    # Water-filling by repeated clamping.
    names = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    full = {}
    while True:
        left, free = sum(sizes.values()) - sum(full.values()), [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: 3.0 * sizes[s] for s in free if share[s] >= 3 * sizes[s]}
        if not over:
            break
        full |= over
    for s, expected in (full | share).items():
        assert target[s] == pytest.approx(expected)
        assert abs(taken[s] - expected) <= largest[s]
    again = mixing.mix_sources(documents(spark, corpus).repartition(7)).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, got), key=repr)


def test_mixed_documents_repeat_rows(spark):
    docs = documents(spark, [(1, "a b", "s0"), (2, "c d", "s1"), (3, "e f g h i j k l", "s0")])
    plan = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({k: n for k, n in plan.items() if n})


def test_repeated_and_missing_keys(spark):
    rows = [(7, "one text that has its row twice", "s0")] * 2 + [(None, "a text without any key at all", "s1")] * 2 + [(8, "A text without any key at all", "s1")]
    left = near_dedup.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(r.doc_id for r in left) == [7, 8]

    rows = [(7, "a b c", "s0")] * 20 + [(None, f"d e f{i}", "s1") for i in range(20)] + [(i, "g h i", "s2") for i in range(100, 120)]
    docs = documents(spark, rows)
    target = {r.source: r.target for r in mixing.mix_sources(docs).collect()}
    taken = Counter(r.source for r in mixing.mixed_documents(docs).collect())
    assert all(abs(3 * taken[s] - t) <= 1.5 for s, t in target.items())


def test_hilbert_neighbours_differ_in_one_step():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    place = sharding.hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(spark, corpus, tmp_path):
    docs = documents(spark, corpus)
    got = sharding.shard_by_curve(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _, _ in corpus)
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, k) for s, n in counts.items() for k in range(n)}
    texts = {i: (t or "").encode() for i, t, _ in corpus}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in got)
    whole = docs.where("doc_id < 400")
    sharding.write_shards(whole, str(tmp_path / "shards"), shards=4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == whole.count() and back.select("shard").distinct().count() == 4


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no tokenizer")
@pytest.mark.parametrize("by_word", [True, False])
def test_token_store_round_trip(spark, corpus, tmp_path, by_word):
    from tokenizers import Tokenizer

    odd = ["a<|endoftext|>b", "don't, 'S it's—,x ¿Qué? İı ß", "x y z 12,3.4a'sb'", "<|"]
    rows = [r for r in corpus if r[0] is not None and r[0] != 600] + [(700 + i, t, "s") for i, t in enumerate(odd)]
    path = str(tmp_path / "store")
    tokens.write_tokens(documents(spark, rows), path, TOKENIZER, 2, by_word=by_word)
    got = {r.doc_id: r for r in tokens.read_token_index(spark, path).collect()}
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    for i, text, _ in sorted(rows):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert tokens.read_tokens(spark, path, 701)[0].tolist() == [*plain.encode(odd[1], add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_bit_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, dtype=np.uint32)
    packed = tokens.pack(ids, bits)
    assert len(packed) == -(-1000 // 64) * bits * 8
    assert (tokens.unpack(packed, bits, 0, 1000) == ids).all()
    assert (tokens.unpack(packed, bits, 130, 777) == ids[130:777]).all()
    assert len(tokens.unpack(packed, bits, 64, 64)) == 0


ITEMS = [("10", "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"), ("9", "short item"), ("8", None), ("7", "!!")]


@pytest.mark.parametrize("words_in_index", [1_000_000, 5])
def test_benchmark_passages(spark, monkeypatch, words_in_index):
    monkeypatch.setattr(decontamination, "_WORDS_IN_INDEX", words_in_index)
    greek = ITEMS[0][1].lower().split()
    rows = [
        (1, "x " + " ".join(greek[:10]).upper() + ", y", None), (2, " ".join(greek[:9]), None), (3, "-".join(greek) + " a short  item", None),
        (4, None, None), (5, "", None), (6, "short items; item short", None), (7, "short item short item", None), (8, " ".join(greek * 2), None),
    ]  # a text of two whole items also holds the windows across none of them
    got = decontamination.find_passages(documents(spark, rows), spark.createDataFrame(ITEMS, "item_id string, text string"))
    windows = []
    for item, text in ITEMS:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        size = min(10, len(words))
        windows += [(item, words[i : i + size]) for i in range(len(words) - size + 1) if size]
    expected = {}
    for key, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        hit, items = set(), set()
        for item, w in windows:
            for i in range(len(words) - len(w) + 1):
                if words[i : i + len(w)] == w:
                    hit |= set(range(i, i + len(w)))
                    items.add(item)
        expected[key] = (len(words), len(hit), sorted(items))
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in got.collect()} == expected


def labelled(spark, n=400):
    """Made-up texts in which every fifth is insulting and every fourth is junk."""
    rng, rows, labels = random.Random(2), [], []
    for i in range(n):
        text = [f"word{rng.randrange(200)}" for _ in range(40)]
        if i % 5 == 0:
            text[10:10] = ["you", rng.choice(["dumbhead", "fooling", "fooled"])]
        if i % 4 == 0:
            text = [text[0]] * 40
            text[5:5] = ["you", "dumbhead"] if i % 5 == 0 else []
        rows.append((i, " ".join(text), "s"))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    labels += [(3, None, None), (None, 1, 1)]
    return documents(spark, rows + [(n, None, "s"), (n + 1, "", "s")]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    model = toxicity.train_toxicity(docs, labels)
    scored = model.score(docs)
    assert scored.columns == [*docs.columns, "toxicity"]
    got = scored.withColumn("held_out", toxicity.held_out(scored["doc_id"])).collect()
    held = [r for r in got if r.held_out and r.doc_id < 400]
    assert len(got) == 402 and all(0 <= r.toxicity <= 1 for r in got)
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 5 == 0) for r in held) >= 0.95 * len(held)
    clean = toxicity.drop_toxic(docs, model)
    assert clean.columns == docs.columns and clean.count() == sum(r.toxicity < 0.5 for r in got)


def test_toxicity_without_labels_of_both_kinds(spark):
    docs, labels = labelled(spark, 20)
    scores = {r.toxicity for r in toxicity.train_toxicity(docs, labels.where("toxic = 0")).score(docs).collect()}
    assert scores == {0.0}


def test_resampling_prefers_good_texts(spark):
    docs, labels = labelled(spark)
    drawn = [r.doc_id for r in quality.resample(docs, labels, share=0.6).collect()]
    assert len(drawn) == len(set(drawn)) == round(0.6 * 402)
    assert sum(i % 4 != 0 for i in drawn) >= 0.95 * len(drawn)


def test_weights_are_likelihood_ratios(spark):
    """Against the two models worked out in plain Python."""
    rng = random.Random(6)
    rows = [(i if i else None, " ".join(rng.choice("abcdefg"[: 3 + i % 5]) for _ in range(rng.choice([0, 1, 2, 30]))), "s") for i in range(60)]
    rows += [rows[5]] * 3
    labels = [(i, int(i % 5 < 2), 0) for i in range(1, 60)]
    drawn = quality.resample(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), share=1.0).collect()
    grams = [g.tolist() for g in quality.hashed_ngrams(pa.array([t for _, t, _ in rows]))]
    good = {i for i, q, _ in labels if q}
    counts = [Counter(), Counter()]
    for (i, _, _), own in zip(rows, grams):
        counts[0].update(own)
        counts[1].update(own if i in good else [])
    sizes = [sum(c.values()) + quality._BUCKETS for c in counts]
    expected = [sum(np.log((counts[1][g] + 1) / sizes[1]) - np.log((counts[0][g] + 1) / sizes[0]) for g in own) for own in grams]
    assert len(drawn) == len(rows)
    assert np.allclose(sorted(r.log_weight for r in drawn), sorted(expected))


def test_sources_with_a_common_beginning_lie_apart(spark):
    rows = [(i, f"text {i}", f"common_crawl_{i % 16:02d}") for i in range(1600)]
    placed = sharding.shard_by_curve(documents(spark, rows), dimensions=["source"])
    sources = defaultdict(set)
    for r in placed.collect():
        sources[r.shard].add(r.doc_id % 16)
    assert len(sources) == 16 and max(map(len, sources.values())) <= 2


def test_empty_tables(spark):
    docs, items = documents(spark, [(1, "x", "s")]).limit(0), spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        exact_dedup.mark_duplicates(docs), near_dedup.link_near_duplicates(docs), mixing.mix_sources(docs), sharding.shard_by_curve(docs),
        decontamination.find_passages(docs, items), toxicity.train_toxicity(docs, labels).score(docs), quality.resample(docs, labels),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    one = documents(spark, [(1, "x", "s")])
    assert decontamination.find_passages(one, items).first().n_hit == 0
