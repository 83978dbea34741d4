"""Byte-pair encoding of whole texts through an index of pair occurrences.

A task does not encode word by word.  It takes the different words of many
texts together, maps every pair of neighbouring symbols to all places where it
stands, and applies the merge rules in ascending rank: each active rule turns
all its places into the merged symbol at once, and the pairs beside them enter
the lists of their own rules.  Rare rules never touch a word, and frequent ones
cost a few numpy steps for all texts.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from keywise.llm.words import WHITE_SPACE, words_in_pieces

#: Runs of texts (about a megabyte each) whose words are merged together.
_PIECES_AT_ONCE = 8
#: Letters (1) and punctuation (2) are looked up apart.  An apostrophe may start a contraction, so it stays with both.
_KINDS = np.array([0 if b > 127 or chr(b).isdigit() or b == 39 else 1 if chr(b).isalpha() else 2 for b in range(256)], np.uint8)
#: Words that a task remembers with their ids.
_KNOWN_WORDS = 1 << 20
#: The characters by which byte-level tokenizers write the bytes 0 to 255.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class PairEncoder:
    """Encodes and decodes as a tokenizer file says.

    For byte-level BPE files that lower-case, drop white space, never join
    words across it or letters with the punctuation beside them, and decode by
    joining tokens with a space.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parsed = json.loads(definition)  # read again here, because the library does not show a tokenizer's rules
        model, vocabulary = parsed["model"], parsed["model"]["vocab"]
        if parsed["decoder"] is not None or model["type"] != "BPE" or parsed["post_processor"] is not None:
            raise ValueError("expected a BPE tokenizer without decoder and post-processor")
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        names = vocabulary | self.special
        self.tokens = np.full(max(names.values()) + 1, "", object)
        self.tokens[list(names.values())] = list(names)

        suffix = model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left, self.right = (np.array([vocabulary[p[side]] for p in pairs], np.int64) for side in (0, 1))
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        made_at = np.full(len(self.tokens), -1)
        made_at[self.merged] = np.arange(len(pairs))
        if (np.maximum(made_at[self.left], made_at[self.right]) >= np.arange(len(pairs))).any():
            raise ValueError("a merge rule uses a token that a later rule makes")
        keys = self.left << 32 | self.right
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        # Byte-level characters have code points below 512; a word's last one is another symbol.
        single = [chr(c) for c in range(512)]
        self.symbols = np.array([vocabulary.get(c, -1) for c in single])
        self.last_symbols = np.array([vocabulary.get(c + suffix, -1) for c in single])
        self._forget()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the rule for each pair of symbols; -1 where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.by_key[at], -1)

    def merge(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Apply all rules to the symbols ``ids`` of the words beginning at
        ``starts``.  A merged symbol stands at its first place; the places
        it absorbed hold -1."""
        end = len(ids)  # the neighbour of a word's first and last symbol
        ids = np.append(ids, -1)
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        after[end], before[starts] = end, end
        after[starts[1:] - 1] = end
        index: dict[int, list] = defaultdict(list)

        def add(places: np.ndarray) -> None:
            found = self.ranks(ids[places], ids[after[places]])
            active = found >= 0
            for rank, place in zip(found[active].tolist(), places[active].tolist()):
                if rank not in index:
                    heappush(heap, rank)
                index[rank].append(place)

        first = self.ranks(ids[:end], ids[after[:end]])
        order = np.argsort(first, kind="stable")
        order = order[np.searchsorted(first[order], 0) :]
        heap, cuts = np.unique(first[order], return_index=True)
        heap = heap.tolist()  # ascending, so a heap already
        for rank, places in zip(heap, np.split(order, cuts[1:])):
            index[rank] = places.tolist()
        while heap:
            rank = heappop(heap)
            at = np.sort(np.array(index.pop(rank)))
            valid = (ids[at] == self.left[rank]) & (ids[after[at]] == self.right[rank])
            valid[1:] &= at[1:] != at[:-1]
            at = at[valid]
            if self.left[rank] == self.right[rank] and len(at) > 1:
                # In a run of equal symbols, the first two merge, then the next two.
                chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            if len(at):
                absorbed = after[at]
                ids[at], ids[absorbed] = self.merged[rank], -1
                after[at] = after[absorbed]
                before[after[at]] = at
                add(np.concatenate([before[at], at]))
        return ids[:end]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and how many each has."""
        pieces, owner = [], []
        normalize, split = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        for i, word in enumerate(words):
            text = word.decode()
            low = text.lower()
            if low.isalpha() and max(low) < "\u0250":  # Latin letters need none of the library's normalising and splitting
                pieces.append(low if low.isascii() else low.encode().decode("latin-1").translate(_BYTE_CHARACTERS))
                owner.append(i)
            else:
                for piece, _ in split(normalize(text)):
                    pieces.append(piece)
                    owner.append(i)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        if not len(codes):
            return codes, np.zeros(len(words), np.int64)
        ends = np.cumsum(sizes)
        ids = self.symbols[codes]
        ids[ends - 1] = self.last_symbols[codes[ends - 1]]
        ids = self.merge(ids, ends - sizes)
        alive = ids >= 0
        return ids[alive].astype(np.uint32), np.bincount(np.repeat(np.array(owner), sizes)[alive], minlength=len(words))

    def _forget(self) -> None:
        self.known, self.firsts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode the words that are not known yet; ``known`` stays sorted."""
        if len(self.known) > _KNOWN_WORDS:
            self._forget()
        hashes, where = np.unique(hashes, return_index=True)
        new = ~np.isin(hashes, self.known, assume_unique=True)
        ids, sizes = self.encode_words([words[i] for i in where[new].tolist()])
        firsts = len(self.ids) + np.cumsum(sizes) - sizes
        known = np.concatenate([self.known, hashes[new]])
        order = np.argsort(known)
        self.known = known[order]
        self.firsts, self.sizes = np.concatenate([self.firsts, firsts])[order], np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
        """``(first, ids)`` for runs of consecutive texts."""
        special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        marks = [s.encode() for s in self.special]
        held, hashes, words, begin = [], [], [], 0
        for _, last, w in words_in_pieces(texts, WHITE_SPACE, kinds=_KINDS):
            raw = w.data.tobytes()
            own, where, each = np.unique(w.hashes, return_index=True, return_inverse=True)
            hashes.append(own)
            words += [raw[a:b] for a, b in zip(w.starts[where].tolist(), w.ends[where].tolist())]
            marked = {}
            if any(m in raw for m in marks):
                all_texts = [raw[a:b] for a, b in zip(w.offsets[:-1].tolist(), w.offsets[1:].tolist())]
                marked = {i: t.decode() for i, t in enumerate(all_texts) if any(m in t for m in marks)}
            held.append((own, each, w.bounds, marked))
            if len(held) < _PIECES_AT_ONCE and last < len(texts):
                continue
            self._learn(np.concatenate(hashes), words)
            found = []
            known, firsts, sizes, ids = self.known, self.firsts, self.sizes, self.ids
            for own, each, bounds, marked in held:
                at = np.searchsorted(known, own)[each]
                total = np.concatenate([[0], np.cumsum(sizes[at])])
                flat = ids[np.repeat(firsts[at] - total[:-1], sizes[at]) + np.arange(total[-1])]
                run = [flat[a:b] for a, b in zip(total[bounds[:-1]].tolist(), total[bounds[1:]].tolist())]
                for i, text in marked.items():
                    parts = special.split(text)
                    plain = [p for _, some in self.encode(pa.array(parts[::2])) for p in some]
                    tokens = [np.array([self.special[s]], np.uint32) for s in parts[1::2]]
                    run[i] = np.concatenate([x for pair in zip(plain, [*tokens, ids[:0]]) for x in pair])
                found += run
            yield begin, found
            begin, held, hashes, words = last, [], [], []

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=2)
def _encoder(definition: str) -> PairEncoder:
    return PairEncoder(definition)


def _shared(df: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())  # as large as the tokenizer's file


def encode_texts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ids (array of int), one row per document.  A null text is
    empty and has no ids; special tokens are found in texts, not added."""
    shared = _shared(docs, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for first, found in encoder.encode(batch["text"]):
                bounds = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch["key"].slice(first, len(found)), ids], ["key", "ids"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(encode, f"key {dict(docs.dtypes)[key]}, ids array<int>").withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the ``text`` that each row's ``ids`` stand for; special tokens are kept, null ids give null."""
    shared = _shared(encoded, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            texts = [encoder.decode(row.values.to_numpy()) if row.is_valid else None for row in batch[ids]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*encoded.dtypes, (text, "string")])
    return encoded.mapInArrow(decode, schema)
