"""Token ids of a corpus in a packed binary store.

The store is a Parquet folder in key order.  A row is a block of whole
documents: their keys, the bounds of each one's ids within the block, and the
ids themselves, each in as many bits as the vocabulary needs.  64 ids fill a
whole number of 8-byte words, so numpy packs and unpacks a block in a few
passes, and the ids of one document are read without the rest of its block.
The first and last key of every block are columns, so a lookup skips the
files and row groups that cannot hold it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keywise.llm.storage import totals_before
from keywise.llm.words import WHITE_SPACE, Words, words_in_pieces

_LANES = 64
_BLOCK_IDS = 1 << 16
_KNOWN_WORDS = 1 << 20

#: Letters (1) and punctuation (2) between which a word is cut before it is
#: looked up.  An apostrophe may start a contraction, so it stays with both.
_KINDS = np.array(
    [0 if b > 127 or chr(b).isdigit() or b == 39 else 1 if chr(b).isalpha() else 2 for b in range(256)], dtype=np.uint8
)


def bit_width(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, filled up to whole groups of 64."""
    lanes = np.zeros((-(-len(ids) // _LANES), _LANES), dtype=np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(lanes), bits), dtype="<u8")
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 64)
        out[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            out[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return out.tobytes()


def unpack(data: bytes, bits: int, start: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``end`` of a packed block; reads only their groups."""
    words = np.frombuffer(data, dtype="<u8").reshape(-1, bits)
    end = len(words) * _LANES if end is None else end
    first = start // _LANES
    words = words[first : -(-end // _LANES)]
    out = np.empty((len(words), _LANES), dtype=np.uint32)
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        out[:, lane] = value & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[start - first * _LANES : end - first * _LANES]


class WordEncoder:
    """Encodes texts word by word, each different word once.

    For tokenizers that lower-case, drop white space and never join words
    across it or letters with the punctuation beside them.  A text holding a
    special token's string is encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        model, probe = tokenizer.model, ["a", "The", "wordsAPART", "unbelievably", "zzxqj"]
        self.plain = None
        if all([t.id for t in model.tokenize(w.lower())] == tokenizer.encode(w, add_special_tokens=False).ids for w in probe):
            self.plain = model.tokenize
        self._forget()

    def _forget(self) -> None:
        """Start with an empty table.  A word's place in it is given by the
        last bits of its hash; a new word takes the place of an older one."""
        self.known = np.zeros(_KNOWN_WORDS, np.uint64)
        self.starts = np.zeros(_KNOWN_WORDS, np.uint32)
        self.sizes = np.zeros(_KNOWN_WORDS, np.uint32)
        self.ids, self.used = np.zeros(4 * _KNOWN_WORDS, np.uint32), 0

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: list = [None] * len(words)
        if self.plain:  # ASCII letters need none of the tokenizer's normalising and splitting
            for i, word in enumerate(words):
                if word.isascii() and word.isalpha():
                    found[i] = [t.id for t in self.plain(word.lower())]
        rest = [i for i, f in enumerate(found) if f is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            found[i] = e.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return sizes, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))

    def _look_up(self, w: Words, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids start in ``self.ids``, and how many it has."""
        place = (w.hashes & np.uint64(_KNOWN_WORDS - 1)).astype(np.int64)
        starts, sizes = self.starts[place].astype(np.int64), self.sizes[place].astype(np.int64)
        missed = np.flatnonzero(self.known[place] != w.hashes)
        if len(missed):
            hashes, where, each = np.unique(w.hashes[missed], return_index=True, return_inverse=True)
            where = missed[where]
            own, ids = self._encode([raw[a:b].decode() for a, b in zip(w.starts[where].tolist(), w.ends[where].tolist())])
            if self.used + len(ids) > len(self.ids):
                if self.used:
                    self._forget()
                    return self._look_up(w, raw)
                self.ids = np.zeros(2 * len(ids), np.uint32)
            self.ids[self.used : self.used + len(ids)] = ids
            at = self.used + np.cumsum(own) - own
            self.used += len(ids)
            self.known[place[where]], self.starts[place[where]], self.sizes[place[where]] = hashes, at, own
            starts[missed], sizes[missed] = at[each], own[each]
        return starts, sizes

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for _, _, w in words_in_pieces(texts, WHITE_SPACE, kinds=_KINDS):
            raw = w.data.tobytes()
            starts, sizes = self._look_up(w, raw)
            total = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])]
            bounds = total[w.bounds]
            odd = any(s in raw for s in self.special)
            for i in range(len(bounds) - 1):
                text = raw[w.offsets[i] : w.offsets[i + 1]] if odd else b""
                if any(s in text for s in self.special):
                    yield np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
                else:
                    yield ids[bounds[i] : bounds[i + 1]]


@lru_cache(maxsize=2)
def _encoder(definition: str, by_word: bool):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    if by_word:
        return WordEncoder(tokenizer)

    def whole(texts: pa.Array) -> Iterator[np.ndarray]:
        for text in texts:
            yield np.array(tokenizer.encode(text.as_py() or "", add_special_tokens=False).ids, np.uint32)

    return whole


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` and write the store to ``path``.

    Documents are stored in ascending key order, null keys first; those with
    equal keys are ordered by text.  A null text is empty.  ``by_word`` is for
    tokenizers that treat words apart (see ``WordEncoder``) and several times
    faster there.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    vocabulary = Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True)
    bits = bit_width(max(vocabulary, end_id + 1))
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # as large as the tokenizer's file
    kind = dict(docs.dtypes)[key]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = _encoder(shared.value, by_word), TaskContext.get().partitionId(), 0
        for batch in batches:
            keys, ids, bounds, lo = batch["key"], [], [0], 0
            for i, found in enumerate(encoder(batch["text"])):
                ids += [found, np.array([end_id], np.uint32)]
                bounds.append(bounds[-1] + len(found) + 1)
                if bounds[-1] >= _BLOCK_IDS or i == len(keys) - 1:
                    own = keys[lo : i + 1]
                    row = {"part": part, "first": first, "bits": bits, "first_key": own[0], "last_key": own[-1]}
                    row |= {"keys": own.to_pylist(), "bounds": bounds, "ids": pack(np.concatenate(ids), bits)}
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v if not isinstance(v, pa.Scalar) else v.as_py()], t) for v, t in zip(row.values(), types(keys.type))],
                        list(row),
                    )
                    first, ids, bounds, lo = first + bounds[-1], [], [0], i + 1

    def types(key_type: pa.DataType) -> list[pa.DataType]:
        return [pa.int64(), pa.int64(), pa.int32(), key_type, key_type, pa.list_(key_type), pa.list_(pa.int64()), pa.binary()]

    ordered = docs.select(docs[key].alias("key"), docs[text].alias("text")).repartitionByRange("key")
    schema = f"part long, first long, bits int, first_key {kind}, last_key {kind}, keys array<{kind}>, bounds array<long>, ids binary"
    ordered.sortWithinPartitions("key", "text").mapInArrow(encode, schema).write.parquet(path)


def read_token_index(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per stored document, from its unpacked ids: ``key``, start (ids
    of all documents before it), n_tokens, and the checksum of the ids as
    little-endian unsigned 32-bit integers."""
    store = spark.read.parquet(path)
    kind = dict(store.dtypes)["first_key"]

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                bounds = np.asarray(batch["bounds"][row].values)
                ids = unpack(batch["ids"][row].as_py(), batch["bits"][row].as_py(), 0, int(bounds[-1])).astype("<u4", copy=False)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                starts = bounds[:-1] + batch["first"][row].as_py()
                parts = np.full(len(sums), batch["part"][row].as_py())
                yield pa.RecordBatch.from_arrays(
                    [batch["keys"][row].values, pa.array(parts), pa.array(starts), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                    ["key", "part", "start", "n_tokens", "ids_crc32"],
                )

    rows = store.select("part", "first", "bits", "keys", "bounds", "ids").mapInArrow(
        unpacked, f"key {kind}, part long, start long, n_tokens long, ids_crc32 long"
    )
    before, _ = totals_before(store, "part", F.element_at("bounds", -1))
    return rows.join(before, "part").select(
        F.col("key").alias(key), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_tokens(spark: SparkSession, path: str, key) -> list[np.ndarray]:
    """Ids of the documents with this key; only blocks that can hold it are read."""
    rows = spark.read.parquet(path).where((F.col("first_key") <= F.lit(key)) & (F.col("last_key") >= F.lit(key)))
    return [
        unpack(bytes(row["ids"]), row["bits"], row["bounds"][i], row["bounds"][i + 1])
        for row in rows.collect()
        for i, k in enumerate(row["keys"])
        if k == key
    ]
