"""Near duplicates by a chosen-path join of the texts' word shingles.

1. Every text becomes a set of shingles (runs of words).  Texts with the same
   set are one class from here on, so copies cost nothing further.
2. Each class draws 64 minwise tokens: two sets agree on a token with a
   probability equal to their similarity.  In several independent trees, a
   node branches its members by tokens chosen for that node, until nodes are
   small; the members of a small node are all compared by a 64-token sketch.
   A node that stays crowded is mostly one family of near copies: its members
   are compared in blocks with shared pilots, and only those outside the family
   meet all blocks.  Pairs that look similar tie classes into loose clusters.
3. A loose cluster holds every class that could be linked with another of its
   members.  The full sets of its classes are brought together and compared
   exactly.  A cluster too large for one task is cut into blocks, which share
   a few pilot sets; most of a family of near copies becomes one component
   there, and only sets outside it are compared with the whole cluster.
4. Links make components, and a component keeps its smallest document.

A pair at similarity 0.8 goes unnoticed in step 2 with a probability of about
one in ten thousand, however many sets share their nodes, and more similar
pairs less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keywise.llm.storage import in_filter, join_lookup, key_filter, numbered
from keywise.llm.words import WHITE_SPACE, mix, shingle_sets
from keywise.operators.graph import components
from keywise.workspace import stored

_TOKENS = 64
_SMALL_NODE = 1000
#: Tokens by which a node branches, from the root of each tree down.  Two sets
#: at similarity 0.8 part on every way to the last level once in ten thousand.
_WIDTHS = (2, 4, 3, 1, 1, 1)
#: A task compares at most so many sets and about so many shingles at once.
_BLOCK_SETS, _BLOCK_SHINGLES = 2048, 2_000_000
#: One in so many sets of a block's worth is compared with every block.
_PILOTS = 8
#: Rows that comparing a crowded node's odd members with all others may take, per member.
_ROWS_PER_MEMBER = 8
_RECENT_SETS = 1 << 16

_draw = np.random.default_rng(80_231)
_FACTORS = _draw.integers(0, 2**32, _TOKENS, dtype=np.uint32) | np.uint32(1)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of 64 hash functions."""
    out = np.full(_TOKENS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        low, high = part.astype(np.uint32), (part >> np.uint64(32)).astype(np.uint32)
        np.minimum(out, (low * _FACTORS[:, None] ^ high).min(axis=1), out=out)
    return out


def set_profiles(docs: DataFrame, length: int, key: str, text: str) -> DataFrame:
    """``key``, n_shingles, set_key (a 64-bit digest of the set) and tokens."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, tokens = [], [], []
            for own in shingle_sets(batch["text"], WHITE_SPACE, length):
                sizes.append(len(own))
                keys.append(set_key(own))
                tokens.append(minwise_tokens(own).tobytes() if len(own) else b"")
            columns = [batch["key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(tokens, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_shingles", "set_key", "tokens"])

    kind = dict(docs.dtypes)[key]
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        profile, f"key {kind}, n_shingles long, set_key long, tokens binary"
    )


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit digest of a sorted set."""
    place = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mix(mix(shingles + mix(place)).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def _matrix(column: pa.Array, kind, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def sketch(tokens: np.ndarray) -> np.ndarray:
    """The last four bits of each row's 64 tokens as four 64-bit planes."""
    planes = [np.packbits((tokens >> np.uint32(b) & np.uint32(1)).astype(np.uint8), axis=1) for b in range(4)]
    return np.concatenate(planes, axis=1)


def branch(members: DataFrame, trees: int, width: int) -> DataFrame:
    """Children (node, set_key, sketch) of members (node, set_key, tokens):
    ``width`` tokens are chosen by node, in each of ``trees`` trees."""

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _matrix(batch["tokens"], np.uint32, _TOKENS)
            planes = sketch(tokens)
            flat = pa.array([row.tobytes() for row in planes], pa.binary())
            node = batch["node"].to_numpy().astype(np.uint64)
            for tree in range(trees):
                root = mix(node + np.uint64(tree + 1))
                for way in range(width):
                    # Odd steps from a start chosen by the node: never the same token twice.
                    chosen = (root + (root >> np.uint64(8) | np.uint64(1)) * np.uint64(way)) % np.uint64(_TOKENS)
                    token = np.take_along_axis(tokens, chosen.astype(np.int64)[:, None], axis=1)[:, 0]
                    child = mix(root ^ mix(token.astype(np.uint64) << np.uint64(8) | chosen))
                    yield pa.RecordBatch.from_arrays([pa.array(child.astype(np.int64)), batch["set_key"], flat], ["node", "set_key", "sketch"])

    return members.select("node", "set_key", "tokens").mapInArrow(children, "node long, set_key long, sketch binary")


def _joined(similar: np.ndarray) -> np.ndarray:
    """Component number (its first member) of each row of a boolean matrix."""
    label = np.full(len(similar), -1)
    for i in range(len(similar)):
        if label[i] < 0:
            label[i], edge = i, np.array([i])
            while len(edge):
                reached = similar[edge].any(axis=0) & (label < 0)
                label[reached] = i
                edge = np.flatnonzero(reached)
    return label


def _groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Runs of rows that agree in ``by``, from sorted batches."""
    open_run: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch[c].to_numpy() for c in by], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if last is not None and (keys[a] != last).any():
                yield pa.Table.from_batches(open_run)
                open_run = []
            open_run.append(batch.slice(a, b - a))
            last = keys[a]
    if open_run:
        yield pa.Table.from_batches(open_run)


_LINKS = "a long, b long"


def _links(keys: np.ndarray, label: np.ndarray, before: np.ndarray | None = None) -> pa.RecordBatch:
    """Each member of a component with the component's first member, where
    the labels ``before`` do not say so already."""
    own = label != (np.arange(len(label)) if before is None else before)
    return pa.RecordBatch.from_arrays([pa.array(keys[own]), pa.array(keys[label[own]])], ["a", "b"])


def _similar(group: pa.Table, least: int) -> np.ndarray:
    """Which of the group's sketches agree in ``least`` tokens, as a matrix."""
    apart = np.zeros((len(group), len(group)), np.uint64)
    for p in _matrix(group["sketch"], np.uint64, 4).T:
        apart |= p[:, None] ^ p
    return np.bitwise_count(apart) <= _TOKENS - least


def compare_sketches(nodes: DataFrame, least: int, by: tuple[str, ...] = ("node",)) -> DataFrame:
    """Links within each group of rows between sketches that agree in ``least`` tokens."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, list(by)):
            if len(group) > 1:
                yield _links(group["set_key"].to_numpy(), _joined(_similar(group, least)))

    return nodes.select(*by, "set_key", "sketch").repartition(*by).sortWithinPartitions(*by).mapInArrow(compare, _LINKS)


def compare_crowded(crowded: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Links within nodes too large for one task, and the nodes that stay open.

    A node's members are compared in blocks, each with the same pilots.  Most
    of a crowded node is one family of near copies, which the pilots tie
    together across blocks.  Only members outside it then meet all blocks.  A
    node where that would take more than a few rows per member stays open.
    """
    blocks = F.ceil(F.col("members") / _SMALL_NODE).cast("int")
    crowded = crowded.withColumns({"blocks": blocks, "own": F.pmod(F.xxhash64("set_key"), blocks).cast("int")})
    pilot = F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("blocks") * _PILOTS) == 0
    block = F.explode(F.when(pilot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))).alias("block")
    placed = crowded.select("node", "set_key", "sketch", pilot.alias("pilot"), "own", block)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["node", "block"]):
            keys, pilots = group["set_key"].to_numpy(), np.flatnonzero(group["pilot"].to_numpy())
            similar = _similar(group, least)
            label = _joined(similar)
            family = -1
            if len(pilots):  # the same one in all blocks of the node
                family = label[pilots[np.bincount(_joined(similar[np.ix_(pilots, pilots)])).argmax()]]
            outside = keys[(label != family) & (group["own"].to_numpy() == group["block"].to_numpy())]
            found = pa.Table.from_batches([_links(keys, label), pa.RecordBatch.from_arrays([pa.array(outside), pa.array(outside)], ["a", "b"])])
            yield from found.append_column("node", pa.array(np.full(len(found), group["node"][0].as_py()))).to_batches()

    order = ["node", "block", "set_key"]
    found = placed.repartition("node", "block").sortWithinPartitions(*order).mapInArrow(compare, f"{_LINKS}, node long")
    found = stored(found, "crowded-nodes")
    links = found.where("a != b").select("a", "b")
    outside = found.where("a = b").select("node", F.col("a").alias("set_key"))
    others = stored(outside.groupBy("node").agg(F.count("*").alias("others")), "outside-nodes")
    # Both sides meet in parts of at most a small node each.
    rest = crowded.join(others, "node").withColumn("parts", F.ceil(F.col("others") / _SMALL_NODE).cast("int"))
    few = F.col("others") * F.col("blocks") + F.col("members") * F.col("parts") <= _ROWS_PER_MEMBER * F.col("members")
    rest = stored(rest.withColumn("few", few), "unfinished-nodes")
    part = F.pmod(F.xxhash64("set_key", F.lit(2)), F.col("parts")).cast("int")
    columns = ["node", "set_key", "sketch"]
    near = rest.where("few").join(outside, ["node", "set_key"], "left_semi")
    near = near.select(*columns, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("x"), part.alias("y"))
    whole = rest.where("few").select(*columns, F.col("own").alias("x"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("y"))
    links = links.unionByName(compare_sketches(near.unionByName(whole), least, ("node", "x", "y")))
    return links, rest.where("not few").select("node", "set_key", "least")


def loose_links(classes: DataFrame, trees: int, least: int) -> DataFrame:
    """Links between classes (set_key, tokens) that may be similar."""
    nodes = branch(classes.withColumn("node", F.lit(0).cast("long")), trees, _WIDTHS[0])
    links = None
    for depth in range(1, len(_WIDTHS) + 1):
        nodes = stored(nodes, "nodes")
        sizes = nodes.groupBy("node").agg(F.count("*").alias("members"), F.min("set_key").alias("least"))
        large = stored(sizes.where(F.col("members") > _SMALL_NODE), "large-nodes")
        sized = join_lookup(nodes, large, ["node"])
        found = compare_sketches(sized.where("members is null").select("node", "set_key", "sketch"), least)
        links = found if links is None else links.unionByName(found)
        if large.isEmpty():
            return links
        found, crowded = compare_crowded(sized.where("members is not null"), least)
        links = links.unionByName(found)
        if crowded.isEmpty():
            return links
        if depth < len(_WIDTHS):
            nodes = branch(crowded.select("node", "set_key").join(classes, "set_key"), 1, _WIDTHS[depth])
    # Many sets that share this many tokens are one family: link them all with one.
    return links.unionByName(crowded.select(F.col("set_key").alias("a"), F.col("least").alias("b")).where("a != b"))


def full_sets(docs: DataFrame, keys: DataFrame, length: int, text: str) -> DataFrame:
    """``(set_key, shingles)`` of the classes in ``keys``, one row for each, from the texts."""
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(keys, "set_key"))  # 8 MB at any scale

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        sent: dict[int, int] = {}  # a task sends most copies once; the others meet their twins below
        for batch in batches:
            keys, sets = [], []
            for own in shingle_sets(batch["text"], WHITE_SPACE, length):
                key = set_key(own)
                if len(own) and sent.get(key % _RECENT_SETS) != key and in_filter(bits, np.array([key]).astype(np.uint64))[0]:
                    keys.append(key)
                    sets.append(own.tobytes())
                    sent[key % _RECENT_SETS] = key
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.binary())], ["set_key", "shingles"])

    sets = docs.select(docs[text].alias("text")).mapInArrow(collect, "set_key long, shingles binary")
    return sets.dropDuplicates(["set_key"])


def similar_sets(sets: list[np.ndarray], percent: int, known: np.ndarray) -> np.ndarray:
    """Component number of each set under 100 * intersection >= percent * union.
    Sets with the same number in ``known`` are in one component already."""
    sizes = np.array([len(s) for s in sets])
    first = np.cumsum(sizes) - sizes
    _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(shingles.max() + 1, np.int32)
    label = known.copy()
    for i in range(len(sets) - 1):
        small, large = np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
        if not ((label[i + 1 :] != label[i]) & (100 * small >= percent * large)[i + 1 :]).any():
            continue
        own = shingles[first[i] : first[i] + sizes[i]]
        marked[own] = 1
        both = np.add.reduceat(marked[shingles[first[i] :]], first[i:] - first[i])
        marked[own] = 0
        linked = np.flatnonzero(100 * both >= percent * (sizes[i:] + sizes[i] - both)) + i
        found = np.unique(label[linked])
        if len(found) > 1:
            label[np.isin(label, found)] = found[0]
    return label


def compare_sets(docs: DataFrame, placed: DataFrame, length: int, percent: int, text: str) -> DataFrame:
    """Links that hold on the full sets within each group (root, x, y) of
    ``placed``, whose rows also have a set_key and the component (part) known so far."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["root", "x", "y"]):
            keys, where = np.unique(group["set_key"].to_numpy(), return_index=True)
            _, part, members = np.unique(group["part"].to_numpy()[where], return_inverse=True, return_counts=True)
            if len(members) > 1:
                # The largest component comes last: its sets need no comparison with each other.
                order = np.lexsort((part, members[part]))
                _, first, part = np.unique(part[order], return_index=True, return_inverse=True)
                sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].take(pa.array(where[order])).to_pylist()]
                yield _links(keys[order], similar_sets(sets, percent, first[part]), first[part])

    together = placed.join(full_sets(docs, placed, length, text), "set_key")
    return together.repartition("root", "x", "y").sortWithinPartitions("root", "x", "y").mapInArrow(compare, _LINKS)


def exact_links(docs: DataFrame, classes: DataFrame, clusters: DataFrame, length: int, percent: int, text: str) -> DataFrame:
    """Links of the loose ``clusters`` (node, root) that hold on the full sets."""
    members = stored(clusters.join(classes.select("set_key", "n_shingles"), clusters["node"] == F.col("set_key")).drop("node"), "members")

    def in_blocks(rows: DataFrame, name: str) -> DataFrame:
        """Add the number of blocks of each row's cluster and the row's own block."""
        blocks = F.ceil(F.greatest(F.count("*") / _BLOCK_SETS, F.sum("n_shingles") / _BLOCK_SHINGLES)).cast("int")
        counted = rows.join(rows.groupBy("root").agg(blocks.alias(name)), "root")
        return counted.withColumn(f"own_{name}", F.pmod(F.xxhash64("set_key"), name).cast("int"))

    def every(name: str) -> Column:
        return F.sequence(F.lit(0), F.col(name) - 1)

    # Every block alone, with the same pilots: an eighth of a block.
    members = in_blocks(members, "blocks")
    pilot = F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("blocks") * _PILOTS) == 0
    alone = F.explode(F.when(pilot, every("blocks")).otherwise(F.array("own_blocks")))
    placed = members.select("set_key", "root", F.col("set_key").alias("part"), alone.alias("x"), F.lit(0).alias("y"))
    links = stored(compare_sets(docs, stored(placed, "blocks"), length, percent, text), "set-links")

    # In a cluster of several blocks, those outside its largest component meet all others.
    crowded = stored(members.where("blocks > 1"), "crowded")
    if crowded.isEmpty():
        return links
    parts = components(links.join(crowded.select(F.col("set_key").alias("a")), "a", "left_semi")).withColumnRenamed("node", "set_key")
    crowded = crowded.join(parts.withColumnRenamed("root", "part"), "set_key", "left").withColumn("part", F.coalesce("part", "set_key"))
    crowded = stored(crowded, "parts")
    sizes = crowded.groupBy("root", "part").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("root").agg(F.max(F.struct("n", "part"))["part"].alias("largest"))
    outside = stored(in_blocks(crowded.join(largest, "root").where("part != largest").drop("largest"), "others"), "outside")
    if outside.isEmpty():
        return links
    rest = outside.select("set_key", "root", "part", F.col("own_others").alias("x"), F.explode(every("blocks")).alias("y"))
    whole = crowded.join(outside.select("root", "others").distinct(), "root")
    whole = whole.select("set_key", "root", "part", F.explode(every("others")).alias("x"), F.col("own_blocks").alias("y"))
    return links.unionByName(compare_sets(docs, stored(rest.unionByName(whole), "block-pairs"), length, percent, text))


def link_near_duplicates(
    docs: DataFrame,
    length: int = 5,
    percent: int = 80,
    trees: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: ``key``, n_shingles, component_id, kept.

    Two documents are linked if their sets of ``length``-word shingles, A-Z
    lower-cased, share at least ``percent`` hundredths of their union.
    ``component_id`` is the smallest key that links lead to, and ``kept`` marks
    the documents that have it.  A text of fewer words is one shingle; one
    without words is linked with nothing.  Null keys count only where a
    component has no other.
    """
    rows = stored(set_profiles(docs, length, key, text), "profiles")
    classes = rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("key").alias("least_key"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens")
    )
    classes = stored(classes, "classes")
    # Random four-bit tokens agree once in 16; four standard deviations are left for chance.
    expected = percent / 100 + (1 - percent / 100) / 16
    least = int(_TOKENS * expected - 4 * (_TOKENS * expected * (1 - expected)) ** 0.5)
    clusters = components(loose_links(classes.select("set_key", "tokens"), trees, least))
    linked = components(exact_links(docs, classes, clusters, length, percent, text))
    linked = linked.join(classes.select("set_key", "least_key"), linked["node"] == F.col("set_key")).select("set_key", "root", "least_key")
    linked = stored(linked, "linked")
    names = linked.groupBy("root").agg(F.min("least_key").alias("component"))
    named = linked.join(names, "root").select("set_key", "component")
    named = classes.select("set_key", "least_key").join(named, "set_key", "left").select(
        F.col("set_key").alias("_set"), F.coalesce("component", "least_key").alias("component")
    )
    in_set = (F.col("set_key") == F.col("_set")) & (F.col("n_shingles") > 0)
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("key"))
    return rows.join(named, in_set, "left").select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """One document of each component: that with the smallest key.  Keys may
    repeat or be null; a document without one stays only where no other has one."""
    rows, row = numbered(docs)
    name = F.struct(rows[key].isNull().alias("unnamed"), rows[key].alias("key"), rows[row].alias("row"))
    text = settings.pop("text", "text")
    links = link_near_duplicates(rows.select(name.alias("_name"), rows[text].alias("text")), key="_name", **settings)
    gone = links.where(~F.col("kept")).select(F.col("_name.row").alias("_gone_row"))
    gone = stored(gone, "near-duplicates")  # small enough to broadcast, or not: the planner sees its size
    return rows.join(gone, rows[row] == gone["_gone_row"], "left_anti").drop(row)
