"""Repair of conversations by their cheapest edits.

A conversation may begin with a system message; after that, user and assistant
take turns, and the assistant has the last word.  Messages can be kept, given
to the other side, deleted or inserted, each at a price.

The cheapest edits follow from the costs that remain behind each message, one
for each state of the conversation, worked out from its end.  Storing them for
every message would take memory in proportion to the conversation.  Only those
at every square-root-th message are kept, and the ones between are worked out
again while the edits are read off from the front.

The same holds across tasks.  A conversation of many messages is cut into
slices; each slice gives the costs between its ends, those are chained from the
last slice to the first, and one pass over the messages then reads off the
edits with one slice in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keywise.llm.storage import join_lookup
from keywise.operators.topk import number_within_groups
from keywise.workspace import stored

#: What the last role was: none, system, user or assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
_STEPS = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_ROLES = ("", "system", "user", "assistant")
#: The state after an inserted or re-assigned message, which takes that role.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_LEGAL_PAIRS = {"su", "ua", "au"}

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
_NEVER = 1 << 50
#: Costs behind the last message: what it takes to end with the assistant.
_AT_END = (0, 2 * INSERT, INSERT, 0)

_BLANKS = " \t\n\x0b\x0c\r"
_SLICE = 4096

Costs = tuple[int, ...]
Kind = tuple[str, str]  # a message's role initial and its fault


def fault(text: str, repeated: bool) -> str:
    """The first fault of a message: blank, duplicate, truncated or none (``""``)."""
    text = text.rstrip(_BLANKS)
    if not text:
        return "blank"
    return "duplicate" if repeated else "" if text[-1] in ".!?" else "truncated"


@lru_cache(maxsize=1 << 16)
def _before(kind: Kind, behind: Costs) -> Costs:
    initial, wrong = kind
    costs = [DELETE + behind[q] for q in _STATES]
    if wrong not in ("blank", "duplicate"):
        price = TRUNCATED if wrong else 0
        for q in _STATES:
            kept = behind[_STEPS[q, initial]] if (q, initial) in _STEPS else _NEVER
            costs[q] = min(costs[q], price + kept, price + REROLE + behind[_NEXT[q]])
    for q in (_USER, _ASSISTANT, _USER, _SYSTEM, _START):
        costs[q] = min(costs[q], INSERT + costs[_NEXT[q]])
    return tuple(costs)


def costs_before(kind: Kind, behind: Costs) -> Costs:
    """Remaining cost in each state before a message, from that behind it."""
    least = min(behind)  # few different vectors occur once this is taken off
    return tuple(c + least for c in _before(kind, tuple(c - least for c in behind)))


def cheapest_edits(kinds: Sequence[Kind], behind: Costs = _AT_END, state: int = _START) -> tuple[int, list, int]:
    """The cost, the edits and the state after them, for messages followed by
    ``behind``.  An edit is its letter (D, I, K, R), the message's place and
    the state it leads to.  Of equally cheap edits, the ASCII-least are taken."""
    width = isqrt(len(kinds)) + 1
    firsts = range(0, len(kinds), width)
    checkpoints = {}
    costs = behind
    for first in reversed(firsts):
        checkpoints[first] = costs
        for kind in reversed(kinds[first : first + width]):
            costs = costs_before(kind, costs)
    total, edits = costs[state], []
    for first in firsts:
        block = [checkpoints[first]]
        for kind in reversed(kinds[first : first + width]):
            block.append(costs_before(kind, block[-1]))
        block.reverse()
        for at, (now, then) in enumerate(zip(block, block[1:]), first):
            while now[state] != DELETE + then[state] and now[state] == INSERT + now[_NEXT[state]]:
                state = _NEXT[state]
                edits.append(("I", at, state))
            initial, wrong = kinds[at]
            price = TRUNCATED if wrong == "truncated" else 0
            if now[state] == DELETE + then[state]:
                letter = "D"
            elif (state, initial) in _STEPS and now[state] == price + then[_STEPS[state, initial]]:
                letter, state = "K", _STEPS[state, initial]
            else:
                letter, state = "R", _NEXT[state]
            edits.append((letter, at, state))
    return total, edits, state


def _in_order(messages: DataFrame, by: list[str]) -> DataFrame:
    return messages.repartition("key").sortWithinPartitions("key", *by)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _checkpointed(messages: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add to the messages of long conversations their slice, whether they
    repeat an earlier one, and the costs behind their slice."""
    numbered = stored(number_within_groups(messages, ["key"], ["timed", "time", "role", "text"]), "numbered-messages")
    same = numbered.groupBy("key", "role", "text").agg(F.min("position").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = join_lookup(numbered, stored(same.drop("n"), "repeated-messages"), ["key", "role", "text"])
    rows = join_lookup(rows.withColumn("repeated", F.coalesce(F.col("position") > F.col("first"), F.lit(False))), sizes, ["key"])
    width = F.greatest(F.lit(_SLICE), F.ceil(F.sqrt("messages")))
    rows = stored(rows.withColumn("slice", F.floor((F.col("position") - 1) / width)).drop("first", "messages"), "message-slices")

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, piece), group in groupby(_rows(batches), lambda r: (r[0]["key"], r[1])):
            kinds = [(role[:1], fault(text, repeated)) for _, _, role, text, repeated in group]
            columns = [tuple(0 if q == end else _NEVER for q in _STATES) for end in _STATES]
            for kind in reversed(kinds):
                columns = [costs_before(kind, c) for c in columns]
            yield pa.RecordBatch.from_pylist([{"key": {"key": key}, "slice": piece, "costs": [c for column in columns for c in column]}], schema)

    def behind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group in groupby(_rows(batches), lambda r: r[0]["key"]):
            costs = _AT_END
            for _, piece, between in group:
                yield pa.RecordBatch.from_pylist([{"key": {"key": key}, "slice": piece, "costs": costs}], schema)
                costs = tuple(min(between[4 * end + q] + costs[end] for end in _STATES) for q in _STATES)

    columns = rows.select("key", "slice", "role", "text", "repeated", "position")
    columns = columns.repartition("key", "slice").sortWithinPartitions("key", "slice", "position").drop("position")
    kind = dict(rows.dtypes)["key"]
    schema = pa.schema([("key", _arrow_type(rows)), ("slice", pa.int64()), ("costs", pa.list_(pa.int64()))])
    crossed = stored(columns.mapInArrow(across, f"key {kind}, slice long, costs array<long>"), "slice-costs")
    chained = _in_order(crossed, [F.col("slice").desc()]).mapInArrow(behind, f"key {kind}, slice long, costs array<long>")
    return join_lookup(rows, stored(chained, "checkpoints"), ["key", "slice"]).drop("position")


def _arrow_type(df: DataFrame) -> pa.DataType:
    return df.select("key").limit(0).toArrow().schema.field("key").type


def repair_conversations(
    messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", all_keys: DataFrame | None = None
) -> DataFrame:
    """One row per conversation: ``key``, gaps, blank, duplicate, truncated,
    illegal, cost, audit, repaired_sha256.

    Messages are ordered by turn, those without one first, then by role and
    text.  A message counts under its first fault: ``blank``, ``duplicate`` (the
    same role and text came before) or ``truncated`` (no final ``.``, ``!`` or
    ``?``).  ``gaps`` counts missing turns and ``illegal`` the neighbours whose
    roles may not follow each other.  ``audit`` has a letter per edit: Keep 0,
    Insert 3, Rerole 3, Delete 4, and 3 for a truncated message that stays;
    blank messages and duplicates must go.  The digest is that of the repaired
    conversation, a line ``role:text`` per message.

    Null roles and texts count as empty; a null key is a conversation of its
    own.  Conversations that only ``all_keys`` names have no messages.
    """
    rows = messages.select(
        F.struct(messages[key].alias("key")).alias("key"),
        messages[turn].isNotNull().alias("timed"), F.coalesce(messages[turn], F.lit(0)).cast("long").alias("time"),
        F.coalesce(messages[role], F.lit("")).alias("role"), F.coalesce(messages[text], F.lit("")).alias("text"),
    )
    sizes = stored(rows.groupBy("key").agg(F.count("*").alias("messages")).where(F.col("messages") > _SLICE), "long-conversations")
    extra = {"repeated": F.lit(None).cast("boolean"), "slice": F.lit(0).cast("long"), "costs": F.lit(None).cast("array<long>")}
    if sizes.isEmpty():
        placed = rows.withColumns(extra)
    else:
        marked = stored(join_lookup(rows, sizes, ["key"]), "messages")
        long = _checkpointed(marked.where("messages is not null").drop("messages"), sizes)
        placed = marked.where("messages is null").drop("messages").withColumns(extra).unionByName(long)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for name, conversation in groupby(_rows(batches), lambda r: r[0]["key"]):
            found = {"key": name, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": None}
            digest, audit, state, initial, line_end = hashlib.sha256(), [], _START, None, b""
            lowest = highest = None
            turns = 0
            for _, group in groupby(conversation, lambda r: r[6]):
                own, kinds, seen = list(group), [], set()
                for _, timed, time, role, text, repeated, _, _ in own:
                    kinds.append((role[:1], fault(text, (role, text) in seen if repeated is None else repeated)))
                    if repeated is None:
                        seen.add((role, text))
                    if kinds[-1][1]:
                        found[kinds[-1][1]] += 1
                    found["illegal"] += initial is not None and initial + role[:1] not in _LEGAL_PAIRS
                    initial = role[:1]
                    if timed and time != highest:
                        lowest = time if lowest is None else lowest
                        highest, turns = time, turns + 1
                behind = own[-1][7]
                cost, edits, state = cheapest_edits(kinds, tuple(behind or _AT_END), state)
                found["cost"] = cost if found["cost"] is None else found["cost"]
                for letter, at, after in edits:
                    audit.append(letter)
                    if letter != "D":
                        role = own[at][3] if letter == "K" else _ROLES[after]
                        digest.update(line_end + f"{role}:{'' if letter == 'I' else own[at][4]}".encode())
                        line_end = b"\n"
            while _AT_END[state]:
                state = _NEXT[state]
                audit.append("I")
                digest.update(line_end + f"{_ROLES[state]}:".encode())
            if turns:
                found["gaps"] = highest - lowest + 1 - turns
            done.append(found | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema)

    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema(
        [("key", _arrow_type(rows).field("key").type), *[(n, pa.int64()) for n in numbers], ("audit", pa.string()), ("repaired_sha256", pa.string())]
    )
    columns = placed.select("key", "timed", "time", "role", "text", "repeated", "slice", "costs")
    result = _in_order(columns, ["timed", "time", "role", "text"]).mapInArrow(
        repair, f"key {dict(messages.dtypes)[key]}, {', '.join(f'{n} long' for n in numbers)}, audit string, repaired_sha256 string"
    )
    if all_keys is not None:
        names = all_keys.select(all_keys[key].alias("name")).distinct()
        result = names.join(result, names["name"].eqNullSafe(result["key"]), "left").select(
            F.col("name").alias("key"), *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers],
            F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    return result.withColumnRenamed("key", key)
