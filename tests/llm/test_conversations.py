"""Conversation repair against a plain search over all edits.  The messages are made up."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from keywise.llm import conversations

STEPS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLE = {"u": "user", "a": "assistant"}


def expected(rows):
    """Result for one conversation's (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    faults, seen = [], set()
    for _, _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(at, state, inserted):
        found = []
        if at == len(rows):
            if state in ("", "a"):
                found.append((0, "", ()))
        else:
            role, text = rows[at][2:]
            cost, edits, lines = best(at + 1, state, 0)
            found.append((cost + 4, "D" + edits, lines))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 if faults[at] else 0
                for letter, price, name in [("K", 0, role), ("R", 3, "user"), ("R", 3, "assistant")]:
                    if name[:1] in STEPS[state]:
                        cost, edits, lines = best(at + 1, name[:1], 0)
                        found.append((cost + price + extra, letter + edits, (f"{name}:{text}", *lines)))
        if inserted < 3:
            for new in set(STEPS[state]) & set(ROLE):
                cost, edits, lines = best(at, new, inserted + 1)
                found.append((cost + 3, "I" + edits, (f"{ROLE[new]}:", *lines)))
        return min(found, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = [t for known, t, _, _ in rows if known]
    initials = [r[2][:1] for r in rows]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def messages():
    rng = random.Random(13)
    rows = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 5, 9, 14])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((conv if conv else None, rng.choice([turn, turn, turn, turn + 1, None]), role, rng.choice(["Yes.", "No!", "cut off", "", " \n", None, "été?\n"])))
    return rows


@pytest.mark.parametrize("longest", [4096, 3])
def test_cheapest_repair_matches_a_full_search(spark, messages, monkeypatch, longest):
    """With slices of three messages, most conversations are chained over several tasks."""
    monkeypatch.setattr(conversations, "_SLICE", longest)
    df = spark.createDataFrame([(*m, "k", 1) for m in messages], "conv_id long, turn long, role string, text string, key string, slice int").repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_conversations(df).collect()}
    groups = {}
    for conv, *message in messages:
        groups.setdefault(conv, []).append(message)
    assert got == {conv: expected(rows) for conv, rows in groups.items()}


def test_conversations_without_messages(spark):
    schema = "conv_id long, turn long, role string, text string"
    keys = spark.createDataFrame([(5,), (5,), (None,)], "conv_id long")
    got = conversations.repair_conversations(spark.createDataFrame([], schema), all_keys=keys).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted([(c, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()) for c in (5, None)], key=str)
    assert conversations.repair_conversations(spark.createDataFrame([], schema)).collect() == []
