"""Repairs equal those of a search over all edit sequences; parts of long conversations fit together."""

import hashlib
import heapq
import random
import re

import pytest

from cartwheel.llm import conversation_repair
from cartwheel.llm.conversation_repair import conversation_digests, repaired

SPACE = " \t\n\x0b\f\r"


def by_search(rows):
    """Cheapest edits of one conversation, found best first: the least (cost, audit) that reaches a legal end."""
    rows = sorted(((r[1] is not None, r[1] or 0), " " if r[2] is None else r[2], " " if r[3] is None else r[3]) for r in rows)
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.strip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", "")], set()
    while True:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (i, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", i, roles + role[0], lines + f"\n{role}:"))
        if i < len(rows):
            _, own, text = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, roles, lines))
            if faults[i] in ("", "truncated"):
                extra = 3 if faults[i] else 0
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, roles + (own[:1] or "?"), lines + f"\n{own}:{text}"))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", i + 1, roles + role[0], lines + f"\n{role}:{text}"))
    turns = {r[0][1] for r in rows if r[0][0]}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(lines[1:].encode()).hexdigest())


def made_up_rows(conversations: int, most: int, seed: int):
    """Chat turns made up for the test, with every kind of fault."""
    pick = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "Why?", "No", "so. ", "", " \n", None, "tell me", "é!\n", "x" * 50 + "."]
    for conv in range(conversations):
        for turn in range(pick.randrange(1, most)):
            row = (conv, pick.choice([turn, turn, turn, turn + 2, None]), pick.choice(roles),
                   pick.choice(texts) if pick.random() < 0.5 else f"Turn {turn}{pick.choice('..!x')}")
            yield from [row] * pick.choice([1, 1, 1, 2])


def digests(spark, rows):
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, place int")
    return {r[0]: tuple(r)[1:] for r in conversation_digests(repaired(frame)).collect()}


@pytest.mark.parametrize("part_turns", [4096, 3])
def test_repairs_equal_a_search(spark, monkeypatch, part_turns):
    monkeypatch.setattr(conversation_repair, "PART_TURNS", part_turns)
    rows = [*made_up_rows(150, 12, 1), *made_up_rows(1, 200, 2), (None, 1, "user", "Hello."), (None, 4, "user", "Bye.")]
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    got = digests(spark, rows)
    assert got.keys() == groups.keys()
    for conv, found in groups.items():
        assert got[conv] == by_search(found), (conv, found)


def test_empty_table(spark):
    assert digests(spark, []) == {}
