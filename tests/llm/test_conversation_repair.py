"""Conversation repair against a plain search.  All turns are made up for the test."""

import hashlib
import heapq
import random
import re

from verdant.llm import conversation_repair as repair

BLANK = " \t\n\x0b\x0c\r"


def _plain(rows):
    """Best-first search by (cost, edits) over one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        ink = text.rstrip(BLANK)
        faults.append("blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, closed = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, initials, made = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break
        key = at, initials[-1:]
        if key in closed:
            continue
        closed.add(key)
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[initials[-1:]]
        for role in ("user", "assistant"):
            if role[0] in allowed:
                heapq.heappush(queue, (cost + 2, audit + "I", at, initials + role[0], (*made, f"{role}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, initials, made))
            if faults[at] in ("", "truncated"):
                late = faults[at] == "truncated"
                if role[:1] and role[0] in allowed:
                    heapq.heappush(queue, (cost + late, audit + "K", at + 1, initials + role[0], (*made, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    if other[0] in allowed:
                        heapq.heappush(queue, (cost + 2 + late, audit + "R", at + 1, initials + other[0], (*made, f"{other}:{text}")))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(kind) for kind in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(made).encode()).hexdigest())


def _conversations():
    rng = random.Random(4)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Hello.", "Yes!", "No", "", None, " \t", "What?\n", "猫。", "Fine. \x0b"]
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 12)):
            text = rng.choice(texts) if rng.random() < 0.4 else f"Line {turn}" + rng.choice([".", ".", ""])
            rows.append((conv, rng.choice([turn, turn, turn, 2 * turn, None]), rng.choice(roles), text))
    rows += [(900, t, "tool", f"{t}.") for t in range(45)]
    rows += [(901, t, ("user", "assistant")[t % 2], f"{t}.") for t in range(60)]
    rows += [(902, 1, "user", "Same.")] * 50
    rows += [(903, t, rng.choice(roles), f"{t}" + rng.choice(".x")) for t in range(200)]
    rows += [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hi.")]
    return rows


def test_repairs_equal_a_plain_search(spark, monkeypatch):
    rows = _conversations()
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, at string")
    expected = {}
    for conv in {r[0] for r in rows}:
        expected[" " if conv is None else str(conv)] = _plain([r[1:] for r in rows if r[0] == conv])
    for bits in (12, 2):  # whole conversations, and chunks of four turns
        monkeypatch.setattr(repair, "CHUNK_BITS", bits)
        names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        found = {r["conv_id"]: tuple(r[n] for n in names) for r in repair.repair_report(df).collect()}
        assert found == expected


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(df).count() == 0
