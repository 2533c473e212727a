"""Conversation repair against a plain search over every edit, on made-up chat turns."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from floodlens.llm import conversation_repair as repair

STEP = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def expected_repair(rows):
    """gaps, blank, duplicate, truncated, illegal, cost, audit and checksum of one conversation's (turn, role, text) rows."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        solid = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, state, inserts=0):
        options = []
        if i == len(rows) and state in ("", "a"):
            options.append((0, "", ()))
        if inserts < 3:
            for role in "ua":
                if (state, role) in STEP:
                    cost, edits, out = best(i, STEP[state, role], inserts + 1)
                    options.append((cost + 2, "I" + edits, (NAMES[role] + ":", *out)))
        if i < len(rows):
            cost, edits, out = best(i + 1, state)
            options.append((cost + 3, "D" + edits, out))
            if faults[i] in ("", "truncated"):
                for letter, role, price in [("K", rows[i][1], 0), ("R", "user", 2), ("R", "assistant", 2)]:
                    if (state, role[:1]) in STEP:
                        cost, edits, out = best(i + 1, STEP[state, role[:1]])
                        options.append((cost + price + bool(faults[i]), letter + edits, (f"{role}:{rows[i][2]}", *out)))
        return min(options, default=(10**9, "", ()))

    turns = {turn for turn, _, _ in rows if turn is not None}
    letters = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
    cost, edits, out = best(0, "")
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return (gaps, *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest)


@pytest.mark.parametrize("block", [256, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK_MESSAGES", block)
    draw = random.Random(7)
    texts = ["Yes.", "No!", "Why? \n", "cut off", "", " \t", None, "x" * 70 + ".", "x" * 70 + "a.", "é?"]
    rows = []
    for conv in [*range(60), None]:
        for turn in range(draw.randint(1, 14)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows += [(conv, draw.choice([turn, turn, turn + 1, None]), role, draw.choice(texts), "extra", "k")] * draw.choice([1, 1, 1, 3])
    rows += [(1000, k, "user" if k % 2 else "assistant", f"Line {k}.", "", "") for k in range(700)]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string, head string")
    found = repair.diagnose_conversations(frame).cache()
    digests = {row.conv_id: row.repaired_sha256 for row in repair.transcript_digests(repair.repaired_messages(frame, found)).collect()}
    got = {row.conv_id: (*row[1:], digests.get(row.conv_id, hashlib.sha256(b"").hexdigest())) for row in found.collect()}
    for conv in {row[0] for row in rows} - {1000}:
        assert got[conv] == expected_repair([row[1:4] for row in rows if row[0] == conv])
    assert got[1000][:7] == (0, 0, 0, 0, 0, 4, "I" + "K" * 700 + "I")
    assert len(got) == 62


def test_no_messages(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = repair.diagnose_conversations(none)
    assert found.count() == 0 and repair.repaired_messages(none, found).count() == 0


def test_many_copies_of_one_message(spark):
    rows = spark.range(20_000).selectExpr("1L as conv_id", "5L as turn", "'user' as role", "'Hello there.' as text")
    row = repair.diagnose_conversations(rows).first()
    assert (row.duplicate, row.illegal, row.cost) == (19_999, 19_999, 3 * 19_999 + 2)
    assert re.fullmatch("KD+I", row.audit) or re.fullmatch("D+KI", row.audit)
