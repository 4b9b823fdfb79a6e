"""Cheapest repairs against a search over all edits, and whole conversations by hand."""

import heapq
import random

from clinmart.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, rows string"


def cheapest(signature):
    """The first of the cheapest edits, found by trying edits in order of cost and name."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, role = heapq.heappop(heap)
        if at == len(signature) and role in ("", "a"):
            return cost, edits
        if (at, role) in seen:
            continue
        seen.add((at, role))
        steps = [(3, "I", at, r) for r in after[role] if r != "s"]
        if at < len(signature):
            letter = signature[at]
            extra = 3 * letter.isupper()
            steps.append((4, "D", at + 1, role))
            if letter != "x":
                steps += [(3 + extra, "R", at + 1, r) for r in after[role] if r != "s"]
                steps += [(extra, "K", at + 1, r) for r in after[role] if r == letter.lower()]
        for more, edit, place, r in steps:
            heapq.heappush(heap, (cost + more, edits + edit, place, r))


def test_edits_are_the_cheapest():
    rng = random.Random(1)
    signatures = ["", *{"".join(rng.choices("uuaasoxUASO", k=rng.randrange(9))) for _ in range(1500)}, "ua" * 5000]
    solved = list(turn_repair.cheapest_edits(sorted(signatures, key=lambda s: s[::-1])))
    assert len(solved) == len(signatures)
    for signature, cost, edits, turns, roles in solved:
        if len(signature) < 10:
            assert (cost, edits) == cheapest(signature)
            assert [t for t in turns if t >= 0] == [i for i, e in enumerate(edits.replace("I", "")) if e != "D"]
            assert len(roles) == len(turns)


def test_conversations_are_repaired(spark):
    # Made-up chat turns, damaged on purpose.
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes."),
        (2, 0, "system", "Be kind."), (2, 3, "assistant", "No"), (2, 3, "assistant", "No"), (2, 4, "user", " \n"),
        (3, None, None, None), (None, None, "tool", "Result!"), (None, 7, "user", "Why?"),
    ]
    turns = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)
    got = {r["conv_id"]: r for r in turn_repair.repair_conversations(turns).collect()}
    figures = lambda i: tuple(got[i][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    text = lambda i: [tuple(t) for t in got[i]["repaired"]]
    assert figures(1) == (0, 0, 0, 0, 0, 0, "KK") and text(1) == [("user", "Hi."), ("assistant", "Yes.")]
    assert figures(2) == (2, 1, 1, 1, 2, 14, "KIKDD")
    assert text(2) == [("system", "Be kind."), ("user", ""), ("assistant", "No")]
    assert figures(3) == (0, 1, 0, 0, 0, 4, "D") and text(3) == []
    assert figures(None) == (0, 0, 0, 0, 1, 6, "RR") and text(None) == [("user", "Result!"), ("assistant", "Why?")]


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_conversations(none).count() == 0
    [row] = turn_repair.repair_digests(none, spark.createDataFrame([(5,), (5,)], "conv_id long")).collect()
    assert tuple(row)[:8] == (5, 0, 0, 0, 0, 0, 0, "") and row["repaired_sha256"].startswith("e3b0c442")
