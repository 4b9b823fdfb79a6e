"""Repairs the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, ending with the assistant; it may also be empty. Blank and repeated
turns have to go. Others may be kept, given another role or deleted, and empty turns
may be inserted. Turns that break off before the end of a sentence cost extra.

What an edit costs depends only on each turn's role and fault, so a conversation is
reduced to a signature with a letter per turn, and equal signatures are solved once.
Signatures are sorted by their ends. Those with a common end then share its nodes: for
each node, and each state of the grammar in which a conversation may reach it, the cost
to go and the best next edit are computed once, from the end backwards. A task holds
only the nodes of the signature at hand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinmart.llm.text import SPACES
from clinmart.sources.sinks import store_layer

DELETE_COST, ROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
SOLVED_ROWS = 1000
#: Signature letter of a turn that has to go. Others have the initial of their role, in upper case if truncated.
GONE, OTHER_ROLE = "x", "o"
ROLES = {"u": "user", "a": "assistant"}

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after each role that the grammar allows next.
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The role that an edit can bring about in each state.
WANTED = ["u", "u", "a", "u"]


class Step(NamedTuple):
    """The best edit in one state: its cost with all that follow, its initial and the state after it."""

    cost: int
    edit: str
    state: int


def _with_inserts(node: list[Step]) -> list[Step]:
    best = node
    for _ in NEXT:  # no cheapest repair inserts more turns in a row than there are states
        after = [NEXT[s][WANTED[s]] for s in range(len(NEXT))]
        best = [min(node[s], Step(INSERT_COST + best[t].cost, "I", t)) for s, t in enumerate(after)]
    return best


# An end that the grammar doesn't allow costs more than the inserts that mend it.
END = _with_inserts([Step(0, "", START), Step(99, "", SYSTEM), Step(99, "", USER), Step(0, "", ASSISTANT)])


def _node(letter: str, after: list[Step]) -> list[Step]:
    """The best edits for a turn and what follows it, by state; equal costs go to the first initial."""
    node = []
    for state, allowed in enumerate(NEXT):
        steps = [Step(DELETE_COST + after[state].cost, "D", state)]
        if letter != GONE:
            extra, role, wanted = TRUNCATED_COST * letter.isupper(), letter.lower(), allowed[WANTED[state]]
            steps.append(Step(ROLE_COST + extra + after[wanted].cost, "R", wanted))
            if role in allowed:
                steps.append(Step(extra + after[allowed[role]].cost, "K", allowed[role]))
        node.append(min(steps))
    return _with_inserts(node)


def cheapest_edits(signatures: Iterable[str]) -> Iterator[tuple[str, int, str, list[int], list[str | None]]]:
    """Each signature with its cost, edit initials, and the turn (-1: inserted) and new role (None: its own) of all repaired turns.

    Signatures that follow each other share the nodes of their common end.
    """
    nodes, last = [END], ""
    for signature in signatures:
        ends = signature[::-1]
        shared = next((i for i, (a, b) in enumerate(zip(ends, last)) if a != b), min(len(ends), len(last)))
        del nodes[shared + 1 :]
        for letter in ends[shared:]:
            nodes.append(_node(letter, nodes[-1]))
        last = ends
        edits, turns, roles, state, left = [], [], [], START, len(ends)
        while step := nodes[left][state].edit:
            if step != "D":
                turns.append(-1 if step == "I" else len(ends) - left)
                roles.append(None if step == "K" else ROLES[WANTED[state]])
            edits.append(step)
            state = nodes[left][state].state
            left -= step != "I"
        yield signature, nodes[-1][START].cost, "".join(edits), turns, roles


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.string())]
    names = ["signature", "cost", "audit", "turns", "roles"]
    for rows in batched(cheapest_edits(s for batch in batches for s in batch.column(0).to_pylist()), SOLVED_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def with_faults(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, signature and its rows in order, with the first fault of each.

    Turns of one number are put in order by role and text, and missing numbers come first.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    trimmed = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = (
        F.when(trimmed == "", "blank").when(F.col("nth") > 1, "duplicate")
        .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated")
    )
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    rows = rows.withColumn("nth", F.row_number().over(earlier)).withColumn("fault", fault)
    initial = lambda r: F.when(F.substring(r["role"], 1, 1).isin("s", "u", "a"), F.substring(r["role"], 1, 1)).otherwise(OTHER_ROLE)
    letter = lambda r: (
        F.when(r["fault"].isin("blank", "duplicate"), GONE).when(r["fault"] == "truncated", F.upper(initial(r))).otherwise(initial(r))
    )
    return (
        rows.groupBy("conv_id")
        .agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
            F.sort_array(F.collect_list(F.struct("turn", "role", "text", "nth", "fault"))).alias("rows"),
        )
        .withColumn("signature", F.array_join(F.transform("rows", letter), ""))
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of turns (conv_id, turn, role, text), and its cheapest repair.

    gaps counts missing turn numbers; blank, duplicate and truncated count turns by
    their first fault; illegal counts neighbours whose roles may not follow each other.
    audit has the initial of each edit (Keep, Rerole, Delete, Insert), the first in
    order among equally cheap ones, and repaired the role and text of each turn after
    it. A missing role or text is empty; rows without a conv_id are one conversation.
    A conversation is put together in one task, as a document would be.
    """
    found = store_layer(with_faults(turns))
    ends = found.select("signature").distinct().withColumn("ends", F.reverse("signature"))
    sorted_by_end = ends.repartitionByRange("ends").sortWithinPartitions("ends").select("signature")
    solved = sorted_by_end.mapInArrow(_solve, "signature string, cost long, audit string, turns array<int>, roles array<string>")
    initials = F.transform("rows", lambda r: F.substring(r["role"], 1, 1))
    pairs = F.transform(F.slice(initials, 2, F.greatest(F.size("rows") - 1, F.lit(0))), lambda r, i: F.concat(F.get(initials, i), r))
    count = lambda fault: F.size(F.filter("rows", lambda r: r["fault"] == fault)).cast("long").alias(fault)
    turn = lambda at, i: F.struct(
        F.coalesce(F.get("roles", i), F.get("rows", at)["role"]).alias("role"),
        F.coalesce(F.get("rows", at)["text"], F.lit("")).alias("text"),
    )
    return found.join(solved, "signature").select(
        "conv_id", "gaps", count("blank"), count("duplicate"), count("truncated"),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "cost", "audit", F.transform("turns", turn).alias("repaired"),
    )


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair of every conversation named in conversations (conv_id), with a digest of its turns.

    A conversation without turns has nothing to repair.
    """
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    repaired = repair_conversations(turns).withColumn("lines", lines).withColumnRenamed("conv_id", "_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        conversations.select("conv_id").distinct()
        .join(repaired, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
        .select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                F.sha2(F.coalesce("lines", F.lit("")), 256).alias("repaired_sha256"))
    )
