"""Formatting of reply trees as training conversations.

Messages point at the message that they answer. Self-joins enumerate the path
from the root to every leaf, doubling the distance covered in each round; a
path's score is the mean score of its messages, the best paths of each tree are
chosen, and each becomes one text in which markers frame every turn. Control
strings inside the messages are escaped, so that the text reads back exactly, and
the spans of the assistant's words are listed as the loss mask.

Until the last step only ids are joined, and a path's rows are put in order by
its own leaf, so a tree with very many branches is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinmart.sources.sinks import materialize

TURN, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"

# What follows "<" or "[" in the control strings of common chat templates.
_REST = r"(?:\|[A-Za-z0-9_]+\|>|/?s>|/?(?:bos|eos|pad|unk)>|</?SYS>>|/?INST\])"
_CONTROL = rf"([<\[])(?=\\*{_REST})"
_ESCAPED = rf"([<\[])\\(?=\\*{_REST})"


def escape(text: Column) -> Column:
    """Puts a backslash after the first character of each control string."""
    return F.regexp_replace(text, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")


def root_paths(links: DataFrame) -> DataFrame:
    """(leaf, message_id, distance) for all messages between each leaf and its root.

    links has message_id, unique and not NULL, and parent_id, NULL for roots.
    Messages that answer each other in a circle have no root and no path.
    """
    jumps = [materialize(links.where("parent_id IS NOT NULL").select("message_id", F.col("parent_id").alias("up")))]
    left = jumps[0].count()
    while left:
        last = jumps[-1]
        longer = materialize(
            last.alias("a").join(last.alias("b"), F.col("a.up") == F.col("b.message_id"))
            .select("a.message_id", "b.up")
        )
        before, left = left, longer.count()
        if left == before:  # a path from a root has messages at every distance: these go in circles
            links = links.join(longer, "message_id", "left_anti")
            break
        jumps.append(longer)
    answered = links.select(F.col("parent_id").alias("message_id"))
    leaves = links.join(answered, "message_id", "left_anti")
    paths = leaves.select(F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("distance"))
    for i, jump in enumerate(jumps):
        further = paths.join(jump, "message_id").select("leaf", F.col("up").alias("message_id"), F.col("distance") + 2**i)
        paths = materialize(paths.union(further))
    return paths


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best branches of each tree: tree_id, leaf, rank, n_turns, text and loss_spans.

    messages has tree_id, message_id, parent_id, role, text and score. A missing
    role or text is empty, a missing score 0. Of rows that repeat a message_id the
    first by value stays, and rows without one are left out. An answer to a
    message that isn't there starts a path of its own. loss_spans holds start and
    length in characters of each text written by the assistant. Ties in score go
    to the smaller leaf.
    """
    one = Window.partitionBy("message_id").orderBy("tree_id", "parent_id", "role", "text", "score")
    unique = (
        messages.select("tree_id", "message_id", "parent_id", "role", "text", "score")
        .where("message_id IS NOT NULL")
        .withColumn("_n", F.row_number().over(one)).where("_n = 1").drop("_n")
    )
    present = unique.select(F.col("message_id").alias("parent_id"), F.lit(True).alias("_there"))
    # First messages have nothing to join; as one key they would all meet in one task.
    first = unique.where("parent_id IS NULL").select("message_id", "parent_id")
    links = (
        unique.where("parent_id IS NOT NULL").select("message_id", "parent_id").join(present, "parent_id", "left")
        .select("message_id", F.when(F.col("_there"), F.col("parent_id")).alias("parent_id"))
        .unionByName(first)
    )
    paths = root_paths(materialize(links))
    rank = Window.partitionBy("tree_id").orderBy(F.desc("_score"), "leaf")
    chosen = (
        paths.join(unique.select("message_id", "score"), "message_id")
        .groupBy("leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("_score"))
        .join(unique.select(F.col("message_id").alias("leaf"), "tree_id"), "leaf")
        .withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= branches)
        .select("leaf", "tree_id", "rank")
    )
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(TURN), _escape_role(role), F.lit("\n"))
    so_far = Window.partitionBy("leaf").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        paths.join(chosen, "leaf")
        .join(unique.select("message_id", "role", "text"), "message_id")
        .select("tree_id", "leaf", "rank", "distance", head.alias("_head"), escape(text).alias("_body"),
                (role == LEARNED_ROLE).alias("_learned"))
        .withColumn("_turn", F.concat("_head", "_body", F.lit(END)))
        .withColumn("_start", F.coalesce(F.sum(F.length("_turn")).over(so_far), F.lit(0)) + F.length("_head"))
    )
    span = F.when(F.col("_learned"), F.struct(F.col("_start").alias("start"), F.length("_body").cast("long").alias("length")))
    in_order = F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("at"), "_turn")))
    return turns.groupBy("tree_id", "leaf", "rank").agg(
        F.count("*").alias("n_turns"),
        in_order.alias("_turns"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    ).select(
        "tree_id", "leaf", "rank", "n_turns",
        F.array_join(F.transform("_turns", lambda t: t["_turn"]), "").alias("text"), "loss_spans",
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(_unescape_role(role).alias("role"), unescape(body).alias("text"))

    pieces = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def learned_texts(text: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(text, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def chains(rows: DataFrame) -> DataFrame:
    """Messages of flat conversations (conv_id, turn, role, text), each answering the turn before.

    Equal turn numbers are put in order by role and text, missing ones come first;
    rows without a conv_id are one conversation.
    """
    place = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    tree = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    return rows.withColumn("_at", F.row_number().over(place)).select(
        F.col("conv_id").alias("tree_id"),
        F.concat_ws(":", tree, F.col("_at")).alias("message_id"),
        F.when(F.col("_at") > 1, F.concat_ws(":", tree, F.col("_at") - 1)).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats flat conversations and returns counts and digests of what reads back from each."""
    formatted = format_trees(chains(rows))
    learned = F.array_join(F.col("_learned"), "")
    turns = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumn("_turns", read_turns(F.col("text")))
        .withColumn("_learned", learned_texts(F.col("text"), F.col("loss_spans")))
        .select(
            F.col("tree_id").alias("conv_id"),
            F.size("_turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length(learned).cast("long").alias("loss_chars"),
            F.sha2(learned, 256).alias("loss_sha256"),
            F.length("text").cast("long").alias("formatted_chars"),
        )
    )
