"""Turn reply trees into training conversations.

Messages point at the message they answer. Every message learns its distance
and summed score to the root by pointer doubling: after k self-joins it knows
its 2^k-th ancestor, so a thread of n messages takes log2(n) joins. Branches
(root-to-leaf paths) are ranked by mean score and the best ones of each tree
are unrolled, again by doubling, and written with turn markers.

Control strings inside texts and roles are broken up with a backslash, which
`unescape` takes out again, so a text can never forge or end a turn.

Null texts and roles count as empty, null scores as 0. Messages whose tree_id is
null form one tree, with a null tree_id in the result. A message whose parent is
missing starts a tree of its own branch. Messages on a cycle have no root and are left out.
Repeated rows of a message id count once, with the smallest role and text.
Ties between branches go to the longer branch, then to the smaller leaf id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.llm.common import stored
from daylake.session import read_table

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat templates and tokenizers give a meaning of their own.
CONTROL_STRINGS = [TURN_START, ROLE_END, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                   "<<SYS>>", "<</SYS>>"]


def _quoted(text: str) -> str:
    return "\\Q" + text + "\\E"


def escape(text: Column) -> Column:
    """Double each backslash and put one after the first character of each control string."""
    found = "(?=" + "|".join(_quoted(c) for c in CONTROL_STRINGS) + ")(.)"
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(found), F.lit("$1\\\\"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"\\(\\?)"), F.lit("$1"))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Ancestor tables by distance 1, 2, 4, ..., and every rooted message with its path's length and score.

    nodes: tree_id, id, up (null at a root), score.
    """
    level = stored(nodes.select("tree_id", "id", "up", F.lit(1).cast("long").alias("length"), "score"), "reply-levels")
    levels, open_before = [], None
    while True:
        n_open = level.where("up IS NOT NULL").count()
        if n_open == 0 or n_open == open_before:  # all at a root, or only cycles left
            return levels, level.where("up IS NULL")
        levels.append(level.where("up IS NOT NULL").select("tree_id", "id", "up"))
        above = level.select("tree_id", F.col("id").alias("up"), F.col("up").alias("up2"),
                             F.col("length").alias("length2"), F.col("score").alias("score2"))
        level = stored(
            level.join(above, ["tree_id", "up"], "left")
            .select("tree_id", "id", F.col("up2").alias("up"),
                    (F.col("length") + F.coalesce("length2", F.lit(0))).alias("length"),
                    (F.col("score") + F.coalesce("score2", F.lit(0.0))).alias("score")), "reply-levels")
        open_before = n_open


def best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Messages of the best `per_tree` branches of each tree.

    messages: tree_id, message_id, parent_id, score. Returns tree_id, branch
    (from 1), branch_score, message_id and position (from 0 at the root).
    """
    messages = messages.withColumn("tree_id", F.struct("tree_id"))  # unlike a bare null, a struct of null joins with its like
    m = (messages.groupBy("tree_id", F.col("message_id").alias("id"))
         .agg(F.min("parent_id").alias("parent"), F.max(F.coalesce("score", F.lit(0.0))).alias("score")))
    m = stored(m, "reply-messages")
    known = m.select("tree_id", F.col("id").alias("parent"), F.col("id").alias("up"))
    levels, rooted = _climb(m.join(known, ["tree_id", "parent"], "left").select("tree_id", "id", "up", "score"))
    answered = m.where("parent IS NOT NULL").select("tree_id", F.col("parent").alias("id")).distinct()
    rank = Window.partitionBy("tree_id").orderBy(F.desc("branch_score"), F.desc("length"), "id")
    path = (rooted.join(answered, ["tree_id", "id"], "left_anti")
            .withColumn("branch_score", F.col("score") / F.col("length"))
            .withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= per_tree)
            .select("tree_id", "branch", "branch_score", "id", (F.col("length") - 1).alias("position")))
    for k in reversed(range(len(levels))):
        higher = (path.join(levels[k], ["tree_id", "id"])
                  .select("tree_id", "branch", "branch_score", F.col("up").alias("id"),
                          (F.col("position") - 2 ** k).alias("position")))
        path = stored(path.unionByName(higher), "reply-paths")
    return path.withColumn("tree_id", F.col("tree_id.tree_id")).withColumnRenamed("id", "message_id")


def format_conversations(messages: DataFrame, per_tree: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One formatted conversation per chosen branch.

    messages: tree_id, message_id, parent_id, role, text, score; other columns
    are ignored. Returns tree_id, branch, branch_score and `segments`, an array
    of (text, in_loss): the conversation is their texts in a row, and the loss
    covers the segments with in_loss, which hold the texts of `trained_role`.
    """
    messages = messages.withColumn("tree_id", F.struct("tree_id"))
    texts = (messages.groupBy("tree_id", "message_id")
             .agg(F.min(F.struct(F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))).alias("m")))
    turns = best_branches(messages.select("tree_id", "message_id", "parent_id", "score"), per_tree).join(
        texts, ["tree_id", "message_id"])
    trained = F.col("m.role") == trained_role
    turn = F.array(
        F.struct(F.concat(F.lit(TURN_START), escape(F.col("m.role")), F.lit(ROLE_END)).alias("text"),
                 F.lit(False).alias("in_loss")),
        F.struct(escape(F.col("m.text")).alias("text"), trained.alias("in_loss")),
        F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("in_loss")))
    whole = (turns.groupBy("tree_id", "branch")
             .agg(F.first("branch_score").alias("branch_score"),
                  F.sort_array(F.collect_list(F.struct("position", turn.alias("turn")))).alias("turns")))
    return whole.select("tree_id.tree_id", "branch", "branch_score",
                        F.flatten(F.transform("turns", lambda t: t["turn"])).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    pieces = F.split(formatted, _quoted(TURN_END))
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)  # what follows the last end mark is empty

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, ROLE_END, 1)
        return F.struct(
            unescape(F.substring(role, F.lit(len(TURN_START) + 1), F.length(role))).alias("role"),
            unescape(F.substring(piece, F.length(role) + len(ROLE_END) + 1, F.length(piece))).alias("text"))

    return F.transform(pieces, turn)


def conversation_messages(rows: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees with a single branch."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    nth = F.row_number().over(order).cast("long")
    return (rows.select(F.col("conv_id").alias("tree_id"), nth.alias("message_id"), "role", "text")
            .withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))
            .withColumn("score", F.lit(1.0)))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and report on what is read back from the output."""
    out = format_conversations(conversation_messages(conversations))
    out = out.select("tree_id", "segments", formatted_text(F.col("segments")).alias("formatted"))
    turns = out.select("*", read_turns(F.col("formatted")).alias("turns"),
                       unescape(formatted_text(F.filter("segments", lambda s: s["in_loss"]))).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
