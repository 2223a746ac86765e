"""Conversations written out from trees of replies.

Messages that answer the same one form branches.  Every message looks up its
ancestors by repeated self-joins, each of which doubles the distance, so the
number of joins grows with the logarithm of the longest thread.  Leaves are
ranked by the score of their whole branch, and each chosen branch becomes one
formatted conversation with a loss mask over the assistant's texts.

Only DataFrame operations and built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.tables import stored

# The template: START role NEWLINE text END for every turn.
START = "<|turn|>"
END = "<|end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """A text that cannot be taken for control strings; NULL becomes empty."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def transcript_tree(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Messages of linear transcripts, each one replying to the turn before.

    Rows with the same turn number follow each other by role and text, rows
    without a number come last.  Every message scores 0.
    """
    order = Window.partitionBy("conversation").orderBy(F.asc_nulls_last("turn"), "role", "text")
    named = rows.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    numbered = named.withColumn("message", F.row_number().over(order).cast("long"))
    parent = F.when(F.col("message") > 1, F.col("message") - 1)
    return numbered.select("conversation", "message", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Rows ``conversation``, ``branch``, ``message`` and ``depth`` of the best paths.

    ``messages`` has ``conversation``, ``message``, ``parent`` and ``score``.  A
    branch leads from a root to a leaf and scores the mean over its messages, a
    NULL counting as 0; ties go to the smaller leaf.  A message whose parent is
    missing is a root.  Messages on a circle of replies belong to no branch.
    """
    key = ["conversation", "message"]
    nodes = messages.select(*key, "parent", F.coalesce("score", F.lit(0.0)).alias("score")).dropDuplicates(key)
    known = nodes.select(F.col("conversation").alias("c"), F.col("message").alias("m"))
    present = F.col("conversation").eqNullSafe(F.col("c")) & (F.col("parent") == F.col("m"))
    # Per message: the ancestor ``above`` it at a distance of 1, 2, 4 ... messages,
    # and how many messages with what total score lie on the way.
    jumps = [
        stored(
            nodes.join(known, present, "left").select(*key, F.col("m").alias("above"), "score", F.lit(1).alias("length")),
            "reply-jumps",
        )
    ]
    limit = 2 * jumps[0].count()
    while 2 ** len(jumps) <= limit and jumps[-1].where("above is not null").head(1):
        far = jumps[-1]
        next_ = far.select(
            F.col("conversation").alias("c"), F.col("message").alias("m"), F.col("above").alias("higher"),
            F.col("score").alias("more"), F.col("length").alias("further"),
        )
        met = far["conversation"].eqNullSafe(next_["c"]) & (far["above"] == next_["m"])
        jumps.append(
            stored(
                far.join(next_, met, "left").select(
                    *key,
                    F.col("higher").alias("above"),
                    (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
                    (F.col("length") + F.coalesce("further", F.lit(0))).alias("length"),
                ),
                "reply-jumps",
            )
        )
    parents = jumps[0].where("above is not null").select(F.col("conversation").alias("c"), F.col("above").alias("m")).distinct()
    answered = F.col("conversation").eqNullSafe(F.col("c")) & (F.col("message") == F.col("m"))
    leaves = jumps[-1].where("above is null").join(parents, answered, "left_anti")
    rank = Window.partitionBy("conversation").orderBy(F.desc(F.col("score") / F.col("length")), "message")
    path = leaves.withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= branches).select(
        "conversation", "branch", "message", F.col("length").alias("depth")
    )
    # From the leaf, the longest jumps first, every ancestor is met exactly once.
    for level in range(len(jumps) - 1, -1, -1):
        jump = jumps[level].where("above is not null").select(
            F.col("conversation").alias("c"), F.col("message").alias("m"), "above"
        )
        higher = path.join(jump, answered).select(
            "conversation", "branch", F.col("above").alias("message"), (F.col("depth") - 2**level).alias("depth")
        )
        path = stored(path.unionByName(higher), "reply-paths")
    return path


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen branch: ``conversation``, ``branch``, ``formatted``, ``loss``.

    ``messages`` also has ``role`` and ``text``.  ``loss`` lists the stretches of
    ``formatted`` to learn from, as ``start`` (from 1) and ``length`` in
    characters: the escaped text of every assistant turn.  A NULL role or text
    is empty.
    """
    path = best_branches(messages, branches)
    spoken = messages.select(
        F.col("conversation").alias("c"), F.col("message").alias("m"), "role", "text"
    ).dropDuplicates(["c", "m"])
    match = F.col("conversation").eqNullSafe(F.col("c")) & (F.col("message") == F.col("m"))
    # A line end would close the role early.
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    turns = path.join(spoken, match).select(
        "conversation", "branch", "depth", "role", head.alias("head"), escape(F.col("text")).alias("body")
    )
    order = Window.partitionBy("conversation", "branch").orderBy("depth")
    turn = F.concat("head", "body", F.lit(END))
    start = F.sum(F.length(turn)).over(order) - F.length("body") - len(END) + 1
    learned = F.when(F.col("role") == LEARNED_ROLE, F.struct(start.alias("start"), F.length("body").alias("length")))
    placed = turns.select("conversation", "branch", "depth", turn.alias("turn"), learned.alias("learned"))
    listed = F.array_sort(F.collect_list(F.struct("depth", "turn", "learned")))
    return placed.groupBy("conversation", "branch").agg(listed.alias("turns")).select(
        "conversation",
        "branch",
        F.array_join(F.col("turns").turn, "").alias("formatted"),
        F.array_compact(F.col("turns").learned).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda part: part != "")
    role = r"(?s)^<\|turn\|>((?:[^\\\n]|\\.)*+)\n"
    return F.transform(
        parts,
        lambda part: F.struct(
            unescape(F.regexp_extract(part, role, 1)).alias("role"),
            unescape(F.regexp_replace(part, role, "")).alias("text"),
        ),
    )


def read_learned(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss, lambda part: unescape(F.substring(formatted, part.start, part.length)))
