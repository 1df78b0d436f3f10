"""Turn reply trees into training conversations.

Messages know the message that they answer.  Self-joins that double the distance
they span lead every message to its root, give each leaf the score of its
branch, and enumerate the messages of the best branches.  Each chosen branch
becomes one conversation in a marked-up format that can be read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etoile.session import reliable_checkpoint

TURN, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Text in which no control string occurs: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The inverse of escaped."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations by turn as reply trees in which each row answers the one before.

    Rows are ordered by ``turn``, NULL last, then by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    rows = conversations.select("conv_id", F.row_number().over(order).cast("long").alias("message_id"), "role", "text")
    return rows.select("conv_id", "message_id", (F.col("message_id") - 1).alias("parent_id"), F.lit(0.0).alias("score"), "role", "text")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of the ``branches`` root-to-leaf paths with the highest mean score.

    Takes ``conv_id``, ``message_id``, ``parent_id`` and ``score`` and returns
    ``conv_id``, ``branch`` (rank from 1), ``place`` (from 0 at the root) and
    ``message_id``.  Ties go to the smaller leaf id.  A message without a parent
    in its conversation is a root; a NULL score counts as 0.  Messages in a
    circle of replies have no root and are left out.
    """
    nodes = messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    nodes = nodes.dropDuplicates(["conv_id", "message_id"])
    parents = nodes.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("found"))
    step = nodes.join(parents, ["conv_id", "parent_id"], "left")
    # up: the message reached; score and depth: sum and number of the messages passed.
    step = step.select("conv_id", "message_id", F.when(F.col("found"), F.col("parent_id")).alias("up"), "score", F.lit(1).alias("depth"))
    step = reliable_checkpoint(step)
    most, span, jumps = step.count(), 1, []
    while span <= most and not (ahead := step.filter("up is not null")).isEmpty():
        jumps.append(ahead.select("conv_id", "message_id", "up"))
        above = step.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("depth").alias("further"))
        step = step.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "message_id", F.col("next").alias("up"),
            (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
            (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"),
        )
        step, span = reliable_checkpoint(step), span * 2
    answered = nodes.select("conv_id", F.col("parent_id").alias("message_id"))
    leaves = step.filter("up is null").join(answered, ["conv_id", "message_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc(F.col("score") / F.col("depth")), "message_id"))
    chosen = leaves.withColumn("branch", rank).filter(F.col("branch") <= branches)
    paths = chosen.select("conv_id", "branch", "message_id", (F.col("depth") - 1).alias("place"))
    for power, jump in enumerate(jumps):
        # Each message so far also brings the one 2**power above it.
        both = F.array(F.struct("message_id", "place"), F.struct(F.col("up").alias("message_id"), (F.col("place") - 2**power).alias("place")))
        paths = paths.join(jump, ["conv_id", "message_id"], "left").select("conv_id", "branch", F.explode(both).alias("at"))
        paths = paths.filter("at.message_id is not null").select("conv_id", "branch", "at.message_id", "at.place")
    return paths


def formatted_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best branches as training texts.

    Takes the columns of best_branches, ``role`` and ``text``.  Returns
    ``conv_id``, ``branch``, ``formatted`` and ``loss_spans``: start (from 1) and
    length in code points of each assistant text, escaped as it stands there.
    NULL roles and texts count as empty.
    """
    paths = best_branches(messages, branches)
    own = messages.select("conv_id", "message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    own = own.dropDuplicates(["conv_id", "message_id"])
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(SEPARATOR))
    body = escaped(F.col("text"))
    turn = F.struct("place", F.concat(head, body, F.lit(END)).alias("turn"), F.length(head).alias("head"), F.length(body).alias("body"), (F.col("role") == "assistant").alias("learned"))
    grouped = paths.join(own, ["conv_id", "message_id"]).groupBy("conv_id", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # Running ends of the turns give each text its place in the whole.
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate(
        "turns",
        start,
        lambda so_far, t: F.struct(
            (so_far["end"] + F.length(t["turn"])).alias("end"),
            F.when(t["learned"], F.concat(so_far["spans"], F.array(F.struct((so_far["end"] + t["head"] + 1).alias("start"), t["body"].alias("length")))))
            .otherwise(so_far["spans"])
            .alias("spans"),
        ),
    )
    return grouped.select("conv_id", "branch", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), spans["spans"].alias("loss_spans"))


def parsed_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation, as an array of structs."""
    pieces = F.filter(F.split(formatted, reduce(lambda s, c: s.replace(c, "\\" + c), "|", END), -1), lambda p: p != "")

    def turn(piece: Column) -> Column:
        parts = F.split(F.substring(piece, len(TURN) + 1, 2**31 - 1), SEPARATOR.replace("|", "\\|"), -1)
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their formatted texts and loss spans.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text,
    newline per turn), ``loss_chars`` and ``loss_sha256`` (the learned texts,
    one after the other) and ``formatted_chars``.
    """
    turns = parsed_turns(F.col("formatted"))
    learned = F.transform("loss_spans", lambda s: unescaped(F.substr(F.col("formatted"), s["start"], s["length"])))
    read = formatted.select("conv_id", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
