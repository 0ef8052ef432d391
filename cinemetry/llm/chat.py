"""Reply trees as training conversations.

Every path from a tree's root to a leaf is a conversation.  Paths are found by
self-joins over links that double in length each round, ranked by score, and
formatted as one text with marked turns and a loss mask over the assistant's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetry.session import materialize

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text without control strings: one more backslash goes into every ``<|`` and ``<n|``."""
    return F.regexp_replace(text, r"<(\\*)(n?)\|", r"<$1\\$2|")


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\(n?)\|", "<$1$2|")


def escape_role(role: Column) -> Column:
    """A role on one line: a line feed becomes ``<n|``, which no escaped text holds."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<n|"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<n|"), F.lit("\n")))


def paths(messages: DataFrame) -> DataFrame:
    """Every message of every root-to-leaf path: tree, leaf, node, back.

    ``messages`` has tree, node and parent, with node unique in its tree.
    ``back`` counts the steps from the leaf.  A reply comes after what it
    answers, so a parent that is missing or not smaller than the node makes the node a root.
    """
    known = messages.select("tree", "node")
    links = materialize(messages.where("parent < node").select("tree", "node", F.col("parent").alias("up"))
                        .join(known.withColumnRenamed("node", "up"), ["tree", "up"], "left_semi")
                        .select("tree", "node", "up"))
    steps = [links]
    while not steps[-1].isEmpty():
        far = steps[-1].select("tree", F.col("node").alias("up"), F.col("up").alias("further"))
        steps.append(materialize(steps[-1].join(far, ["tree", "up"]).select("tree", "node", F.col("further").alias("up"))))
    found = known.join(links.select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("back"))
    for i in reversed(range(len(steps) - 1)):
        found = found.unionAll(found.join(steps[i], ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("back") + (1 << i)).alias("back")))
        found = materialize(found)
    return found


def conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Formatted conversations: tree, leaf, rank, score, text, loss.

    ``messages`` has tree, node, parent, role, text and score.  A path's score
    is the mean of its messages' scores, null counting as 0; ``rank`` orders
    the paths of a tree by it, ties by leaf, and ``branches`` keeps the first
    few.  Null roles and texts are empty.  ``loss`` lists the half-open ranges
    of code points that hold the assistant's texts.
    """
    turns = paths(messages).join(messages.select("tree", "node", "role", "text", "score"), ["tree", "node"])
    if branches is not None:
        scores = turns.groupBy("tree", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"))
        best = Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")
        chosen = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
        turns = turns.join(chosen.select("tree", "leaf"), ["tree", "leaf"], "left_semi")
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    turns = turns.select("tree", "leaf", "back", "score", (role == TRAINED_ROLE).alias("trained"),
                         F.concat(F.lit(START), escape_role(role), F.lit("\n")).alias("head"), text.alias("body"))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("back"))
    size = F.length("head") + F.length("body") + len(END) + 1
    turns = turns.withColumn("start", F.sum(size).over(before) - F.length("body") - len(END) - 1)
    span = F.struct(F.col("start"), (F.col("start") + F.length("body")).alias("end"))
    whole = turns.groupBy("tree", "leaf").agg(
        F.avg(F.coalesce("score", F.lit(0.0))).alias("score"),
        F.array_sort(F.collect_list(F.struct("start", F.concat("head", "body", F.lit(END + "\n")).alias("turn")))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("trained"), span))).alias("loss"))
    return whole.select("tree", "leaf", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")).alias("rank"),
                        "score", F.array_join("turns.turn", "").alias("text"), "loss")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    marked = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)
    return F.transform(marked, lambda t: F.struct(
        unescape_role(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substring(t, F.instr(t, "\n") + 1, F.length(t) - F.instr(t, "\n") - len(END) - 1)).alias("text")))


def read_loss(text: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss, lambda s: unescape(F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
