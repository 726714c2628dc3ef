"""Trees of replies as conversations in a chat template, with a mask of the text to learn from.

Self-joins of the messages double the distance to the known ancestor in each round, so a tree of depth d takes about
log2(d) rounds. They give each leaf's score; then the messages of the chosen leaves' paths are listed by the same jumps,
and each path is formatted as one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairlake.llm.common import map_rows, materialize

FORMATTED = "tree long, leaf long, score double, n_turns long, text string, loss array<struct<start:long,length:long>>"


@dataclass(frozen=True)
class Template:
    """Marks of a turn: ``before``, the role, ``between``, the text, ``after``.

    Where a mark stands in a role or text, ``escape`` goes behind its first character, and every ``escape`` is doubled. So
    marks only stand where the template puts them (``between`` in texts, too), and all texts can be restored exactly.
    """

    before: str = "### "
    between: str = ": "
    after: str = "</turn>"
    escape: str = "\\"
    learned: str = "assistant"

    def __post_init__(self) -> None:
        marks = (self.before, self.between, self.after)
        if any(len(m) < 2 or self.escape in m for m in marks) or len(self.escape) != 1:
            raise ValueError("marks need two characters or more and can't hold the escape character")
        if any(a[-k:] == b[:k] for a in marks for b in marks for k in range(1, len(b) + (a != b)) if k <= len(a)):
            raise ValueError("no mark may end as another, or itself, begins")
        if any(a != b and a in b for a in marks for b in marks):
            raise ValueError("no mark may hold another")

    def escaped(self, text: str | None, *marks: str) -> str:
        text = (text or "").replace(self.escape, 2 * self.escape)
        for mark in (self.before, self.after, *marks):
            text = text.replace(mark, mark[0] + self.escape + mark[1:])
        return text

    def unescaped(self, text: str) -> str:
        return re.sub(re.escape(self.escape) + "(.)", r"\1", text, flags=re.DOTALL)

    def write(self, turns: Sequence[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
        """The formatted conversation, and start and length (in code points) of each text to learn from."""
        parts, loss, at = [], [], 0
        for role, text in turns:
            head, body = self.before + self.escaped(role, self.between) + self.between, self.escaped(text)
            if role == self.learned:
                loss.append((at + len(head), len(body)))
            parts += [head, body, self.after]
            at += len(head) + len(body) + len(self.after)
        return "".join(parts), loss

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """Roles and texts of a formatted conversation."""
        turns = []
        for part in formatted.split(self.after)[:-1]:
            role, text = part[len(self.before):].split(self.between, 1)
            turns.append((self.unescaped(role), self.unescaped(text)))
        return turns


def replies_in_order(turns: DataFrame) -> DataFrame:
    """Conversations without branches (``conv_id, turn, role, text``) as messages: each turn replies to the one before.

    Turns are taken by number, without one first, and equal numbers by role and text.
    """
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return turns.select(F.col("conv_id").alias("tree"), order.alias("message"), "role", "text").withColumns(
        {"parent": F.when(F.col("message") > 1, F.col("message") - 1), "score": F.lit(0.0)})


def paths(messages: DataFrame, best: int) -> DataFrame:
    """``tree, leaf, score, message, place`` for the messages on the ``best`` paths of each tree, placed from the root.

    ``messages`` holds ``tree, message, parent, score``. A path's score is the mean of its messages'.
    """
    ids = messages.select("tree", "message", "parent", "score")
    parents = ids.select("tree", F.col("parent").alias("message")).where("message IS NOT NULL").distinct()
    here = ids.alias("i").join(parents.alias("p"), F.expr("i.tree <=> p.tree AND i.message = p.message"), "left").select(
        "i.*", F.col("p.message").isNull().alias("leaf"))
    # a parent that isn't in the table makes its reply a root
    known = ids.select("tree", "message").alias("k")
    reach = materialize(here.alias("h").join(known, F.expr("h.tree <=> k.tree AND h.parent = k.message"), "left").select(
        "h.tree", "h.message", "h.leaf", F.col("k.message").alias("up"), F.coalesce("h.score", F.lit(0.0)).alias("total"),
        F.lit(1).cast("long").alias("steps")))
    arrived, climbing = reach.where("up IS NULL"), reach.where("up IS NOT NULL")
    jumps, before = [], None
    while (now := climbing.count()) not in (0, before):  # what still climbs after a round in which nothing arrived runs in circles
        before = now
        jumps.append(climbing.select("tree", "message", "up"))
        moved = materialize(climbing.alias("a").join(arrived.union(climbing).alias("b"), F.expr("a.tree <=> b.tree AND a.up = b.message")).select(
            "a.tree", "a.message", "a.leaf", "b.up", (F.col("a.total") + F.col("b.total")).alias("total"),
            (F.col("a.steps") + F.col("b.steps")).alias("steps")))
        arrived, climbing = arrived.union(moved.where("up IS NULL")), moved.where("up IS NOT NULL")
    leaves = arrived.where("leaf").withColumn("score", F.col("total") / F.col("steps"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "message"))
    found = leaves.withColumn("rank", rank).where(F.col("rank") <= best).select(
        "tree", F.col("message").alias("leaf"), "score", "message", F.col("steps").alias("place"))
    for k in range(len(jumps) - 1, -1, -1):
        # each ancestor is met once: its distance is a sum of different powers of two
        both = F.array(F.struct(F.col("f.message").alias("message"), F.col("f.place").alias("place")),
                       F.struct(F.col("j.up").alias("message"), (F.col("f.place") - 2 ** k).alias("place")))
        found = found.alias("f").join(jumps[k].alias("j"), F.expr("f.tree <=> j.tree AND f.message = j.message"), "left").select(
            "f.tree", "f.leaf", "f.score", F.explode(both).alias("m")).where("m.message IS NOT NULL").select("tree", "leaf", "score", "m.*")
    return found


def format_trees(messages: DataFrame, template: Template = Template(), best: int = 1) -> DataFrame:
    """The ``best`` branches of each tree of replies, each formatted as one conversation.

    ``messages`` holds ``tree, message, parent, role, text, score``, with ``message`` unique in its tree; other columns are
    ignored. ``loss`` lists where the texts of the template's learned role stand. Equal scores go to the smaller leaf. Null
    roles and texts are empty, a null score is 0, and a null ``tree`` is a tree of its own. A reply to an unknown message
    starts a tree; messages without a number, and those whose replies run in circles, belong to no path. Of repeated
    messages the least (by parent, role, text and score) counts.
    """
    content = F.struct("parent", "role", "text", F.col("score").cast("double").alias("score"))
    single = materialize(messages.where("message IS NOT NULL").groupBy(F.col("tree").cast("long").alias("tree"), F.col("message").cast("long").alias("message"))
                         .agg(F.min(content).alias("m")).select("tree", "message", "m.*"))
    placed = paths(single, best)
    turn = F.struct("p.place", "s.role", "s.text")
    grouped = placed.alias("p").join(single.alias("s"), F.expr("p.tree <=> s.tree AND p.message = s.message")).groupBy(
        "p.tree", "p.leaf", "p.score").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def rows(trees, leaves, scores, lists):
        for tree, leaf, score, turns in zip(trees, leaves, scores, lists):
            text, loss = template.write([(t["role"], t["text"]) for t in turns])
            yield tree, leaf, score, len(turns), text, [{"start": a, "length": n} for a, n in loss]

    return map_rows(grouped, FORMATTED, rows)
