"""Trie of conversation openings: which conversations start alike, and how many words they share.

Every distinct sequence of first turns is a node.  Up to eight turns of a
conversation are laid out as columns of turn ids, and one ROLLUP over them
counts all their prefixes together.  Longer conversations go on in further rows
of eight, which are grouped by the node that the turns before them lead to; all
rows are in one ROLLUP, however long the longest conversation is.

A node is named by the conversation with the smallest id in it and its depth.
From the depth at which a conversation first has the smallest id, it has it to
its end; so what a subtree sums up is added per conversation, not per ancestor.

* A null role or text counts as empty.  Turns go by their number, null first;
  equal numbers by role and then by a hash of the turn.  Repeated turns count.
* Rows without a conversation id are left out.
* Conversations without turns end at the root, if ``ids`` names them.
* Only hashes of texts are sorted and grouped, so their length doesn't matter.
* Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.numbering import numbered
from strata.operators.skew import split_hot_keys

WIDTH = 8
LONG = 4096       # blocks of one conversation that one task adds up
ENDS_PER_ROW = 500
WORD = r"[^\x20\x09-\x0D]+"

PREFIXES = """
SELECT * FROM (
  SELECT min(conv_id) AS conv_id, {width} - bit_count(grouping_id()) AS level, block, {turns}, {measures}
  FROM {{blocks}}
  GROUP BY block, before, ROLLUP({turns}))
WHERE (level > 0 OR block = 0) AND level = {present}
"""


def _node_or_root() -> Column:
    """The column ``node``, or the root's id where it is null."""
    zero = F.lit(0).cast("long")
    return F.coalesce("node", F.struct(zero.alias("a"), zero.alias("b")))


def _prefixes(blocks: DataFrame, measures: str) -> DataFrame:
    """(conv_id, depth) and the measures of every node."""
    turns = [f"turn{i}" for i in range(WIDTH)]
    sql = PREFIXES.format(width=WIDTH, turns=", ".join(turns), measures=measures,
                          present=" + ".join(f"int({t} IS NOT NULL)" for t in turns))
    found = blocks.sparkSession.sql(sql, blocks=blocks)
    return found.withColumn("depth", F.col("block") * WIDTH + F.col("level")).drop("block", "level", *turns)


def _earlier(blocks: DataFrame, value: str, total: Callable[[str], Column], add: Callable[[Column, Column], Column]) -> Column:
    """Add ``earlier``: ``value`` over the earlier blocks of a conversation, in two steps so that no task has all of a very long one."""
    def before(*group):
        return Window.partitionBy(*group).rowsBetween(Window.unboundedPreceding, -1)

    rows = blocks.withColumn("span", F.floor(F.col("block") / LONG))
    spans = (rows.groupBy("conv_id", "span").agg(total(value).alias("all"))
                 .select("conv_id", "span", F.coalesce(total("all").over(before("conv_id").orderBy("span")), F.lit(0)).alias("spans")))
    near = F.coalesce(total(value).over(before("conv_id", "span").orderBy("block")), F.lit(0))
    return rows.withColumn("near", near).join(spans, ["conv_id", "span"]).withColumn(
        "earlier", add(F.col("near"), F.col("spans"))).drop("span", "near", "spans")


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _blocks(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Rows of up to eight turns: conv_id, block, length of the conversation, ``before`` (a node) and ``turns``.

    A node's id joins the hashes of its turns and their positions, 128 bits in all.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    content = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), content.alias("content"),
                                                            F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    placed = numbered(rows, ["conv_id"], ["turn", "role", "content"])
    slots = placed.select("conv_id", F.floor(F.col("pos") / WIDTH).alias("block"), F.col("n").alias("length"), F.struct(
        "pos", F.xxhash64("pos", "content").alias("a"), F.xxhash64("content", "pos").alias("b"), "words").alias("turn"))
    if ids is not None:
        none = F.lit(None).cast(slots.schema["turn"].dataType)
        slots = slots.unionByName(ids.where(F.col("conv_id").isNotNull()).select("conv_id", F.lit(0).cast("long").alias("block"),
                                                                                 F.lit(0).cast("long").alias("length"), none.alias("turn")))
    # at most eight turns in a list
    blocks = slots.groupBy("conv_id", "block").agg(F.max("length").alias("length"), F.sort_array(F.collect_set("turn")).alias("turns"))
    for side in "ab":
        own = F.aggregate(f"turns.{side}", F.lit(0).cast("long"), _xor)
        blocks = _earlier(blocks.withColumn("own", own), "own", F.bit_xor, _xor).withColumnRenamed("earlier", side).drop("own")
    return blocks.withColumn("before", F.struct("a", "b")).drop("a", "b")


def _steps(blocks: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words) for every turn of every conversation."""
    def node(count: Column) -> Column:
        first = F.slice("turns", F.lit(1), count)
        return F.struct(*[F.aggregate(F.transform(first, lambda t: t[side]), F.col(f"before.{side}"), _xor).alias(side) for side in "ab"])

    steps = F.transform("turns", lambda t, i: F.struct((t["pos"] + 1).alias("depth"), node(i + 1).alias("node"),
                                                       node(i).alias("parent"), t["words"].alias("words")))
    return blocks.select("conv_id", F.inline(steps))


def _digests(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest for each run of rows with the same node, of their texts joined by commas."""
    node, digest = None, None
    for batch in rows:
        done = []
        for a, b, text in zip(batch["a"], batch["b"], batch["ends"]):
            if (a, b) == node:
                digest.update(b"," + text.encode())
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(text.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def end_nodes(blocks: DataFrame, steps: DataFrame) -> DataFrame:
    """(conv_id, a, b): the node at which each conversation ends."""
    whole = blocks.where("block = 0").select("conv_id", F.col("length").alias("depth"))
    last = whole.join(steps, ["conv_id", "depth"], "left")
    return last.select("conv_id", _node_or_root().alias("node")).select("conv_id", "node.a", "node.b")


def _ends(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): a digest of the conversations that end at each node, in order of their ids."""
    rows = (numbered(ends, ["a", "b"], ["conv_id"]).groupBy("a", "b", F.floor(F.col("pos") / ENDS_PER_ROW).alias("part"))
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ends")))
    return (rows.repartition("a", "b").sortWithinPartitions("a", "b", "part")
                .mapInPandas(_digests, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns`` (conv_id, turn, role, text).

    conv_id (the smallest among its conversations), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (words that needn't be stored or
    computed again when its subtree is shared) and ends_sha256, a digest of the
    conversations that end there.  ``ids`` (conv_id, distinct) may name
    conversations without turns.
    """
    blocks = _blocks(turns, ids).checkpoint()
    laid = blocks.select("conv_id", "block", "length", "before", *[
        F.when(F.size("turns") > i, F.struct(*[F.col("turns")[i][side].alias(side) for side in "ab"])).alias(f"turn{i}")
        for i in range(WIDTH)])
    steps = _steps(blocks)
    counted = _prefixes(laid, "count(*) AS n_convs, max(length) AS longest")
    nodes = (counted.join(steps, ["conv_id", "depth"], "left")
             .select("conv_id", "depth", "n_convs", "longest", _node_or_root().alias("node"), "parent",
                     F.coalesce((F.col("n_convs") - 1) * F.col("words"), F.lit(0)).alias("saved")).checkpoint())

    # what each conversation adds to every subtree that it is in: the nodes that it names, and its end if nothing goes on there
    own = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.max((F.col("depth") == F.col("longest")).cast("long")).alias("leaf"),
                                       F.min("depth").alias("top"), F.max("depth").alias("end"))
    added = laid.join(own.select("conv_id", "saved", "leaf"), "conv_id", "left")
    subtrees = _prefixes(added, "coalesce(sum(saved), 0) AS below, coalesce(sum(leaf), 0) AS n_leaves")
    # nodes that the naming conversation has above a node don't belong to its subtree
    chains = nodes.withColumn("block", F.floor(F.col("depth") / WIDTH))
    parts = _earlier(chains.groupBy("conv_id", "block").agg(F.sum("saved").alias("saved")), "saved", F.sum, Column.__add__)
    here = F.coalesce(F.sum("saved").over(Window.partitionBy("conv_id", "block").orderBy("depth")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    above = chains.withColumn("here", here).join(parts.drop("saved"), ["conv_id", "block"]).join(own.drop("saved", "leaf"), "conv_id")

    # a conversation's topmost node hangs below a node of another one
    tops = above.where("depth = top AND depth > 0").select("conv_id", "depth", F.col("parent.a").alias("a"), F.col("parent.b").alias("b"))
    named = nodes.select(F.col("conv_id").alias("parent_conv_id"), F.col("node.a").alias("_a"), F.col("node.b").alias("_b"))
    many, few = split_hot_keys(tops, named, ["a", "b"], ["_a", "_b"])
    few = few.withColumnRenamed("_salt", "_part")
    hung = many.join(few, (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_b")) & (F.col("_salt") == F.col("_part")))
    hung = hung.select("conv_id", "depth", "parent_conv_id", "a", "b").checkpoint()
    branches = hung.groupBy("a", "b").agg(F.count(F.lit(1)).alias("branches"))
    goes_on = (F.col("depth") < F.col("end")).cast("long")
    nothing = hashlib.sha256(b"").hexdigest()
    return (above.join(subtrees, ["conv_id", "depth"]).join(hung.drop("a", "b"), ["conv_id", "depth"], "left")
            .select("*", "node.a", "node.b")
            .join(branches, ["a", "b"], "left").join(_ends(end_nodes(blocks, steps)), ["a", "b"], "left")
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
                    "n_convs", (F.coalesce("branches", F.lit(0)) + goes_on).alias("n_children"), "n_leaves",
                    (F.col("below") - F.col("here") - F.col("earlier")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
