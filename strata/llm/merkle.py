"""Merkle manifest of a dataset: one root hash for all rows, and for each row a short proof that it belongs to it.

Every group of rows (by default, of a language) has a tree of its own.  Its
leaves are row hashes in the order of the ids; while more than one node is left,
each run of eight neighbours becomes one node, the hash of their hashes.  The
tops of the groups are then the leaves of one last tree.  A proof holds, level by
level, the hashes to the left and right of the row's node; ``fold`` climbs from a
leaf along a proof, and ends at the root only if neither was changed.

Nodes sit in the row of their first leaf.  Windows over stretches of 4,096 rows
supply a node's siblings as lagging and leading rows at fixed offsets, masked by
the node's slot and the length of its run; four levels are built per stretch,
and the tops of the stretches go on as the leaves of the next four.

* A null differs from an empty text; a null group is a group of its own, the first.
* Texts of any length are hashed whole, and only hashes are sorted or sent on.
* Rows with equal ids are ordered by their hashes; equal rows get a proof each.
* An empty table gives no rows, and so no root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.numbering import numbered

RUN = 8
LEVELS = 4
STRETCH = RUN ** LEVELS


def row_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each led by its length in bytes so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def joined(left: Column, own: Column, right: Column) -> Column:
    return F.sha2(F.concat(left, own, right), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, level: joined(level["left"], own, level["right"]))


def _parts(count: Column, size: int) -> Column:
    return F.ceil(count / F.lit(size)).cast("long")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the ``stretch`` of each node, the ``sides`` of all nodes above it there, and in the first row its ``top``."""
    line = Window.partitionBy("tree", "stretch").orderBy("pos")
    rows = nodes.withColumn("stretch", F.floor(F.col("pos") / STRETCH)).withColumn("node0", F.col("hash"))
    for level in range(LEVELS):
        size, own = RUN ** level, F.col(f"node{level}")
        count, place = _parts(F.col("n"), size), F.floor(F.col("pos") / size)
        slot = place % RUN
        length = F.least(F.lit(RUN), count - place + slot)
        rows = rows.withColumns({
            "left": F.concat_ws("", *[F.when(slot >= k, F.lag(own, k * size).over(line)) for k in range(RUN - 1, 0, -1)]),
            "right": F.concat_ws("", *[F.when(slot + k < length, F.lead(own, k * size).over(line)) for k in range(1, RUN)])})
        starts = F.col("pos") % size == 0
        rows = rows.withColumns({
            f"side{level}": F.when(starts & (count > 1), F.struct("left", "right")),
            f"node{level + 1}": F.when(F.col("pos") % (size * RUN) == 0,
                                       F.when(count > 1, joined(F.col("left"), own, F.col("right"))).otherwise(own))})
    # the sides of a node, kept in the row of its first leaf, hold for the leaves after it
    above = [F.last(f"side{k}", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0)) for k in range(1, LEVELS)]
    return rows.select(*nodes.columns, "stretch", F.array_compact(F.array("side0", *above)).alias("sides"),
                       F.col(f"node{LEVELS}").alias("top"))


def _tops(nodes: DataFrame) -> DataFrame:
    return (_with_siblings(nodes).where(F.col("pos") % STRETCH == 0)
            .select("tree", F.col("stretch").alias("pos"), _parts(F.col("n"), STRETCH).alias("n"), F.col("top").alias("hash")))


def _prove(leaves: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add each leaf's ``proof`` and what ``above`` tells about the top of its tree.

    ``leaves`` holds (tree, pos, n, hash) and more; ``above`` gets the tops of
    the trees, one row each, and returns (tree, proof) and more columns.
    """
    levels = [leaves, _tops(leaves).checkpoint()]
    while (levels[-1].agg(F.max("n")).first()[0] or 0) > 1:
        levels.append(_tops(levels[-1]).checkpoint())
    found = above(levels.pop()).withColumn("stretch", F.lit(0).cast("long"))
    for nodes in reversed(levels):
        higher = found.withColumnRenamed("proof", "rest").drop("pos", "n", "hash")
        found = (_with_siblings(nodes).drop("top").join(higher, ["tree", "stretch"])
                 .withColumn("proof", F.concat("sides", "rest")).drop("sides", "rest", "stretch"))
        if nodes is not leaves:
            found = found.withColumnRenamed("pos", "stretch")
    return found


def _one_tree(tops: DataFrame) -> DataFrame:
    """The last tree, over the tops of all groups: (tree, subroot, root, proof) for each group."""
    leaves = numbered(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "hash"), ["tree"], ["group"])
    none = F.array().cast("array<struct<left:string,right:string>>")
    proofs = _prove(leaves, lambda top: top.select("tree", F.col("hash").alias("root"), none.alias("proof")))
    return proofs.select(F.col("group").alias("tree"), F.col("hash").alias("subroot"), "root", "proof")


def manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
             id_col: str = "doc_id", group_col: str = "lang", keep: Sequence[Column] = ()) -> DataFrame:
    """Per row: its id, ``leaf``, the ``subroot`` of its group, the ``root`` of all, and its ``proof``.

    ``columns`` are those that the hashes cover.  ``keep`` are further values
    to return, as the struct ``kept``; keep them small, as they are sorted with the hashes.
    """
    # groups are never null here, and the null group sorts first
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(group.alias("tree"), F.col(id_col).alias("id"), row_hash([F.col(c) for c in columns]).alias("hash"),
                         F.struct(F.lit(0), *keep).alias("kept"))
    return _prove(numbered(leaves, ["tree"], ["id", "hash"]), _one_tree).select(
        F.col("id").alias(id_col), F.col("hash").alias("leaf"), "subroot", "root", "proof", "kept")
