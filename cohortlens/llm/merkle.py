"""A Merkle tree over a dataset: one hash for all of it, and for every row the proof that it belongs.

Every row is hashed to a leaf.  The leaves of a group, in order, form a tree: runs of three nodes are hashed to their
parent until one node is left.  The trees' top nodes form the last tree in the same way, whose top is the root of the
dataset.  A row is verified by hashing it again and folding it with the siblings on its way to the root.

A window over consecutive nodes computes a level: the nodes at fixed offsets before and after a node are its siblings,
as far as its slot and the length of its run allow, and the first node of a run hashes the parent, which takes its
place on the next level.  Seven levels fit into windows of 3**7 leaves each; their top nodes are the leaves of the next
windows.  So no window grows with its group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.intermediate import Intermediates
from cohortlens.operators.ranking import numbered

#: Nodes of a run, and levels computed in one window.
RUN, LEVELS = 3, 7
WIDTH = RUN**LEVELS


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of a row's values: each as ``-`` if NULL, else its UTF-8 length, ``:`` and the value."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``position``, ``total`` nodes of the tree, ``hash``) with the levels of their window.

    Adds ``chunk`` and ``place``, the window and the place in it; ``steps``, the siblings before and after on each level;
    and on the first row of a window ``top``, its last node.
    """
    order = Window.partitionBy("tree", "chunk").orderBy("place")
    rows = nodes.withColumn("chunk", F.floor(F.col("position") / WIDTH)).withColumn("place", F.col("position") % WIDTH)
    rows = rows.withColumn("top", F.col("hash"))
    for level in range(LEVELS):
        step = RUN**level
        slot = F.floor(F.col("place") / step) % RUN
        first, second = F.lead("top", step).over(order), F.lead("top", 2 * step).over(order)
        before = F.concat_ws("", F.when(slot == 2, F.lag("top", 2 * step).over(order)), F.when(slot >= 1, F.lag("top", step).over(order)))
        after = F.concat_ws("", F.when(slot <= 1, first), F.when(slot == 0, second))
        # A tree of one node is complete; its node only moves up.
        several = F.col("total") > step
        siblings = F.when(several & (F.col("place") % step == 0), F.struct(before.alias("before"), after.alias("after")))
        parent = F.when(several, F.sha2(F.concat_ws("", "top", first, second), 256)).otherwise(F.col("top"))
        rows = rows.withColumns({f"level{level}": siblings, "top": F.when(F.col("place") % (RUN * step) == 0, parent)})
    # The rows below a node take its siblings from it: it is the last one before them that has any.
    own = [F.last(f"level{level}", ignorenulls=True).over(order) for level in range(LEVELS)]
    steps = F.filter(F.array(*own), lambda x: x.isNotNull())
    return rows.withColumn("steps", steps).drop(*(f"level{level}" for level in range(LEVELS)))


def _tops(climbed: DataFrame) -> DataFrame:
    """The last nodes of all windows, as nodes of the next ones."""
    total = F.ceil(F.col("total") / WIDTH)
    return climbed.where("place = 0").select("tree", F.col("chunk").alias("position"), total.alias("total"), F.col("top").alias("hash"))


def _joined(climbed: DataFrame, above: DataFrame) -> DataFrame:
    """``climbed`` with the steps that ``above`` adds to those of each window, and all else that it has."""
    above = above.withColumnRenamed("position", "chunk").withColumnRenamed("steps", "_more").drop("total", "hash")
    return climbed.drop("top").join(above, ["tree", "chunk"]).withColumn("steps", F.concat("steps", "_more")).drop("_more", "chunk", "place")


def _paths(nodes: DataFrame, most: int, store: Intermediates) -> DataFrame:
    """``nodes`` with the ``steps`` to the top of their tree, and that as ``root``; no tree has more than ``most``."""
    climbed = _climbed(nodes)
    if most <= WIDTH:
        return _joined(climbed, _tops(climbed).select("tree", "position", F.col("hash").alias("root"), F.slice(F.array(F.struct(F.lit("").alias("before"), F.lit("").alias("after"))), 1, 0).alias("steps")))
    return _joined(climbed, _paths(store.save(_tops(climbed)), math.ceil(most / WIDTH), store))


def _trees(rows: DataFrame, order: Sequence[Column], store: Intermediates) -> tuple[DataFrame, int]:
    """``rows`` with ``position`` and ``total`` in their ``tree``, and the size of the largest."""
    placed = store.save(numbered(rows, order, store, by="tree"))
    return placed, placed.agg(F.max("total")).first()[0] or 0


def dataset_manifest(rows: DataFrame, values: Sequence[str], key: str, group: str, keep: Sequence[str] = ()) -> DataFrame:
    """The Merkle tree of a dataset, one row per input row.

    ``values`` are the columns that a leaf covers.  Leaves are ordered by ``key`` within each value of ``group``, and the
    groups by that value, NULL first.  Returns ``key``, the columns of ``keep``, ``leaf``, ``subroot`` (top of the
    group's tree), ``root`` and ``steps``, an array with the joined hashes ``before`` and ``after`` the row's node on each level from
    its leaf up.  ``folded`` makes the root of them again.

    A NULL is covered like a value of its own.  Rows with the same key are ordered by their leaves; repeated rows
    are leaves of their own.  An empty table has no rows.
    """
    store = Intermediates(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(F.col(key).alias("key"), *(F.col(c).alias(f"keep{k}") for k, c in enumerate(keep)))
    leaves = store.save(rows.select(tree.alias("tree"), kept.alias("row"), leaf_hash(*map(F.col, values)).alias("hash")))
    nodes, most = _trees(leaves, [F.col("row.key").asc_nulls_first(), F.col("hash").asc()], store)
    climbed = _climbed(nodes)
    subtrees = store.save(_paths(store.save(_tops(climbed)), math.ceil(most / WIDTH), store))
    groups = subtrees.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("hash"))
    last = _paths(*_trees(groups, [F.col("name").asc()], store), store)
    last = last.select(F.col("name").alias("tree"), F.col("steps").alias("last"), F.col("root").alias("whole"))
    above = subtrees.join(last, "tree").withColumn("steps", F.concat("steps", "last")).drop("last")
    result = _joined(climbed, above)
    names = [F.col("row.key").alias(key), *(F.col(f"row.keep{k}").alias(c) for k, c in enumerate(keep))]
    return result.select(*names, F.col("hash").alias("leaf"), F.col("root").alias("subroot"), F.col("whole").alias("root"), "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``steps``."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings in ``steps``, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)
