"""A hash tree over a table of documents, with a witness for every row.

Every row is a leaf, the rows of a group form a subtree in the order of their
ids, and the subtrees' roots, ordered by group, form the tree above them.  A
witness holds what surrounds a leaf on its way to the root, so one row can be
proved without the others.

Witnesses grow while leaves are appended.  A new subtree takes along the
siblings to its left, and each later sibling extends the witnesses of the
subtrees that are still open.  Leaves are appended in aligned blocks, one task
for each; the blocks' roots are then appended in the same way, level by level,
and what they add is attached to the witnesses below.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corespan.operators.ranking import with_position
from corespan.session import write_job_table

FAN_OUT = 8
BLOCK_LEVELS = 4
STEPS = "array<struct<left string, right string>>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Growing:
    """A tree that takes one node after the other and keeps each one's witness up to date.

    ``open_runs[level]`` holds up to ``FAN_OUT`` siblings that still wait for
    their parent: the digest, the first appended node below it, and the
    digests to its left and to its right.
    """

    def __init__(self) -> None:
        self.size = 0
        self.witnesses: list[list[tuple[str, str]]] = []
        self.open_runs: list[list[tuple[str, int, str, list[str]]]] = []

    def append(self, node: str) -> None:
        self.witnesses.append([])
        self._attach(0, node, self.size)
        self.size += 1

    def _attach(self, level: int, node: str, first: int) -> None:
        if level == len(self.open_runs):
            self.open_runs.append([])
        run = self.open_runs[level]
        for _, _, _, right in run:
            right.append(node)
        run.append((node, first, "".join(sibling for sibling, *_ in run), []))
        if len(run) == FAN_OUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Hash the open run of a level and hand its parent to the next one."""
        run, self.open_runs[level] = self.open_runs[level], []
        ends = [first for _, first, _, _ in run[1:]] + [len(self.witnesses)]
        for (_, first, left, right), end in zip(run, ends):
            step = (left, "".join(right))
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._attach(level + 1, digest("".join(node for node, *_ in run)), run[0][1])

    def close(self, levels: int | None = None) -> str:
        """Complete all runs and return the root: after ``levels`` levels, or once one node is left."""
        level = 0
        while level < levels if levels is not None else not self._is_root(level):
            if level < len(self.open_runs) and self.open_runs[level]:
                self._complete(level)
            level += 1
        return self.open_runs[level][0][0]

    def _is_root(self, level: int) -> bool:
        return len(self.open_runs[level]) == 1 and not any(self.open_runs[level + 1:])


def _grow_block(block: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Append the nodes of one block of ``levels`` levels, in order.

    A tree's first block is either full, and then has one root after
    ``levels`` levels, or the whole tree.
    """
    block = block.sort_values("place")
    tree = Growing()
    for node in block["node"]:
        tree.append(node)
    root = tree.close(levels if block["block"].iloc[0] else None)
    steps = [[{"left": left, "right": right} for left, right in witness] for witness in tree.witnesses]
    return block.assign(root=root, steps=steps)


def grow(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``steps`` and ``root`` to rows with ``tree``, ``place`` (from 0) and ``node``.

    Each pass turns up to ``FAN_OUT ** levels`` neighbours into one, so with
    four levels a tree of 16 million nodes takes two.
    """
    blocks = nodes.withColumn("block", F.floor(F.col("place") / FAN_OUT**levels))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema)

    def grow_block(block: pd.DataFrame) -> pd.DataFrame:
        return _grow_block(block, levels)

    grown = write_job_table(blocks.groupBy("tree", "block").applyInPandas(
        grow_block, f"{schema}, root string, steps {STEPS}"), "witnesses")
    if grown.where("block > 0").isEmpty():
        return grown.select(*nodes.columns, "steps", "root")
    roots = grown.groupBy("tree", "block").agg(F.first("root").alias("node"))
    above = grow(roots.withColumnRenamed("block", "place"), levels).select(
        "tree", F.col("place").alias("block"), F.col("steps").alias("more"), F.col("root").alias("top"))
    return grown.join(above, ["tree", "block"]).select(
        *nodes.columns, F.concat("steps", "more").alias("steps"), F.col("top").alias("root"))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def field_text(value: Column) -> Column:
    """A value with its length in UTF-8 bytes, ``-`` for null: no two rows have the same joined fields."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(columns: list[Column]) -> Column:
    return F.sha2(F.concat(*[field_text(c) for c in columns]), 256)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def siblings(steps: Column) -> Column:
    """All digests of a witness, level by level and left to right, as one text."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")


def manifest(leaves: DataFrame, row_id: str, group: str, leaf: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add the hash tree over the digests in column ``leaf``.

    Added columns: ``subroot`` (of the row's group), ``root`` and ``steps``,
    the witness: for every level the digests left and right of the path.
    Groups are ordered by name in UTF-8, null first, and their rows by id,
    null first; rows that share an id are ordered by their leaf.  Existing
    columns with the added names are replaced, and an empty table stays
    empty.  All other columns travel along, so leave out what is not needed.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "steps")]
    own = {c: f"own{i}" for i, c in enumerate(kept)}
    # Numbering reads the rows twice, so they are stored with their digests.
    rows = write_job_table(leaves.select([F.col(f"`{c}`").alias(name) for c, name in own.items()]), "digests")
    order = [F.asc_nulls_first(own[group]), F.asc_nulls_first(own[row_id]), F.asc(own[leaf])]
    placed = write_job_table(with_position(rows, order, "place"), "leaves")

    groups = placed.groupBy(F.col(own[group]).alias("of")).agg(F.min("place").alias("start"))
    starts = with_position(groups, [F.asc("start")], "tree")
    nodes = placed.join(starts, F.col(own[group]).eqNullSafe(F.col("of"))).select(
        *own.values(), F.col(own[leaf]).alias("node"), "tree", (F.col("place") - F.col("start")).alias("place"))
    inside = grow(nodes, block_levels)

    subroots = inside.where("place = 0").select(F.lit(0).cast("long").alias("tree"),
                                                (F.col("tree") - 1).alias("place"), F.col("root").alias("node"))
    above = grow(subroots, block_levels).select((F.col("place") + 1).alias("tree"), F.col("steps").alias("more"),
                                  F.col("root").alias("top"))
    return inside.join(above, "tree").select(
        *[F.col(name).alias(c) for c, name in own.items()], F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("steps", "more").alias("steps"))
