"""Which items share the most members: product pairs by common buyers, for instance.

A member with many items would give a pair for every two of them.  Pairs are
therefore never listed member by member: members are spread over partitions of
bounded size, each partition counts its common members per pair of items, and
only these counts are shuffled and added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corespan.operators.ranking import top_k_per_group, with_position
from corespan.session import write_job_table

# Rows of (item, member) that one task holds, about 16 bytes each, and counts that it passes on at once.
ROWS_PER_PARTITION = 2_000_000
COUNTS_AT_ONCE = 250_000


def common_members(items: np.ndarray, members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For distinct (item, member) rows, blocks of ``a, b, shared`` with a < b for all pairs with a common member."""
    names, item = np.unique(items, return_inverse=True)
    _, member = np.unique(members, return_inverse=True)
    order = np.lexsort((item, member))
    listed = item[order]
    starts = np.searchsorted(member[order], np.arange(member.max() + 2))
    # Where in its member's list each row stands: what follows are the larger items of that member.
    place = np.empty(len(item), np.int64)
    place[order] = np.arange(len(item))
    ends = starts[member + 1]
    by_item = np.argsort(item, kind="stable")
    bounds = np.searchsorted(item[by_item], np.arange(len(names) + 1))
    block, held = [], 0
    for a in range(len(names)):
        rows = by_item[bounds[a]:bounds[a + 1]]
        shared = np.zeros(len(names), np.int64)
        for start, end in zip(place[rows] + 1, ends[rows]):
            shared[listed[start:end]] += 1
        found = np.flatnonzero(shared)
        block.append((np.full(len(found), names[a]), names[found], shared[found]))
        held += len(found)
        if held >= COUNTS_AT_ONCE:
            yield tuple(np.concatenate(c) for c in zip(*block))
            block, held = [], 0
    if held:
        yield tuple(np.concatenate(c) for c in zip(*block))


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if held:
        table = pa.Table.from_batches(held)
        for columns in common_members(table["number"].to_numpy(), table["member"].to_numpy()):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "shared"])


def most_similar(pairs: DataFrame, item: str, member: str, h: int) -> DataFrame:
    """``item, rank, related, shared, similarity``: for each item the ``h`` others with the most similar members.

    ``pairs`` holds distinct rows of a string ``item`` and a whole-numbered
    ``member``.  Similarity is the number of common members over the number of
    members of either item; items without a common member are not related.
    Ties go to the smaller item in binary string order.  Two different
    fractions stay different up to 60 million members an item.
    """
    pairs = write_job_table(pairs.select(F.col(item).alias("item"), F.col(member).alias("member")), "item-members")
    items = write_job_table(with_position(pairs.groupBy("item").agg(F.count("*").alias("members")), [F.asc("item")], "number"),
                            "items")
    partitions = max(pairs.sparkSession.sparkContext.defaultParallelism, -(-pairs.count() // ROWS_PER_PARTITION))
    numbered = pairs.join(items, "item").select("number", "member").repartition(partitions, "member")
    counted = numbered.mapInArrow(_count_partition, "a long, b long, shared long")
    shared = write_job_table(counted.groupBy("a", "b").agg(F.sum("shared").alias("shared")), "common-members")
    both = shared.union(shared.select("b", "a", "shared"))
    of_a = items.select(F.col("number").alias("a"), F.col("item"), F.col("members").alias("members_a"))
    of_b = items.select(F.col("number").alias("b"), F.col("item").alias("related"), F.col("members").alias("members_b"))
    similarity = F.col("shared") / (F.col("members_a") + F.col("members_b") - F.col("shared"))
    scored = both.join(of_a, "a").join(of_b.drop("related"), "b").select("item", "b", "shared", similarity.alias("similarity"))
    best = top_k_per_group(scored, h, ["item"], [F.desc("similarity"), F.asc("b")])
    return best.join(of_b, "b").select("item", "rank", "related", "shared", "similarity")
