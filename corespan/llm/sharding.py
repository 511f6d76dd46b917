"""Even shards of a corpus by range partitioning on sampled splitters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corespan.session import write_job_table

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 16
OVERFULL = 2.0


def _splitters(keys: DataFrame, total: int, ranges: int) -> list[int]:
    """Boundaries that cut ``keys`` into about ``ranges`` ranges of equal size in bytes.

    A row enters the sample with a probability in proportion to its size, so
    the sample holds about ``SAMPLES_PER_RANGE`` keys for each range whatever
    the number of rows; a row larger than one sampling step always enters and
    counts for its size.
    """
    step = max(1.0, total / (ranges * SAMPLES_PER_RANGE))
    draw = F.shiftrightunsigned(F.xxhash64("row", F.lit(5)), 11) / F.lit(float(2**53))
    sample = sorted((r.key, max(r.size, step)) for r in
                    keys.where(draw * step < F.col("size")).select("key", "size").collect())
    if not sample:
        return []
    weight = np.cumsum([w for _, w in sample])
    cuts = np.searchsorted(weight, weight[-1] * np.arange(1, ranges) / ranges)
    return sorted({sample[i][0] for i in cuts.tolist()})


def _range_of(splitters: list[int]):
    bounds = np.array(splitters, np.int64)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:
            yield pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "int")


def _key() -> Column:
    """Orders rows by a hash of their text; the low bits come from the row, so that copies of a text differ."""
    of_text = F.shiftleft(F.shiftright(F.xxhash64("text"), 24), 24)
    return of_text.bitwiseOR(F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(2**24 - 1)))


def _size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def _cuts(docs: DataFrame, shards: int) -> tuple[list[int], list[int]]:
    """Keys at which ranges of about equal size begin, and those at which the shards after the first begin.

    A range that turned out more than twice as full as the average gets
    splitters of its own; even a text that fills a third of the table can be split.
    """
    keys = write_job_table(docs.select(_size().alias("size"), _key().alias("key"),
                                       F.monotonically_increasing_id().alias("row")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    ranges = RANGES_PER_SHARD * shards
    splitters = _splitters(keys, total, ranges)
    ranged = keys.withColumn("range", _range_of(splitters)("key"))
    overfull = (ranged.groupBy("range").agg(F.sum("size").alias("held"), F.min("key").alias("low"), F.max("key").alias("high"))
                .where((F.col("held") > OVERFULL * total / ranges) & (F.col("low") < F.col("high"))).collect())
    for r in overfull:
        inside = keys.where(F.col("key").between(r.low, r.high))
        splitters += _splitters(inside, r.held, int(np.ceil(r.held * ranges / total)))
    splitters = sorted(set(splitters))
    if overfull:
        ranged = keys.withColumn("range", _range_of(splitters)("key"))

    held = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select("range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"))
    inside = Window.partitionBy("range").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(max(total, 1))))
    first = {r.shard: r.key for r in ranged.join(offsets, "range").select(shard.alias("shard"), "key")
             .groupBy("shard").agg(F.min("key").alias("key")).collect()}
    later = [[key for shard, key in first.items() if shard >= s] for s in range(1, shards)]
    return splitters, [min(keys) for keys in later if keys]


def _free_name(name: str, taken: set[str]) -> str:
    """``name`` with as many underscores before it as it takes to clash with no column."""
    while name in taken:
        name = f"_{name}"
    return name


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Write the rows of ``docs`` into ``shards`` shards of near-equal size and return them as read back.

    Every shard is a folder ``shard=N`` of one stored table and holds whole
    rows.  Added columns: ``shard``; ``slot``, which numbers the rows of a
    shard from 0 without gaps, in the order of its files; ``size``, the stored
    text's length in UTF-8 bytes plus 1 (1 for a null text); and its
    ``text_crc32``.  Existing columns with these names are replaced.

    The shards' sums of ``size`` differ by about one document at most.  Rows
    are ordered by a hash of their text, so equal texts are neighbours: they
    share a shard unless a boundary falls among them.  Rows travel once, each
    to the task of its range, and no range lies in two shards.
    """
    splitters, starts = _cuts(docs, shards)
    bounds = sorted({*splitters, *starts})
    taken = {c.lower() for c in docs.columns}
    key, span, file, place, rows, before = [_free_name(name, taken) for name in ("key", "range", "file", "place", "rows", "before")]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot", "size", "text_crc32")]
    ranged = (docs.select(*kept, _key().alias(key))
              .withColumn("shard", _range_of(starts)(key)).withColumn(span, _range_of(bounds)(key))
              .repartitionById(len(bounds) + 1, F.col(span)).sortWithinPartitions("shard", key))
    stored = write_job_table(ranged.drop(key, span), "shards", ["shard"])

    placed = stored.select("*", F.col("_metadata.file_name").alias(file), F.col("_metadata.row_index").alias(place))
    files = write_job_table(placed.groupBy("shard", file).agg(F.count("*").alias(rows)), "shard-files")
    earlier = Window.partitionBy("shard").orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("shard", file, F.coalesce(F.sum(rows).over(earlier), F.lit(0)).alias(before))
    return placed.join(F.broadcast(offsets), ["shard", file]).select(
        *kept, _size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard",
        (F.col(before) + F.col(place)).alias("slot"))
