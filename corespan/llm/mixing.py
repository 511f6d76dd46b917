"""Mixing the sources of a corpus to target shares by repeating or thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corespan.session import write_job_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long")


def alternating_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in code point order with null last, ``weights`` in turn."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))


def targets(sources: DataFrame, total_share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    ``total_share`` times all sizes is shared out by weight.  No target exceeds
    ``most_repeats`` times its source; what is left over goes to the others by
    weight.  That is one common level per unit of weight: with the sources in
    the order in which they fill up, it is the highest value of (what earlier
    sources leave) / (weight from here on).
    """
    full = F.col("source_size") * F.lit(float(most_repeats))
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    wanted = F.sum("source_size").over(everywhere) * F.lit(float(total_share))
    left = wanted - F.coalesce(F.sum(full).over(earlier), F.lit(0.0))
    return (sources.withColumn("_level", left / F.sum("weight").over(onward))
            .withColumn("target", F.least(full, F.col("weight") * F.max("_level").over(everywhere)))
            .drop("_level"))


def with_copies(docs: DataFrame, weights: list[float], total_share: float = 1.5,
                most_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """Add how often the mix takes each document.

    Added columns: ``size`` (words), ``source_size``, ``target`` (of the
    document's source) and ``copies``: the whole part of target / source_size,
    plus one if a hash of the document's id and text, seeded with ``seed``,
    falls below the fractional part.  The draw depends on nothing else, so
    reruns and retried tasks agree, and equal rows share their fate.

    Null sources form one source.  Documents without words have size 0, and a
    source without words gets no copies.  Existing columns with the added
    names are replaced.  The table of sources has one row per source and is
    written first, so Spark knows its size when it plans the join.
    """
    sized = docs.withColumn("size", word_count())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = write_job_table(
        targets(alternating_weights(sources, weights), total_share, most_repeats)
        .select(F.col("source").alias("_source"), F.col("source_size").alias("_source_size"),
                F.col("target").alias("_target")), "mixing-rates")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / F.lit(float(2**53))
    return (sized.join(rates, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("source_size", F.col("_source_size"))
            .withColumn("target", F.col("_target"))
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int"))
            .drop("_source", "_source_size", "_target"))


def mix(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken.

    All columns come back as they are, whatever their names.  Null texts have
    no words: they are taken at their source's rate like the others.
    """
    own = [f"own{i}" for i in range(len(docs.columns))]
    named = docs.toDF(*own)
    place = {c: name for name, c in zip(own, docs.columns)}
    taken = with_copies(named.select("*", *[F.col(place[c]).alias(c) for c in ("doc_id", "text", "source")]),
                        weights, **options)
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return taken.where("copies > 0").select(*own, repeats.alias("copy")).drop("copy").toDF(*docs.columns)
