"""Approximate distinct counts for large histories.

Every group gets one theta sketch in a single pass: the smallest hashes of its
values, merged before the shuffle.  It counts exactly as long as a group has
fewer distinct values than the sketch has room for, and within about 1% beyond
that.  The estimate does not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corespan.operators import retail, text

# Room for 2^14 hashes: a relative standard error of 0.8% for larger groups.
LG_ENTRIES = 14


def distinct_estimate(value: Column) -> Column:
    """Aggregate: estimated number of distinct non-null values."""
    return F.round(F.theta_sketch_estimate(F.theta_sketch_agg(value, LG_ENTRIES))).cast("long")


def approx_popularity(tx: DataFrame, country: str = retail.ALL_COUNTRIES) -> DataFrame:
    """``product_id, popularity`` with an estimated number of distinct buyers per product."""
    return retail.purchases(tx, country).groupBy("product_id").agg(
        distinct_estimate(F.col("customer_id")).alias("popularity"))


def approx_pairs_by_country(tx: DataFrame) -> DataFrame:
    """``country, pairs``: estimated distinct (product, customer) purchase pairs per country.

    A pair is sketched through a 64-bit hash of both columns.
    """
    buys = retail.purchases(tx).filter(F.col("country").isNotNull())
    return buys.groupBy("country").agg(distinct_estimate(F.xxhash64("product_id", "customer_id")).alias("pairs"))


def approx_vocabulary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row: ``vocabulary`` = estimated number of distinct token strings.

    Words are sketched through their 64-bit hashes, so the empty word counts too.
    """
    return text._words(docs, text_col).agg(distinct_estimate(F.xxhash64("word")).alias("vocabulary"))
