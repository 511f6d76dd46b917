"""Product popularity over order lines.

A purchase is a line with quantity > 0 and a known customer, optionally from
one country matched exactly as written (``'all'`` applies no country test).
Returns are dropped, never netted.  Popularity is the number of distinct
customers per product.

Every strategy reduces on the (product, customer) pair before it reduces on the
product, so a product holding a large share of the rows is spread over many
tasks by its customers instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corespan.operators.ranking import top_k, top_k_per_group, with_position

ALL_COUNTRIES = "all"
STRATEGIES = ("distinct", "pairs", "salted")


def purchases(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Qualifying purchase rows (duplicates kept)."""
    df = tx.filter((F.col("quantity") > 0) & F.col("customer_id").isNotNull())
    if country != ALL_COUNTRIES:
        df = df.filter(F.col("country") == F.lit(country))
    return df


def product_customers(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Distinct (product_id, customer_id) purchase pairs; shuffles on the pair."""
    return purchases(tx, country).select("product_id", "customer_id").distinct()


def pair_count(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """One row: ``pairs`` = number of distinct purchase pairs."""
    return product_customers(tx, country).agg(F.count(F.lit(1)).alias("pairs"))


def distinct_products(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """One row: ``products`` = number of distinct products with a purchase."""
    return purchases(tx, country).agg(F.count_distinct("product_id").alias("products"))


def popularity(tx: DataFrame, country: str = ALL_COUNTRIES, strategy: str = "distinct",
               buckets: int = 16) -> DataFrame:
    """``product_id, popularity``: distinct buyers per product.

    * ``distinct`` -- ``count_distinct`` per product; Spark expands it into a
      reduction on the pair followed by a partial count per product.
    * ``pairs``    -- count the rows of the distinct pair table per product.
    * ``salted``   -- spread each product's pairs over ``buckets`` sub-keys by a
      hash of the customer, count per sub-key, then add the sub-counts.
    """
    if strategy == "distinct":
        return purchases(tx, country).groupBy("product_id").agg(
            F.count_distinct("customer_id").alias("popularity"))
    pairs = product_customers(tx, country)
    if strategy == "pairs":
        return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))
    if strategy == "salted":
        if buckets < 1:
            raise ValueError("buckets must be at least 1")
        salted = pairs.withColumn("salt", F.pmod(F.xxhash64("customer_id"), F.lit(buckets)))
        partial = salted.groupBy("product_id", "salt").agg(F.count(F.lit(1)).alias("n"))
        return partial.groupBy("product_id").agg(F.sum("n").cast("long").alias("popularity"))
    raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")


def popularity_by_country(tx: DataFrame) -> DataFrame:
    """``country, product_id, popularity`` for every non-null country value as stored."""
    return (purchases(tx).filter(F.col("country").isNotNull())
            .groupBy("country", "product_id")
            .agg(F.count_distinct("customer_id").alias("popularity")))


def rank_products(pop: DataFrame, h: int) -> DataFrame:
    """The ``h`` most popular products (ties by product id), ranked 1..h."""
    if h < 1:
        raise ValueError("H must be positive; use list_products for the full listing")
    return top_k(pop, h, [F.desc("popularity"), F.asc("product_id")]).select(
        "rank", "product_id", "popularity")


def list_products(pop: DataFrame) -> DataFrame:
    """Every product in binary string order of its id, numbered from 1 (``position``)."""
    return with_position(pop, [F.asc("product_id")]).select("position", "product_id", "popularity")


def rank_products_per_country(pop_by_country: DataFrame, h: int) -> DataFrame:
    """For each country the ``h`` most popular products, ranked 1..h."""
    return top_k_per_group(pop_by_country, h, ["country"], [F.desc("popularity"), F.asc("product_id")]).select(
        "country", "rank", "product_id", "popularity")


def country_summary(tx: DataFrame) -> DataFrame:
    """Per non-null country, and a total row with country null: purchase rows, pairs, products.

    Purchases are counted once per country, product and customer, and both
    parts are sums over that table.  The total row is there even without a
    qualifying purchase.
    """
    triples = purchases(tx).groupBy("country", "product_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    counts = [F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("purchase_rows"),
              F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("pairs"),
              F.count(F.lit(1)).cast("long").alias("products")]
    by_product = [F.sum("n").alias("n"), F.count(F.lit(1)).alias("pairs")]
    countries = (triples.filter(F.col("country").isNotNull())
                 .groupBy("country", "product_id").agg(*by_product).groupBy("country").agg(*counts))
    total = (triples.groupBy("product_id", "customer_id").agg(F.sum("n").alias("n"))
             .groupBy("product_id").agg(*by_product).agg(*counts))
    return countries.unionByName(total.select(F.lit(None).cast("string").alias("country"), "*"))


def cohort_activity(tx: DataFrame) -> DataFrame:
    """``cohort_month, months_later, cohort_size, active, retention`` for customers by the month of their first purchase.

    Purchases are reduced to one row per customer and month first.  Every
    customer is active in the first month, so the size of a cohort is its
    activity there.
    """
    month = F.trunc(F.to_date("invoice_ts"), "month").alias("month")
    months = purchases(tx).select("customer_id", month).distinct()
    since = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = since.groupBy("cohort_month", later.cast("int").alias("months_later")).agg(F.count("*").alias("active"))
    size = F.first("active").over(Window.partitionBy("cohort_month").orderBy("months_later"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def customer_breadth(tx: DataFrame) -> DataFrame:
    """``customer_id, products, orders``: how many different products and orders each customer has bought."""
    return purchases(tx).groupBy("customer_id").agg(
        F.count_distinct("product_id").alias("products"), F.count_distinct("transaction_id").alias("orders"))
