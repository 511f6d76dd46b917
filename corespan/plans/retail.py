"""Retail popularity jobs over ``invoice_lines`` (typed) and ``invoice_feed`` (raw text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corespan.operators import overlap, retail
from corespan.plans.checks import assert_same_table, report
from corespan.session import read_table, write_job_table
from corespan.sources.invoice_feed import invoice_rejects, parse_invoice_lines
from corespan.sources.tables import row_counts as _row_counts
from corespan.sources.text_files import read_lines

PROJECT_TABLES = ["invoice_lines", "invoice_feed", "point_feed", "pickup_points", "text_lines"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def product_popularity(spark: SparkSession, data_dir: str, country: str = "all") -> DataFrame:
    """Distinct buyers per product over all countries; the table is written and read back."""
    pop = retail.popularity(_lines(spark, data_dir), country)
    return write_job_table(pop, "product-popularity")


def product_popularity_country(spark: SparkSession, data_dir: str, country: str = "France") -> DataFrame:
    """Distinct buyers per product among buyers from one country (exact match)."""
    return retail.popularity(_lines(spark, data_dir), country)


def distinct_product_customer(spark: SparkSession, data_dir: str, country: str = "all") -> DataFrame:
    """The distinct (product, customer) purchase pairs; the table is written and read back."""
    return write_job_table(retail.product_customers(_lines(spark, data_dir), country), "product-customer-pairs")


def product_customer_pair_count(spark: SparkSession, data_dir: str, country: str = "Germany") -> DataFrame:
    return retail.pair_count(_lines(spark, data_dir), country)


def distinct_product_count(spark: SparkSession, data_dir: str, country: str = "all") -> DataFrame:
    return retail.distinct_products(_lines(spark, data_dir), country)


def top_products(spark: SparkSession, data_dir: str, h: int = 10, country: str = "all") -> DataFrame:
    """The ``h`` products with most distinct buyers, ranked."""
    return retail.rank_products(retail.popularity(_lines(spark, data_dir), country), h)


def popularity_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.popularity_by_country(_lines(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str, h: int = 3) -> DataFrame:
    return retail.rank_products_per_country(retail.popularity_by_country(_lines(spark, data_dir)), h)


def country_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.country_summary(_lines(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For customers by month of their first purchase: how many buy in each later month."""
    return retail.cohort_activity(_lines(spark, data_dir))


def related_products(spark: SparkSession, data_dir: str, h: int = 10, country: str = "all") -> DataFrame:
    """For every product the ``h`` others whose buyers overlap most with its own."""
    pairs = retail.product_customers(_lines(spark, data_dir), country)
    return overlap.most_similar(pairs, "product_id", "customer_id", h).select(
        F.col("item").alias("product_id"), "rank", F.col("related").alias("related_id"),
        F.col("shared").alias("shared_buyers"), "similarity")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of each of the project's input tables."""
    return _row_counts(spark, data_dir, PROJECT_TABLES)


def load_invoice_feed(spark: SparkSession, data_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Write the typed and the quarantine table of the order-line feed; return the typed one.

    With ``on_error="fail"`` the first bad line stops the job and there is no
    quarantine (see :mod:`corespan.sources.invoice_feed`).
    """
    if on_error == "quarantine":
        return load_invoice_feed_tables(spark, data_dir)[0]
    feed = read_table(spark, data_dir, "invoice_feed")
    return write_job_table(parse_invoice_lines(feed, on_error=on_error), "invoice-lines-typed")


def invoice_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the order-line loader: rejected lines with their first failing check."""
    return invoice_rejects(read_table(spark, data_dir, "invoice_feed"))


def load_invoice_feed_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed table and the quarantine table; return both read back."""
    feed = read_table(spark, data_dir, "invoice_feed")
    typed = write_job_table(parse_invoice_lines(feed), "invoice-lines-typed")
    rejects = write_job_table(invoice_rejects(feed), "invoice-lines-quarantine")
    return typed, rejects


def _feed_purchases(spark: SparkSession, data_dir: str, country: str) -> DataFrame:
    feed = read_table(spark, data_dir, "invoice_feed")
    report("lines read", feed.count())
    tx = parse_invoice_lines(feed)
    pairs = write_job_table(retail.product_customers(tx, country), "report-pairs")
    report("distinct product-customer pairs", pairs.count())
    return tx, pairs


def retail_popularity_report(spark: SparkSession, data_dir: str, h: int = 10, country: str = "all") -> DataFrame:
    """Parse the shop's order-line files, count lines and pairs, and rank the top ``h`` products.

    Popularity is computed from the pair table and by keyed distinct counting;
    the job fails if they disagree.  ``h = 0`` gives the full sorted listing.
    """
    if h < 0:
        raise ValueError("H must not be negative")
    tx, pairs = _feed_purchases(spark, data_dir, country)
    from_pairs = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))
    keyed = retail.popularity(tx, country, strategy="distinct")
    assert_same_table(from_pairs, keyed, ["product_id"], "popularity", "popularity")
    result = retail.list_products(from_pairs) if h == 0 else retail.rank_products(from_pairs, h)
    return write_job_table(result, "top-products" if h else "product-listing")


def retail_popularity_listing(spark: SparkSession, data_dir: str, country: str = "all") -> DataFrame:
    """Debug mode of the retail job (H = 0): all products in binary id order with a position."""
    _, pairs = _feed_purchases(spark, data_dir, country)
    from_pairs = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))
    return write_job_table(retail.list_products(from_pairs), "product-listing")


def popularity_from_files(spark: SparkSession, path: str, country: str = "all", h: int = 10) -> DataFrame:
    """Distinct buyers per product from a folder of order-line text files.

    Reports the number of lines and of distinct pairs and the top ``h``
    products; the popularity table is written and read back.
    """
    lines = read_lines(spark, path)
    report("lines read", lines.count())
    pairs = write_job_table(retail.product_customers(parse_invoice_lines(lines, id_col="line_no"), country), "file-pairs")
    report("distinct product-customer pairs", pairs.count())
    counts = write_job_table(
        pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity")), "file-popularity")
    report("most popular products", [tuple(r) for r in retail.rank_products(counts, h).collect()])
    return counts


# Reference SQL (DuckDB dialect, tables registered as views under their names),
# used by the tests to check the jobs above.

_PURCHASES = "SELECT * FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL"

PRODUCT_POPULARITY_SQL = f"""
SELECT product_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS popularity
FROM ({_PURCHASES}) GROUP BY product_id
"""

PRODUCT_POPULARITY_FRANCE_SQL = f"""
SELECT product_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS popularity
FROM ({_PURCHASES}) WHERE country = 'France' GROUP BY product_id
"""

DISTINCT_PRODUCT_CUSTOMER_SQL = f"SELECT DISTINCT product_id, customer_id FROM ({_PURCHASES})"

PAIR_COUNT_GERMANY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS pairs
FROM (SELECT DISTINCT product_id, customer_id FROM ({_PURCHASES}) WHERE country = 'Germany')
"""

DISTINCT_PRODUCT_COUNT_SQL = f"SELECT CAST(count(DISTINCT product_id) AS BIGINT) AS products FROM ({_PURCHASES})"

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS rank, product_id, popularity
FROM ({PRODUCT_POPULARITY_SQL}) ORDER BY popularity DESC, product_id LIMIT 10
"""

POPULARITY_ALL_COUNTRIES_SQL = f"""
SELECT country, product_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS popularity
FROM ({_PURCHASES}) WHERE country IS NOT NULL GROUP BY country, product_id
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
SELECT country, rank, product_id, popularity FROM (
  SELECT country, product_id, popularity,
         CAST(row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id) AS INTEGER) AS rank
  FROM ({POPULARITY_ALL_COUNTRIES_SQL})) WHERE rank <= 3
"""

COUNTRY_PURCHASE_SUMMARY_SQL = f"""
SELECT country, CAST(count(*) AS BIGINT) AS purchase_rows,
       CAST(count(DISTINCT (product_id, customer_id)) AS BIGINT) AS pairs,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products
FROM ({_PURCHASES}) WHERE country IS NOT NULL GROUP BY country
UNION ALL
SELECT NULL, CAST(count(*) AS BIGINT), CAST(count(DISTINCT (product_id, customer_id)) AS BIGINT),
       CAST(count(DISTINCT product_id) AS BIGINT)
FROM ({_PURCHASES})
"""

CUSTOMER_RETENTION_SQL = f"""
WITH months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month FROM ({_PURCHASES})),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, cohort_size,
       count(*) AS active, count(*) / CAST(cohort_size AS DOUBLE) AS retention
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""

RELATED_PRODUCTS_SQL = f"""
WITH pairs AS ({DISTINCT_PRODUCT_CUSTOMER_SQL}),
buyers AS (SELECT product_id, count(*) AS n FROM pairs GROUP BY product_id),
shared AS (SELECT a.product_id, b.product_id AS related_id, count(*) AS shared_buyers
           FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL),
scored AS (SELECT s.*, s.shared_buyers / CAST(a.n + b.n - s.shared_buyers AS DOUBLE) AS similarity
           FROM shared s JOIN buyers a USING (product_id) JOIN buyers b ON b.product_id = s.related_id)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_id) AS INTEGER) AS rank,
       related_id, shared_buyers, similarity
FROM scored QUALIFY rank <= 10
"""

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in PROJECT_TABLES)

# An order line split at every comma, with the checks of the loader.
_FEED_FIELDS = """
SELECT line_id, file_name, line_no, line, string_split(line, ',') AS f FROM invoice_feed
"""
_INTEGER = r"'^[ \t]*[+-]?[0-9]+[ \t]*$'"
_FEED_CHECKED = f"""
SELECT *, CASE
    WHEN len(f) <> 8 THEN 'field_count'
    WHEN NOT regexp_matches(f[4], {_INTEGER}) OR TRY_CAST(trim(f[4], ' \t') AS BIGINT) IS NULL THEN 'quantity'
    WHEN NOT regexp_matches(f[7], {_INTEGER}) OR TRY_CAST(trim(f[7], ' \t') AS BIGINT) IS NULL THEN 'customer'
  END AS reason
FROM ({_FEED_FIELDS})
"""

INVOICE_FEED_REJECTS_SQL = f"SELECT line_id, file_name, line_no, reason FROM ({_FEED_CHECKED}) WHERE reason IS NOT NULL"

LOAD_INVOICE_FEED_SQL = f"""
SELECT line_id, f[1] AS transaction_id, f[2] AS product_id, f[3] AS description,
       CAST(trim(f[4], ' \t') AS BIGINT) AS quantity,
       CASE WHEN regexp_matches(f[5], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}$')
            THEN TRY_CAST(try_strptime(f[5], '%Y-%m-%d %H:%M') AS TIMESTAMP) END AS invoice_ts,
       CASE WHEN regexp_matches(trim(f[6], ' \t'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(trim(f[6], ' \t') AS DOUBLE) END AS unit_price,
       CAST(trim(f[7], ' \t') AS BIGINT) AS customer_id, f[8] AS country
FROM ({_FEED_CHECKED}) WHERE reason IS NULL
"""

_FEED_PAIRS = f"SELECT DISTINCT product_id, customer_id FROM ({LOAD_INVOICE_FEED_SQL}) WHERE quantity > 0"

RETAIL_POPULARITY_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS rank, product_id, popularity
FROM (SELECT product_id, CAST(count(*) AS BIGINT) AS popularity FROM ({_FEED_PAIRS}) GROUP BY product_id)
ORDER BY popularity DESC, product_id LIMIT 10
"""

RETAIL_POPULARITY_LISTING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS position, product_id, popularity
FROM (SELECT product_id, CAST(count(*) AS BIGINT) AS popularity FROM ({_FEED_PAIRS}) GROUP BY product_id)
"""


def approx_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product popularity with sketched distinct-buyer counts (one sketch per product)."""
    from corespan.operators.sketches import approx_popularity

    return approx_popularity(_lines(spark, data_dir))


def approx_country_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched number of distinct purchase pairs per country."""
    from corespan.operators.sketches import approx_pairs_by_country

    return approx_pairs_by_country(_lines(spark, data_dir))
