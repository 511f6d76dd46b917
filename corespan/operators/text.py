"""Word statistics over a corpus of documents.

A document is one row.  Its text is cut at every U+0020 space and nowhere
else: tabs, newlines and no-break spaces stay inside tokens, n spaces give
n + 1 tokens (so an empty text is one empty token) and a null text has none.
Words are token strings compared exactly, in binary (UTF-8 byte) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corespan.operators.ranking import top_k, top_k_per_group
from corespan.session import write_job_table

STRATEGIES = ("direct", "salted", "partial")
# Words in the most documents: their counts travel to every task.
FREQUENT_WORDS = 10_000


def tokens(docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text",
           keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``doc_id, pos`` (0-based), ``token`` and any ``keep`` columns."""
    parts = F.split(F.col(text_col), " ", -1)
    return docs.select(F.col(doc_col).alias("doc_id"), *keep, F.posexplode(parts).alias("pos", "token")).select(
        "doc_id", *keep, F.col("pos").cast("int").alias("pos"), "token")


def _words(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    return docs.select(*keep, F.explode(F.split(F.col(text_col), " ", -1)).alias("word"))


def term_counts(docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, word, occurrences``: tokens of each document grouped by word."""
    words = docs.select(F.col(doc_col).alias("doc_id"), F.explode(F.split(F.col(text_col), " ", -1)).alias("word"))
    return words.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("occurrences"))


def word_counts(docs: DataFrame, strategy: str = "direct", buckets: int = 16,
                text_col: str = "text", doc_col: str = "doc_id") -> DataFrame:
    """``word, occurrences`` over the corpus.

    * ``direct``  -- group the tokens by word (partial counts before the shuffle).
    * ``salted``  -- count per (word, hash(doc) mod buckets), then add the sub-counts.
    * ``partial`` -- add up the per-document counts of :func:`term_counts`.
    """
    if strategy == "direct":
        return _words(docs, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    if strategy == "salted":
        if buckets < 1:
            raise ValueError("buckets must be at least 1")
        words = docs.select(F.pmod(F.xxhash64(F.col(doc_col)), F.lit(buckets)).alias("salt"),
                            F.explode(F.split(F.col(text_col), " ", -1)).alias("word"))
        partial = words.groupBy("word", "salt").agg(F.count(F.lit(1)).alias("n"))
        return partial.groupBy("word").agg(F.sum("n").cast("long").alias("occurrences"))
    if strategy == "partial":
        return term_counts(docs, doc_col, text_col).groupBy("word").agg(
            F.sum("occurrences").cast("long").alias("occurrences"))
    raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")


def word_counts_by(docs: DataFrame, by: str, text_col: str = "text") -> DataFrame:
    """``<by>, word, occurrences``: word counts within each value of a document column."""
    return _words(docs, text_col, keep=(by,)).groupBy(by, "word").agg(F.count(F.lit(1)).alias("occurrences"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words (ties in binary word order), ranked 1..k."""
    return top_k(counts, k, [F.desc("occurrences"), F.asc("word")]).select("rank", "word", "occurrences")


def vocabulary_stats(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Tokens, vocabulary size and mean code-point length of the distinct words.

    ``counts`` is a word-count table (``word, occurrences`` plus ``by`` columns).
    The mean is null when there are no words.
    """
    by = by or []
    aggs = [
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("tokens"),
        F.count(F.lit(1)).cast("long").alias("vocabulary"),
        F.try_divide(F.sum(F.length("word")).cast("double"), F.count(F.lit(1)).cast("double")).alias(
            "mean_word_length"),
    ]
    return counts.groupBy(*by).agg(*aggs)


def keywords(docs: DataFrame, k: int) -> DataFrame:
    """``doc_id, rank, word, occurrences, score``: the ``k`` words that set each document apart.

    The score is the number of occurrences times ln(documents / documents with
    the word), to six decimals; ties are in binary word order.  Empty tokens
    are no words, documents without text do not count.

    A word that most documents share would put all of them on one join key.
    The most frequent words are therefore looked up in a small broadcast table,
    and each of the others is at most one in ``FREQUENT_WORDS`` rows.
    """
    total = docs.where(F.col("text").isNotNull()).count()
    counts = write_job_table(term_counts(docs).where("word != ''"), "term-counts")
    spread = write_job_table(counts.groupBy("word").agg(F.count("*").alias("documents")), "document-frequencies")
    frequent = spread.orderBy(F.desc("documents"), "word").limit(FREQUENT_WORDS)
    looked_up = counts.join(F.broadcast(frequent), "word", "left")
    others = looked_up.where("documents IS NULL").drop("documents").join(spread, "word")
    score = F.round(F.col("occurrences") * F.log(F.lit(float(total)) / F.col("documents")), 6)
    scored = looked_up.where("documents IS NOT NULL").unionByName(others).select(
        "doc_id", "word", "occurrences", score.alias("score"))
    return top_k_per_group(scored, k, ["doc_id"], [F.desc("score"), F.asc("word")]).select(
        "doc_id", "rank", "word", "occurrences", "score")
