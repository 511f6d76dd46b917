"""Word statistics jobs over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corespan.operators import text
from corespan.plans.checks import assert_same_table, report
from corespan.session import read_table, write_job_table
from corespan.sources.text_files import read_lines


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.tokens(_docs(spark, data_dir))


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.term_counts(_docs(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str, strategy: str = "direct") -> DataFrame:
    """Corpus word counts; the table is written and read back."""
    return write_job_table(text.word_counts(_docs(spark, data_dir), strategy), "word-count")


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return text.top_words(text.word_counts(_docs(spark, data_dir)), k)


def word_count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_counts_by(_docs(spark, data_dir), "source")


def vocabulary_stats_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: documents, tokens, vocabulary and mean length of the distinct words."""
    docs = _docs(spark, data_dir)
    documents = docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents"))
    stats = text.vocabulary_stats(text.word_counts_by(docs, "source"), by=["source"])
    return documents.join(stats, "source", "left").select(
        "source", "documents",
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("vocabulary", F.lit(0)).cast("long").alias("vocabulary"),
        "mean_word_length")


def document_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each document that are frequent in it and rare elsewhere."""
    return text.keywords(_docs(spark, data_dir), k)


def word_count_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Word counts of a folder of text files in which every line is a document.

    Reports the number of documents and of distinct words and their mean
    length; the counts are written and read back.
    """
    docs = read_lines(spark, path).select(F.col("line").alias("text"))
    report("documents", docs.count())
    counts = write_job_table(text.word_counts(docs), "word-count")
    stats = text.vocabulary_stats(counts).first()
    report("distinct words", stats["vocabulary"])
    report("mean word length", stats["mean_word_length"])
    return counts


def word_statistics_report(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Documents, tokens, vocabulary and mean distinct-word length, in one row.

    Word counts are computed by direct grouping and by salted grouping; the job
    fails if the two disagree.
    """
    docs = _docs(spark, data_dir)
    documents = docs.count()
    report("documents", documents)
    counts = write_job_table(text.word_counts(docs, "direct"), "word-count")
    salted = text.word_counts(docs, "salted", buckets)
    assert_same_table(counts, salted, ["word"], "occurrences", "word counts")
    stats = text.vocabulary_stats(counts)
    return stats.select(F.lit(documents).cast("long").alias("documents"), "tokens", "vocabulary",
                        "mean_word_length")


# Reference SQL (DuckDB dialect, tables registered as views under their names),
# used by the tests to check the jobs above.

TOKENS_SQL = """
SELECT doc_id, CAST(u.pos - 1 AS INTEGER) AS pos, u.token
FROM text_lines, unnest(string_split(text, ' ')) WITH ORDINALITY AS u(token, pos)
WHERE text IS NOT NULL
"""

DOCUMENT_TERM_COUNTS_SQL = f"""
SELECT doc_id, token AS word, CAST(count(*) AS BIGINT) AS occurrences FROM ({TOKENS_SQL}) GROUP BY doc_id, token
"""

WORD_COUNT_SQL = f"SELECT token AS word, CAST(count(*) AS BIGINT) AS occurrences FROM ({TOKENS_SQL}) GROUP BY token"

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM ({WORD_COUNT_SQL}) ORDER BY occurrences DESC, word LIMIT 20
"""

WORD_COUNT_BY_SOURCE_SQL = """
SELECT source, u.token AS word, CAST(count(*) AS BIGINT) AS occurrences
FROM text_lines, unnest(string_split(text, ' ')) AS u(token)
WHERE text IS NOT NULL GROUP BY source, u.token
"""

VOCABULARY_STATS_BY_SOURCE_SQL = f"""
SELECT d.source, d.documents, CAST(coalesce(s.tokens, 0) AS BIGINT) AS tokens,
       CAST(coalesce(s.vocabulary, 0) AS BIGINT) AS vocabulary, s.mean_word_length
FROM (SELECT source, CAST(count(*) AS BIGINT) AS documents FROM text_lines GROUP BY source) d
LEFT JOIN (SELECT source, sum(occurrences) AS tokens, count(*) AS vocabulary,
                  CAST(sum(length(word)) AS DOUBLE) / count(*) AS mean_word_length
           FROM ({WORD_COUNT_BY_SOURCE_SQL}) GROUP BY source) s
ON d.source = s.source
"""

WORD_STATISTICS_REPORT_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM text_lines) AS documents,
       CAST(coalesce(sum(occurrences), 0) AS BIGINT) AS tokens, CAST(count(*) AS BIGINT) AS vocabulary,
       CASE WHEN count(*) > 0 THEN CAST(sum(length(word)) AS DOUBLE) / count(*) END AS mean_word_length
FROM ({WORD_COUNT_SQL})
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH counts AS (SELECT * FROM ({DOCUMENT_TERM_COUNTS_SQL}) WHERE word <> ''),
spread AS (SELECT word, count(*) AS documents FROM counts GROUP BY word),
scored AS (SELECT doc_id, word, occurrences, round(occurrences * ln(
               (SELECT count(*) FROM text_lines WHERE text IS NOT NULL) / CAST(documents AS DOUBLE)), 6) AS score
           FROM counts JOIN spread USING (word))
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, occurrences, score
FROM scored QUALIFY rank <= 10
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched number of distinct words in the corpus."""
    from corespan.operators.sketches import approx_vocabulary

    return approx_vocabulary(_docs(spark, data_dir))
