import pytest

from corespan.operators import text
from corespan.plans import text as jobs
from tests.conftest import data_dir
from tests.sqlcheck import assert_matches_sql

WORDS4 = ["a b a", "A  b,", "", "é😀 a "]


@pytest.fixture(scope="module")
def words4(spark):
    rows = [(i, t) for i, t in enumerate(WORDS4)] + [(9, None)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_words4_counts(words4):
    for strategy in text.STRATEGIES:
        got = {r["word"]: r["occurrences"] for r in text.word_counts(words4, strategy, buckets=3).collect()}
        assert got == {"a": 3, "": 3, "A": 1, "b": 1, "b,": 1, "é😀": 1}
    stats = text.vocabulary_stats(text.word_counts(words4)).first()
    assert (stats["tokens"], stats["vocabulary"]) == (10, 6)
    assert stats["mean_word_length"] == pytest.approx(7 / 6)


def test_tokens_keep_positions_and_separators(spark):
    docs = spark.createDataFrame([(1, "x\ty  z\n"), (2, None), (3, " ")], "doc_id long, text string")
    got = sorted((r["doc_id"], r["pos"], r["token"]) for r in text.tokens(docs).collect())
    assert got == [(1, 0, "x\ty"), (1, 1, ""), (1, 2, "z\n"), (3, 0, ""), (3, 1, "")]


def test_empty_corpus_has_null_mean(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    stats = text.vocabulary_stats(text.word_counts(docs)).first()
    assert (stats["tokens"], stats["vocabulary"], stats["mean_word_length"]) == (0, 0, None)


CASES = [
    (jobs.tokenize_documents, jobs.TOKENS_SQL),
    (jobs.document_term_counts, jobs.DOCUMENT_TERM_COUNTS_SQL),
    (jobs.word_count, jobs.WORD_COUNT_SQL),
    (jobs.top_words, jobs.TOP_WORDS_SQL),
    (jobs.word_count_by_source, jobs.WORD_COUNT_BY_SOURCE_SQL),
    (jobs.vocabulary_stats_by_source, jobs.VOCABULARY_STATS_BY_SOURCE_SQL),
    (jobs.word_statistics_report, jobs.WORD_STATISTICS_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_sketched_vocabulary_is_close(spark):
    folder = data_dir("sf0.01")
    est = jobs.approx_vocabulary_size(spark, folder).first()["vocabulary"]
    exact = jobs.word_count(spark, folder).count()
    assert abs(est - exact) <= 0.03 * exact
