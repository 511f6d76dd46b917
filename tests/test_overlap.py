"""Common buyers, cohorts and keywords, against SQL and small cases."""

import numpy as np
import pytest

from corespan.operators import overlap
from corespan.operators import text as text_ops
from corespan.plans import retail, text
from tests.conftest import data_dir
from tests.sqlcheck import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (retail.customer_retention, retail.CUSTOMER_RETENTION_SQL),
    (retail.related_products, retail.RELATED_PRODUCTS_SQL),
    (text.document_keywords, text.DOCUMENT_KEYWORDS_SQL),
])
def test_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_common_members_in_blocks(monkeypatch):
    monkeypatch.setattr(overlap, "COUNTS_AT_ONCE", 3)
    held = np.random.default_rng(5).random((9, 30)) < 0.3
    items, members = np.nonzero(held)
    blocks = list(overlap.common_members(items, members))
    found = {(a, b): n for block in blocks for a, b, n in zip(*(c.tolist() for c in block))}
    product = held.astype(int) @ held.T
    assert len(blocks) > 1
    assert found == {(a, b): product[a, b] for a in range(9) for b in range(a + 1, 9) if product[a, b]}


def test_no_purchases(spark):
    none = spark.createDataFrame([], "product string, customer long")
    assert overlap.most_similar(none, "product", "customer", 3).collect() == []


def test_frequent_and_other_words_score_alike(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a a b"), (2, "a c"), (3, ""), (4, None), (5, "a b b c d")], "doc_id long, text string")
    found = []
    for most in (1, 100):
        monkeypatch.setattr(text_ops, "FREQUENT_WORDS", most)
        found.append(sorted(map(tuple, text_ops.keywords(docs, 2).collect())))
    assert found[0] == found[1]
    assert [(d, w) for d, _, w, _, _ in found[0]] == [(1, "b"), (1, "a"), (2, "c"), (2, "a"), (5, "b"), (5, "d")]
