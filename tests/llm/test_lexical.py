import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corespan.llm import lexical, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, items, k):
    """Score every document for every item."""
    held = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in docs}
    held = {i: c for i, c in held.items() if c}
    n, length = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in df.items()}
    found = []
    for item, text in items:
        asked = Counter(TERM.findall((text or "").translate(LOWER)))
        scored = []
        for i, c in held.items():
            m = 25 + 75 * c.total() * n // length
            score = sum(q * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, q in asked.items() if t in c)
            if score > 0:
                scored.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_rankings_as_scoring_every_document(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").dropna().groupBy("item_id")
             .agg({"text": "min"}).collect()]
    found = queries.item_rankings(spark, folder).collect()
    assert sorted(map(tuple, found)) == expected(docs, items, 10)


def test_ties_nulls_and_odd_words(spark):
    docs = [(i, t) for i, t in enumerate(
        [None, "", "...", "Köln köln", "KÖLN x", "a b c", "a b c", "A-b_c", "b c d e f", "a" * 50000, "a\x00b\x7fc",
         *["same words here"] * 40])]
    items = [(1, "a B c"), (2, "köln"), (3, None), (4, "nowhere"), (5, "same same HERE"), (6, "")]
    found = lexical.rank(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string"), 5).collect()
    assert sorted(map(tuple, found)) == expected(docs, items, 5)


@pytest.mark.parametrize("docs,items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_rank(spark, docs, items):
    found = lexical.rank(spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")),
                         spark.createDataFrame(items, "item_id long, text string"))
    assert found.collect() == []
