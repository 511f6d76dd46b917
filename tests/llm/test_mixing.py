import re
from collections import defaultdict

import pytest

from corespan.llm import mixing, queries


def fill(sizes, weights, total, most):
    """Share out ``total`` by weight, again and again, until no source is above its limit."""
    full, open_ = {}, set(sizes)
    while open_:
        level = (total - sum(full.values())) / sum(weights[s] for s in open_)
        above = {s for s in open_ if level * weights[s] >= most * sizes[s]}
        if not above:
            return full | {s: level * weights[s] for s in open_}
        full |= {s: most * sizes[s] for s in above}
        open_ -= above
    return full


def test_targets_and_takes_of_all_documents(spark, small):
    texts = {r.doc_id: r for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = queries.source_mix(spark, small).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        source = texts[r.doc_id].source
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id].text or ""))
        assert r.taken in (0, r.size, 2 * r.size)
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = r.target
    order = sorted(s for s in sizes if s is not None) + [s for s in sizes if s is None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want = fill(dict(sizes), weights, 1.5 * sum(sizes.values()), 2)
    assert targets == pytest.approx(want)
    assert sum(taken.values()) == pytest.approx(sum(want.values()), rel=0.1)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, queries.source_mix(spark, small).collect()))


def test_close_to_the_target_with_many_documents_and_odd_rows(spark):
    rows = [(i, "one two three", "a" if i % 3 else None, "x") for i in range(20000)]
    rows += [(None, None, "empty", "x"), (1, "", "empty", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mixed = mixing.mix(docs, [1, 3])
    assert mixed.columns == docs.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    sizes = {"a": 13333, None: 6667}
    want = fill(sizes, {"a": 1, None: 1}, 30000, 2)
    assert counts == {s: pytest.approx(want[s], rel=0.03) for s in sizes}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs, [1]).collect() == []
