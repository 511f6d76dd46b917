import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from corespan.llm import neardup, queries
from corespan.llm.components import connected_components


def shingles(text, width):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, least=80):
    """Component of every id, comparing all pairs."""
    sets = {i: shingles(t, width) for i, t in rows if i is not None}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= least * (len(sets[a]) + len(sets[b]) - shared):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_components_of_the_table(spark, small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.duplicate_documents(spark, small).collect()}
    assert found == brute_force(rows, 4)


@pytest.fixture
def odd_docs(spark):
    base = " ".join(f"word{i}" for i in range(60))
    rows = [(i, base, "x") for i in range(5, 12)]
    rows += [(20 + i, base.replace(f"word{i * 3}", "other"), "x") for i in range(20)]  # a family of near copies
    rows += [(50, "Short Text", "x"), (51, "short  text", "x"), (52, "short texts", "x"), (60, None, "x"), (61, "", "x"), (62, " \n", "x"),
             (70, base + " end", "x"), (70, base + " end", "x"), (71, "alone " * 40, "x"), (None, base, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string")


def test_odd_rows(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    found = neardup.near_duplicates(odd_docs).collect()
    assert len(found) == len(rows)
    want = brute_force(rows, 5)
    for r in found:
        assert (r.component_id, r.kept) == (want[r.doc_id][1:] if r.doc_id is not None else (None, True))


def test_one_of_each_group_stays(odd_docs):
    left = neardup.keep_one(odd_docs)
    assert left.columns == odd_docs.columns
    want = brute_force([(r.doc_id, r.text) for r in odd_docs.collect()], 5)
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted(i for i, v in want.items() if v[2])


@pytest.mark.parametrize("words", [1, neardup.FILTER_WORDS])
def test_ids_are_removed_exactly_however_full_the_filter(spark, monkeypatch, words):
    monkeypatch.setattr(neardup, "FILTER_WORDS", words)
    docs = spark.createDataFrame([(i, "a", i) for i in [*range(500), 7, 8]] + [(None, "a", 0)], "doc_id long, word string, bits long")
    left = neardup._without(docs, spark.range(0, 500, 7).toDF("doc_id"))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted([i for i in range(500) if i % 7] + [8])
    assert left.where("doc_id is null").count() == 1


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "LEAF", 8)
    monkeypatch.setattr(neardup, "DEPTH", 2)
    words = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join(words[:i] + ["new"] + words[i + 1:])) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in neardup.near_duplicates(docs).collect()} == {0}


def test_a_family_costs_in_proportion_to_its_size(spark, monkeypatch):
    monkeypatch.setattr(neardup, "LEAF", 16)
    rows = {}
    for n in (200, 800):
        large = spark.range(n).select(F.lit(1).cast("long").alias("node"), F.col("id").alias("member"), F.lit(n).cast("long").alias("count"))
        together = spark.range(n).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("component"))
        assert neardup._still_apart(large, together).isEmpty()
        alone = together.where("node <> 5")  # one member is not linked yet: it has to meet all others
        met = neardup._still_apart(large, alone)
        assert met.join(met.where("member = 5").select("node"), "node").select("member").distinct().count() == n
        rows[n] = neardup._with_representatives(large).count() + met.count()
    assert rows[800] < 5 * rows[200]


def test_pairs_that_share_a_common_passage_are_found(spark, monkeypatch):
    monkeypatch.setattr(neardup, "LEAF", 8)  # so that every path goes down to the last branching
    passage = [f"common{i}" for i in range(150)]
    rows = []
    for pair in range(80):
        own = [f"own{pair}x{i}" for i in range(60)]
        rows += [(2 * pair, " ".join(passage + own)), (2 * pair + 1, " ".join(passage + own[:20] + [f"other{pair}x{i}" for i in range(17)] + own[37:]))]
    want = brute_force(rows, 5)
    assert {c for _, c, _ in want.values()} == set(range(0, 160, 2))
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == want


def test_empty_table(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_chains_become_one_component(spark):
    links = [(i, i + 1) for i in range(100, 150)] + [(7, 3), (3, 7), (9, 9)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 151)}, 3: 3, 7: 3}
