import zlib
from collections import defaultdict

from corespan.llm import queries, sharding


def check(rows, texts, shards):
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    sizes = [sum(r.size for r in by_shard[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    for part in by_shard.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts)


def test_even_shards_although_one_text_fills_half_the_table(spark):
    texts = ["same"] * 3000 + [f"text {i} " + "é" * (i % 50) for i in range(3000)] + [None, "", "x" * 2000]
    docs = spark.createDataFrame([(None if i % 7 == 0 else i % 900, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, shard int")
    rows = sharding.shard_by_bytes(docs, 8).collect()
    check(rows, texts, 8)
    per_text = defaultdict(set)
    for r in rows:
        per_text[r.text_crc32].add(r.shard)
    assert sum(len(s) > 1 for s in per_text.values()) <= 8


def test_all_documents(spark, small):
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    check(queries.document_shards(spark, small).collect(), texts, 16)


def test_shards_hold_whole_rows_in_folders_of_their_own(spark):
    rows = [(i, None if i % 50 == 0 else f"text {i % 300} " + "a" * (i % 40), f"source {i % 3}") for i in range(1000)]
    found = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string, source string"), 4)
    placed = {r.doc_id: r.shard for r in found.collect()}
    stored = {}
    for shard in range(4):
        files = [f for f in found.inputFiles() if f"/shard={shard}/" in f]
        for r in spark.read.parquet(*files).collect():
            assert placed[r.doc_id] == shard
            stored[r.doc_id] = (r.doc_id, r.text, r.source)
    assert [stored[i] for i in range(1000)] == rows


def test_empty_table(spark):
    assert sharding.shard_by_bytes(spark.createDataFrame([], "doc_id long, text string"), 4).collect() == []


def test_columns_with_the_names_of_helpers_stay(spark):
    rows = [(i, "text " * i, *range(i, i + 7)) for i in range(20)]
    names = ["key", "range", "file", "place", "rows", "before", "_key"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} long" for n in names))
    found = sharding.shard_by_bytes(docs, 3).select(docs.columns).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == rows
