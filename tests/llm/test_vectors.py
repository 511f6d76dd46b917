import numpy as np
import pytest

from corespan.llm import ann, queries, topk

SCHEMA = "vec_id long, embedding array<float>, score string"


def odd_rows():
    random = np.random.default_rng(1)
    rows = [(i, random.normal(size=24).tolist(), "x") for i in range(600)]
    rows += [(i + 600, rows[7][1], "x") for i in range(40)]
    rows += [(700, None, "x"), (701, [], "x"), (702, [0.0] * 24, "x"), (703, [float("nan")] * 24, "x"),
             (704, [None] + [1.0] * 23, "x"), (705, [float("inf")] * 24, "x"), (None, [1.0] * 24, "x"),
             (800, [1.0, 2.0], "x"), (900, [2.0, 1.0], "x")]
    return rows


def expected(rows, every, k, score, zero):
    usable = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v in ((r[0], r[1]) for r in rows)
              if i is not None and v and None not in v and np.isfinite(v).all() and (zero or any(v))]
    found = {}
    for q, own in usable:
        if q % every == 0:
            scores = sorted((-score(own, v), i) for i, v in usable if i != q and len(v) == len(own))
            found[q] = [(i, -s) for s, i in scores[:k]]
    return found


def collected(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def product(a, b):
    return int(np.floor(1024 * a).astype(np.int64) @ np.floor(1024 * b).astype(np.int64))


def cosine(a, b):
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def test_products_are_exact(spark):
    rows = odd_rows()
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = collected(topk.highest_products(vectors, vectors.where("vec_id % 20 = 0"), 10))
    assert found == {q: v for q, v in expected(rows, 20, 10, product, True).items() if v}


def test_products_of_large_components_are_exact(spark):
    random = np.random.default_rng(2)
    size = [1, 3e3, 1e5, 3e5]
    rows = [(i, (random.normal(size=24) * size[i % 4]).tolist(), "x") for i in range(600)]
    rows += [(600, [1e15] + [0.0] * 23, "x"), (620, [0.0] * 23 + [1e15], "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    asked = vectors.where("vec_id % 25 = 0 and vec_id < 600")
    few = vectors.where("vec_id < 600")
    assert collected(topk.highest_products(few, asked, 10)) == expected(rows[:600], 25, 10, product, True)
    crossed = vectors.where("vec_id >= 600")
    assert collected(topk.highest_products(crossed, crossed, 10)) == {600: [(620, 0)], 620: [(600, 0)]}


def test_products_of_the_table(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert collected(queries.vector_top_products(spark, small)) == expected(rows, 100, 10, product, True)


def test_neighbours_reach_the_recall_with_exact_scores(spark):
    rows = odd_rows()
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = collected(ann.nearest(vectors, vectors.where("vec_id % 20 = 0"), 5))
    want = expected(rows, 20, 5, cosine, False)
    assert set(found) == {q for q, v in want.items() if v}
    by_id = {r[0]: np.array(r[1], np.float32).astype(float) for r in rows if r[0] is not None and r[0] < 700}
    hits = [len({i for i, _ in found[q]} & {i for i, _ in want[q]}) / len(want[q]) for q in found]
    assert np.mean(hits) >= 0.9
    for q in set(found) & set(by_id):
        assert [s for _, s in found[q]] == pytest.approx([cosine(by_id[q], by_id[i]) for i, _ in found[q]])


def test_recall_on_the_table(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want = expected(rows, 50, 5, cosine, False)
    found = collected(queries.near_vectors(spark, small))
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in want[q]}) / 5 for q in want]) >= 0.9


@pytest.mark.parametrize("size", [64, 256])
def test_recall_holds_in_full_chunks_of_random_vectors(size):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(40_000, size))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    asked = (ids[:40], vectors[:40])
    search = ann.CollisionSearch(asked, 5)
    found = {q: [] for q in range(40)}
    for at in range(0, len(ids), 16_384):
        for q, near, scores in search((ids[at:at + 16_384], vectors[at:at + 16_384])):
            found[q] += zip(-scores, near)
    exact = vectors[:40] @ vectors.T
    exact[ids[:40], ids[:40]] = -2
    want = np.argsort(-exact, axis=1)[:, :5]
    assert np.mean([len({i for _, i in sorted(found[q])[:5]} & set(want[q])) / 5 for q in found]) >= 0.95


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame(odd_rows()[:5], SCHEMA)
    for search in (topk.highest_products, ann.nearest):
        assert search(none, none, 5).collect() == []
        assert search(some, none, 5).collect() == []
        assert search(none, some, 5).collect() == []
