import hashlib

import pytest
from pyspark.sql import functions as F

from corespan.llm import merkle, queries


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of a list of digests, and for each the siblings on its way, by plain recursion."""
    proofs = [[] for _ in nodes]
    held = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in held[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        held = [[leaf for i in run for leaf in held[i]] for run in runs]
        nodes = [sha(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def expected(rows):
    """{id: (subroot, root, siblings)} for rows of (id, group, leaf)."""
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted(r for r in rows if r[1] == g) for g in groups}
    trees = {g: tree([leaf for _, _, leaf in members[g]]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    return {row[0]: (trees[g][0], root, "".join(proof + above[i]))
            for i, g in enumerate(groups) for row, proof in zip(members[g], trees[g][1])}


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_witnesses_equal_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 8, "a": 9, "b": 64, "c": 65, "é": 200, "z": 2, "zz": 3, "Z": 7, "~": 1}
    rows = [(i * 1000 + n, g, sha(str(i), str(n))) for n, (g, size) in enumerate(sizes.items()) for i in range(size)]
    found = merkle.manifest(spark.createDataFrame(rows, "id long, place string, leaf string"), "id", "place", "leaf", levels)
    assert found.columns == ["id", "place", "leaf", "subroot", "root", "steps"]
    checked = found.select("id", "subroot", "root", merkle.siblings(F.col("steps")).alias("proof"),
                           merkle.fold(F.col("leaf"), F.col("steps")).alias("folded")).collect()
    assert {r.id: (r.subroot, r.root, r.proof) for r in checked} == expected(rows)
    assert all(r.folded == r.root for r in checked) and len(checked) == len(rows)


def test_empty_table_and_repeated_or_null_ids(spark):
    schema = "id long, lang string, leaf string"
    assert merkle.manifest(spark.createDataFrame([], schema), "id", "lang", "leaf").collect() == []
    rows = [(None, "x", sha("1")), (4, "x", sha("2")), (4, "x", sha("2"))]
    found = merkle.manifest(spark.createDataFrame(rows, schema), "id", "lang", "leaf").collect()
    assert {r.root for r in found} == {sha(sha("1"), sha("2"), sha("2"))}


def test_altered_documents_and_only_they_fail(spark, small):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{small}/documents.parquet").withColumn(
        "third", F.crc32(F.col("doc_id").cast("string")) % 3 == 0).collect()}

    def leaf(d):
        values = [None if v is None else str(v) for v in (d.doc_id, d.source, d.lang, d.n_chars, d.text)]
        return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])

    want = expected([(d.doc_id, d.lang, leaf(d)) for d in docs.values()])
    found = queries.document_witnesses(spark, small).collect()
    assert len(found) == len(docs)
    for r in found:
        d = docs[r.doc_id]
        changed = d.third and d.text is not None and any("A" <= c <= "Z" for c in d.text)
        assert (r.leaf, r.verified) == (leaf(d), not changed)
        assert (r.subroot, r.root, r.proof_sha256) == (*want[r.doc_id][:2], sha(want[r.doc_id][2]))
