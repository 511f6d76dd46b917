import hashlib

from tokenizers import Tokenizer

from corespan.llm import bpe, queries

ODD_TEXTS = [
    None, "", " \t\n", "Hello, World's 12½ cafés", "a<|startoftext|>b <|endoftext|><|endoftext|>", "aaaaaaaaaaaa",
    "ΑΣ ΟΔΟΣ İı", "e\u0301 \u0301x", "a\x1cb\x1dc\x85d\u2003e\u200bf", "\x00\ufeff", "한글 中文字 👍🏽", "ab" * 5000,
]


def test_same_ids_and_text_as_the_library_and_rows_kept(spark, vocabulary_file):
    library = Tokenizer.from_file(vocabulary_file)
    vocabulary = bpe.Vocabulary.from_file(vocabulary_file)
    rows = [(i, text, "old") for i, text in enumerate(ODD_TEXTS + ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(found) == len(rows)
    for row in found:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_empty_table(spark, vocabulary_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs, bpe.Vocabulary.from_file(vocabulary_file)).collect() == []


def test_digests_of_all_documents(spark, small, vocabulary_file):
    library = Tokenizer.from_file(vocabulary_file)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for row in queries.token_digests(spark, small).collect():
        ids = library.encode(texts.pop(row.doc_id), add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert not texts
