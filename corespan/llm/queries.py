"""Jobs over a folder of corpus tables: one thin query per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corespan.llm import ann, bpe, chat, language, lexical, merkle, mixing, neardup, packing, sharding, topk, urls, warc
from corespan.session import read_table

SOURCE_WEIGHTS = [5, 2, 1]
URL_RULES = [urls.Rule("allow", "org"), urls.Rule("block", "example.org", "/es/"),
             urls.Rule("block", "example.org", "/en/1"), urls.Rule("allow", "com", "/fr/"),
             urls.Rule("block", "com", "/de/")]


def default_vocabulary() -> bpe.Vocabulary:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; token counts and digests of both results."""
    vocabulary = default_vocabulary()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    done = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Deal all documents into shards of near-equal size in bytes."""
    placed = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    taken = mixing.with_copies(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def vector_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer inner products for every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return topk.highest_products(vectors, vectors.where("vec_id % 100 = 0"), 10)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations as canonical turns with recovered roles."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their four-word shingles."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"), width=4, least=0.8)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    judged = urls.judge(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read the archives back."""
    index = warc.write_archives(read_table(spark, data_dir, "pages"))
    return warc.read_archives(index, html=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from what four fifths of them teach."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    network = language.train(docs.where(~held_out))
    return language.predict(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five near neighbours by cosine for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return ann.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against the root of a hash tree, after a made-up change to a third of them.

    The change lower-cases a text, so the rows it alters, and only they, must fail the proof.
    """
    docs = read_table(spark, data_dir, "documents")

    def leaf(text: Column) -> Column:
        return merkle.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"),
                         F.when(altered, leaf(merkle.lower_ascii(F.col("text")))).alias("altered"))
    tree = merkle.manifest(leaves, "doc_id", "lang", "leaf")
    return tree.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("steps")), 256).alias("proof_sha256"),
        merkle.fold(F.coalesce("altered", "leaf"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def packed_documents(spark: SparkSession, data_dir: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack the tokens of all documents into sequences; where each piece went and a checksum of its ids."""
    vocabulary = packing.ByteVocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.cut(read_table(spark, data_dir, "documents"), vocabulary, capacity, end_id)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def item_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their terms."""
    return lexical.rank(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 10)
