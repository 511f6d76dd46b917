"""A training corpus from raw documents: language, duplicates, source mix, tokens.

Each stage takes the session, the documents its predecessor kept and the
folder of the input tables.  Stages are written to shared storage one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corespan.llm import bpe, language, mixing, neardup
from corespan.llm.queries import SOURCE_WEIGHTS, default_vocabulary
from corespan.session import read_table, write_job_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that read like a labelled language; noise and texts without letters go."""
    return language.keep_recognised(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return neardup.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its share of the mix."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    return bpe.encode(docs, default_vocabulary())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_job_table(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
