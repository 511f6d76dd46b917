import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corespan.llm import packing, queries


@pytest.fixture(scope="session")
def byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ODD_TEXTS = [None, "", " ", "a <|endoftext|>b", "Hello, World's 12½ cafés\n\n x", "\x00﻿ é", "한글 中文字 👍🏽", "ab" * 3000,
             "one two three " * 400]


def check_gapless(rows, capacity):
    """Every sequence is filled from 0 without gaps; returns how many there are."""
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert all(n <= capacity for n in used.values())
    return len(used)


def test_sequences_hold_the_ids_of_the_library(spark, byte_file):
    library = Tokenizer.from_file(byte_file)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS * 2)], "doc_id long, text string, ids string")
    vocabulary = packing.ByteVocabulary.from_file(byte_file)
    packed = packing.pack(packing.cut(docs, vocabulary, 100, 2), 100).cache()
    rows = packed.collect()
    check_gapless(rows, 100)
    ids = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    for i, text in enumerate(ODD_TEXTS * 2):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 100 for r in own[1:])
        joined = np.concatenate([ids[r.sequence_id][r.offset:r.offset + r.length] for r in own]).tolist()
        assert joined == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own[:-1]]).tolist()


def test_empty_table(spark, byte_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pieces = packing.cut(docs, packing.ByteVocabulary.from_file(byte_file), 100, 2)
    assert packing.pack(pieces, 100).collect() == []


@pytest.mark.parametrize("n,spread", [(1, 1), (500, 30), (20_000, 200), (200_000, 1023), (5_000_000, 300)])
def test_plans_are_near_the_bound_and_place_every_piece(n, spread):
    draw = np.random.default_rng(n)
    lengths = np.minimum(1 + draw.exponential(spread, min(n, 200_000)).astype(int), 1024)
    counts = np.bincount(lengths) * max(1, n // 200_000)
    plan = packing.plan({i: int(c) for i, c in enumerate(counts) if c}, 1024)
    ordered = np.repeat(np.arange(len(counts)), counts)
    sequence, offset = plan.place(np.arange(len(ordered)))
    order = np.lexsort((offset, sequence))
    ends = (offset + ordered)[order]
    starts_anew = np.diff(sequence[order], prepend=-1) != 0
    assert (offset[order] == np.where(starts_anew, 0, np.roll(ends, 1))).all() and ends.max() <= 1024
    assert starts_anew.sum() == plan.sequences
    long = counts[513:].sum()
    assert plan.sequences <= max(-(-int(ordered.sum()) // 1024), long) * 1.01 + 1


def test_pieces_of_all_documents(spark, small, byte_file):
    library = Tokenizer.from_file(byte_file)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = queries.packed_documents(spark, small).collect()
    sequences = check_gapless(rows, 1024)
    assert sequences <= 1.03 * sum(r.length for r in rows) / 1024
    pieces = {(r.doc_id, r.piece): r for r in rows}
    for doc_id, text in texts.items():
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [2], "<u4")
        for piece, start in enumerate([0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]):
            r = pieces.pop((doc_id, piece))
            assert (r.start, r.ids_crc32) == (start, zlib.crc32(ids[start:start + r.length].tobytes()))
    assert not pieces
