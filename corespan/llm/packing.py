"""Packing tokenised documents into sequences of a fixed length.

Only the histogram of lengths decides how pieces share sequences.  Patterns of
up to three lengths that fill a sequence exactly are fitted to the histogram
by non-negative least squares: the fit says how often to use each pattern.
The repeats are rounded, and the few pieces that the patterns leave over go to
the fullest sequence that still has room.  Its size depends on the sequence
length alone, so the plan is made once and travels to the tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corespan.llm.bpe import _byte_symbols
from corespan.operators.ranking import with_position
from corespan.session import write_job_table

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIT_ROUNDS = 300
# The fit is made for each of these powers of the length as weight, and the plan with fewer sequences is used.
# A high power suits tables with few short pieces to fill the gaps, a low one those with many.
LENGTH_POWERS = (2, 16)
PIECES_PER_BATCH = 4096


class ByteVocabulary:
    """A byte-level vocabulary file; travels to tasks as its JSON text."""

    def __init__(self, spec: str):
        self.spec = spec

    def __reduce__(self):
        return ByteVocabulary, (self.spec,)

    @classmethod
    def from_file(cls, path: str) -> ByteVocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        parsed = json.loads(self.spec)
        byte_of = {symbol: value for value, symbol in enumerate(_byte_symbols())}
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in parsed["model"]["vocab"].items() if token not in special}
        return tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text; special tokens written out in it become their own ids."""
        return self.encoding.encode_to_numpy(text, allowed_special="all")


def cut(docs: DataFrame, vocabulary: ByteVocabulary, capacity: int, end_id: int) -> DataFrame:
    """Encode documents and cut those longer than ``capacity``.

    Each document is its tokens followed by ``end_id``; a null text has that
    one alone.  All pieces but the first are full.  Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids``, packed as little-endian 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def packed() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(shared.value.encode(text.as_py() or ""), end_id).astype("<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id, piece, start, stop - start, ids[start:stop].tobytes()))
                if len(rows) >= PIECES_PER_BATCH:
                    yield packed()
        if rows:
            yield packed()

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary())])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def full_patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """All descending triples of the present lengths that add up to ``capacity``; 0 stands for no piece."""
    known = np.zeros(capacity + 1, bool)
    known[present] = known[0] = True
    first, second = np.meshgrid(np.flatnonzero(known), np.flatnonzero(known), indexing="ij")
    third = capacity - first - second
    good = (first > 0) & (second <= first) & (third >= 0) & (third <= second)
    first, second, third = first[good], second[good], third[good]
    return np.stack([first, second, third], axis=1)[known[third]]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, power: float) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the histogram.

    A length's error weighs as much as its ``power``, because long pieces left
    over are hard to place.  Each round moves the most promising patterns that
    have no length in common to their best repeats.  These do not touch each
    other, so every round is an exact step of coordinate descent.
    """
    repeats = np.zeros(len(patterns))
    left = counts.astype(np.float64)
    weights = (np.arange(len(counts)) / len(counts)) ** power
    same = patterns[:, :, None] == patterns[:, None, :]
    norms = (same * weights[patterns][:, :, None]).sum(axis=(1, 2))
    for _ in range(FIT_ROUNDS):
        slope = (weights * left)[patterns].sum(axis=1)
        step = np.maximum(slope / norms, -repeats)
        gain = step * (2 * slope - step * norms)
        best = np.argsort(-gain)[:4 * len(counts)]
        used, chosen = {0}, []
        for j, lengths in zip(best[gain[best] > 0.01].tolist(), patterns[best].tolist()):
            if (lengths[0] not in used and (lengths[1] not in used or not lengths[1])
                    and (lengths[2] not in used or not lengths[2])):
                used.update(lengths)
                chosen.append(j)
        if not chosen:
            break
        repeats[chosen] += step[chosen]
        np.subtract.at(left, patterns[chosen], step[chosen, None])
    return repeats


@dataclass
class Plan:
    """Where pieces go, for pieces numbered from 0 in ascending order of length.

    Run ``i`` holds the pieces from ``first[i]`` up to the next run; they go to
    consecutive sequences from ``sequence[i]`` on, all at ``offset[i]``.
    """

    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.searchsorted(self.first, number, side="right") - 1
        return self.sequence[run] + number - self.first[run], self.offset[run]


def plan(histogram: dict[int, int], capacity: int) -> Plan:
    """Spread pieces, given as numbers per length from 1 to ``capacity``, over few sequences."""
    return min((_plan(histogram, capacity, power) for power in LENGTH_POWERS), key=lambda found: found.sequences)


def _plan(histogram: dict[int, int], capacity: int, power: float) -> Plan:
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    taken = np.cumsum(counts) - counts  # the next free number of each length
    runs: list[tuple[int, int, int]] = []
    sequences = 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((int(taken[length]), sequence, offset))
        taken[length] += n
        counts[length] -= n

    patterns = full_patterns(np.flatnonzero(counts), capacity)
    repeats = np.floor(fit_repeats(patterns, counts, power)).astype(np.int64)
    for j in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats > 0)]:
        lengths = [x for x in patterns[j].tolist() if x]
        n = min([int(repeats[j])] + [int(counts[x]) // lengths.count(x) for x in lengths])
        if n > 0:
            offset = 0
            for length in lengths:
                put(length, n, sequences, offset)
                offset += length
            sequences += n

    # Groups of sequences by the room they have left: (first sequence, how many).
    room: dict[int, list[tuple[int, int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        while counts[length]:
            fits = [r for r in room if r >= length]
            space = min(fits, default=capacity)
            if fits:
                start, n = room[space].pop()
                if not room[space]:
                    del room[space]
            else:
                start, n = sequences, -(-int(counts[length]) // (capacity // length))
                sequences += n
            each = min(space // length, -(-int(counts[length]) // n))
            used = min(n, int(counts[length]) // each)
            for i in range(each):
                put(length, used, start, capacity - space + i * length)
            for left, first, size in ((space - each * length, start, used), (space, start + used, n - used)):
                if left and size:
                    room.setdefault(left, []).append((first, size))
    runs.sort()
    first, sequence, offset = (np.array(c, np.int64) for c in zip(*runs)) if runs else [np.zeros(0, np.int64)] * 3
    return Plan(first, sequence, offset, sequences)


def pack(pieces: DataFrame, capacity: int, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``order`` names the columns that tell pieces of one length apart.  The
    pieces of a sequence fill it from offset 0 without gaps, and no sequence
    exceeds the capacity.  All columns travel, so drop ``ids`` if only the
    places matter.  An empty table stays empty.
    """
    pieces = write_job_table(pieces, "pieces")  # numbering reads them twice
    numbered = with_position(pieces, [F.asc("length"), *[F.asc(c) for c in order]], "sequence_id")
    histogram = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(plan(histogram, capacity))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for numbers in batches:
            sequence, offset = shared.value.place(numbers.to_numpy() - 1)
            yield pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], names=["sequence", "offset"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    place = F.arrow_udf(run, "sequence long, offset long")(F.col("sequence_id"))
    return numbered.withColumn("offset", place).select(
        *pieces.columns, F.col("offset.sequence").alias("sequence_id"), F.col("offset.offset").alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, joined from packed pieces that kept their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
