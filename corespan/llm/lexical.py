"""Ranked lexical search with blocked posting lists.

Each document becomes a vector: the impact of every term that is asked for.
A task indexes the documents it holds.  A term's posting list is clustered by
the similarity of its documents into blocks, and each block keeps the highest
impact of every term in it.  A question's score against such a summary is an
upper bound for all documents of the block, so a block is skipped only if
nothing in it can enter the results; in all others every document is scored.

A question opens its lists from the most to the least valuable term.  Once the
lists that are left cannot lift a document above the last result, documents
that occur only there are out, and the rest of the lists stay closed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corespan.session import write_job_table

# Letters and digits of ASCII in lower case; every other character of ASCII separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
QUESTION_BYTES = 8_000_000
CHUNK_POSTINGS = 2_000_000
# Entries of block summaries that an index keeps at once, 8 bytes each.
SUMMARIES_HELD = 8_000_000
BLOCK_DOCS = 64
DIRECTIONS = 12
IMPACT = 1_000_000_000


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def count_terms(docs: DataFrame, wanted: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms of the text, repeats included), and the places and counts of the ``wanted`` ones."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = shared.value.get
        for batch in batches:
            sizes, found, counts, ends = [], [], [], [0]
            for text in batch["text"]:
                words = terms(text.as_py())
                sizes.append(len(words))
                own = Counter(map(place, words))
                own.pop(None, None)
                found += own.keys()
                counts += own.values()
                ends.append(len(found))
            bounds = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(bounds, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))], names=["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


class Index:
    """The documents of one chunk: their vectors by row, and a blocked posting list for each term asked for."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, found: np.ndarray, impacts: np.ndarray, size: int):
        self.ids, self.found, self.impacts = ids, found, impacts.astype(np.int32)
        self.starts, self.lengths = ends[:-1], np.diff(ends)
        rows = np.repeat(np.arange(len(ids), dtype=np.int32), self.lengths)
        by_term = np.argsort(found, kind="stable")
        self.members = rows[by_term]
        self.list_ends = np.searchsorted(found[by_term], np.arange(size + 1))
        self.highest = np.zeros(size, np.int64)
        np.maximum.at(self.highest, found, impacts)
        # Similar vectors stay similar after a projection on a few random directions.
        lines = np.random.default_rng(5).normal(size=(size, DIRECTIONS)).astype(np.float32)
        weight = impacts.astype(np.float32)
        self.places = np.stack([np.bincount(rows, weight * line[found], minlength=len(ids)) for line in lines.T], 1)
        self.places /= np.maximum(np.linalg.norm(self.places, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple] = {}
        self.held = 0

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the vector entries of ``docs`` and where each document's begin."""
        lengths = self.lengths[docs]
        begins = np.cumsum(lengths) - lengths
        return np.arange(lengths.sum()) + np.repeat(self.starts[docs] - begins, lengths), begins

    def blocks(self, term: int) -> tuple:
        """A term's documents in blocks of similar ones, made when the term is asked for and kept while there is room.

        Returns the documents, the block ends, and the summaries: the terms of
        each block with their highest impact, and where each summary begins.
        """
        if term not in self.lists:
            docs = self.members[self.list_ends[term]:self.list_ends[term + 1]]
            leaders = self.places[docs[::BLOCK_DOCS]]
            block = np.concatenate([(self.places[docs[at:at + 4096]] @ leaders.T).argmax(axis=1)
                                    for at in range(0, len(docs), 4096)])
            order = np.argsort(block, kind="stable")
            docs = docs[order]
            block = np.unique(block[order], return_inverse=True)[1]
            ends = np.append(np.flatnonzero(np.diff(block)) + 1, len(docs))
            at, _ = self.entries(docs)
            key = np.repeat(block, self.lengths[docs]) * len(self.highest) + self.found[at]
            order = np.argsort(key, kind="stable")
            key = key[order]
            first = np.flatnonzero(np.diff(key, prepend=-1))
            tops = np.maximum.reduceat(self.impacts[at][order], first)
            owner, inside = np.divmod(key[first], len(self.highest))
            if self.held + len(tops) > SUMMARIES_HELD:
                self.lists, self.held = {}, 0
            self.held += len(tops)
            self.lists[term] = docs, ends, inside.astype(np.int32), tops, np.searchsorted(owner, np.arange(len(ends)))
        return self.lists[term]

    def scores(self, docs: np.ndarray, question: np.ndarray) -> np.ndarray:
        at, begins = self.entries(docs)
        return np.add.reduceat(question[self.found[at]] * self.impacts[at], begins)

    def best(self, question: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores that may belong to the ``k`` best; all documents that score above ``least`` compete."""
        asked = np.flatnonzero(question * self.highest)
        worth = question[asked] * self.highest[asked]
        order = np.argsort(-worth, kind="stable")
        still_possible = np.cumsum(worth[order][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for term, possible in zip(asked[order].tolist(), still_possible.tolist()):
            if possible < least:
                break
            docs, ends, inside, tops, begins = self.blocks(term)
            bounds = np.add.reduceat(question[inside] * tops, begins)
            order_blocks = np.argsort(-bounds, kind="stable")
            for at in range(0, len(order_blocks), 16):
                group = order_blocks[at:at + 16]
                group = group[bounds[group] >= least]
                if not len(group):
                    break
                new = np.concatenate([docs[(ends[b - 1] if b else 0):ends[b]] for b in group.tolist()])
                new = new[~seen[new]]
                if not len(new):
                    continue
                seen[new] = True
                found = self.scores(new, question)
                good = found >= max(least, 1)
                ids = np.append(ids, self.ids[new[good]])
                scores = np.append(scores, found[good])
                if len(ids) > k:
                    top = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[top], scores[top]
                if len(ids) == k:
                    least = max(least, int(scores.min()))
        return ids, scores


def _search(counted: DataFrame, questions: list[tuple[int, dict[int, int]]], weights: np.ndarray, documents: int,
            length: int, k: int) -> DataFrame:
    """The best documents of every chunk for each question, as ``item_id``, ``doc_id`` and ``score``."""
    shared = counted.sparkSession.sparkContext.broadcast((questions, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = shared.value
        least = [0] * len(asked)

        def answers(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
            chunk = chunk.combine_chunks()
            sizes = np.diff(ends := np.append(0, np.cumsum(chunk["terms"].combine_chunks().value_lengths().to_numpy())))
            found = chunk["terms"].combine_chunks().flatten().to_numpy()
            counts = chunk["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            share = 25 + 75 * chunk["n"].to_numpy() * documents // length
            impacts = IMPACT * counts // (1000 * counts + 8 * np.repeat(share, sizes))
            index = Index(chunk["doc_id"].to_numpy(), ends, found, impacts, len(weight))
            items, docs, scores = [], [], []
            for i, (item, own) in enumerate(asked):
                question = np.zeros(len(weight), np.int64)
                places = np.fromiter(own, np.int64, len(own))
                question[places] = weight[places] * np.fromiter(own.values(), np.int64, len(own))
                best, value = index.best(question, k, least[i])
                if len(best) == k:
                    least[i] = max(least[i], int(value.min()))
                items.append(np.full(len(best), item))
                docs.append(best)
                scores.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (items, docs, scores)],
                                             names=["item_id", "doc_id", "score"])

        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch["terms"].flatten())
            if postings >= CHUNK_POSTINGS:
                yield from answers(pa.Table.from_batches(held))
                held, postings = [], 0
        if postings:
            yield from answers(pa.Table.from_batches(held))

    return counted.where("size(terms) > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def rank(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; further columns are ignored.  Terms are runs of letters and
    digits, with ASCII letters in lower case.  A document scores for every term
    of the item, repeats included, more for terms that few documents hold and
    for those that fill more of the document.  Only scores above 0 are
    returned; equal ones are ordered by ``doc_id``.

    Null texts have no terms.  Rows without an id are ignored.  If an item's id
    repeats, its smallest text is used.  Items are answered in blocks of
    about ``QUESTION_BYTES`` of text, which travel to the tasks.
    """
    spark = docs.sparkSession
    asked = write_job_table(items.where("item_id is not null and text is not null").groupBy("item_id")
                            .agg(F.min("text").alias("text")), "items")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUESTION_BYTES) or 1
    parts = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        questions = [(r.item_id, Counter(terms(r.text))) for r in rows]
        wanted = {term: i for i, term in enumerate(sorted(set().union(*[q for _, q in questions])))}
        counted = write_job_table(count_terms(docs.where("doc_id is not null"), wanted), "term-counts")
        documents, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(wanted), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()],
                           np.int64)
        numbered = [(item, {wanted[t]: n for t, n in own.items()}) for item, own in questions]
        parts.append(write_job_table(_search(counted, numbered, weights, documents, length, k), "answers"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
