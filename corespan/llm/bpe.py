"""Byte-pair encoding and decoding with a published vocabulary file.

A task takes the distinct words of a block of texts and keeps a pair
occurrence index: for each merge rank, the positions where its pair stands.
Ranks that occur are applied in ascending order to all their positions at
once; a merge lists the pairs it creates under their own ranks.  Each distinct
word is therefore merged once, however often the texts repeat it.

The vocabulary is a ``tokenizers`` JSON file of the word-end kind: texts are
NFC-normalised and lower-cased, white space is dropped, and the last symbol of
a word carries a suffix.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space as the vocabulary's normaliser sees it; str.split() also cuts at
# the four separators U+001C to U+001F, which are ordinary symbols here.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SEPARATORS = "\x1c\x1d\x1e\x1f"
BLOCK_CHARS = 1_000_000
DECODED_ROWS = 256
BLOCK_WORDS = 10_000
CACHE_WORDS = 250_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """Encodes words to ids and ids to text; travels to tasks as its JSON text."""

    def __init__(self, spec: str):
        self.spec = spec

    def __reduce__(self):
        return Vocabulary, (self.spec,)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    @cached_property
    def parsed(self) -> dict:
        return json.loads(self.spec)

    @cached_property
    def tokens(self) -> dict[int, str]:
        """Token string of every id, special tokens included."""
        found = {i: token for token, i in self.parsed["model"]["vocab"].items()}
        return found | {i: token for token, i in self.specials.items()}

    @cached_property
    def specials(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self.parsed["added_tokens"]}

    @cached_property
    def special_pattern(self) -> regex.Pattern | None:
        if not self.specials:
            return None
        longest_first = sorted(self.specials, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")

    @cached_property
    def word_pattern(self) -> regex.Pattern:
        for step in self.parsed["pre_tokenizer"]["pretokenizers"]:
            if step["type"] == "Split":
                return regex.compile(step["pattern"]["Regex"])
        raise ValueError("the vocabulary file has no pattern that splits words")

    @cached_property
    def merges(self) -> tuple[list[dict[int, int]], list[tuple[int, int, int]]]:
        """For each left id the ranks by right id, and (left, right, merged id) of each rank."""
        ids = self.parsed["model"]["vocab"]
        rules = [(ids[a], ids[b], ids[a + b]) for a, b in self.parsed["model"]["merges"]]
        ranks: list[dict[int, int]] = [{} for _ in range(max(ids.values()) + 1)]
        for rank, (a, b, _) in enumerate(rules):
            ranks[a][b] = rank
        return ranks, rules

    @cached_property
    def byte_ids(self) -> np.ndarray:
        """Ids of the 256 bytes inside a word, then of the same bytes at its end."""
        ids, end = self.parsed["model"]["vocab"], self.parsed["model"]["end_of_word_suffix"] or ""
        symbols = _byte_symbols()
        return np.array([ids[s] for s in symbols] + [ids[s + end] for s in symbols])

    @cached_property
    def byte_ranks(self) -> np.ndarray:
        """Rank of each pair of single bytes, places as in ``byte_ids``; -1 where there is none."""
        ranks, ids = self.merges[0], self.byte_ids.tolist()
        return np.array([[ranks[a].get(b, -1) for b in ids] for a in ids], dtype=np.int32)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of each non-empty word, as packed 32-bit integers."""
        rank_of, rules = self.merges
        encoded = [word.encode() for word in words]
        codes = np.frombuffer(b"".join(encoded), np.uint8).astype(np.int32)
        ends = np.cumsum([len(data) for data in encoded])
        codes[ends - 1] += 256
        symbols = self.byte_ids[codes].tolist()
        following, preceding = np.arange(1, len(codes) + 1), np.arange(-1, len(codes) - 1)
        following[ends - 1] = preceding[np.append(0, ends[:-1])] = -1
        following, preceding = following.tolist(), preceding.tolist()

        found = self.byte_ranks[codes[:-1], codes[1:]]
        found[ends[:-1] - 1] = -1  # the next byte belongs to another word
        places = np.flatnonzero(found >= 0)
        places = places[np.argsort(found[places], kind="stable")]
        present, first = np.unique(found[places], return_index=True)
        positions = {rank: at.tolist() for rank, at in zip(present.tolist(), np.split(places, first[1:]))}
        active = list(positions)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, merged = rules[rank]
            places = positions.pop(rank)
            if left == right:
                places.sort()  # in a run of equal symbols the leftmost pair goes first
            for i in places:
                j = following[i]
                if j < 0 or symbols[i] != left or symbols[j] != right:
                    continue  # an earlier merge took one of the two
                symbols[i], symbols[j] = merged, -1
                before, after = preceding[i], following[j]
                following[i] = after
                if after >= 0:
                    preceding[after] = i
                    new = rank_of[merged].get(symbols[after])
                    if new is not None:
                        if new not in positions:
                            positions[new] = []
                            heapq.heappush(active, new)
                        positions[new].append(i)
                if before >= 0:
                    new = rank_of[symbols[before]].get(merged)
                    if new is not None:
                        if new not in positions:
                            positions[new] = []
                            heapq.heappush(active, new)
                        positions[new].append(before)

        left_over = np.array(symbols, dtype=np.int32)
        kept = left_over >= 0
        packed = left_over[kept].tobytes()
        bounds = [0, *(4 * np.cumsum(kept)[ends - 1]).tolist()]
        return [packed[a:b] for a, b in zip(bounds, bounds[1:])]

    def pieces(self, text: str) -> list[str]:
        """Runs without white space; special tokens are pieces of their own."""
        if self.special_pattern and any(s in text for s in self.specials):
            found = []
            for part in self.special_pattern.split(text):
                found += [part] if part in self.specials else self._runs(part)
            return found
        return self._runs(text)

    @staticmethod
    def _runs(text: str) -> list[str]:
        if any(c in text for c in SEPARATORS):
            return [x for x in regex.split(f"[{SPACE}]+", text) if x]
        return text.split()

    def words(self, piece: str) -> list[str]:
        if piece.isascii() and piece.isalpha():
            return [piece.lower()]
        # Lower-casing works letter by letter: no final form of the Greek sigma.
        return self.word_pattern.findall(
            unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower())


class Encoder:
    """Encodes blocks of texts and remembers the pieces it has met.

    Pieces live in two generations of at most ``CACHE_WORDS`` together, not
    counting the current block: once the younger one is half of that, it
    becomes the older one.  Pieces that recur move back to the younger
    generation, so common words stay however many rare ones pass by.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [self.vocabulary.pieces(t) for t in texts]
        if len(self.known) > CACHE_WORDS // 2:
            self.known, self.older = {}, self.known
        known = self.known
        new = set().union(*split).difference(known)
        for piece in new & self.older.keys():
            known[piece] = self.older[piece]
        new.difference_update(known)
        specials = self.vocabulary.specials
        parts = {p: self.vocabulary.words(p) for p in new if p not in specials}
        distinct = {w for words in parts.values() for w in words}
        # A normalised word of letters only is also the piece that consists of it.
        ids = {w: known[w] for w in distinct & known.keys() if w.isalpha()}
        unknown = list(distinct.difference(ids))
        for at in range(0, len(unknown), BLOCK_WORDS):
            words = unknown[at:at + BLOCK_WORDS]
            merged = dict(zip(words, self.vocabulary.merge_words(words)))
            ids.update(merged)
            known.update((w, packed) for w, packed in merged.items() if w.isalpha())
        for piece, words in parts.items():
            known[piece] = b"".join([ids[w] for w in words])
        for piece in new & specials.keys():
            known[piece] = np.int32(specials[piece]).tobytes()
        return [b"".join([known[p] for p in pieces]) for pieces in split]


_last_encoder: list[Encoder] = []


def _encoder(vocabulary: Vocabulary) -> Encoder:
    """This process's encoder for the vocabulary; a worker's next task finds its words known."""
    if not _last_encoder or _last_encoder[0].vocabulary.spec != vocabulary.spec:
        _last_encoder[:] = [Encoder(vocabulary)]
    return _last_encoder[0]


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids`` (array of int) with the tokens of each whole text.

    Null and empty texts get an empty array.  Special tokens written out in a
    text become their own ids; none are added.  An existing column ``ids`` is
    replaced, and all other columns and rows stay as they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)
        for texts in batches:
            for block in _blocks(texts):
                packed = encoder(block)
                lengths = np.array([0, *map(len, packed)], dtype=np.int64) // 4
                values = pa.array(np.frombuffer(b"".join(packed), dtype=np.int32))
                yield pa.ListArray.from_arrays(pa.array(np.cumsum(lengths).astype(np.int32)), values)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return df.withColumn(ids, F.arrow_udf(run, "array<int>")(F.col(f"`{text}`")))


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text`` with the token strings of ``ids`` joined by spaces.

    Special tokens are kept and ids outside the vocabulary are skipped; a null
    array gives an empty text.  An existing column ``text`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = shared.value.tokens
        strings = [tokens.get(i, "") for i in range(max(tokens) + 2)]  # the last one stands for unknown ids
        printed = np.array([s != "" for s in strings])
        table = pa.array(strings, pa.string())
        for arrays in batches:
            for at in range(0, len(arrays), DECODED_ROWS):
                rows = arrays.slice(at, DECODED_ROWS)
                found = rows.flatten().fill_null(-1).to_numpy().clip(-1, len(strings) - 1)
                kept = printed[found]
                ends = pc.list_value_length(rows).fill_null(0).to_numpy().cumsum()
                bounds = np.append(0, np.cumsum(kept))[np.append(0, ends)]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), table.take(pa.array(found[kept])))
                yield pc.binary_join(lists, " ")

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return df.withColumn(text, F.arrow_udf(run, "string")(F.col(f"`{ids}`")))
