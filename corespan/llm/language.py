"""Language identification with a small convolutional network over bytes.

The network slides filters of several widths over a fixed-length window of
UTF-8 bytes, keeps each filter's strongest response in the window and feeds
these to a softmax.  It is trained here, in NumPy, on labelled documents, and
applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corespan.llm.shingles import text_blocks

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"
LONGEST = 12
LEAST_HELD_OUT = 100
MARGIN = 0.9


@dataclass
class Network:
    """Filters hold one weight per place, byte value and filter."""

    labels: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def pair_tables(self) -> list[list[np.ndarray]]:
        """Per width, tables that answer two neighbouring bytes, or a last single one, in one step."""
        return [[(f[i][:, None] + f[i + 1][None]).reshape(-1, FILTERS) if i + 1 < len(f) else f[i]
                 for i in range(0, len(f), 2)] for f in self.filters]

    def probabilities(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        strongest = []
        for width, parts in zip(WIDTHS, tables):
            n = WINDOW - width + 1
            total = parts[0].take(pairs[:, :n], axis=0)
            for i, part in enumerate(parts[1:], 1):
                codes = pairs if len(part) > 256 else windows
                total += part.take(codes[:, 2 * i:2 * i + n], axis=0)
            strongest.append(total.max(axis=1))
        return softmax(np.maximum(np.concatenate(strongest, axis=1) + self.bias, 0) @ self.dense + self.offset)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the given texts, zero-padded at each text's end, and the text of each."""
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    first = np.cumsum(counts) - counts
    starts = bounds[:-1][text] + WINDOW * (np.arange(len(text)) - first[text])
    places = starts[:, None] + np.arange(WINDOW)
    inside = places < bounds[1:][text][:, None]
    return np.where(inside, data[np.minimum(places, len(data) - 1)], 0).astype(np.uint8), text


def fit(windows: np.ndarray, target: np.ndarray, labels: list[str], epochs: int = 8, seed: int = 3) -> Network:
    """Train on labelled windows with Adam; every second batch is cut short, as short texts are."""
    random = np.random.default_rng(seed)
    shapes = [(w, 256, FILTERS) for w in WIDTHS] + [(FILTERS * len(WIDTHS),), (FILTERS * len(WIDTHS), len(labels)), (len(labels),)]
    weights = [random.normal(0, 0.1, s).astype(np.float32) if len(s) > 1 else np.zeros(s, np.float32) for s in shapes]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step, batch = 0, 64
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            x, y = windows[chosen], target[chosen]
            if step % 2:
                x = np.where(np.arange(WINDOW) < random.integers(8, WINDOW, (len(x), 1)), x, 0)
            bias, dense, offset = weights[-3:]
            peaks, best = [], []
            for filters in weights[:-3]:
                n = WINDOW - len(filters) + 1
                response = sum(filters[i].take(x[:, i:i + n], axis=0) for i in range(len(filters)))
                peaks.append(response.argmax(axis=1))
                best.append(np.take_along_axis(response, peaks[-1][:, None], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(best, axis=1) + bias, 0)
            error = softmax(hidden @ dense + offset)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ dense.T) * (hidden > 0)
            slopes = []
            for k, filters in enumerate(weights[:-3]):
                slope = np.zeros_like(filters)
                for i in range(len(filters)):
                    byte = np.take_along_axis(x, peaks[k] + i, axis=1)
                    np.add.at(slope[i], (byte, np.arange(FILTERS)), back[:, k * FILTERS:(k + 1) * FILTERS])
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for w, slope, (mean, square) in zip(weights, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                w -= 0.005 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Network(labels, weights[:-3], *weights[-3:])


def _sample(labelled: DataFrame, per_language: int) -> tuple[list[str], DataFrame]:
    """The languages of ``labelled`` and about ``per_language`` rows of each, chosen by a hash of their text."""
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], labelled
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.shiftrightunsigned(F.xxhash64("text", F.lit(11)), 11) / F.lit(float(2**53))
    return sorted(counts), labelled.where(draw < F.element_at(shares, F.col("lang")))


def train(docs: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 400,
          windows_per_doc: int = 8) -> Network:
    """Fit a network to the non-null labels of ``docs``.

    It learns from a sample of about ``docs_per_language`` labelled documents
    of each language, chosen by a hash of their text, and from up to
    ``windows_per_doc`` windows spread evenly over each.  Only these windows
    reach the driver, once each however often a text is repeated.  Without labelled text the network knows no language.
    """
    labelled = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).where(
        "text is not null and lang is not null")
    labels, chosen_docs = _sample(labelled, docs_per_language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, bounds in text_blocks(batch["text"]):
                windows, owner = cut_windows(data, bounds)
                first = np.searchsorted(owner, np.arange(len(bounds)))
                spread = [np.unique(np.linspace(a, b - 1, min(b - a, windows_per_doc)).astype(int))
                          for a, b in zip(first, first[1:])]
                chosen = np.concatenate(spread).astype(int)
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(pa.array(owner[chosen] + at)),
                     pa.array([w.tobytes() for w in windows[chosen]], pa.binary())], names=["lang", "window"])
                at += len(bounds) - 1

    if not labels:
        return Network([], [], *[np.zeros(0, np.float32)] * 3)
    sample = chosen_docs.mapInArrow(run, "lang string, window binary")
    rows = sorted((r.lang, bytes(r.window)) for r in sample.distinct().collect())
    if not rows:
        return Network([], [], *[np.zeros(0, np.float32)] * 3)
    windows = np.frombuffer(b"".join(w for _, w in rows), np.uint8).reshape(-1, WINDOW)
    return fit(windows, np.array([labels.index(lang) for lang, _ in rows]), labels)


def predict(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), from all windows of each whole text.

    The score is the mean probability of the predicted language over the
    text's windows.  Null texts, texts without a letter, and all texts if the
    network knows no language, get ``und`` and 0.  Existing columns with the
    added names are replaced.
    """
    if not network.labels:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        tables = model.pair_tables()
        for texts in batches:
            names, scores = [], []
            for data, bounds in text_blocks(texts):
                total = np.zeros((len(bounds) - 1, len(model.labels)))
                if len(data):
                    windows, owner = cut_windows(data, bounds)
                    for at in range(0, len(windows), 128):
                        found = model.probabilities(windows[at:at + 128], tables)
                        np.add.at(total, owner[at:at + 128], found)
                    total /= np.maximum(np.bincount(owner, minlength=len(total)), 1)[:, None]
                names += [model.labels[i] for i in total.argmax(axis=1)]
                scores += total.max(axis=1).clip(0, 1).tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang", "score"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    source = F.col(f"`{text}`")
    found = F.when(source.rlike(r"\p{L}"), F.arrow_udf(run, "lang string, score double")(source))
    return (docs.withColumn("_found", found)
            .withColumn("lang_pred", F.coalesce("_found.lang", F.lit(UNKNOWN)))
            .withColumn("score", F.coalesce("_found.score", F.lit(0.0))).drop("_found"))


def _length_class() -> Column:
    """The whole part of log2 of the text's length, at most ``LONGEST``."""
    return F.least(F.lit(LONGEST), F.length(F.bin(F.length("text"))) - 1)


def _scored_once(cut: DataFrame, network: Network) -> DataFrame:
    """``size`` and ``score`` of the texts with a letter, once for each ``lang``, ``whole`` and ``cut``.

    Copies are told by their digests after scoring, so that no text has to
    move.  Unknown texts go after that too: a filter on the prediction itself
    would have the network read every text a second time, in further processes.
    """
    return (predict(cut, network).groupBy("lang", "whole", "cut")
            .agg(F.max(_length_class()).alias("size"), F.max("score").alias("score"), F.max("lang_pred").alias("found"))
            .where(F.col("found") != UNKNOWN).drop("found"))


def least_scores(docs: DataFrame, network: Network) -> list[float]:
    """For each length class the score below which a text is unlike the labelled ``docs``.

    ``docs`` must be unknown to the network, and every text among them counts
    once.  A short text gives less to go by, so the documents are also scored
    cut to each shorter length.  The bar is ``MARGIN`` times the score, to four
    digits, that 99 of 100 documents reach in the language that scores lowest,
    so that clean documents of any language stay.  A class
    with fewer than ``LEAST_HELD_OUT`` documents takes the bar of the next
    shorter one, and 0 if there is none.
    """
    labelled = docs.select("text", "lang").where("text <> '' and lang is not null")
    lengths = F.array_append(F.transform(F.sequence(F.lit(0), _length_class()), lambda i: F.pow(F.lit(2), i).cast("int")),
                             F.length("text"))
    cut = (labelled.select("lang", "text", F.md5("text").alias("whole"), F.posexplode(lengths).alias("cut", "length"))
           .select("lang", "whole", "cut", F.expr("substring(text, 1, length)").alias("text")))
    found: dict[int, list[tuple[int, float]]] = {}
    for r in (_scored_once(cut, network).groupBy("size", "lang", F.round("score", 4).alias("score")).count()
              .groupBy("size", "lang")
              .agg(F.sum("count").alias("n"), F.percentile("score", F.lit(0.01), F.col("count")).alias("low")).collect()):
        found.setdefault(r.size, []).append((r.n, r.low))
    bars = [0.0]
    for size in range(LONGEST + 1):
        rows = found.get(size, [])
        bars.append(MARGIN * min(low for _, low in rows) if sum(n for n, _ in rows) >= LEAST_HELD_OUT else bars[-1])
    return bars[1:]


def keep_recognised(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` reads like one of the languages that ``lang`` labels.

    The network learns from four fifths of the labelled texts; the others say
    how sure it must be.  Texts without a letter always go.  Without labels
    there is nothing to compare with, and all texts with letters stay.
    """
    held_out = F.pmod(F.xxhash64("text", F.lit(13)), F.lit(5)) == 0
    network = train(docs.where(~held_out))
    if not network.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    bars = F.array(*[F.lit(b) for b in least_scores(docs.where(held_out), network)])
    own = [f"own{i}" for i in range(len(docs.columns))]
    named = docs.toDF(*own).withColumn("text", F.col(own[docs.columns.index("text")]))
    judged = predict(named, network)
    sure = F.col("score") >= F.element_at(bars, _length_class() + 1)
    return judged.where((F.col("lang_pred") != UNKNOWN) & sure).select(own).toDF(*docs.columns)
