"""A learned quality score: an additive model of features and their pairs.

Every feature of a text is cut into bins, and the model holds one table of
log-odds per feature and one per chosen pair of features. Shallow trees are
fitted to the tables in turn, each on what the others leave unexplained. To
score a text is to look up its bins and add.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import LOWER, NOT_BLANK, byte_class, find_words, hash_words, text_bytes, text_chunks

#: Labelled documents that a model is fitted on, about.
SAMPLE = 20_000
#: Bins per feature, and per feature of a pair.
BINS, COARSE = 32, 8
#: Turns over all tables, depth of a tree, part of its step taken, and weight against small leaves.
TURNS, DEPTH, RATE, RIDGE = 150, 2, 0.15, 5.0
#: Pairs of features that get a table.
PAIRS = 6

UPPER, LETTERS = byte_class((0x41, 0x5A)), byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
DIGITS, STOPS = byte_class((0x30, 0x39)), byte_class((0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F))
SIGNS = NOT_BLANK & ~LETTERS & ~DIGITS & ~byte_class((0x27, 0x29), (0x2C, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))
LINE = ~byte_class((0x0A, 0x0A))
FEATURES = ["words", "word length", "upper case", "signs", "digits", "stops", "words with letters", "distinct words", "repeats of the word before", "line length", "repeated lines"]


def features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text; all 0 for an empty text."""
    found = [np.zeros((0, len(FEATURES)))]
    for low, high in text_chunks(texts, 1 << 20):
        data, offsets = text_bytes(texts.slice(low, high - low))

        def within(flags: np.ndarray, first: np.ndarray = offsets) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
            return (total[first[1:]] - total[first[:-1]]).astype(float)

        words, lines = find_words(data, offsets, NOT_BLANK), find_words(data, offsets, LINE)
        hashes, text = hash_words(LOWER[data], words), words.text()
        n, letters = within(np.ones(len(hashes)), words.first), within(LETTERS[data])
        solid = within(NOT_BLANK[data])
        lettered = np.concatenate([[0], np.cumsum(LETTERS[data])])
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        n_lines = within(np.ones(len(lines.start)), lines.first)
        share = lambda part, whole: part / np.maximum(whole, 1)
        found.append(np.column_stack([
            np.log1p(n), share(solid, n), share(within(UPPER[data]), letters), share(within(SIGNS[data]), solid),
            share(within(DIGITS[data]), solid), share(within(STOPS[data]), n),
            share(within(lettered[words.end] > lettered[words.start], words.first), n),
            share(within(first_of_kind(hashes, text), words.first), n), share(within(again, words.first), n),
            np.log1p(share(n, n_lines)), share(within(~first_of_kind(hash_words(data, lines), lines.text()), lines.first), n_lines)]))
    return np.concatenate(found)


def first_of_kind(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Flags one of each group of equal values in each text."""
    order = np.lexsort((hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    out = np.empty(len(order), bool)
    out[order] = new
    return out


class Model(NamedTuple):
    start: float                                           # log-odds before any feature
    edges: list[np.ndarray]                                # of each feature's bins
    tables: list[np.ndarray]                               # one per feature
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]                          # one per pair, over coarse bins

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins = binned(x, self.edges)
        total = np.full(len(x), self.start)
        for own, table in zip(bins, self.tables):
            total += table[own]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[a] * COARSE // BINS, bins[b] * COARSE // BINS]
        return 1 / (1 + np.exp(-total))


def binned(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, x[:, i], "right") for i, e in enumerate(edges)]


def tree(slope: np.ndarray, weight: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, float]:
    """The steps of a tree over the cells of a table, and what they gain.

    A node cuts the table across one of its axes, where the gain is largest.
    """
    total, mass = slope.sum(), weight.sum() + RIDGE
    best, axis, cut = 0.0, 0, 0
    for k in range(slope.ndim if depth else 0):
        others = tuple(i for i in range(slope.ndim) if i != k)
        s, w = np.cumsum(slope.sum(others))[:-1], np.cumsum(weight.sum(others))[:-1]
        gain = s ** 2 / (w + RIDGE) + (total - s) ** 2 / (mass - w) - total ** 2 / mass
        if len(gain) and gain.max() > best:
            best, axis, cut = float(gain.max()), k, int(gain.argmax()) + 1
    if not cut:
        return np.full(slope.shape, total / mass), float(total ** 2 / mass)
    sides = [tree(s, w, depth - 1) for s, w in zip(np.split(slope, [cut], axis), np.split(weight, [cut], axis))]
    return np.concatenate([s for s, _ in sides], axis), sum(g for _, g in sides)


def boosted(x: np.ndarray, y: np.ndarray) -> Model:
    """Fit the tables of all features in turn, then those of the best pairs."""
    edges = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for i in range(x.shape[1])]
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    bins, total = binned(x, edges), np.full(len(y), start)

    def sums(cells: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        return np.bincount(cells, y - p, size).reshape(shape), np.bincount(cells, p * (1 - p), size).reshape(shape)

    def fitted(cells: list[np.ndarray], shape: tuple[int, ...]) -> list[np.ndarray]:
        tables = [np.zeros(shape) for _ in cells]
        for _ in range(TURNS):
            for own, table in zip(cells, tables):
                step = RATE * tree(*sums(own, shape))[0]
                table += step
                total[:] += step.ravel()[own]
        return tables

    tables = fitted(bins, (BINS,))
    coarse = [b * COARSE // BINS for b in bins]
    cells = {(a, b): coarse[a] * COARSE + coarse[b] for a, b in combinations(range(len(bins)), 2)}
    pairs = sorted(cells, key=lambda k: -tree(*sums(cells[k], (COARSE, COARSE)))[1])[:PAIRS]
    return Model(start, edges, tables, pairs, fitted([cells[k] for k in pairs], (COARSE, COARSE)))


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit a model on about :data:`SAMPLE` labelled documents.

    ``labels`` gives ids labels of 0 or 1. The sample is drawn by a hash of
    the id, so it is the same in every run. Rows without id or label are left
    out; NULL texts count as empty. Documents that share an id count once per
    label. Without labelled documents every score is 0.5.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).dropna().distinct()
    part = max(1.0, known.count() / SAMPLE)
    drawn = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) * part < 1 << 20)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column(2))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(FEATURES), x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["_id", "_label", "x"])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    chosen = texts.join(F.broadcast(drawn), "_id").select(F.col("_id").cast("string"), "_label", "_text")
    found = chosen.mapInArrow(measured, "_id string, _label int, x array<double>").groupBy("_id", "_label").agg(F.min("x").alias("x"))
    rows = found.orderBy("_id", "_label").toPandas()
    x = np.array(rows.x.tolist(), float).reshape(len(rows), len(FEATURES))
    return boosted(x, rows._label.to_numpy(float))


def scorer(model: Model) -> Callable[[Column | str], Column]:
    """A function from a text column to the probability of label 1.

    Reads the text alone; NULL and empty texts score alike.
    """

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(model.scores(features(column)))

    return score
