"""Language identification by the nearest centroid.

Texts become normalised TF-IDF vectors of hashed character n-grams. Each
language has several centroids, clustered from labelled texts; a text gets
the language of the centroid with the highest cosine, and is rejected where
even that one is far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import LOWER, text_bytes, text_chunks

#: Hashed features, and the bytes of an n-gram.
FEATURES, GRAM = 4096, 3
#: Labelled texts per language that a model is fitted on, about.
SAMPLE = 1500
#: Clusters per language, and the share of their nearest texts that must
#: carry their language; labels of a corpus can be wrong.
CLUSTERS, PURITY = 4, 0.5
#: A text is rejected below this share of the cosine that all but one in a
#: hundred correctly labelled texts of its length reach. Lengths go by powers
#: of two; those with fewer than ENOUGH such texts take the limit of the next
#: shorter ones, or NEAREST.
SHARE, ENOUGH, NEAREST = 0.5, 20, 0.02
#: Texts of fewer n-grams are a word or two; sharing none is no sign against them.
SHORT = 8
LETTER = regex.compile(r"\p{L}")


class Model(NamedTuple):
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    limits: np.ndarray  # least cosine by length


def vectors(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and counts of hashed n-grams, for chunks of texts."""
    for low, high in text_chunks(texts, 1 << 20, 500):  # each row takes a count per feature
        data, offsets = text_bytes(texts.slice(low, high - low))
        h = LOWER[data].astype(np.uint32)
        h[(h < 0x41)] = 0x20  # digits, signs and blanks only part words
        n = max(0, len(h) - GRAM + 1)
        grams = h[:n] << 16 | h[1:n + 1] << 8 | h[2:n + 2]
        place = (grams * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
        text = np.repeat(np.arange(high - low), np.diff(offsets))
        whole = text[:n] == text[GRAM - 1:GRAM - 1 + n]
        counts = np.bincount(text[:n][whole] * FEATURES + place[whole], minlength=(high - low) * FEATURES)
        yield low, counts.reshape(high - low, FEATURES).astype(np.float32)


def normalised(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


def length_class(counts: np.ndarray) -> np.ndarray:
    """The power of two in each text's number of n-grams."""
    return np.log2(np.maximum(counts.sum(1), 1)).astype(np.int64)


def least_cosines(cosine: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The limit of each length class, from correctly labelled texts."""
    limits = np.full(32, NEAREST)
    for k in range(32):
        own = cosine[length == k]
        limits[k] = SHARE * np.quantile(own, 0.01) if len(own) >= ENOUGH else limits[max(0, k - 1)]
    return limits


def fit(labelled: DataFrame, key: Column, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit centroids on about :data:`SAMPLE` texts per language.

    ``key`` is a hash by which the sample is drawn, so it is the same in
    every run. Rows without text or language are left out. Clusters whose
    neighbourhood mostly carries another language are dropped, but a
    language always keeps its best one.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"), F.pmod(key, F.lit(1 << 20)).alias("draw")).dropna()
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Model(np.ones(FEATURES, np.float32), np.zeros((0, FEATURES), np.float32), [], np.full(32, NEAREST))
    limit = F.coalesce(*(F.when(F.col("lang") == k, F.lit(int((1 << 20) * min(1.0, SAMPLE / n)) + 1)) for k, n in sizes.items()))
    sample = rows.where(F.col("draw") < limit).select("lang", "text")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, counts in vectors(batch.column(1)):
                yield pa.RecordBatch.from_pydict({"place": np.arange(FEATURES), "n": (counts > 0).sum(0).astype(np.int64), "texts": np.full(FEATURES, len(counts))})

    found = sample.mapInArrow(frequencies, "place long, n long, texts long").groupBy("place").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")).toPandas()
    idf = np.zeros(FEATURES, np.float32)
    idf[found.place] = np.log((1 + found.texts) / (1 + found.n))

    def clusters(group: pd.DataFrame) -> pd.DataFrame:
        x = np.concatenate([normalised(c, idf) for _, c in vectors(pa.array(group.text.sort_values(), pa.string()))])
        c = spherical_clusters(x)
        return pd.DataFrame({"lang": group.lang.iloc[0], "centroid": list(c.astype(float))})

    made = sample.groupBy("lang").applyInPandas(clusters, "lang string, centroid array<double>").toPandas()
    # Ties, as between texts too short for an n-gram, go to the most frequent language.
    made = made.sort_values("lang", key=lambda x: x.map(lambda k: (-sizes[k], k)), kind="stable")
    centroids = np.array(made.centroid.tolist(), np.float32)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, counts in vectors(batch.column(1)):
                cosine = normalised(counts, idf) @ centroids.T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, len(counts)), pa.array(cosine.argmax(1)), pa.array(cosine.max(1).astype(float)), pa.array(length_class(counts))],
                    ["lang", "nearest", "cosine", "length"])

    # About SAMPLE short rows per language.
    texts = sample.mapInArrow(nearest, "lang string, nearest long, cosine double, length long").toPandas()
    votes = texts.groupby(["lang", "nearest"]).size().reset_index(name="count")
    languages = made.lang.tolist()
    purity = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        near = votes[votes.nearest == i]
        purity[i] = near["count"][near.lang == lang].sum() / max(1, near["count"].sum())
    best = {lang: max(purity[i] for i in range(len(languages)) if languages[i] == lang) for lang in languages}
    keep = [i for i, lang in enumerate(languages) if purity[i] >= min(PURITY, best[lang])]
    right = texts[texts.nearest.isin(keep) & (texts.lang == texts.nearest.map(dict(enumerate(languages))))]
    limits = least_cosines(right.cosine.to_numpy(), right.length.to_numpy())
    return Model(idf, centroids[keep], [languages[i] for i in keep], limits)


def spherical_clusters(x: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Centroids of at most :data:`CLUSTERS` groups of unit vectors by cosine."""
    centre = x.mean(0, keepdims=True)
    chosen = [int((x @ centre[0]).argmax())]
    while len(chosen) < min(CLUSTERS, len(x)):  # each next one lies farthest from the others
        chosen.append(int((x @ x[chosen].T).max(1).argmin()))
    c = x[chosen]
    for _ in range(rounds):
        own = (x @ c.T).argmax(1)
        c = np.array([x[own == k].sum(0) if (own == k).any() else c[k] for k in range(len(c))])
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-9)
    return c


def identifier(model: Model) -> Callable[[Column | str], Column]:
    """A function from a text column to ``language``, ``cosine`` (0 to 1) and
    ``rejected``.

    Reads the text alone. A text that is NULL or has no letter is ``und``
    with cosine 0 and rejected, and so is every text if the model has no
    language.
    """
    fields = "struct<language:string,cosine:double,rejected:boolean>"

    @F.arrow_udf(fields)
    def nearest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            languages, scores, far = [], [], [np.zeros(0, bool)]
            for low, counts in vectors(column):
                if not model.languages:
                    languages += ["und"] * len(counts)
                    scores.append(np.zeros(len(counts)))
                    far.append(np.ones(len(counts), bool))
                    continue
                cosine = normalised(counts, model.idf) @ model.centroids.T
                best = cosine.argmax(1)
                lettered = [bool(t and LETTER.search(t)) for t in column.slice(low, len(counts)).to_pylist()]
                languages += [model.languages[b] if ok else "und" for b, ok in zip(best.tolist(), lettered)]
                scores.append(np.where(lettered, np.clip(cosine.max(1), 0, 1), 0))
                far.append((scores[-1] < model.limits[length_class(counts)]) & ((scores[-1] > 0) | (counts.sum(1) >= SHORT)))
            score = np.concatenate(scores).astype(float) if scores else np.zeros(0)
            found = pa.array(languages, pa.string())
            unlike = np.array([k == "und" for k in languages], bool) | np.concatenate(far)
            yield pa.StructArray.from_arrays([found, pa.array(score), pa.array(unlike)], ["language", "cosine", "rejected"])

    return nearest
