"""Source differences against SQL, whitening and the quality model against plain versions."""

import math
import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from corpus_samples import odd_documents
from pyspark.sql import functions as F

from starloom.llm import corpus_queries, quality_model, source_divergence, whitening
from starloom.llm.expected_sql import SOURCE_DIFFERENCES


def expected_differences(documents):
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.sql(SOURCE_DIFFERENCES).fetchall())


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_source_differences_match_sql(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    got = sorted(map(tuple, corpus_queries.source_differences(spark, folder).collect()))
    assert got == expected_differences(pq.read_table(f"{folder}/documents.parquet"))


def test_source_differences_of_odd_rows(spark):
    # Made up: few common terms, a source without terms, NULLs, and a language of one source.
    rows = [(t, lang, s, "clash") for i in range(40) for t, lang, s in [
        ("The CAT, the dog", "en", "a"), ("dog été ÉTÉ 7", "en", None), (None, "en", "c"), ("un chat", "fr", "a"), (f"word{i}", "xx", "a"), ("", "xx", "b")]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, place string")
    got = sorted(map(tuple, source_divergence.source_divergence(docs).collect()))
    assert got == expected_differences(docs.toArrow())
    assert ("xx", "a", "pair", "b", 0, 1) in got and not [r for r in got if r[0] == "xx" and r[2] == "term"]
    assert [r for r in got if r[0] == "fr" and r[2] == "pair"] == []
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0
    rare = source_divergence.source_divergence(docs.where("lang = 'xx'"), least_docs=1000)
    assert sorted(map(tuple, rare.collect())) == [("xx", "a", "pair", "b", 0, 1), ("xx", "b", "pair", "a", 0, 1)]


def plain_whitening(vectors, components=4):
    x = np.array([[math.floor(256 * c) for c in v] for v in vectors])
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    cov = centred.T @ centred / len(fit)
    values, directions = np.linalg.eigh(cov)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    n, total = len(fit), [int(s) for s in fit.sum(0)]
    deviation = [sum((n * int(c) - s) ** 2 for c, s in zip(v, total)) for v in x]
    return n, deviation, (x - fit.mean(0)) @ directions / np.sqrt(values), values / np.trace(cov)


@pytest.mark.parametrize("copies", [0, 5000])
def test_whitening_matches_a_plain_version(spark, copies):
    rng = np.random.default_rng(3)
    vectors = [[float(c) for c in v * [3, 2, 1.5, 1, 0.5, 0.2]] for v in rng.normal(size=(300, 6))]
    vectors += [vectors[0]] * copies + vectors[5:9]
    bad = [(-1, None), (-2, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (-3, [float("nan")] * 6), (-4, [float("-inf")] * 6)]
    rows = spark.createDataFrame([*enumerate(vectors), *bad], "vec_id long, embedding array<float>")
    vectors = [[float(np.float32(c)) for c in v] for v in vectors]
    n, deviation, white, explained = plain_whitening(vectors)
    got = whitening.whiten(rows.withColumn("component", F.lit("clash"))).toPandas().sort_values(["component", "vec_id"])
    assert len(got) == 4 * len(vectors) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for c in range(4):
        own = got[got.component == c + 1]
        assert own.vec_id.tolist() == list(range(len(vectors))) and [int(d) for d in own.deviation] == deviation
        sign = np.sign(own.whitened.iloc[0] * white[0, c])
        assert np.allclose(own.whitened * sign, white[:, c], atol=1e-9) and np.allclose(own.explained, explained[c])


def test_whitening_of_odd_vectors(spark):
    rows = lambda *v: spark.createDataFrame([*enumerate(v)], "vec_id long, embedding array<double>")
    for same in (rows(), rows(None), rows([1.0, 2.0]), rows([1.0, 2.0], [1.0, 2.0]), rows([])):
        assert whitening.whiten(same).count() == 0
    short = whitening.whiten(rows([1.0], [0.0, 1.0], [1.0, 0.0], [1e300, 1.0])).toPandas()
    assert sorted(short.vec_id.unique()) == [0, 1, 2, 3]
    assert short.whitened[short.vec_id == 0].tolist() == short.whitened[short.vec_id == 2].tolist()
    weighed = whitening.whiten(rows([0.0], [0.0], [0.0], [1.0]), weigh_copies=True).toPandas()
    assert set(weighed.n) == {4} and np.isclose((weighed.whitened ** 2).mean(), 1)


def test_features_of_single_texts():
    text = "One two TWO two. 12 #x\nsame\nsame\n"
    x = dict(zip(quality_model.FEATURES, quality_model.features(pa.array([text, None, ""]))[0]))
    assert np.isclose(x["words"], np.log1p(8)) and np.isclose(x["upper case"], 4 / 21)
    assert np.isclose(x["distinct words"], 6 / 8) and np.isclose(x["repeats of the word before"], 2 / 8)
    assert np.isclose(x["repeated lines"], 1 / 3) and np.isclose(x["signs"], 1 / 25)
    assert not quality_model.features(pa.array([None, "", "\n"], pa.string())).any()
    long = "word " * 400_000
    assert np.allclose(quality_model.features(pa.array([long, text]))[1], quality_model.features(pa.array([text]))[0])


def test_pairs_of_features_are_learned():
    # Label 1 where exactly one of two features is high, which no sum of single features can tell.
    x = np.random.default_rng(5).random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 2] > 0.5)).astype(float)
    model = quality_model.boosted(x[:3000], y[:3000])
    assert (0, 2) in model.pairs and ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_held_out_quality(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = corpus_queries.learned_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert len(good) > 500 and len(bad) > 50
    assert good.predicted.mean() > 0.98 and bad.predicted.mean() < 0.1


def test_quality_model_of_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(i, i % 2, "clash") for i in range(12)] + [(None, 1, ""), (3, None, ""), (5, 1, "")], "doc_id long, good int, x string")
    for known in (labels, labels.limit(0), labels.where("good = 1")):
        score = quality_model.scorer(quality_model.fit(odd_documents, known, "good"))
        got = odd_documents.withColumn("s", score("text")).toPandas()
        assert len(got) == odd_documents.count() and got.s.between(0, 1).all()
        assert got.s[got.text.isna()].nunique() == 1
