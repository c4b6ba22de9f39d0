"""The stages from raw documents to token ids, one after another."""

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_samples import odd_documents, prose
from starloom.llm import bpe

ITEM = " ".join(f"question{i}" for i in range(15))


def run_stages(spark, docs, folder):
    """The documents after each stage, by the stage's name."""
    spark.createDataFrame([("b1", ITEM), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = results[name] = spark.read.parquet(f"{folder}/{name}")
    return results


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").where("doc_id is not null").collect())


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    """The address and the benchmark item are made up for the test."""
    texts = [prose(i, 150) for i in range(40)]
    texts[5] = texts[4]
    texts[7] = texts[6] + " end"
    texts[8] += " " + ITEM
    texts[9] += " Write to jo.smith@mail.example.com today."
    texts += ["12345 67890", None, ""]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    found = run_stages(spark, docs, str(tmp_path))
    assert ids(found["known language"]) == list(range(40))
    clean = [i for i in range(40) if i not in (5, 7)]
    assert ids(found["one of each group"]) == clean
    clean.remove(8)
    assert ids(found["without benchmark"]) == ids(found["without personal data"]) == ids(found["as tokens"]) == clean
    assert all(found[name].columns == docs.columns for name, _ in corpus_pipeline.STAGES[:-1])
    masked = {r.doc_id: r for r in found["without personal data"].collect()}
    assert "smith" not in masked[9].text and masked[9].text.startswith(texts[9][:100]) and masked[9].n_chars == len(masked[9].text)
    decoded = found["as tokens"].select("doc_id", bpe.decoder()("token_ids").alias("text")).collect()
    assert {r.doc_id: r.text for r in decoded} == {i: r.text for i, r in masked.items()}


def test_stages_take_odd_rows_and_empty_tables(spark, odd_documents, tmp_path):
    for name, docs in (("odd", odd_documents), ("none", odd_documents.where(F.lit(False)))):
        (tmp_path / name).mkdir()
        found = run_stages(spark, docs, str(tmp_path / name))
        assert all(found[stage].columns == docs.columns for stage, _ in corpus_pipeline.STAGES[:-1])
        kept = [set(ids(found[stage])) for stage, _ in corpus_pipeline.STAGES]
        assert all(b <= a for a, b in zip(kept, kept[1:])) and bool(kept[-1]) == (name == "odd")
