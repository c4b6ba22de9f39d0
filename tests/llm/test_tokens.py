import os
import zlib
from uuid import uuid4

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_samples import odd_documents, pairs
from starloom.llm import bpe, simple8b, token_files

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
PARTS = st.sampled_from(["'s", "'", " ", "  ", "\n", "the", "The", "é", "12", "!", "...", " ", "　", "日本", "<|endoftext|>", "😀", "\x1c", "\0", "aaa"])


def expected(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.lists(PARTS).map("".join), st.text()), max_size=4))
def test_encoding_equals_the_library(texts):
    (ids, at), = bpe.encoded_batches(bpe.read_tokenizer(), iter([pa.array(texts, pa.string())]))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [expected(t) for t in texts]


def test_round_trip_and_odd_rows(spark, odd_documents):
    encode, decode = bpe.encoder(), bpe.decoder()
    rows = odd_documents.withColumn("ids", encode("text")).withColumn("back", decode("ids")).collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        assert r.ids == expected(r.text) and r.back == (r.text or "")


def test_decoding_of_broken_and_unknown_ids(spark):
    half = expected("日")[:1]
    df = spark.createDataFrame([(half,), ([999999, None, 50256, -1],), (None,), ([],)], "ids array<int>")
    assert [r[0] for r in df.select(bpe.decoder()("ids")).collect()] == [LIBRARY.decode(half), "<|endoftext|>", "", ""]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.just(0), st.integers(0, 7), st.integers(0, 2**16), st.integers(0, 2**64 - 1)), max_size=3000))
def test_simple8b_round_trip(values):
    words, blocks = simple8b.pack(np.array(values, np.uint64))
    assert simple8b.unpack(words, blocks, len(values)).tolist() == values


def test_token_files_hold_all_documents_in_order(spark, odd_documents, tmp_path):
    folder = f"{tmp_path}/{uuid4()}"
    token_files.write_token_files(odd_documents, folder)
    rows = token_files.read_token_files(spark, folder, lambda ids: {"crc": zlib.crc32(ids)}, "crc long").orderBy("start").collect()
    at, want = 0, sorted(pairs(odd_documents), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in rows] == [i for i, _ in want]
    for r, (_, text) in zip(rows, want):
        ids = [*expected(text), 0]
        assert (r.start, r.n_tokens, r.crc) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_token_files_of_an_empty_table(spark, odd_documents, tmp_path):
    token_files.write_token_files(odd_documents.where(F.lit(False)), f"{tmp_path}/empty")
    assert token_files.read_token_files(spark, f"{tmp_path}/empty", lambda ids: {"crc": 0}, "crc long").count() == 0


def test_round_trip_equals_both_steps(spark, odd_documents):
    both = odd_documents.select("doc_id", "text", bpe.round_trip()("text").alias("b"), bpe.encoder()("text").alias("ids")).collect()
    assert all(r.b.ids == r.ids and r.b.decoded == (r.text or "") for r in both)
