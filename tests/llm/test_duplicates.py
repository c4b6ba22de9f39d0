import re
import tracemalloc
from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from corpus_samples import odd_documents, pairs, prose
from starloom.llm import bit_sets, corpus_queries, ngram_join, paragraphs, substrings

LOW = {c: c + 32 for c in range(65, 91)}


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOW))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(rows):
    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {(i, len(sets[i]), find(i)) for i in sets}


def test_near_copies_equal_brute_force(spark, odd_documents):
    found = ngram_join.similar_components(odd_documents)
    assert found.count() == odd_documents.count()
    assert {tuple(r) for r in found.where("doc_id is not null").collect()} == components([p for p in pairs(odd_documents) if p[0] is not None])
    assert ngram_join.similar_components(odd_documents.where(F.lit(False))).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """Chains of near copies stay connected when a group spans several tasks."""
    words, rows = prose(11, 120).split(), []
    for i in range(60):
        words[(2 * i) % 120] = f"w{i}"
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    want = components(rows)
    for docs in (3000, 13):
        monkeypatch.setattr(ngram_join, "BLOCK_DOCS", docs)
        assert {tuple(r) for r in ngram_join.similar_components(df).collect()} == want


def removed(rows, n):
    count, out = defaultdict(int), []
    texts = [(i, (t or "").encode()) for i, t in rows]
    for _, b in texts:
        for j in range(len(b) - n + 1):
            count[b[j:j + n]] += 1
    for i, b in texts:
        gone = np.zeros(len(b) + 1, bool)
        for j in range(len(b) - n + 1):
            if count[b[j:j + n]] > 1:
                gone[j:j + n] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((i, len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    return sorted(out, key=str)


def test_repeated_strings_equal_brute_force(spark, odd_documents):
    rows = odd_documents.where(F.length("text").isNull() | (F.length("text") < 20000))
    found = substrings.without_repeats(rows)
    assert sorted([(*tuple(r)[:4], bytes(r.kept)) for r in found.collect()], key=str) == removed(pairs(rows), 400)
    assert substrings.without_repeats(odd_documents.where(F.lit(False))).count() == 0


def test_repeated_paragraphs_are_found_wherever_they_stand(spark):
    passage = "Here. " + " ".join(f"word{i}" for i in range(60)) + "."
    near = passage.replace("word30", "other")
    unique = [" ".join(f"u{d}x{i}" for i in range(80)) for d in range(6)]
    rows = [(0, unique[0]), (1, unique[1] + " end. " + passage), (2, passage + "\n" + unique[2]), (3, unique[3] + ". " + near), (4, None), (5, ""), (None, passage),
            (6, unique[4] + "\n" + unique[4])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = paragraphs.repeated_paragraphs(df).collect()
    assert {r.doc_id for r in found} == {1, 2, 3}
    assert {r.doc_id for r in found if r.kept} == {1}
    assert paragraphs.repeated_paragraphs(df.where(F.lit(False))).count() == 0


def test_paragraphs_with_one_changed_word_at_the_edge_are_linked(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(0, " ".join(words)), (1, " ".join([*words[:19], "changed"])), (2, " ".join([*words[:10], *(f"z{i}" for i in range(10))]))]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {0, 1}


def similar_lines(rows):
    """(id, start, end) of lines of ten words or more that repeat across documents, by comparing all."""
    lines = []
    for doc, text in rows:
        at = 0
        for line in (text or "").encode().split(b"\n"):
            words = re.findall(rb"[^ \t-\r]+", line)
            if doc is not None and len(words) >= 10:
                start = at + line.index(words[0])
                lines.append(((doc, start, at + len(line.rstrip())), shingles(line.decode())))
            at += len(line) + 1
    links = [(i, j) for i, (_, a) in enumerate(lines) for j, (_, b) in enumerate(lines[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    group = list(range(len(lines)))
    for _ in lines:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    docs = defaultdict(set)
    for i, g in enumerate(group):
        docs[g].add(lines[i][0][0])
    return {lines[i][0] + (lines[i][0][0] == min(docs[g]),) for i, g in enumerate(group) if len(docs[g]) > 1}


def test_repeated_lines_equal_brute_force(spark, odd_documents):
    lines = [prose(50 + i, 12 + 9 * i).replace("\n", " ") for i in range(12)]
    near = [x.replace("moon", "sun", 1) for x in lines]
    more = [(100 + i, "\n".join([lines[i], "short line", near[(i + 3) % 12], prose(900 + i, 40)])) for i in range(12)]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    wanted = similar_lines(pairs(docs.distinct()))
    found = {(r.doc_id, r.start, r.end, r.kept) for r in paragraphs.repeated_paragraphs(docs).collect()}
    assert len(wanted) > 20 and wanted <= found


def test_long_passages_in_running_text_are_found(spark):
    """Passages of 50 words amid other words, without sentences or lines."""
    passages = [" ".join(f"p{i}x{j}" for j in range(50)) for i in range(200)]
    around = lambda d: " ".join(f"d{d}y{j}" for j in range(30))
    rows = [(2 * i + k, f"{around(2 * i + k)} {p} {around(-2 * i - k - 1)}") for i, p in enumerate(passages) for k in (0, 1)]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r.doc_id for r in found}) >= 0.95 * len(rows)
    texts = dict(rows)
    assert all(texts[r.doc_id].encode()[r.start:r.end].decode() in passages[r.doc_id // 2] for r in found)


def test_repeated_passages_tell_which_documents_share_them(spark, tmp_path):
    one, two = (" ".join(f"{k}{i}" for i in range(30)) for k in "ab")
    rows = [(0, one), (1, two), (2, one), (3, two), (4, f"{one}\n{two}")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    shared = defaultdict(set)
    for r in corpus_queries.repeated_passages(spark, str(tmp_path)).collect():
        shared[r.passage].add(r.doc_id)
    assert sorted(map(sorted, shared.values())) == [[0, 2, 4], [1, 3, 4]]


def at_most(limit):
    """Reads whole tasks, and fails where one has more rows than ``limit``."""
    read = ngram_join._whole_tasks

    def checked(batches):
        for table in read(batches):
            assert np.unique(table["task"].to_numpy(), return_counts=True)[1].max() <= limit
            yield table

    return checked


def test_paragraphs_that_share_a_shingle_are_compared_in_blocks(spark, monkeypatch):
    words = " ".join(f"w{i}" for i in range(19))
    df = spark.createDataFrame([(i, f"{words} end{i}") for i in range(90)], "doc_id long, text string")
    monkeypatch.setattr(paragraphs, "BLOCK_DOCS", 10, raising=False)
    monkeypatch.setattr(paragraphs, "_whole_tasks", at_most(50))
    found = paragraphs.repeated_paragraphs(df).collect()
    assert {r.doc_id for r in found} == set(range(90)) and len({r.passage for r in found}) == 1


def test_strings_of_large_classes_are_counted_apart(spark, monkeypatch):
    """A passage with different bytes around it gives one run per document."""
    passage = prose(21, 100)[:430]
    rows = [(i, prose(100 + i, 60) + passage + prose(200 + i, 60)) for i in range(40)] + [(40, "ab" * 400), (41, "ab" * 300 + passage[:380])]
    monkeypatch.setattr(substrings, "LARGE_CLASS", 8, raising=False)
    monkeypatch.setattr(substrings, "_whole_tasks", at_most(8))
    found = substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(removed(rows, 400))


def test_repeated_strings_are_cut_a_few_texts_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(substrings, "CHUNK", 3000)
    monkeypatch.setattr(substrings, "CUT_ROWS", 2)
    shared = prose(21, 100)
    rows = [(i, prose(100 + i, 60) + (shared if i % 3 == 0 else "") + prose(200 + i, 60)) for i in range(20)] + [(20, "short")]
    found = substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(removed(rows, 400))


def test_large_groups_are_compared_in_bounded_memory():
    n = 1500
    # Seven families of near copies, and every fifth set cut to half its size.
    sets = [np.delete(np.arange(20), i % 3)[i % 5 == 0 and 10 or 0:].astype(np.uint64) + np.uint64(100 * (i % 7)) for i in range(n)]
    lengths = np.array([len(s) for s in sets])
    tracemalloc.start()
    a, b = ngram_join._count_large(np.concatenate(sets), lengths, 80)
    ngram_join._may_match(np.zeros((n, 256), np.uint8), lengths, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * n * n
    plain = [set(s.tolist()) for s in sets]
    near = np.array([[100 * len(x & y) >= 80 * len(x | y) for y in plain] for x in plain])
    label = ngram_join._labels(near)
    rest = np.flatnonzero(label != np.arange(n))
    assert a.tolist() == label[rest].tolist() and b.tolist() == rest.tolist() and len(rest)


def test_near_copies_without_an_id_keep_their_rows(spark):
    text = prose(11, 300)
    docs = spark.createDataFrame([(None, text), (None, text + " end"), (4, text + " fin"), (5, text)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in ngram_join.similar_components(docs).collect())
    assert len(found) == 4 and found[2:] == [(4, 4), (5, 4)]


def test_bits_are_tested_alike_by_spark(spark):
    hashes = spark.range(5000).select(F.xxhash64("id").alias("h"))
    bits = bit_sets.collect_bits(hashes.where("h % 3 = 0"))
    found = hashes.withColumn("hit", bit_sets.in_bits_column(spark, bits, F.col("h"))).toPandas()
    assert (found.hit.to_numpy() == bit_sets.in_bits(bits, found.h.to_numpy())).all() and found.hit[found.h % 3 == 0].all() and found.hit.mean() < 0.5
