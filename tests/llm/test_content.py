import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from corpus_samples import odd_documents, pairs, prose
from starloom.llm import language, personal_data, quality, url_filter, winnowing

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOW = {c: c + 32 for c in range(65, 91)}


def hits(docs, items):
    windows, out = defaultdict(set), []
    for i, t in items:
        w = WORD.findall((t or "").translate(LOW))
        for j in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[j:j + 10])].add(i)
    for i, t in docs:
        w, hit, found = WORD.findall((t or "").translate(LOW)), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in windows:
                    hit |= set(range(j, j + n))
                    found |= windows[tuple(w[j:j + n])]
        out.append((i, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_benchmark_hits_equal_brute_force(spark, odd_documents):
    long_text = prose(1, 300)
    items = [(1, " ".join(long_text.split()[40:70])), (2, "one two three"), (3, None), (4, ""), (5, prose(99, 40)), (6, " ".join(long_text.split()[60:70]).upper()), (1, "ONE")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = winnowing.benchmark_hits(odd_documents, bench)
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()], key=str) == hits(pairs(odd_documents), items)
    none = winnowing.benchmark_hits(odd_documents, bench.where(F.lit(False)))
    assert none.where("n_hit = 0").count() == odd_documents.count()


def test_rules_find_personal_data(spark):
    # Made-up addresses and numbers.
    cases = {"a.b@mail.example.com, x": ["email"], "a@b": [], "at 10.0.0.255 or 10.0.0.256": ["ip"], "4111 1111 1111 1111": ["card"], "4111 1111 1111 1112": [],
             "+1 (724) 555-7058": ["phone"], "+1 555": [], "": []}
    for text, kinds in cases.items():
        assert [personal_data.KINDS[k] for _, k, _ in personal_data.rule_spans(text)] == kinds, text


def test_repeats_of_personal_data_are_labelled_too(spark, odd_documents):
    # A made-up address whose second mention lacks the @ that the rules need.
    text = "write to jo.smith77@mail.example.com today. later jo.smith77-mail-example-com again, not room 77b"
    docs = spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string").unionByName(odd_documents.select("doc_id", "text"))
    find = personal_data.spans_finder(personal_data.fit(docs))
    found = docs.withColumn("f", find("text")).withColumn("clean", personal_data.masked(F.col("text"), F.col("f.spans"))).collect()
    assert len(found) == docs.count()
    assert [s.kind for s in found[0].f.base] == ["email"]
    assert found[0].clean == "write to <email> today. later <email> again, not room 77b"
    assert all(r.clean == r.text for r in found if r.text != text and not r.f.spans)


def test_mentions_without_digits_are_labelled_too(spark):
    """Made-up addresses."""
    text = "write to jo.smith@mail.example.com today. later jo.smith-mail-example-com again, not some-other-plain-word"
    df = spark.createDataFrame([(i, text if i == 0 else f"ask ann{i}@example.org in room {i}") for i in range(40)], "doc_id long, text string")
    found = df.where("doc_id = 0").select(personal_data.spans_finder(personal_data.fit(df))("text").alias("f")).first().f
    assert [text[s.start:s.end] for s in found.spans] == ["jo.smith@mail.example.com", "jo.smith-mail-example-com"]


def test_spans_do_not_depend_on_other_texts_of_a_batch():
    n = len(personal_data.LABELS) + 1
    field = personal_data.Field(np.zeros((personal_data.SHAPES, n)), np.zeros((n, n)), np.zeros((n, n)))
    field.shape[personal_data.shape("12-34")] = [0, 0, 0, 0, 20, 0]
    alone, together = (personal_data.all_spans(texts, field)[1] for texts in (["call 12-34"], ["call 12-34", "room77 room77"]))
    assert alone[0] == together[0] == [(5, 3, 10)]


def test_texts_in_unlearned_languages_are_rejected(spark):
    """Random letters stand for languages that the model has not seen."""
    rng = random.Random(5)
    junk = lambda letters, n: " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n))
    rows = [(i, prose(i, 20 + 5 * i), "xx") for i in range(80)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.xxhash64("doc_id"))
    unknown = [(-1 - i, junk(letters, n), None) for i, (letters, n) in enumerate(
        (x, n) for x in ("абвгдежзиклмнопрстуфхц", "αβγδεζηθικλμνξοπρστυ", "的一是不了人我在有他这中大来上", "bcdfghjklmnpqrstvwxz") for n in (50, 300))]
    df = spark.createDataFrame(rows + unknown, "doc_id long, text string, lang string")
    found = df.select("doc_id", language.identifier(model)("text").alias("n")).collect()
    assert {r.doc_id for r in found if r.n.rejected} == {r[0] for r in unknown}


def test_languages_of_held_out_texts(spark):
    words = {"aa": "the house under green river walks seven".split(), "bb": "el perro come pescado ñandú camino largo".split(), "cc": "der baum über straße größer schnell".split()}
    rows = []
    for k, (lang, own) in enumerate(words.items()):
        rows += [(100 * k + i, " ".join(own[(i * j + j) % len(own)] for j in range(1, 40)), "aa" if i == 7 else lang) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(df.where("doc_id % 5 != 0"), F.xxhash64("doc_id"))
    tests = df.where("doc_id % 5 = 0").unionByName(spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "12 !", None)], df.schema))
    found = tests.select("doc_id", "lang", language.identifier(model)("text").alias("n")).collect()
    assert all(r.n.language == r.lang and 0 < r.n.cosine <= 1 and not r.n.rejected for r in found if r.doc_id >= 0)
    assert all(r.n.language == "und" and r.n.rejected for r in found if r.doc_id < 0)
    empty = language.identifier(language.fit(df.where(F.lit(False)), F.xxhash64("doc_id")))
    assert tests.select(empty("text")["language"].alias("l")).distinct().collect()[0].l == "und"


def signs(text):
    text, windows, seen, dup = text or "", defaultdict(list), set(), 0
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    for i in range(len(w) - 4):
        windows[tuple(w[i:i + 5])].append(i)
    repeat = {j for v in windows.values() if len(v) > 1 for i in v for j in range(i, i + 5)}
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeat)


def test_quality_counts_equal_brute_force(spark, odd_documents):
    extra = spark.createDataFrame([(50, "a b\na b\n\n \nc|d <e>\na b"), (51, "p q r s t p q r s t p q")], "doc_id long, text string")
    docs = odd_documents.unionByName(extra, allowMissingColumns=True)
    trusted = odd_documents.where("doc_id in (0, 9, 13)").select("doc_id")
    for labels in (trusted, trusted.where(F.lit(False))):
        found = quality.with_quality(docs, labels).collect()
        assert len(found) == docs.count()
        for r in found:
            want = signs(r.text)
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
            assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_trusted_prose_scores_above_junk(spark):
    rows = [(i, re.sub("[0-9]", "", prose(i, 200))) for i in range(40)] + [(100 + i, " ".join(f"| z{i}q{j}" for j in range(40))) for i in range(10)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in quality.with_quality(df, df.where("doc_id < 40").select("doc_id")).collect()}
    assert all(found[i].kept for i in range(40)) and not any(found[100 + i].kept for i in range(10))


def test_cascade_is_exact_for_its_universe(spark):
    keys = spark.range(5000).select(F.concat(F.lit("host"), F.col("id")).alias("key"), (F.col("id") % 9 == 0).alias("listed"))
    cascade = url_filter.build_cascade(keys)
    assert len(cascade.sizes) > 1
    assert keys.where(cascade.holds(F.col("key")) != F.col("listed")).count() == 0
    assert keys.where(url_filter.build_cascade(keys.where("not listed")).holds(F.col("key"))).count() == 0


def test_url_verdicts(spark, monkeypatch):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"), url_filter.Rule("allow", "www.example.com", "/en/")]
    cases = {"https://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"), "http://a.example.com/en/#t": ("a.example.com", "/en/", "example.com/en/", "block"),
             "http://xexample.com/en/": ("xexample.com", "/en/", "com/", "allow"), "http://example.com": ("example.com", "", None, "allow"), "http://bad.org/x": ("bad.org", "/x", None, "block"),
             "http://good.org?u=http://bad.org/": ("good.org", "", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, 1) for u in cases], "url string, rule int")
    listed = spark.createDataFrame([("bad.org",), ("unseen.org",), (None,)], "host string")
    for bits in (url_filter.MAX_BITS, 5):  # by one cascade, and by one for each part of the keys
        monkeypatch.setattr(url_filter, "MAX_BITS", bits)
        assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, listed).collect()} == cases
    assert url_filter.judge_urls(pages.where(F.lit(False)), rules, listed).count() == 0


def test_single_pages_can_be_listed(spark, monkeypatch):
    urls = [f"http://{h}.org/{i}{tail}" for h in "ab" for i in range(200) for tail in ("", "?x=1", "#top")] + ["http://a.org", "http://a.org/", None]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    bad = {f"a.org/{i}" for i in range(0, 200, 7)} | {"b.org/3", "a.org/"}
    listed = spark.createDataFrame([(b,) for b in bad], "address string")
    want = sorted((u or "", "block" if u and (u.split("://")[1].split("?")[0].split("#")[0] in bad or u == "http://a.org") else "allow") for u in urls)
    for bits in (url_filter.MAX_BITS, 150):
        monkeypatch.setattr(url_filter, "MAX_BITS", bits)
        found = url_filter.judge_urls(pages, [], listed, key_of=url_filter.page_address)
        assert sorted((r.url or "", r.verdict) for r in found.collect()) == want


def test_page_text_leaves_out_what_frames_it(spark):
    page = "<html><head><title>T</title></head><body><nav>menu</nav><h1>Top</h1><SCRIPT>var x='</p>';</SCRIPT><p>One<br>two &amp; three</p><!-- no --><header>four</header><footer>end</footer>"
    rows = spark.createDataFrame([(page,), ("",), (None,)], "html string").select(quality.page_text(F.col("html")).alias("t")).collect()
    assert [r.t and r.t.split() for r in rows] == [["One", "two", "three", "four"], "", None]


def test_all_of_many_mentions_are_labelled(spark):
    """Made-up addresses and a made-up key."""
    key = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"
    docs = [(0, "write to jo.smith@mail.example.com" + " or jo.smith-mail-example-com" * 60), (1, "room 77b " * 30), (2, f'token = "{key}"### in version 3.'),
            *[(i, f"ask ann{i}@example.org in room {i}, room {i} and 12-{i}") for i in range(3, 60)]]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: [(r.text[s.start:s.end], s.kind) for s in r.f.spans] for r in df.withColumn("f", personal_data.spans_finder(personal_data.fit(df))("text")).collect()}
    assert found[0] == [("jo.smith@mail.example.com", "email")] + [("jo.smith-mail-example-com", "email")] * 60
    assert found[1] == [] and found[2] == [(key, "secret")] and all(len(found[i]) == 1 for i in range(3, 60))
