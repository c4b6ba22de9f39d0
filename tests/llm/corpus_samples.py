"""Made-up documents for the tests of the corpus operators."""

import random

import pytest

WORDS = "the of and house river stone light green walks under seven quiet moon path Été ñandú übt".split()


def prose(seed: int, n: int) -> str:
    """Invented sentences."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", str(rng.randint(0, 999))]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: copies, near copies, NULLs, empty, tiny and long texts,
    repeated rows and columns whose names clash with those of results."""
    base = prose(1, 300)
    texts = [base, base, base.replace("moon", "sun", 1), base + " tail", None, "", " \n\t ", "one", "one two three", prose(2, 200),
             prose(3, 100) + "\n" + base[300:1100], "aaaa " * 400, "x" * 3000, prose(4, 9000), "né à 日本 <|endoftext|> 😀", prose(5, 60) + prose(2, 200)[:700]]
    rows = [(i, t, None if i % 5 == 0 else "xx", i, "k", True) for i, t in enumerate(texts)]
    rows += [(9, texts[9], "xx", 9, "k", True), (None, prose(7, 50), None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long, key string, kept boolean")


def pairs(df):
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]
