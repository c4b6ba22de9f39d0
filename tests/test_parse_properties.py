"""Property tests: the text parsers against a plain-Python statement of the
rules, on generated strings including odd ones."""
import datetime
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import casts

NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?\Z")


def whole(s):
    if s is None or not NUMBER.match(s):
        return None
    v = Decimal(s).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return int(v) if -(2 ** 63) <= v < 2 ** 63 else None


def amount(s):
    if s is None or not NUMBER.match(s):
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("100000000") else None


def date(s):
    if s is None:
        return None
    for pattern, fmt in ((r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "%Y-%m-%d"), (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "%m/%d/%Y")):
        if re.match(pattern, s):
            try:
                return datetime.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


texts = st.one_of(
    st.none(),
    st.from_regex(r"\A[+-]?[0-9]{1,12}(\.[0-9]{1,6})?\Z"),
    st.sampled_from(["", " 1", "1 ", "2.0", "12,499", "x", "two", "1e5", ".5", "5.", "-0.005", "0.005",
                     "99999999.995", "99999999.994", "null", "+7"]),
    st.text(alphabet="0123456789.-+ ,e", max_size=8),
)
dates = st.one_of(
    st.none(),
    st.dates(min_value=datetime.date(1900, 1, 1), max_value=datetime.date(2100, 12, 31)).flatmap(
        lambda d: st.sampled_from([d.strftime("%Y-%m-%d"), d.strftime("%m/%d/%Y"), d.strftime("%d.%m.%Y")])),
    st.sampled_from(["2024-02-30", "2024-13-01", "1/2/2020", "2024-1-05", "", " 2024-01-05"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=200, max_size=200), st.lists(dates, min_size=200, max_size=200))
def test_parsers_follow_the_rules(spark, values, date_values):
    df = spark.createDataFrame(list(zip(values, date_values)), "v string, d string")
    out = df.select("v", "d", casts.whole_from_text(F.col("v")).alias("w"),
                    casts.amount_from_text(F.col("v")).alias("a"),
                    casts.date_from_text(F.col("d")).alias("dt")).collect()
    for r in out:
        assert r["w"] == whole(r["v"]), r["v"]
        assert r["a"] == amount(r["v"]), r["v"]
        assert r["dt"] == date(r["d"]), r["d"]
