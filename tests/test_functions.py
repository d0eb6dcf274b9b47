"""Edge cases of the column cleaners, on small made-up values."""
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from litspark.functions import (
    clean_doi, collapse_whitespace, date_from_parts, parse_date, parse_year, rebuild_abstract,
    strip_markup,
)
from litspark.operators.search import documents, postings

UTC = dt.timezone.utc  # collected timestamps are naive, in the UTC session zone


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_doi(spark):
    got = one_column(spark, [" DOI:10.1/AbC ", "doi:doi:x", "doi: x", "doi:",
                             "https://DOI.org/10.2/y", "http://dx.doi.org/10.3/z", None, " "],
                     clean_doi)
    assert got == ["10.1/AbC", "doi:x", " x", None, "10.2/y", "http://dx.doi.org/10.3/z",
                   None, None]


def test_parse_year(spark):
    got = one_column(spark, ["3000", " 1999 ", "0", "3001", "n.d.", "2020.0", "MMXX", "+12",
                             "-5", "", None, "2_020", "0001"], parse_year)
    assert got == [3000, 1999, None, None, None, None, None, 12, None, None, None, None, 1]


def test_parse_date(spark):
    got = one_column(spark, ["2019-07", "2020-12-31T23:30:00-05:00", "2019-7-4", "2019-02-30",
                             "17:55:00", "20200522", "0000", "2020", " 2021-03-04T05:06Z ",
                             "2021-03-04 05:06:07.5", "2021-03-04T24:00:00", None,
                             "2021-03-04T05:06:07.123456+01:30"], parse_date)
    assert got == [
        dt.datetime(2019, 7, 1), dt.datetime(2021, 1, 1, 4, 30),
        None, None, None, None, None, dt.datetime(2020, 1, 1),
        dt.datetime(2021, 3, 4, 5, 6),
        dt.datetime(2021, 3, 4, 5, 6, 7, 500000), None, None,
        dt.datetime(2021, 3, 4, 3, 36, 7, 123456)]


def test_parse_date_takes_offsets_up_to_a_day(spark):
    got = one_column(spark, ["2020-01-01T10:00+19:00", "2020-01-01T10:00-23:59", "2020-01-01T10:00+24:00",
                             "2020-01-01T10:00:01-00:30", "2020-01-01T10:00+10:60"], parse_date)
    assert got == [dt.datetime(2019, 12, 31, 15), dt.datetime(2020, 1, 2, 9, 59), None,
                   dt.datetime(2020, 1, 1, 10, 30, 1), None]


def test_parse_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2019-07-04",)], "v string")
        micros = df.select(F.unix_micros(parse_date(F.col("v")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2019, 7, 4, tzinfo=UTC).timestamp()) * 1_000_000


def test_date_from_parts(spark):
    got = one_column(spark, [["2019", "7"], ["2019", None], ["2019", "13"], [], ["0"],
                             [" 2019 ", "2", "28", "99"], ["2019", "2", "30"], None,
                             ["2020", "x"]], date_from_parts, "array<string>")
    assert got == [dt.datetime(2019, 7, 1), None, None, None, None,
                   dt.datetime(2019, 2, 28), None, None, None]


def test_collapse_and_strip(spark):
    got = one_column(spark, ["  a \n\t b c  ", " ", None, "x\x1cy"],
                     collapse_whitespace)
    assert got == ["a b c", None, None, "x y"]
    got = one_column(spark, ["<p>a</p><p>b</p>", "a < b > c", "<p> </p>", "x &amp; y"],
                     strip_markup)
    assert got == ["ab", "a c", None, "x &amp; y"]


def test_rebuild_abstract_example(spark):
    df = spark.createDataFrame(
        [([("z", [0, 7]), ("a", [0]), ("m", [3])],), ([],), ([("q", [])],)],
        "v array<struct<token:string, positions:array<int>>>")
    assert [r[0] for r in df.select(rebuild_abstract("v")).collect()] == ["z a m z", None, None]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["alpha", "beta", "Gamma", "δέλτα", "x1"]), min_size=1,
                max_size=30))
def test_rebuild_inverts_an_inverted_index(spark, words):
    index = {}
    for i, w in enumerate(words):
        index.setdefault(w, []).append(i)
    df = spark.createDataFrame([(list(index.items()),)],
                               "v array<struct<token:string, positions:array<int>>>")
    assert df.select(rebuild_abstract("v")).first()[0] == " ".join(words)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "c", "dé", "Zz", "x-y"]), max_size=40))
def test_postings_count_like_a_counter(spark, words):
    from collections import Counter
    import re
    text = " ".join(words)
    df = spark.createDataFrame([(1, "p", text, None)], "k int, source string, title string, abstract string")
    got = {r["token"]: r["tf"] for r in postings(documents(df, ["k"]), ["k"]).collect()}
    assert got == Counter(re.findall(r"[^\W_]+", text.lower()))
