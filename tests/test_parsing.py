"""Delivered text parsers against Python's own date parsing on generated values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zestline.functions.parsing import parse_batch, parse_lineage_date, parse_sale_time

SALE_LAYOUTS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d", "%Y%m%d", "%m/%d/%Y %H:%M:%S", "%m/%d/%Y"]
DAY_LAYOUTS = ["%Y%m%d", "%Y-%m-%d", "%m/%d/%Y"]


def python_parse(text: str | None, layouts) -> dt.datetime | None:
    """Reference: first layout that strictly matches the whole text (fixed-width fields)."""
    if text is None:
        return None
    for layout in layouts:
        try:
            value = dt.datetime.strptime(text, layout)
        except ValueError:
            continue
        if value.strftime(layout) == text:
            return value
    return None


moments = st.datetimes(min_value=dt.datetime(1000, 1, 1), max_value=dt.datetime(9999, 12, 31))
rendered = st.builds(lambda m, f: m.strftime(f), moments, st.sampled_from(SALE_LAYOUTS))
# Made-up broken values: impossible dates, swapped fields, junk words, padding.
broken = st.one_of(
    st.sampled_from(["0000-00-00", "31/31/2024", "2024-02-30", "2024-13-01", "tomorrow", "--", "",
                     " 2024-01-01", "2024-01-01 ", "2024-1-1", "2024-01-01 24:00:00", "2024-01-01 10:00:60",
                     "02/29/2023", "02/29/2024", "20240229", "20230229", "99999999"]),
    st.text(alphabet="0123456789-/: T", max_size=20),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(rendered, broken, st.none()), min_size=50, max_size=150))
def test_sale_time_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_sale_time("t").alias("p")).collect()]
    assert got == [python_parse(t, SALE_LAYOUTS) for t in texts]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(st.builds(lambda m, f: m.strftime(f), moments, st.sampled_from(DAY_LAYOUTS)), broken),
                min_size=30, max_size=80))
def test_lineage_date_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_lineage_date("t").alias("p")).collect()]
    assert got == [python_parse(t, DAY_LAYOUTS) for t in texts]


def test_batch_numbers(spark):
    # Made-up batch texts, including a non-number and an overflowing number.
    texts = ["7", "007", "v2", "", None, "1.5", "99999999999999999999999", " 3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.b for r in df.select(parse_batch(F.col("t")).alias("b")).collect()] == [7, 7, 1, 1, 1, 1, 1, 1]
