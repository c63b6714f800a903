"""Strict reading of JSON profiles, on payloads made up for the test."""

import pytest

from clickfold.functions.columns import int32_from_text
from clickfold.operators import sketch


def test_integer_text_has_no_line_end(spark):
    rows = spark.createDataFrame([("301\n",), ("-301",)], "t string").select(int32_from_text("t")).collect()
    assert [r[0] for r in rows] == [None, -301]


def test_small_distinct_counts_are_exact(spark):
    rows = [("a", str(i)) for i in range(98)] * 2 + [("a", ""), ("b", None)] + [("c", str(i)) for i in range(5000)]
    found = {r.k: r.n for r in sketch.approx_distinct(spark.createDataFrame(rows, "k string, v string"), "k", "v", "n").collect()}
    assert found["a"] == 99 and found["b"] == 0 and abs(found["c"] - 5000) <= 250
