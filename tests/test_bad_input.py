"""Input that arrives damaged or empty; all of it is made up for the tests."""

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from shopsignal.functions.columns import text_to_double
from shopsignal.operators import cleaning
from shopsignal.sources.dump import parse_review_dump


def test_only_decimal_numbers_are_ratings(spark):
    texts = ["4", " 4.0 ", "-1", ".5", "4.", "1e1", "4d", "4f", "0x1p1", "NaN", "five", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(text_to_double("t")).collect()] == [4, 4, -1, 0.5, 4, 10] + [None] * 7


def test_cleaning_report_of_an_empty_table(spark, sf_small):
    empty = spark.read.parquet(f"{sf_small}/user_ratings.parquet").limit(0)
    report = cleaning.rating_cleaning_report(empty).collect()
    assert len(report) == 5 and all(r["rows"] == 0 and r["pct_of_input"] is None for r in report)


def test_review_text_with_other_line_separators(spark):
    lines = ["product/productId: B1", "review/userId: A1", "review/text: one\u0085two\u2028three"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    assert parse_review_dump(df).select(F.col("text")).first()[0] == "one\u0085two\u2028three"
