"""Odd CSV records and date texts; all values here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daylake.functions.dates import instant_micros, parse_dmy, parse_event_time


def value(spark, text, expression):
    return spark.createDataFrame([(text,)], "t string").select(expression(F.col("t"))).first()[0]


def test_dates_with_a_line_end_or_other_marks_are_no_dates(spark):
    assert value(spark, "8/3/2024", parse_dmy) == dt.date(2024, 3, 8)
    assert value(spark, "8/3/2024\n", parse_dmy) is None
    assert value(spark, "2024-03-08 10:00:00\n", parse_event_time) is None
    noon = value(spark, "2024-03-08T12:00:00Z", instant_micros)
    assert value(spark, "2024-03-08T12:00Z", instant_micros) == noon
    assert value(spark, "2024-03-08T09:00:00-03:00", instant_micros) == noon
    for text in ("2024-03-08 12:00:00Z", "2024-03-08T09:00:00-0300", "2024-03-08T12:00:00Z\n"):
        assert value(spark, text, instant_micros) is None
