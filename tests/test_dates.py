"""Sale-date parsing: padded and unpadded month/day/year parse alike; anything else fails."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snowpaw.functions.dates import calendar_columns, parse_sale_date


def _parse(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    return df.select(parse_sale_date(F.col("s")).alias("d")).first().d


def test_padded_and_unpadded(spark):
    assert _parse(spark, "01/03/2021") == datetime.date(2021, 1, 3)
    assert _parse(spark, "1/3/2021") == datetime.date(2021, 1, 3)
    assert _parse(spark, None) is None


@pytest.mark.parametrize("text", ["", "2/30/2021", "2021-01-03", "1/3/21", "13/1/2021", "1/3/2021 "])
def test_bad_text_fails(spark, text):
    with pytest.raises(PySparkException):
        _parse(spark, text)


def test_calendar_parts(spark):
    df = spark.createDataFrame([(datetime.date(2021, 1, 3),), (datetime.date(2024, 2, 29),)], "d date")
    rows = df.select(*calendar_columns(F.col("d"))).orderBy("date_key").collect()
    assert [(r.date_key, r.quarter, r.day_of_week) for r in rows] == [(20210103, 1, 7), (20240229, 1, 4)]
