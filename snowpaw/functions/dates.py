"""Sale-date parsing and calendar parts, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year with one- or two-digit month and day and a four-digit year.
SALE_DATE_PATTERN = "M/d/yyyy"
SALE_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def sale_date_or_null(text: Column) -> Column:
    """The day that month/day/year text names; NULL for any other text."""
    return F.when(text.rlike(SALE_DATE_SHAPE), F.try_to_date(text, SALE_DATE_PATTERN))


def parse_sale_date(text: Column) -> Column:
    """Parse month/day/year text to a date; NULL stays NULL and any other text fails the job.

    The failure does not depend on ANSI mode: a non-NULL text that is not a real calendar date
    in this shape (``''``, ``2/30/2021``, ISO text, a two-digit year) raises an error.
    """
    parsed = sale_date_or_null(text)
    return F.when(text.isNull(), F.lit(None).cast("date")).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit("unparseable sale_date: '"), text, F.lit("'"))).cast("date")
    )


def sale_date_texts(day: Column) -> Column:
    """Every text that :func:`parse_sale_date` reads as this day: with and without leading zeros."""
    month, dom = F.month(day).cast("string"), F.dayofmonth(day).cast("string")
    year = F.lpad(F.year(day).cast("string"), 4, "0")
    return F.array_distinct(F.array(*[
        F.concat_ws("/", m, d, year) for m in (month, F.lpad(month, 2, "0")) for d in (dom, F.lpad(dom, 2, "0"))
    ]))


def date_key(day: Column) -> Column:
    """The date as the integer yyyymmdd."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def iso_day_of_week(day: Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(day) + 1).cast("int")


def calendar_columns(day: Column) -> list[Column]:
    """date_key, full_date, year, month, day, quarter and day_of_week of a date column."""
    return [
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
        F.dayofmonth(day).cast("int").alias("day"),
        F.quarter(day).cast("int").alias("quarter"),
        iso_day_of_week(day).alias("day_of_week"),
    ]
