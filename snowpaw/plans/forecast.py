"""Units that each product will sell in the coming months, from its trend and its yearly season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowpaw.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join
from snowpaw.session import checkpoint_root

TESTED, AHEAD = 6, 3  # months that forecasts are tried on, and months to forecast
PRIOR_UNITS = 24.0  # a season counts as fully seen once far more units than these were expected in its month


def monthly_units(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """(product_key, number, units) for months with sales; months are numbered 12 a year."""
    number = (F.year("full_date") * 12 + F.month("full_date") - 1).alias("number")
    days = fact.groupBy("product_key", "date_key").agg(F.sum("quantity").alias("units"))
    return days.join(dim_date.select("date_key", number), "date_key").groupBy("product_key", "number").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"))


def _line(age: Column) -> Column:
    """The trend's units ``age`` months before the last known one.  Year 0 is centred on age 5.5."""
    return F.greatest(F.lit(0.0), F.col("level") + F.col("per_year") * (age - 5.5) / 12)


def _shrunk(units: Column, expected: Column, prior: Column) -> Column:
    return (units + PRIOR_UNITS * prior) / (expected + PRIOR_UNITS)


def demand_forecast(
    fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame, policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Units of each product in the last six known months and the three after: actual, simple and forecast.

    The simple forecast is the mean of the twelve months known at the time.  The others multiply it, or a
    line through the product's whole years, by a factor for the month of the year.  As every year holds each
    month once, the season does not bend the line.  Factors of products with few sales lean on those of their
    category.  Each product gets the way that did best in the six months, which were forecast from
    earlier sales only.  Months without sales count 0, from a product's first sale on.
    """
    checkpoint_root(fact.sparkSession)
    sold = monthly_units(fact, dim_date).checkpoint()
    last = sold.agg(F.max("number")).first()[0] or 0
    product, known = ["product_key"], ["product_key", "known"]

    # Each product is looked at twice: with what was known before the tested months, and with all.
    views = sold.groupBy("product_key").agg(F.min("number").alias("first")).join(
        dim_product.select("product_key", "category_key"), product).withColumn(
        "known", F.explode(F.array(F.lit(last - TESTED), F.lit(last))))
    years = F.greatest(F.lit(1), F.floor((F.col("known") - F.col("first") + 1) / 12)).cast("int")
    history = (
        views.withColumn("age", F.explode(F.sequence(F.lit(0), years * 12 - 1)))
        .withColumn("number", F.col("known") - F.col("age"))
        .join(sold, ["product_key", "number"], "left").fillna(0, ["units"])
    )
    year = F.floor(F.col("age") / 12)
    fits = history.groupBy(*known).agg(
        (F.sum(F.when(F.col("age") < 12, F.col("units"))) / 12).alias("simple_units"),
        F.when(F.max(year) > 0, F.regr_slope("units", year)).otherwise(0.0).alias("per_year"),
        F.when(F.max(year) > 0, F.regr_intercept("units", year)).otherwise(F.avg("units")).alias("level"))

    season = ["known", "month_of_year"]
    seen = history.join(fits, known).groupBy("product_key", "category_key", "known", F.pmod("number", F.lit(12)).alias("month_of_year")).agg(
        F.sum("units").alias("units"), F.sum(_line(F.col("age"))).alias("expected"))
    shared = seen.groupBy("category_key", *season).agg(
        _shrunk(F.sum("units"), F.sum("expected"), F.lit(1.0)).alias("shared"))
    factors = lookup_join(seen, shared, ["category_key", *season], policy).select(
        "product_key", *season, _shrunk(F.col("units"), F.col("expected"), F.col("shared")).alias("factor"))

    steps = F.when(F.col("known") == last, AHEAD).otherwise(TESTED)
    months = (
        views.join(fits, known).withColumn("step", F.explode(F.sequence(F.lit(1), steps)))
        .withColumn("number", F.col("known") + F.col("step"))
        .withColumn("month_of_year", F.pmod("number", F.lit(12)))
        .join(factors, ["product_key", *season]).join(sold, ["product_key", "number"], "left")
        .withColumn("actual_units", F.when(F.col("number") <= last, F.coalesce("units", F.lit(0))))
        .withColumn("steady", F.col("simple_units") * F.col("factor"))
        .withColumn("trending", _line(-F.col("step")) * F.col("factor"))
    )
    # A product has nine rows here.
    def missed(way: str) -> Column:
        return F.sum(F.pow(F.col(way) - F.col("actual_units"), F.lit(2))).over(Window.partitionBy("product_key"))

    ways = ("simple_units", "steady", "trending")
    best = F.array_min(F.array(*[F.struct(missed(w).alias("missed"), F.lit(i).alias("way")) for i, w in enumerate(ways)]))
    return months.withColumn("way", best["way"]).join(dim_product.select("product_key", "name", "brand"), product).select(
        F.col("name").alias("product_name"), F.col("brand").alias("product_brand"),
        F.make_date(F.floor(F.col("number") / 12).cast("int"), F.pmod("number", F.lit(12)) + 1, F.lit(1)).alias("month"),
        "actual_units", "simple_units",
        F.element_at(F.array(*ways), F.col("way") + 1).alias("forecast_units"))
