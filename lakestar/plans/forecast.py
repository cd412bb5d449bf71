"""Monthly sales per product category for the next twelve months, with a test on the last twelve.

A month's forecast is the category's sales over the latest twelve months, times the growth of
all sales from the year before, times the share that this calendar month
has of a year.  Shares are averaged over several years and all categories, since
single months of one category vary by chance more than by season.

The same steps run from two starting points: the latest month, and twelve months earlier,
where what followed is known but not used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.semantics import month_span
from lakestar.plans.gold import Star
from lakestar.plans.trends import category_sales

MONTHS = 12

#: Years that the seasonal shares are averaged over.
SEASON_YEARS = 5

SCHEMA = "category STRING, order_month DATE, actual_sales BIGINT, last_year_sales BIGINT, forecast_sales DOUBLE"


def _seasons(history: DataFrame, first: dt.date) -> DataFrame:
    """Per starting month: the ``growth`` of sales, and the ``share`` of a year for each number of months ``ahead``.

    ``history`` has origin, years_back, ahead and sales.  A year counts when the data cover all of it.
    """
    whole_years = F.greatest(F.floor((month_span(F.lit(first), F.col("origin")) + 1) / MONTHS), F.lit(1))
    years = history.filter((F.col("years_back") >= 0) & (F.col("years_back") < F.least(whole_years, F.lit(SEASON_YEARS))))
    totals = years.groupBy("origin", "years_back").agg(F.sum("sales").alias("year_sales"))
    shares = (
        years.join(totals, ["origin", "years_back"])
        .groupBy("origin", "ahead")
        .agg((F.sum(F.col("sales") / F.nullif("year_sales", F.lit(0)))).alias("share"))
    )
    year = lambda back: F.sum(F.when(F.col("years_back") == back, F.col("year_sales")))
    growth = totals.groupBy("origin").agg(F.coalesce(year(0) / F.nullif(year(1), F.lit(0)), F.lit(1.0)).alias("growth"), F.count("*").alias("years"))
    return shares.join(growth, "origin").select("origin", "ahead", "growth", (F.col("share") / F.col("years")).alias("share"))


def sales_forecast(star: Star) -> DataFrame:
    """Actual, last year's and forecast sales per category, from 11 months before the latest month to 12 after it.

    Facts without a product or category form the NULL category; undated ones are left out.
    """
    monthly = category_sales(star, dated_only=True).groupBy("category", F.trunc("order_date", "MM").alias("month")).agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    monthly = monthly.checkpoint()
    first, latest = monthly.agg(F.min("month"), F.max("month")).first()
    if latest is None:
        return star.fact_sales.sparkSession.createDataFrame([], SCHEMA)

    latest_month = F.lit(latest)
    origins = F.array(F.add_months(latest_month, -MONTHS), latest_month)
    age = month_span(F.col("month"), F.col("origin"))
    history = monthly.select("*", F.explode(origins).alias("origin")).select(
        "*", F.floor(age / MONTHS).alias("years_back"), (MONTHS - F.pmod(age, F.lit(MONTHS))).alias("ahead")
    )
    levels = history.groupBy("origin", "category").agg(F.coalesce(F.sum(F.when(F.col("years_back") == 0, F.col("sales"))), F.lit(0)).alias("level"))
    expected = levels.select("*", F.explode(F.sequence(F.lit(1), F.lit(MONTHS))).alias("ahead")).join(_seasons(history, first), ["origin", "ahead"], "left")
    forecast = F.greatest(F.coalesce(F.col("level") * F.col("growth") * F.col("share"), F.lit(0.0)), F.lit(0.0))

    def column(df: DataFrame, month: Column, **values: Column) -> DataFrame:
        """Rows that add to the given columns of the result."""
        names = ("actual_sales", "last_year_sales", "forecast_sales")
        return df.select("category", month.alias("order_month"), *[values.get(n, F.lit(None).cast("double" if n == names[2] else "bigint")).alias(n) for n in names])

    # Grouping keeps the NULL category together, which a join would lose.
    parts = (
        column(expected, F.add_months("origin", F.col("ahead")), forecast_sales=forecast)
        .unionByName(column(monthly, F.col("month"), actual_sales=F.col("sales")))
        .unionByName(column(monthly, F.add_months("month", MONTHS), last_year_sales=F.col("sales")))
    )
    known = F.when(F.col("order_month") <= latest_month, F.coalesce(F.sum("actual_sales"), F.lit(0)))
    return (
        parts.filter(F.col("order_month").between(F.add_months(latest_month, 1 - MONTHS), F.add_months(latest_month, MONTHS)))
        .groupBy("category", "order_month")
        .agg(known.alias("actual_sales"), F.coalesce(F.sum("last_year_sales"), F.lit(0)).alias("last_year_sales"), F.sum("forecast_sales").alias("forecast_sales"))
    )
