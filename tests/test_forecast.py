"""The sales forecast on made-up steady sales and on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakestar import jobs
from lakestar.plans.forecast import sales_forecast
from lakestar.plans.gold import Star
from tests.conftest import data_dir


def _star(spark, facts):
    facts = spark.createDataFrame(facts, "product_key long, order_date date, sales int, customer_key long, quantity int")
    return Star(facts, None, spark.createDataFrame([(1, "Gear"), (2, "Food")], "product_key long, category string"))


def test_steady_season_and_growth_are_continued(spark):
    # Sales double every year and are three times as high in December.
    facts = [(key, dt.date(2020 + y, m, 9), 100 * key * 2**y * (3 if m == 12 else 1), None, 1) for y in range(4) for m in range(1, 13) for key in (1, 2)]
    facts += [(None, dt.date(2023, 12, 1), 0, None, 1), (1, None, 999, None, 1)]
    rows = {(r.category, r.order_month): r for r in sales_forecast(_star(spark, facts)).collect()}
    assert len(rows) == 3 * 24
    for (category, month), r in rows.items():
        key = {"Gear": 1, "Food": 2, None: 0}[category]
        assert r.forecast_sales == pytest.approx(100 * key * 2 ** (month.year - 2020) * (3 if month.month == 12 else 1))
        assert r.actual_sales == (pytest.approx(r.forecast_sales) if month.year < 2024 else None)
        assert r.last_year_sales == pytest.approx(r.forecast_sales / 2)


def test_short_and_empty_histories(spark):
    assert sales_forecast(_star(spark, [])).count() == 0
    rows = sales_forecast(_star(spark, [(1, dt.date(2023, 5, 1), 10, None, 1)])).collect()
    assert len(rows) == 24 and sum(r.actual_sales or 0 for r in rows) == 10 and all(r.forecast_sales >= 0 for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_last_year(spark, scale):
    held_back = jobs.sales_forecast(spark, data_dir(scale)).filter("actual_sales is not null")
    off = lambda c: F.sum(F.abs(F.col(c) - F.col("actual_sales")))
    forecast, last_year = held_back.agg(off("forecast_sales"), off("last_year_sales")).first()
    assert forecast < 0.9 * last_year
