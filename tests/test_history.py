"""Version revenue, profitability, baskets, reconciliation and resends, on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from lakestar.plans.baskets import products_bought_together
from lakestar.plans.extracts import changed_resends
from lakestar.plans.gold import Star
from lakestar.plans.history import product_profitability, product_version_revenue
from lakestar.plans.reconciliation import Unbalanced, revenue_reconciliation

SALES = "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT"
VERSIONS = "prd_id BIGINT, prd_key STRING, prd_start_dt DATE, prd_end_dt DATE, prd_cost INT"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def sales(spark):
    early, late = dt.date(2020, 5, 1), dt.date(2021, 5, 1)
    return spark.createDataFrame(
        [
            ("O1", "tent ", 1, early, 100, 2, 50),
            ("O1", "TENT", 1, early, 100, 2, 50),
            ("O2", "TENT", 1, late, 70, 1, 70),
            ("O3", "TENT", 2, None, 30, 1, 30),
            ("O4", "LAMP", 2, dt.date(2019, 1, 1), 9, 1, 9),
            ("O5", None, None, late, 5, 1, 5),
            ("O6", "LAMP", 2, late, None, 3, None),
        ],
        SALES,
    )


@pytest.fixture
def versions(spark):
    return spark.createDataFrame(
        [
            (1, "TENT", dt.date(2020, 1, 1), dt.date(2020, 12, 31), 20),
            (2, "TENT", dt.date(2021, 1, 1), None, 40),
            (3, "LAMP", dt.date(2020, 1, 1), None, 2),
        ],
        VERSIONS,
    )


def test_version_revenue(sales, versions):
    got = product_version_revenue(sales, versions, versions.filter("prd_end_dt is null"))
    assert sorted(((r.prd_id, r.is_current, r.version_revenue, r.current_revenue, r.misattributed_revenue) for r in got.collect()), key=str) == [
        (1, False, 200, 0, -200),
        (2, True, 70, 300, 230),
        (3, True, 0, 9, 9),
        (None, None, 44, 5, -39),
    ]


def test_profitability(sales, versions):
    assert _rows(product_profitability(sales, versions)) == [
        ("LAMP", 2019, 9, 9, 0, 0, None),
        ("LAMP", 2021, 0, 0, 6, -6, None),
        ("TENT", 2020, 200, 0, 80, 120, 60.0),
        ("TENT", 2021, 70, 0, 40, 30, 100 * 30 / 70),
        ("TENT", None, 30, 30, 0, 0, None),
        (None, 2021, 5, 5, 0, 0, None),
    ]


def test_version_plans_accept_empty_tables(sales, versions):
    none = versions.limit(0)
    assert [tuple(r)[5:] for r in product_version_revenue(sales.limit(0), none, none).collect()] == [(0, 0, 0)]
    assert product_profitability(sales.limit(0), none).count() == 0


def test_products_bought_together(spark):
    rows = [("O1", "b"), (" O1", "A "), ("O1", "A"), ("O2", "A"), ("O2", "B"), ("O2", "C"), ("O3", "C"), (None, "A"), ("O4", None)]
    got = products_bought_together(spark.createDataFrame(rows, "sls_ord_num STRING, sls_prd_key STRING"))
    assert _rows(got) == [("A", "B", 2, 2, 2, 1.5), ("A", "C", 1, 2, 2, 0.75), ("B", "C", 1, 2, 2, 0.75)]


def test_reconciliation_explains_each_change(spark):
    raw = spark.createDataFrame([("P", 1, None, 2, 5), ("P", 1, -4, 1, 4), ("Q", 1, 7, 2, 3), ("Q", 2, 8, None, 8)], "sls_prd_key STRING, sls_cust_id BIGINT, sls_sales INT, sls_quantity INT, sls_price INT")
    silver = spark.createDataFrame([("P", 1, 10), ("P", 1, 4), ("Q", 1, 6), ("Q", 2, 8)], "sls_prd_key STRING, sls_cust_id BIGINT, sls_sales INT")
    day = dt.date(2020, 1, 1)
    # Product Q is listed twice, so each of its two lines makes two facts.
    fact = spark.createDataFrame([(day, 10), (None, 4), (day, 6), (day, 6), (day, 8), (day, 8)], "order_date DATE, sales INT")
    star = Star(
        fact_sales=fact,
        dim_customers=spark.createDataFrame([(1,), (2,)], "customer_id BIGINT"),
        dim_products=spark.createDataFrame([("P",), ("Q",), ("q ",)], "product_number STRING"),
    )
    report = spark.createDataFrame([(22,), (16,)], "total_sales BIGINT")
    assert [tuple(r) for r in revenue_reconciliation(raw, silver, star, report).orderBy("step").collect()] == [
        (1, "bronze", 4, 11),
        (2, "missing", 1, 10),
        (3, "not positive", 1, 8),
        (4, "unequal", 1, -1),
        (5, "silver", 4, 28),
        (6, "repeated matches", 2, 14),
        (7, "fact", 6, 42),
        (8, "undated", 1, -4),
        (9, "customer report", 5, 38),
    ]
    with pytest.raises(Unbalanced):
        revenue_reconciliation(raw, silver, star, report.limit(1))


def test_changed_resends(spark):
    first, second = dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 2)
    lines = [
        ("a", first, 2, "SO1,P,1,20250630,,,5,1,5"),
        ("a", first, 2, "SO1,P,1,20250630,,,5,1,5"),
        ("b", second, 2, " SO1,p ,,20250630,,,10,2,5"),
        ("b", second, 3, "SO2,P,1,20250630,,,5,1,5"),
        ("b", second, 4, "SO2,P,1,20250630,,,9,3,5"),
    ]
    got = changed_resends(spark.createDataFrame(lines, "file_name STRING, arrived_at TIMESTAMP_NTZ, line_no INT, line STRING"))
    assert _rows(got) == [("SO1", "P", "sls_cust_id", 2, 1, None)]
