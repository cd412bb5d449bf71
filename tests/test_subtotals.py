"""Each subtotal against a plain grouping of the same facts, made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from lakestar.plans.gold import Star
from lakestar.plans.subtotals import PERIOD_LEVELS, PRODUCT_LEVELS, sales_subtotals


def test_subtotals_match_plain_groups(spark):
    rng = random.Random(23)
    products = {1: ("Gear", "Camp", "Tent"), 2: ("Gear", "Camp", "Rope"), 3: ("Gear", None, "Mug"), 4: (None, None, "Mug"), 5: ("gear", "Camp", None)}
    dates = [None, dt.date(2022, 12, 31), dt.date(2023, 1, 1), dt.date(2023, 1, 31), dt.date(2023, 7, 1)]
    facts = [(rng.choice([None, *products]), rng.choice([None, 1, 2, 3]), rng.choice(dates), rng.choice([None, 5, 2_000_000_000]), rng.choice([None, 2])) for _ in range(200)]
    star = Star(
        fact_sales=spark.createDataFrame(facts, "product_key long, customer_key long, order_date date, sales int, quantity int"),
        dim_customers=None,
        dim_products=spark.createDataFrame([(k, *v) for k, v in products.items()], "product_key long, category string, subcategory string, product_name string"),
    )
    expected: dict[tuple, list] = {}
    for product, customer, date, sales, quantity in facts:
        names = products.get(product, (None,) * 3)
        periods = (date and date.year, date and date.replace(day=1))
        for (product_level, used), (period_level, units) in ((p, q) for p in PRODUCT_LEVELS.items() for q in PERIOD_LEVELS.items()):
            n, m = len(used), len(units)
            key = (product_level, period_level, *names[:n], *[None] * (3 - n), *periods[:m], *[None] * (2 - m))
            row = expected.setdefault(key, [0, 0, 0, set()])
            row[0] += sales or 0
            row[1] += quantity or 0
            row[2] += 1
            row[3] |= {customer} - {None}
    rows = sales_subtotals(star).collect()
    assert {tuple(r)[:7]: tuple(r)[7:] for r in rows} == {k: (*v[:3], len(v[3])) for k, v in expected.items()} and len(rows) == len(expected)
    empty = Star(fact_sales=star.fact_sales.limit(0), dim_customers=None, dim_products=star.dim_products)
    assert sales_subtotals(empty).count() == 0


def test_order_lines_are_not_copied_for_each_grouping(spark):
    star = Star(
        fact_sales=spark.createDataFrame([(1, 1, dt.date(2023, 1, 1), 5, 1)], "product_key long, customer_key long, order_date date, sales int, quantity int"),
        dim_customers=None,
        dim_products=spark.createDataFrame([(1, "Gear", "Camp", "Tent")], "product_key long, category string, subcategory string, product_name string"),
    )
    assert "Expand" not in sales_subtotals(star)._jdf.queryExecution().toString()
