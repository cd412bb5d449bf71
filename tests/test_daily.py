"""Measures per calendar day against counting over every day, on lines made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from lakestar.plans import daily

SALES = "sls_ord_num string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int"
FIRST = dt.date(2023, 1, 1)
AS_OF = dt.date(2023, 4, 1)


def _lines(n: int) -> list[tuple]:
    rng = random.Random(21)

    def day(latest: int):
        return None if rng.random() < 0.1 else FIRST + dt.timedelta(rng.randrange(latest))

    numbers = ["A", " A ", "a", "", None, *map(str, range(40))]
    lines = [(rng.choice(numbers), rng.choice([None, *range(30)]), day(100), day(120), day(120), rng.choice([None, -5, 10, 70])) for _ in range(n)]
    return [*lines, *lines[:20]]


def test_open_orders_match_a_count_over_every_day(spark):
    lines = _lines(300)
    found = {r.day: tuple(r)[1:] for r in daily.open_orders_by_day(spark.createDataFrame(lines, SALES), AS_OF).collect()}
    start = min(line[2] for line in lines if line[2])
    expected = {}
    for i in range((AS_OF - start).days + 1):
        day = start + dt.timedelta(i)
        held = [x for x in lines if x[2] and x[2] <= day and (x[3] is None or (x[3] > day and x[3] > x[2]))]
        orders = {x[0].strip(" ") for x in held if x[0] is not None}
        expected[day] = (len(orders), len(held), sum(x[5] or 0 for x in held), sum(1 for x in held if x[4] and x[4] < day))
    assert found == expected


def test_no_days_without_order_dates(spark):
    lines = spark.createDataFrame([("A", 1, None, None, None, 5), ("B", 1, dt.date(2030, 1, 1), None, None, 5)], SALES)
    assert daily.open_orders_by_day(lines, AS_OF).count() == 0
    assert daily.active_customers(daily.daily_buyers(lines.limit(0))).count() == 0


def test_active_customers_match_distinct_counts(spark):
    lines = [x for x in _lines(150) if x[2] is None or x[2].day % 4]
    found = daily.active_customers(daily.daily_buyers(spark.createDataFrame(lines, SALES)), (1, 7, 30)).collect()
    bought = [x for x in lines if x[1] is not None and x[2]]
    start, end = min(x[2] for x in bought), max(x[2] for x in bought)
    assert sorted(r.day for r in found) == [start + dt.timedelta(i) for i in range((end - start).days + 1)]
    for r in found:
        recent = [len({x[1] for x in bought if r.day - dt.timedelta(n) < x[2] <= r.day}) for n in (1, 7, 30)]
        assert (r.order_lines, r.customers_1d, r.customers_7d, r.customers_30d) == (sum(x[2] == r.day for x in bought), *recent)


def test_figures_are_not_summed_per_order(spark):
    plan = daily.open_orders_by_day(spark.createDataFrame(_lines(3), SALES), AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    per_order = [step for step in plan.splitlines() if "Aggregate [order_number" in step]
    assert per_order and not any("sum(" in step for step in per_order)
