"""Measures for every calendar day: orders waiting to be shipped, and customers active lately."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions.semantics import as_of_literal

# Size of a day's summary of buyers, as a power of two.  The standard error of its
# estimates is 0.8%, so 5% is six standard errors away.
SUMMARY_BITS = 14

PERIODS = (7, 30, 365)

_OPEN = ("open_orders", "open_lines", "open_sales", "overdue_lines")


def _change(day: Column, lines: int, sales: Column, overdue: int) -> Column:
    return F.struct(day.alias("day"), F.lit(lines).alias("open_lines"), sales.cast("bigint").alias("open_sales"), F.lit(overdue).alias("overdue_lines"))


def _order_changes(periods: DataFrame) -> DataFrame:
    """By how much the number of open orders changes, as (day, open_orders), given the ``periods`` of their lines.

    An order is open while any line is: a period counts from where the earlier ones of its order end.
    """
    earlier = Window.partitionBy("order_number").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    added = (
        periods.filter("order_number is not null")
        .distinct()
        .withColumn("start", F.greatest("start", F.max("end").over(earlier)))
        .filter("start < end")
    )
    edges = [F.struct(F.col(c).alias("day"), F.lit(n).alias("open_orders")) for c, n in (("start", 1), ("end", -1))]
    return added.select(F.inline(F.array(*edges))).groupBy("day").agg(F.sum("open_orders").alias("open_orders"))


def open_orders_by_day(silver_sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Orders, lines and sales placed but not yet shipped, per day from the first order to ``as_of``.

    A line is open from its order date to the day before it ships, and overdue after
    its due date.  It adds to the day on which it opens and takes away on the day on
    which it ships; running sums over the days give what is open.  So no line is
    copied for each of its days, and only one row per day with changes meets the
    final running sum.  Lines are summed per day where they are read; only the
    different periods of each order are gathered by order.
    """
    ordered, shipped, nothing = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.lit(0)
    sales = F.coalesce("sls_sales", nothing)
    opens = shipped.isNull() | (shipped > ordered)
    late_from = F.greatest(ordered, F.date_add("sls_due_dt", 1))
    late = opens & F.col("sls_due_dt").isNotNull() & (shipped.isNull() | (shipped > late_from))
    changes = F.array(
        # The first order date counts even if its lines were never open.
        _change(ordered, 0, nothing, 0),
        F.when(opens, _change(ordered, 1, sales, 0)),
        F.when(opens & shipped.isNotNull(), _change(shipped, -1, -sales, 0)),
        F.when(late, _change(late_from, 0, nothing, 1)),
        F.when(late & shipped.isNotNull(), _change(shipped, 0, nothing, -1)),
    )
    placed = silver_sales.filter(ordered <= as_of_literal(as_of))
    lines = placed.select(F.inline(F.array_compact(changes))).groupBy("day").agg(*[F.sum(c).alias(c) for c in _OPEN[1:]])
    # What happens after the last day makes no difference, so all later shipments count as one.
    periods = placed.filter(opens).select(
        F.trim("sls_ord_num").alias("order_number"), ordered.alias("start"), F.least(shipped, F.date_add(as_of_literal(as_of), 1)).alias("end")
    )
    by_day = (
        lines.withColumn("open_orders", nothing)
        .unionByName(_order_changes(periods).select("day", "open_orders", *[nothing.alias(c) for c in _OPEN[1:]]))
        .groupBy("day")
        .agg(*[F.sum(c).alias(c) for c in _OPEN])
    )
    days = Window.orderBy("day")
    until = F.least(F.date_sub(F.lead("day").over(days), 1), as_of_literal(as_of))
    running = by_day.select("day", until.alias("until"), *[F.sum(c).over(days).alias(c) for c in _OPEN]).filter(F.col("day") <= as_of_literal(as_of))
    return running.select(F.explode(F.sequence("day", "until")).alias("day"), *_OPEN)


def daily_buyers(silver_sales: DataFrame) -> DataFrame:
    """A summary for each day with orders: day, order_lines, and a mergeable sketch of its customers."""
    known = silver_sales.filter("sls_order_dt is not null and sls_cust_id is not null")
    sketch = F.hll_sketch_agg("sls_cust_id", SUMMARY_BITS).alias("buyers")
    return known.groupBy(F.col("sls_order_dt").alias("day")).agg(F.count("*").alias("order_lines"), sketch)


def _with_earlier(spans: DataFrame, days: int) -> DataFrame:
    """Each day's buyers together with those that ``spans`` has ``days`` days before."""
    earlier = spans.select(F.date_add("day", days).alias("day"), F.col("buyers").alias("earlier"))
    # A sketch merged with itself stays the same, and merged sketches give estimates that don't depend on row order.
    merged = F.hll_union(F.coalesce("buyers", "earlier"), F.coalesce("earlier", "buyers"))
    return spans.join(earlier, "day", "left").select("day", merged.alias("buyers"))


def active_customers(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Order lines of each day, and estimates of the different customers in the periods that end with it.

    ``summaries`` are stored :func:`daily_buyers`; sales aren't read again.  Spans of 2,
    4, 8, ... days are merged from two of half the length, and any period from two
    spans that may overlap, since a customer in both counts once.
    """
    bounds = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null")
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("day"))
    every_day = calendar.join(summaries, "day", "left")
    spans, length, found = every_day.select("day", "buyers").checkpoint(), 1, []
    for period in sorted(periods):
        while 2 * length <= period:
            spans, length = _with_earlier(spans, length).checkpoint(), 2 * length
        estimate = F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).alias(f"customers_{period}d")
        found.append(_with_earlier(spans, period - length).select("day", estimate))
    lines = every_day.select("day", F.coalesce("order_lines", F.lit(0)).alias("order_lines"))
    return reduce(lambda a, b: a.join(b, "day"), found, lines)
