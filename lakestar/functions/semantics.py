"""Arithmetic, date and text rules of the warehouse, as Spark columns.

The warehouse's business rules differ from Spark's defaults in a few places
that would give plausible but wrong numbers if written naively:

* integer division truncates toward zero (Spark's ``/`` gives a double);
* the mean of integers is itself a truncated integer;
* a span in months or years counts calendar boundaries crossed, so
  Jan 31 to Feb 1 is one month;
* concatenation treats NULL as the empty string;
* text keys compare equal when they differ only in case or trailing spaces.

Each rule lives here once so every plan uses the same definition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Integer division truncated toward zero; NULL when the divisor is 0 or NULL."""
    return F.call_function("div", _col(numerator), F.nullif(_col(denominator), F.lit(0)))


def int_mean(c: ColumnLike) -> Column:
    """Aggregate: mean of the non-NULL values, truncated toward zero (BIGINT)."""
    return int_div(F.sum(_col(c)), F.count(_col(c)))


def year_span(start: ColumnLike, end: ColumnLike) -> Column:
    """Calendar years between two dates: year(end) - year(start)."""
    return F.year(_col(end)) - F.year(_col(start))


def month_span(start: ColumnLike, end: ColumnLike) -> Column:
    """Calendar months between two dates, counting month boundaries crossed."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def concat_text(*parts: ColumnLike | str) -> Column:
    """Concatenate text, treating NULL parts as empty strings.

    Plain strings are taken as literals, columns as values.
    """
    cols = [F.coalesce(p, F.lit("")) if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat(*cols)


def match_key(c: ColumnLike) -> Column:
    """Join form of a text key: upper case, trailing spaces removed.

    Two keys match when their match keys are equal; NULL never matches.
    """
    return F.upper(F.rtrim(_col(c)))


def text_length(c: ColumnLike) -> Column:
    """Length of a value as text, ignoring trailing spaces."""
    return F.length(F.rtrim(_col(c).cast("string")))


def as_of_literal(as_of: dt.date) -> Column:
    """The run's business date as a DATE literal."""
    return F.lit(as_of).cast("date")


def audit_stamp(as_of: dt.date) -> Column:
    """Silver audit column value: the as-of date at midnight, without time zone.

    Built from text, so the session time zone cannot shift it.
    """
    return F.lit(f"{as_of.isoformat()} 00:00:00").cast("timestamp_ntz")


def percent_text(part: ColumnLike, whole: ColumnLike) -> Column:
    """100 * part / whole rounded half away from zero to 2 places, as text with '%'.

    Trailing zeros and a trailing point are dropped: '12.5%', '7%', '0.08%'.
    Computed in exact integer arithmetic, so no binary rounding creeps in.
    NULL when the whole is 0 or NULL.
    """
    num = (_col(part).cast("decimal(19,0)") * F.lit(10000)).cast("decimal(30,0)")
    den = _col(whole).cast("decimal(30,0)")
    negative = (num < 0) != (den < 0)
    hundredths = F.call_function(
        "div", F.abs(num) * 2 + F.abs(den), F.nullif(F.abs(den), F.lit(0)) * 2
    )
    whole_part = F.call_function("div", hundredths, F.lit(100)).cast("string")
    frac = F.pmod(hundredths, F.lit(100))
    frac_text = (
        F.when(frac == 0, F.lit(""))
        .when(F.pmod(frac, F.lit(10)) == 0, F.concat(F.lit("."), (frac / 10).cast("int").cast("string")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 2, "0")))
    )
    sign = F.when(negative & (hundredths > 0), F.lit("-")).otherwise(F.lit(""))
    return F.when(hundredths.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(sign, whole_part, frac_text, F.lit("%"))
    )
