"""Table-level cleansing operators used by the silver layer.

Each operator takes a DataFrame and column names and returns a DataFrame.
All of them are plain projections, filters or aggregates over built-in
expressions; the only shuffle is the one in :func:`keep_latest`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestar.functions.codes import decode
from lakestar.functions.semantics import int_div


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order``, NULL lowest.

    Columns not named in ``order`` break any remaining ties, so the survivor
    is deterministic.  NULL keys form one group.  The choice is a grouped
    ``max`` over a struct, which Spark aggregates partially on the map side:
    a key holding a large share of the rows still ships one row per map task
    through the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.max(F.struct(*order, *rest)).alias("_latest")
    kept = df.groupBy(*keys).agg(ranked)
    return kept.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces from text columns."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def standardize_codes(df: DataFrame, col: str, labels: dict[str, str], fallback: Column | str | None = "N/A") -> DataFrame:
    """Replace a code column by its label (codes trimmed and upper-cased first)."""
    return df.withColumn(col, decode(F.col(col), labels, fallback))


def split_product_key(df: DataFrame, col: str = "prd_key", category_col: str = "cat_id") -> DataFrame:
    """Split a product key into category id and product number.

    The first five characters, with '-' turned to '_', are the category id;
    the text from the seventh character on is the product number (empty when
    the key is shorter).
    """
    key = F.col(col)
    return df.withColumns(
        {
            category_col: F.replace(F.substring(key, 1, 5), F.lit("-"), F.lit("_")),
            col: key.substr(F.lit(7), F.greatest(F.length(key) - 6, F.lit(0))),
        }
    )


def strip_key_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` (case ignored, no trimming) from a key."""
    key = F.col(col)
    return df.withColumn(
        col,
        F.when(F.upper(key).startswith(prefix.upper()), key.substr(F.lit(len(prefix) + 1), F.length(key))).otherwise(key),
    )


def strip_key_separator(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    """Remove every ``sep`` from a key."""
    return df.withColumn(col, F.replace(F.col(col), F.lit(sep), F.lit("")))


def repair_cost(df: DataFrame, col: str = "prd_cost") -> DataFrame:
    """NULL cost becomes 0; a negative cost becomes its absolute value."""
    return df.withColumn(col, F.abs(F.coalesce(F.col(col), F.lit(0))))


def close_validity(df: DataFrame, keys: Sequence[str], start: str, end: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Set each version's end to the day before the next version's start.

    Versions of one key are ordered by ``start`` then ``tiebreak``; the last
    version, or one followed by a NULL start, stays open (NULL end).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_first(), *[F.col(t).asc_nulls_first() for t in tiebreak])
    return df.withColumn(end, F.date_sub(F.lead(F.col(start).cast("date")).over(w), 1))


def _eight_chars(c: Column) -> Column:
    return c.between(10_000_000, 99_999_999) | c.between(-9_999_999, -1_000_000)


def impossible_date(c: Column) -> Column:
    """Whether a yyyyMMdd integer looks like a date but is none, so that strict parsing fails."""
    return F.coalesce(_eight_chars(c) & F.try_to_date(c.cast("string"), "yyyyMMdd").isNull(), F.lit(False))


def parse_int_date(c: Column, strict: bool = True) -> Column:
    """A yyyyMMdd integer as a DATE.

    Zero, NULL and values whose text is not 8 characters long (a minus sign
    counts) give NULL.  An impossible 8-character date fails the job when
    ``strict``; otherwise it gives NULL.  The strict form builds the date from
    the integer's digits with ``make_date`` instead of formatting and parsing
    text, which is several times cheaper per value.
    """
    if strict:
        year = F.call_function("div", c, F.lit(10_000)).cast("int")
        month = (F.call_function("div", c, F.lit(100)) % 100).cast("int")
        day = (c % 100).cast("int")
        # Outside ANSI mode an impossible date would come back as NULL.
        date = F.make_date(year, month, day)
        parsed = F.when(date.isNull(), F.raise_error(F.concat(F.lit("impossible date: "), c.cast("string"))).cast("date")).otherwise(date)
    else:
        parsed = F.try_to_date(c.cast("string"), "yyyyMMdd")
    return F.when(_eight_chars(c), parsed).otherwise(F.lit(None).cast("date"))


def parse_int_dates(df: DataFrame, cols: Sequence[str], strict: bool = True) -> DataFrame:
    return df.withColumns({c: parse_int_date(F.col(c), strict) for c in cols})


def repaired_sales(sales: Column, quantity: Column, price: Column) -> Column:
    """Sales recomputed as quantity * |price| when missing, not positive or inconsistent."""
    expected = quantity * F.abs(price)
    return F.when(sales.isNull() | (sales <= 0) | (sales != expected), expected).otherwise(sales)


def repaired_price(sales: Column, quantity: Column, price: Column) -> Column:
    """A missing or non-positive price becomes the original sales over quantity (truncated)."""
    return F.when(price.isNull() | (price <= 0), int_div(sales, quantity).cast("int")).otherwise(price)


def repair_sales_and_price(df: DataFrame, sales: str = "sls_sales", quantity: str = "sls_quantity", price: str = "sls_price") -> DataFrame:
    """Repair sales and price together; both repairs read the original values."""
    s, q, p = F.col(sales), F.col(quantity), F.col(price)
    return df.withColumns({sales: repaired_sales(s, q, p).cast("int"), price: repaired_price(s, q, p)})
