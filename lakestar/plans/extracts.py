"""Daily sales extract files: ingestion, quarantine, file summary, merge and daily totals.

These are the batch forms of the extract jobs; :mod:`lakestar.streaming`
runs the same rules incrementally as files arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.sources.extracts import (
    bad_lines,
    file_summary,
    good_lines,
    latest_per_line,
    parse_extract_lines,
    resend_key,
)
from lakestar.sources.schemas import SALES_COLUMNS

# A line is used for daily totals only when its order date is at most this
# many days before the calendar date it arrived; older lines are late.
LATE_AFTER_DAYS = 30


def ingested_rows(lines: DataFrame) -> DataFrame:
    """Good extract lines as typed sales rows, one per (file_name, line_no)."""
    return good_lines(parse_extract_lines(lines))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Bad extract lines, one per (file_name, line_no), with the first rule they failed."""
    return bad_lines(parse_extract_lines(lines))


def extract_file_summary(lines: DataFrame) -> DataFrame:
    """One row per extract file: arrival, deliveries, data lines, good and bad lines."""
    return file_summary(lines)


def order_date_of(sls_order_dt: Column) -> Column:
    """The order date of a line when its integer is a real yyyyMMdd date, else NULL."""
    text = sls_order_dt.cast("string")
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def is_on_time(order_date: Column, arrived_at: Column, late_after_days: int = LATE_AFTER_DAYS) -> Column:
    """True when the line is dated and its order date is at most ``late_after_days`` before arrival."""
    return order_date.isNotNull() & (order_date >= F.date_sub(arrived_at.cast("date"), late_after_days))


def split_on_time(rows: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> tuple[DataFrame, DataFrame]:
    """(used, set aside): good rows with an ``order_date`` column, split by lateness."""
    dated = rows.withColumn("order_date", order_date_of(F.col("sls_order_dt")))
    on_time = is_on_time(F.col("order_date"), F.col("arrived_at"), late_after_days)
    return dated.filter(on_time), dated.filter(~on_time | on_time.isNull())


def set_aside_lines(lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Good lines kept out of the daily totals: 'undated' (no real order date) or 'late'."""
    _, aside = split_on_time(ingested_rows(lines), late_after_days)
    reason = F.when(F.col("order_date").isNull(), F.lit("undated")).otherwise(F.lit("late"))
    return aside.select(
        "file_name", "line_no", "arrived_at", "sls_ord_num", "sls_prd_key", "sls_order_dt", reason.alias("reason")
    )


def daily_totals(winners: DataFrame) -> DataFrame:
    """Sales, units, lines and distinct (trimmed) orders per order date of the winning lines."""
    return winners.groupBy("order_date").agg(
        F.sum("sls_sales").alias("total_sales"),
        F.sum("sls_quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("key_ord").alias("orders"),
    )


def daily_sales_from_extracts(lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Daily totals over on-time lines, resent lines replaced by their latest copy (batch form)."""
    used, _ = split_on_time(ingested_rows(lines), late_after_days)
    return daily_totals(latest_per_line(used))


def merge_extract_sales(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge good extract rows into a sales table: resent lines update, new lines insert.

    For each order line (trimmed order number, trimmed upper-case product)
    the latest copy wins.  It replaces every target row of the same line and
    is inserted when none exists; other target rows stay as they are.  The
    target is anti-joined on the winners' keys (one shuffle of each side on
    the line key, which is worked out from the line and not sent beside it),
    so running the merge again with the same rows changes nothing.
    """
    winners = latest_per_line(rows.select(*SALES_COLUMNS, "file_name", "line_no", "arrived_at"))
    keys = winners.select("key_ord", "key_prd")
    order, product = resend_key(F.col("sls_ord_num"), F.col("sls_prd_key"))
    kept = target.select(*SALES_COLUMNS).join(keys, order.eqNullSafe(F.col("key_ord")) & product.eqNullSafe(F.col("key_prd")), "left_anti")
    return kept.unionByName(winners.select(*SALES_COLUMNS))


# Figures that a resent order line is not expected to change.
FIXED_FIGURES = ("sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_price")


def changed_resends(lines: DataFrame) -> DataFrame:
    """Figures other than quantity and sales that differ between copies of an order line.

    The merge keeps the latest copy, so these changes would pass unseen.
    """
    copy = F.struct("arrived_at", "file_name", "line_no", *FIXED_FIGURES)
    differs = []
    for c in FIXED_FIGURES:
        differs += [((F.min(c) < F.max(c)) | F.count(c).between(1, F.count("*") - 1)).alias(f"{c}_differs")]
    keyed = ingested_rows(lines).withColumn("copy", copy).groupBy(*resend_key(F.col("sls_ord_num"), F.col("sls_prd_key")))
    found = keyed.agg(F.count("*").alias("copies"), F.min("copy").alias("earliest"), F.max("copy").alias("latest"), *differs)
    figures = [
        F.struct(
            F.lit(c).alias("figure"),
            F.col(f"earliest.{c}").cast("bigint").alias("first_value"),
            F.col(f"latest.{c}").cast("bigint").alias("kept_value"),
            F.col(f"{c}_differs").alias("differs"),
        )
        for c in FIXED_FIGURES
    ]
    rows = found.filter("copies > 1").select("key_ord", "key_prd", "copies", F.explode(F.array(*figures)).alias("f")).filter("f.differs")
    return rows.select(
        F.col("key_ord").alias("order_number"), F.col("key_prd").alias("product_number"), "f.figure", "copies", "f.first_value", "f.kept_value"
    )


# Reference SQL (DuckDB dialect) over the table of raw extract lines
# ``sales_extract_lines`` and, for the merge, ``crm_sales_details``.

_CLASSIFIED_SQL = """
WITH distinct_lines AS (
  SELECT file_name, line_no, min(arrived_at) AS arrived_at, min(line) AS raw_line
  FROM sales_extract_lines GROUP BY file_name, line_no),
data AS (
  SELECT file_name, line_no, arrived_at,
         CASE WHEN suffix(raw_line, chr(13)) THEN raw_line[1:length(raw_line) - 1] ELSE raw_line END AS line
  FROM distinct_lines WHERE line_no > 1),
split AS (SELECT *, string_split(line, ',') AS f FROM data),
checked AS (
  SELECT *,
    CASE WHEN trim(line) = '' THEN 'blank line'
         WHEN len(f) <> 9 THEN 'expected 9 fields, found ' || CAST(len(f) AS VARCHAR)
         WHEN f[3] <> '' AND NOT regexp_full_match(f[3], '-?[0-9]+') THEN 'not an integer: sls_cust_id'
         WHEN f[3] <> '' AND TRY_CAST(f[3] AS BIGINT) IS NULL THEN 'out of range: sls_cust_id'
         WHEN f[4] <> '' AND NOT regexp_full_match(f[4], '-?[0-9]+') THEN 'not an integer: sls_order_dt'
         WHEN f[4] <> '' AND TRY_CAST(f[4] AS INTEGER) IS NULL THEN 'out of range: sls_order_dt'
         WHEN f[5] <> '' AND NOT regexp_full_match(f[5], '-?[0-9]+') THEN 'not an integer: sls_ship_dt'
         WHEN f[5] <> '' AND TRY_CAST(f[5] AS INTEGER) IS NULL THEN 'out of range: sls_ship_dt'
         WHEN f[6] <> '' AND NOT regexp_full_match(f[6], '-?[0-9]+') THEN 'not an integer: sls_due_dt'
         WHEN f[6] <> '' AND TRY_CAST(f[6] AS INTEGER) IS NULL THEN 'out of range: sls_due_dt'
         WHEN f[7] <> '' AND NOT regexp_full_match(f[7], '-?[0-9]+') THEN 'not an integer: sls_sales'
         WHEN f[7] <> '' AND TRY_CAST(f[7] AS INTEGER) IS NULL THEN 'out of range: sls_sales'
         WHEN f[8] <> '' AND NOT regexp_full_match(f[8], '-?[0-9]+') THEN 'not an integer: sls_quantity'
         WHEN f[8] <> '' AND TRY_CAST(f[8] AS INTEGER) IS NULL THEN 'out of range: sls_quantity'
         WHEN f[9] <> '' AND NOT regexp_full_match(f[9], '-?[0-9]+') THEN 'not an integer: sls_price'
         WHEN f[9] <> '' AND TRY_CAST(f[9] AS INTEGER) IS NULL THEN 'out of range: sls_price'
    END AS reason
  FROM split),
good AS (
  SELECT nullif(f[1], '') AS sls_ord_num, nullif(f[2], '') AS sls_prd_key,
         CAST(nullif(f[3], '') AS BIGINT) AS sls_cust_id, CAST(nullif(f[4], '') AS INTEGER) AS sls_order_dt,
         CAST(nullif(f[5], '') AS INTEGER) AS sls_ship_dt, CAST(nullif(f[6], '') AS INTEGER) AS sls_due_dt,
         CAST(nullif(f[7], '') AS INTEGER) AS sls_sales, CAST(nullif(f[8], '') AS INTEGER) AS sls_quantity,
         CAST(nullif(f[9], '') AS INTEGER) AS sls_price, file_name, CAST(line_no AS INTEGER) AS line_no, arrived_at
  FROM checked WHERE reason IS NULL)
"""

SALES_EXTRACT_INGEST_SQL = _CLASSIFIED_SQL + "SELECT * FROM good"

SALES_EXTRACT_QUARANTINE_SQL = _CLASSIFIED_SQL + (
    "SELECT file_name, CAST(line_no AS INTEGER) AS line_no, line, reason FROM checked WHERE reason IS NOT NULL"
)

EXTRACT_FILE_SUMMARY_SQL = _CLASSIFIED_SQL + """
, per_file AS (
  SELECT file_name, min(arrived_at) AS arrived_at, count(*) FILTER (WHERE line_no = 1) AS deliveries
  FROM sales_extract_lines GROUP BY file_name)
SELECT p.file_name, p.arrived_at, p.deliveries,
       count(c.line_no) AS data_lines, count(c.line_no) FILTER (WHERE c.reason IS NULL) AS good_lines,
       count(c.line_no) FILTER (WHERE c.reason IS NOT NULL) AS bad_lines
FROM per_file p LEFT JOIN checked c ON c.file_name = p.file_name
GROUP BY p.file_name, p.arrived_at, p.deliveries
"""

_WINNERS_SQL = """
, keyed AS (SELECT *, trim(sls_ord_num) AS key_ord, upper(trim(sls_prd_key)) AS key_prd FROM {source}),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key_ord, key_prd
                                 ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
    FROM keyed) ranked
  WHERE rn = 1)
"""

SALES_EXTRACT_STREAM_DAILY_SQL = _CLASSIFIED_SQL + """
, used AS (
  SELECT *, CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) AS order_date FROM good
  WHERE length(CAST(sls_order_dt AS VARCHAR)) = 8)
""" + _WINNERS_SQL.format(source="(SELECT * FROM used WHERE order_date >= CAST(arrived_at AS DATE) - INTERVAL 30 DAY)") + """
SELECT order_date, CAST(sum(sls_sales) AS BIGINT) AS total_sales, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
       count(*) AS order_lines, count(DISTINCT key_ord) AS orders
FROM winners GROUP BY order_date
"""

EXTRACT_SET_ASIDE_LINES_SQL = _CLASSIFIED_SQL + """
, dated AS (
  SELECT *, CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
                 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date
  FROM good)
SELECT file_name, line_no, arrived_at, sls_ord_num, sls_prd_key, sls_order_dt,
       CASE WHEN order_date IS NULL THEN 'undated' ELSE 'late' END AS reason
FROM dated
WHERE order_date IS NULL OR order_date < CAST(arrived_at AS DATE) - INTERVAL 30 DAY
"""

UPSERT_SALES_FROM_EXTRACTS_SQL = _CLASSIFIED_SQL + _WINNERS_SQL.format(source="good") + """
SELECT t.sls_ord_num, t.sls_prd_key, t.sls_cust_id, t.sls_order_dt, t.sls_ship_dt, t.sls_due_dt, t.sls_sales,
       t.sls_quantity, t.sls_price
FROM crm_sales_details t
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.key_ord = trim(t.sls_ord_num) AND w.key_prd = upper(trim(t.sls_prd_key)))
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
FROM winners
"""
