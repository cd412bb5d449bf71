"""Extract-line parsing, quarantine reasons, file summary, latest copies and the merge."""

from __future__ import annotations

import datetime as dt

from lakestar.plans import extracts
from lakestar.sources.schemas import BRONZE_DDL, EXTRACT_LINES_DDL

T0 = dt.datetime(2025, 7, 3, 2, 0)
T1 = dt.datetime(2025, 7, 4, 2, 0)
HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"


def _lines(spark, rows):
    return spark.createDataFrame(rows, EXTRACT_LINES_DDL)


def test_good_and_bad_lines(spark):
    # Made-up extract lines, including malformed ones.
    rows = [
        ("f1.csv", T0, 1, HEADER),
        ("f1.csv", T0, 2, "SO1,AB-1,7,20250701,20250702,20250710,20,2,10\r"),
        ("f1.csv", T0, 3, " SO2,ab-2 ,,20250701,,,,1,"),
        ("f1.csv", T0, 4, "SO3,AB-3,7,2025-07-01,20250702,20250710,20,2,10"),
        ("f1.csv", T0, 5, "SO4,AB-4,7,20250701,20250702"),
        ("f1.csv", T0, 6, ""),
        ("f1.csv", T0, 7, "SO5,AB-5,7,20250701,20250702,20250710,99999999999,2,10"),
        ("f1.csv", T0, 8, "SO6,AB-6,7,20250701,20250702,20250710,two,2,10"),
        ("f1.csv", T0, 9, "SO7,AB-7,99999999999,20251345,20250702,20250710,-4,2,-2"),
        ("f1.csv", T0, 2, "SO1,AB-1,7,20250701,20250702,20250710,20,2,10\r"),
    ]
    lines = _lines(spark, rows)
    good = {r.line_no: r for r in extracts.ingested_rows(lines).collect()}
    assert set(good) == {2, 3, 9}
    assert (good[2].sls_ord_num, good[2].sls_sales, good[2].sls_price) == ("SO1", 20, 10)
    assert (good[3].sls_ord_num, good[3].sls_prd_key, good[3].sls_cust_id, good[3].sls_ship_dt, good[3].sls_price) == (" SO2", "ab-2 ", None, None, None)
    assert good[9].sls_cust_id == 99999999999 and good[9].sls_order_dt == 20251345
    bad = {r.line_no: r.reason for r in extracts.quarantined_lines(lines).collect()}
    assert bad == {
        4: "not an integer: sls_order_dt",
        5: "expected 9 fields, found 5",
        6: "blank line",
        7: "out of range: sls_sales",
        8: "not an integer: sls_sales",
    }


def test_file_summary_counts_deliveries_once_per_line(spark):
    rows = [("f1.csv", T0, 1, HEADER), ("f1.csv", T0, 2, "SO1,AB-1,7,20250701,,,20,2,10"), ("f1.csv", T0, 3, "x")]
    lines = _lines(spark, rows + rows + [("f2.csv", T1, 1, HEADER)])
    got = {r.file_name: tuple(r)[2:] for r in extracts.extract_file_summary(lines).collect()}
    assert got == {"f1.csv": (2, 2, 1, 1), "f2.csv": (1, 0, 0, 0)}


def test_latest_copy_wins_and_merge_is_idempotent(spark):
    rows = [
        ("f1.csv", T0, 2, "SO1,AB-1,7,20250701,,,20,2,10"),
        ("f2.csv", T1, 5, " SO1 ,ab-1 ,7,20250701,,,30,3,10"),
        ("f1.csv", T0, 3, "SO2,AB-2,7,20250701,,,5,1,5"),
    ]
    good = extracts.ingested_rows(_lines(spark, rows))
    target = spark.createDataFrame(
        [("SO1", "AB-1", 7, 20250701, None, None, 10, 1, 10), ("SO1", "AB-1", 7, 20250701, None, None, 10, 1, 10), ("SO9", "AB-9", 8, None, None, None, 1, 1, 1)],
        BRONZE_DDL["crm_sales_details"],
    )
    merged = extracts.merge_extract_sales(target, good)
    got = sorted((r.sls_ord_num, r.sls_sales) for r in merged.collect())
    assert got == [(" SO1 ", 30), ("SO2", 5), ("SO9", 1)]
    again = sorted((r.sls_ord_num, r.sls_sales) for r in extracts.merge_extract_sales(merged, good).collect())
    assert again == got


def test_daily_totals_skip_late_lines_and_use_latest_copy(spark):
    rows = [
        ("f1.csv", T0, 2, "SO1,AB-1,7,20250701,,,20,2,10"),
        ("f2.csv", T1, 2, "SO1,AB-1,7,20250701,,,30,3,10"),
        ("f1.csv", T0, 3, "SO2,AB-2,7,20250101,,,5,1,5"),
        ("f1.csv", T0, 4, "SO3,AB-3,7,20251345,,,5,1,5"),
        ("f1.csv", T0, 5, "SO4,AB-4,8,20250702,,,,1,5"),
    ]
    got = sorted(tuple(r) for r in extracts.daily_sales_from_extracts(_lines(spark, rows)).collect())
    assert got == [(dt.date(2025, 7, 1), 30, 3, 1, 1), (dt.date(2025, 7, 2), None, 1, 1, 1)]


def test_merge_sends_no_keys_beside_the_table(spark):
    target = spark.createDataFrame([], BRONZE_DDL["crm_sales_details"])
    rows = extracts.ingested_rows(_lines(spark, [("f1.csv", T0, 2, "SO1,AB-1,7,20250701,,,20,2,10")]))
    merged = extracts.merge_extract_sales(target, rows)._jdf.queryExecution().analyzed().toString()
    steps = merged.splitlines()
    join = next(i for i, step in enumerate(steps) if "Join LeftAnti" in step)
    assert "key_ord" in steps[join] and "key_ord" not in steps[join + 1]
