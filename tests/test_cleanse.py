"""Edge cases of the cleansing rules and the silver tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakestar.operators.cleanse import parse_int_date, repair_sales_and_price, split_product_key, strip_key_prefix
from lakestar.plans import silver
from lakestar.sources.schemas import BRONZE_DDL

AS_OF = dt.date(2026, 1, 1)


def test_sales_and_price_repairs_read_original_values(spark):
    cases = [
        ((None, 2, 10), (20, 2, 10)),
        ((25, 2, 10), (20, 2, 10)),
        ((25, 2, None), (25, 2, 12)),
        ((20, 2, -10), (20, 2, 10)),
        ((50, 2, -10), (20, 2, 25)),
        ((-21, 2, -10), (20, 2, -10)),
        ((20, 2, 0), (0, 2, 10)),
        ((20, 0, None), (20, 0, None)),
        ((None, 2, None), (None, 2, None)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "sls_sales INT, sls_quantity INT, sls_price INT")
    got = [tuple(r) for r in repair_sales_and_price(df).collect()]
    assert got == [c[1] for c in cases]


def test_latest_customer_record_wins_then_undated_is_dropped(spark):
    rows = [
        (1, "CU1", " Ann ", "Lee ", "m", " f", dt.date(2020, 1, 1)),
        (1, "CU1", "Ann", "Lee", "S", "F", dt.date(2021, 1, 1)),
        (1, "CU1", "Ann", "Lee", "S", "F", None),
        (2, "CU2", "Bo", "Ng", "M", "M", dt.date(1900, 1, 1)),
        (None, "CU3", "Cy", "Ox", None, None, dt.date(2019, 5, 5)),
        (None, "CU4", "Di", "Po", "M", "X", dt.date(2020, 5, 5)),
    ]
    df = spark.createDataFrame(rows, BRONZE_DDL["crm_cust_info"])
    got = {r.cst_key: r for r in silver.clean_customers(df, AS_OF).collect()}
    assert set(got) == {"CU1", "CU4"}
    assert got["CU1"].cst_create_date == dt.date(2021, 1, 1)
    assert (got["CU1"].cst_marital_status, got["CU1"].cst_gndr) == ("Single", "Female")
    assert (got["CU4"].cst_marital_status, got["CU4"].cst_gndr) == ("Married", "N/A")
    assert got["CU4"].dwh_create_date == dt.datetime(2026, 1, 1)


def test_split_product_key(spark):
    df = spark.createDataFrame([("AB-CD-XY-1",), ("AB",), (None,)], "prd_key STRING")
    got = [tuple(r) for r in split_product_key(df).select("cat_id", "prd_key").collect()]
    assert got == [("AB_CD", "XY-1"), ("AB", ""), (None, None)]


def test_strip_nas_prefix_ignores_case_but_not_spaces(spark):
    df = spark.createDataFrame([("NASCU1",), ("nasCU1",), ("CU1",), (" NASCU1",)], "cid STRING")
    assert [r[0] for r in strip_key_prefix(df, "cid", "NAS").collect()] == ["CU1", "CU1", "CU1", " NASCU1"]


def test_int_dates(spark):
    df = spark.createDataFrame([(0,), (1234,), (None,), (20200229,), (-202001,)], "d INT")
    got = [r[0] for r in df.select(parse_int_date(F.col("d"))).collect()]
    assert got == [None, None, None, dt.date(2020, 2, 29), None]
    # Eight characters that are not a real date: an error when strict, NULL otherwise.
    for value in (20210229, -2020010):
        bad = spark.createDataFrame([(value,)], "d INT")
        assert bad.select(parse_int_date(F.col("d"), strict=False)).first()[0] is None
        with pytest.raises(Exception):
            bad.select(parse_int_date(F.col("d"))).collect()


def test_products_keep_current_version_and_repair(spark):
    ts = dt.datetime
    rows = [
        (1, "AB-CD-P1", " Pack", None, "r ", ts(2019, 3, 1), ts(2018, 1, 1)),
        (2, "AB-CD-P1", "Pack", -5, "M", ts(2020, 3, 1), None),
        (3, "ZZ-YY-P2", "Tent", 7, "x", ts(2020, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, BRONZE_DDL["crm_prd_info"])
    got = {r.prd_id: r for r in silver.clean_products(df, AS_OF).collect()}
    assert set(got) == {2, 3}
    assert (got[2].cat_id, got[2].prd_key, got[2].prd_cost, got[2].prd_line) == ("AB_CD", "P1", 5, "Mountain")
    assert got[2].prd_end_dt is None
    history = {r.prd_id: r for r in silver.product_version_history(df, AS_OF).collect()}
    assert history[1].prd_end_dt == dt.date(2020, 2, 29)
    assert history[1].prd_cost == 0 and history[1].prd_nm == "Pack"
    assert history[2].prd_end_dt is None


def test_locations_and_categories(spark):
    loc = spark.createDataFrame([("CU-1", "USA "), ("CU-2", "de"), ("C-U-3", " "), ("CU4", None), ("CU5", " Peru")], BRONZE_DDL["erp_loc_a101"])
    got = [tuple(r)[:2] for r in silver.clean_locations(loc, AS_OF).collect()]
    assert got == [("CU1", "United States"), ("CU2", "Germany"), ("CU3", "N/A"), ("CU4", "N/A"), ("CU5", "Peru")]
    cat = spark.createDataFrame([("A_B", " Bikes ", " Road", " y"), ("A_C", "X", "Y", " No"), ("A_D", "X", "Y", None)], BRONZE_DDL["erp_px_cat_g1v2"])
    got = [tuple(r)[:4] for r in silver.clean_categories(cat, AS_OF).collect()]
    assert got == [("A_B", "Bikes", "Road", "Yes"), ("A_C", "X", "Y", " No"), ("A_D", "X", "Y", None)]


def test_demographics_null_future_birth_dates(spark):
    rows = [("NASCU1", dt.date(2030, 1, 1), " female"), ("CU2", dt.date(1890, 1, 1), "U"), ("nasCU3", dt.date(2026, 1, 1), "m")]
    df = spark.createDataFrame(rows, BRONZE_DDL["erp_cust_az12"])
    got = [tuple(r)[:3] for r in silver.clean_demographics(df, AS_OF).collect()]
    assert got == [("CU1", None, "Female"), ("CU2", dt.date(1890, 1, 1), "N/A"), ("CU3", dt.date(2026, 1, 1), "Male")]


def test_history_and_current_products_agree_where_start_dates_are_known(spark):
    from tests.conftest import data_dir
    from lakestar.sources.tables import read_table

    bronze = read_table(spark, data_dir("sf0.01"), "crm_prd_info")
    keys_with_null_start = bronze.filter(F.col("prd_start_dt").isNull()).select("prd_key").distinct()
    known = bronze.join(keys_with_null_start, "prd_key", "left_anti")
    current = silver.clean_products(known, AS_OF)
    open_versions = silver.product_version_history(known, AS_OF).filter(F.col("prd_end_dt").isNull())
    assert sorted(current.collect(), key=str) == sorted(open_versions.collect(), key=str)
