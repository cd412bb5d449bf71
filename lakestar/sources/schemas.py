"""Declared schemas of the six source tables (the bronze layer).

Fields bind by position, in the order the source systems write them.
Integer ids are 64-bit; amounts, quantities and yyyyMMdd dates are 32-bit.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

BRONZE_DDL = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": (
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING",
    "erp_loc_a101": "cid STRING, cntry STRING",
    "erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING",
}

# Raw lines of daily sales extract files, one row per delivered line.
EXTRACT_LINES_DDL = "file_name STRING, arrived_at TIMESTAMP_NTZ, line_no INT, line STRING"

SALES_COLUMNS = (
    "sls_ord_num",
    "sls_prd_key",
    "sls_cust_id",
    "sls_order_dt",
    "sls_ship_dt",
    "sls_due_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
)


def bronze_schema(table: str) -> StructType:
    """The declared StructType of a source table."""
    return StructType.fromDDL(BRONZE_DDL[table])


def extract_lines_schema() -> StructType:
    return StructType.fromDDL(EXTRACT_LINES_DDL)
