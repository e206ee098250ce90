"""The cleansed layer: one transform per raw table.

Each takes its raw table and returns the cleansed table, stamped with the
run's load time in ``dwh_create_date``. Only customers change the row
count. Products and customers shuffle once (a window per key); sales,
demographics, locations and categories are single projections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import (
    decode_codes,
    match_key,
    parse_yyyymmdd,
    repaired_amount,
    repaired_price,
    standardize_values,
    strip_spaces,
)
from strata.operators.columns import null_out_of_range
from strata.operators.dedup import latest_per_key
from strata.operators.intervals import validity_intervals
from strata.operators.keys import key_part, normalize_key
from strata.plans.storage import TableStore
from strata.sources.tables import LazyTables, read_raw_table

# Code tables of the source system: marital status, gender and product line.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}
UNKNOWN = "Unknown"

# Country spellings folded into one name; anything else is kept trimmed.
COUNTRY_SYNONYMS = {
    "United States": ["US", "USA", "United States"],
    "Germany": ["DE", "Germany"],
}

# Birth dates after this day are implausible and become NULL.
LATEST_BIRTH_DATE = dt.date(2010, 1, 1)

# Demographic ids carry this prefix, removed once.
DEMOGRAPHIC_ID_PREFIX = "NAS"

CLEANSED_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


def load_stamp(load_time: dt.datetime | None) -> Column:
    """The load-time column: the given time, or the session's local time now."""
    if load_time is None:
        return F.localtimestamp().alias("dwh_create_date")
    return F.lit(load_time).cast("timestamp_ntz").alias("dwh_create_date")


def clean_customers(raw: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """One current row per non-null customer id, names trimmed, codes decoded.

    The kept row has the latest creation date (NULL loses); ties go to the
    smallest remaining raw values, so a rerun keeps the same row.
    """
    others = ["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"]
    latest = latest_per_key(
        raw,
        ["cst_id"],
        [F.col("cst_create_date").desc_nulls_last()],
        [F.col(c).asc_nulls_last() for c in others],
    )
    return shaped_customers(latest, load_time)


def shaped_customers(customers: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Raw customer rows with trimmed names and decoded codes, none left out."""
    return customers.select(
        "cst_id",
        "cst_key",
        strip_spaces("cst_firstname").alias("cst_firstname"),
        strip_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_material_status", MARITAL_STATUS, UNKNOWN).alias("cst_material_status"),
        decode_codes("cst_gndr", GENDER, UNKNOWN).alias("cst_gndr"),
        "cst_create_date",
        load_stamp(load_time),
    )


def clean_products(raw: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Split the category id from the product number, default the cost,
    decode the line and recompute each version's validity end.

    Versions of one product share the raw key (ignoring case and trailing
    spaces); each ends the day before the next one starts.
    """
    key = F.col("prd_key")
    shaped = raw.select(
        "prd_id",
        key_part(key, 1, 5, replace=("-", "_")).alias("cat_id"),
        key_part(key, 7).alias("prd_key"),
        "prd_name",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE, UNKNOWN).alias("prd_line"),
        "prd_start_dt",
        load_stamp(load_time),
        match_key(key).alias("_history"),
    )
    dated = validity_intervals(shaped, F.col("_history"), "prd_start_dt", "prd_end_dt", [F.col("prd_id")])
    return dated.select(
        "prd_id",
        "cat_id",
        "prd_key",
        "prd_name",
        "prd_cost",
        "prd_line",
        "prd_start_dt",
        "prd_end_dt",
        "dwh_create_date",
    )


def clean_sales(raw: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Turn integer dates into dates and repair amount and price from each other."""
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_yyyymmdd("sls_order_dt").alias("sls_order_dt"),
        parse_yyyymmdd("sls_ship_dt").alias("sls_ship_dt"),
        parse_yyyymmdd("sls_due_dt").alias("sls_due_dt"),
        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        load_stamp(load_time),
    )


def clean_demographics(raw: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Strip the id prefix, drop implausible birth dates and decode gender.

    Gender codes match ignoring case and trailing spaces; blanks become
    ``Unknown``; other values pass unchanged, spaces included.
    """
    bdate = F.col("bdate")
    return raw.select(
        normalize_key(F.col("cid"), strip_prefix=DEMOGRAPHIC_ID_PREFIX).alias("cid"),
        null_out_of_range(bdate, high=LATEST_BIRTH_DATE).alias("bdate"),
        standardize_values("gen", {v: [k] for k, v in GENDER.items()}, UNKNOWN, trim=False).alias("gen"),
        load_stamp(load_time),
    )


def clean_locations(raw: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Remove hyphens from ids and standardize country names."""
    return raw.select(
        normalize_key(F.col("cid"), remove="-").alias("cid"),
        standardize_values("cntry", COUNTRY_SYNONYMS, UNKNOWN, trim=True).alias("cntry"),
        load_stamp(load_time),
    )


def clean_categories(raw: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Copy the category extract unchanged, stamped with the load time."""
    return raw.select("id", "cat", "subcat", "maintance", load_stamp(load_time))


CLEANERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}


def cleanse_all(raw: Mapping[str, DataFrame], load_time: dt.datetime | None = None) -> Mapping[str, DataFrame]:
    """All six cleansed tables from the six raw tables, with one load time; each is planned when used."""
    return LazyTables(CLEANSED_TABLES, lambda name: CLEANERS[name](raw[name], load_time))


def _cleansed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Write one cleansed table of a fresh warehouse and return it as stored."""
    return TableStore(spark).stored("cleansed", name, CLEANERS[name](read_raw_table(spark, tables_dir, name)))


def clean_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed customers from the raw table in ``tables_dir``."""
    return _cleansed(spark, tables_dir, "crm_cust_info")


def clean_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed product versions from the raw table in ``tables_dir``."""
    return _cleansed(spark, tables_dir, "crm_prd_info")


def clean_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed order lines from the raw table in ``tables_dir``."""
    return _cleansed(spark, tables_dir, "crm_sales_details")


def clean_demographics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed ERP demographics from the raw table in ``tables_dir``."""
    return _cleansed(spark, tables_dir, "erp_cust_az12")


def clean_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed ERP locations from the raw table in ``tables_dir``."""
    return _cleansed(spark, tables_dir, "erp_loc_a101")


def clean_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed categories from the raw table in ``tables_dir``."""
    return _cleansed(spark, tables_dir, "erp_px_cat_g1v2")
