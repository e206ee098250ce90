"""Edge cases of the cleansing rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans.cleansed import (
    clean_customers,
    clean_demographics,
    clean_locations,
    clean_products,
    clean_sales,
)
from strata.plans.star import dim_customers
from strata.sources.schemas import RAW_SCHEMAS

D = dt.date
LOAD = dt.datetime(2025, 1, 1)


def raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


# (amount, quantity, price) before and after repair.
AMOUNT_CASES = [
    ((60, 3, 20), (60, 3, 20)),
    ((None, 3, 20), (60, 3, 20)),
    ((61, 3, 20), (60, 3, 20)),
    ((60, 3, -20), (60, 3, 20)),
    ((60, 3, None), (60, 3, 20)),
    ((61, 3, None), (61, 3, 20)),
    ((90, 3, -20), (60, 3, 30)),
    ((60, 3, 0), (0, 3, 20)),
    ((-61, 3, None), (None, 3, -20)),
    ((60, 0, None), (60, 0, None)),
    ((60, None, 20), (60, None, 20)),
    ((None, 3, -20), (60, 3, None)),
]


def test_amount_and_price_repair(spark):
    rows = [("SO1", "P", 1, 20240101, 20240102, 20240103, a, q, p) for (a, q, p), _ in AMOUNT_CASES]
    out = clean_sales(raw(spark, "crm_sales_details", rows), LOAD).collect()
    got = [(r.sls_sales, r.sls_quantity, r.sls_price) for r in out]
    assert sorted(got, key=repr) == sorted([e for _, e in AMOUNT_CASES], key=repr)


def test_integer_dates(spark):
    values = [20240229, 0, None, 2024015, 20230229, -2024010, 19991231]
    rows = [("SO", "P", 1, v, v, v, 1, 1, 1) for v in values]
    out = clean_sales(raw(spark, "crm_sales_details", rows), LOAD).select("sls_order_dt").collect()
    assert sorted([r[0] for r in out], key=repr) == sorted(
        [D(2024, 2, 29), None, None, None, None, None, D(1999, 12, 31)], key=repr
    )


def test_latest_customer_row_wins(spark):
    # Made-up customers for the test.
    rows = [
        (1, "K1", "a", "b", "S", "F", D(2024, 1, 1)),
        (1, "K1", "c", "d", " s", "f", D(2024, 2, 1)),
        (1, "K1", "e", "f", "M", "M", None),
        (2, "K2", " Ann ", "Lee\t", "Married", "", None),
        (None, "K3", "x", "y", "S", "F", D(2024, 3, 1)),
    ]
    out = {r.cst_id: r for r in clean_customers(raw(spark, "crm_cust_info", rows), LOAD).collect()}
    assert set(out) == {1, 2}
    assert out[1].cst_firstname == "c" and out[1].cst_material_status == "Single" and out[1].cst_gndr == "Female"
    assert out[2].cst_firstname == "Ann" and out[2].cst_lastname == "Lee\t"
    assert out[2].cst_material_status == "Unknown" and out[2].cst_gndr == "Unknown"
    assert out[1].dwh_create_date == LOAD


def test_product_key_split_and_validity(spark):
    rows = [
        (1, "CT-07-PN-42", "n", None, "m ", D(2023, 3, 1), D(2000, 1, 1)),
        (2, "CT-07-PN-42", "n", 5, "R", D(2024, 3, 1), None),
        (3, "ABC", "n", -1, None, D(2024, 1, 1), None),
        (4, "XY-01-Q", "n", 1, "S", D(2024, 1, 1), None),
        (5, "xy-01-q ", "n", 1, "T ", D(2024, 1, 1), None),
    ]
    out = {r.prd_id: r for r in clean_products(raw(spark, "crm_prd_info", rows), LOAD).collect()}
    assert (out[1].cat_id, out[1].prd_key, out[1].prd_cost, out[1].prd_line) == ("CT_07", "PN-42", 0, "Mountain")
    assert out[1].prd_end_dt == D(2024, 2, 29) and out[2].prd_end_dt is None
    assert (out[3].cat_id, out[3].prd_key, out[3].prd_cost, out[3].prd_line) == ("ABC", "", -1, "Unknown")
    # Same key ignoring case and trailing spaces, equal starts: the first ends before it starts.
    assert out[4].prd_end_dt == D(2023, 12, 31) and out[5].prd_end_dt is None


def test_demographics(spark):
    rows = [
        ("NASCU1", D(2010, 1, 1), "m "),
        ("nasCU2", D(2010, 1, 2), "  "),
        ("NASNAS3", D(1920, 1, 1), None),
        ("XNAS4", None, " F"),
        (" NAS5", None, "female"),
    ]
    cleaned = clean_demographics(raw(spark, "erp_cust_az12", rows), LOAD).drop("dwh_create_date")
    out = [tuple(r) for r in cleaned.collect()]
    assert sorted(out, key=repr) == sorted(
        [
            ("CU1", D(2010, 1, 1), "Male"),
            ("CU2", None, "Unknown"),
            ("NAS3", D(1920, 1, 1), "Unknown"),
            ("XNAS4", None, " F"),
            (" NAS5", None, "female"),
        ],
        key=repr,
    )


def test_locations(spark):
    rows = [("CU-1", " US "), ("C-U-2", "usa"), ("CU3", " "), ("CU4", None), ("CU5", " Peru"), ("CU6", "Österreich")]
    out = [tuple(r) for r in clean_locations(raw(spark, "erp_loc_a101", rows), LOAD).drop("dwh_create_date").collect()]
    assert sorted(out) == sorted(
        [("CU1", "United States"), ("CU2", "United States"), ("CU3", "Unknown"), ("CU4", "Unknown"),
         ("CU5", "Peru"), ("CU6", "Österreich")]
    )


def test_gender_resolution_and_fanout(spark):
    # Made-up customers, demographics and locations for the test.
    cust = spark.createDataFrame(
        [(1, "K1", "a", "b", "Single", "Male", D(2024, 1, 1)),
         (2, "K2", "a", "b", "Single", "Unknown", D(2024, 1, 1)),
         (3, "K3", "a", "b", "Single", "Male", D(2024, 1, 1)),
         (4, "k4 ", "a", "b", "Single", "Female", D(2024, 1, 1))],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_material_status string, cst_gndr string, cst_create_date date",
    )
    demo = spark.createDataFrame(
        [("K1", D(1990, 1, 1), "Female"), ("K2", D(1990, 1, 1), "Female"), ("K4", D(1990, 1, 1), "female ")],
        "cid string, bdate date, gen string",
    )
    loc = spark.createDataFrame([("K1", "DE"), ("K1", "FR"), ("K4", "US")], "cid string, cntry string")
    out = dim_customers(cust, demo, loc).collect()
    assert sorted(r.customer_key for r in out) == [1, 2, 3, 4, 5]
    by_id = {}
    for r in out:
        by_id.setdefault(r.customer_id, []).append(r)
    assert len(by_id[1]) == 2 and {r.gender for r in by_id[1]} == {"Male"}
    assert by_id[2][0].gender == "Female"
    assert by_id[3][0].gender == "Unknown" and by_id[3][0].country is None
    assert by_id[4][0].gender == "female " and by_id[4][0].country == "US"


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_surrogate_keys_are_dense_under_any_partitioning(spark, partitions):
    from strata.operators.keys import surrogate_key

    keys = (F.col("id") % 37).alias("k"), (F.col("id") % 5).alias("v")
    df = spark.range(0, 2000).select(*keys).repartition(partitions)
    rows = surrogate_key(df, "key", [F.col("k")]).collect()
    keys = sorted(r.key for r in rows)
    assert keys == list(range(1, 2001))
    ordered = sorted(rows, key=lambda r: r.key)
    assert [r.k for r in ordered] == sorted(r.k for r in rows)
