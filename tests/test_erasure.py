"""Erasing inactive customers; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import erasure
from strata.plans.storage import TableStore
from strata.plans.warehouse import load_cleansed_layer, publish_sales_mart, publish_star_schema, table_rows
from strata.sources.schemas import RAW_SCHEMAS, RAW_TABLES

OLD, NEW = dt.date(2020, 12, 31), dt.date(2021, 1, 1)


def customer(number, key, created):
    return number, key, f"Name{number}", "Lee", "S", "F", created


def line(order, number, day):
    return order, "P-1", number, day, day, day, 10, 1, 10


ROWS = {
    "crm_cust_info": [
        customer(1, "AW-1", OLD),
        customer(1, "AW 1b", None),
        customer(2, "AW2", OLD),
        customer(2, "AW2", NEW),
        customer(3, "AW3", OLD),  # bought on the cutoff day
        customer(4, "SHARED", None),
        customer(3, "nas-shared", OLD),  # keeps the number that 4 has too
        customer(5, "", OLD),
        customer(None, "aw1", NEW),
        customer(None, "AW2", OLD),
        customer(None, None, OLD),
        customer(None, "", OLD),
    ],
    "crm_prd_info": [(1, "AC-HE-P-1", "Helmet", 5, "M", OLD, None)],
    "crm_sales_details": [
        line("a", 1, 20201231),
        line("a", 1, 20201231),
        line("b", 1, 20219999),  # no date
        line("c", 3, 20210101),
        line("d", None, 20220101),
        line("e", 9, 20190101),  # no such customer
    ],
    "erp_cust_az12": [("NASNASAW1", OLD, "F"), ("NASAW2", OLD, "F"), ("SHARED", OLD, "F"), (None, OLD, "F"), ("NAS", OLD, "F")],
    "erp_loc_a101": [("AW-1B", "US"), ("AW-3", "DE"), ("", "DE")],
    "erp_px_cat_g1v2": [("AC_HE", "Accessories", "Helmets", "Yes")],
}


@pytest.fixture
def store(spark):
    store = TableStore(spark)
    for name in RAW_TABLES:
        store.replace("raw", name, spark.createDataFrame(ROWS[name], RAW_SCHEMAS[name]))
    load_cleansed_layer(store)
    publish_star_schema(store)
    return store


def test_inactive_customers_leave_every_layer(store, spark):
    publish_sales_mart(store)
    got = {(r.layer, r.table_name): (r.rows_before, r.rows_after, r.anonymized) for r in erasure.erase_inactive_customers(store).collect()}
    assert len(got) == 12
    # 1, 4 and 5 go, and with 1 the row without id that has its number.
    assert got["raw", "crm_cust_info"] == (12, 7, 0)
    assert got["cleansed", "crm_cust_info"] == (5, 2, 0)
    assert got["raw", "erp_cust_az12"] == (5, 4, 0)
    assert got["raw", "erp_loc_a101"] == (3, 2, 0)
    assert got["raw", "crm_sales_details"] == got["cleansed", "crm_sales_details"] == (6, 6, 3)
    assert got["raw", "crm_prd_info"] == (1, 1, 0)
    assert {r.customer_id for r in store.read("star", "dim_customers").collect()} == {2, 3}
    assert store.read("star", "sales_mart").where("customer_id = 1").isEmpty()
    for layer, tables in erasure.LAYERS.items():
        for table in tables:
            assert store.stored_rows(layer, table) == store.read(layer, table).count()
    again = erasure.erase_inactive_customers(store).collect()
    assert all(r.rows_before == r.rows_after and r.anonymized == 0 for r in again)


def test_files_of_other_runs_are_named(store, spark):
    other = TableStore(spark, store.root)
    with pytest.raises(RuntimeError, match="raw.crm_cust_info"):
        erasure.erase_inactive_customers(other)
    assert other.read("raw", "crm_cust_info").count() == 7


def test_lines_are_read_once_to_lose_their_customer(store, spark):
    raw = {name: store.read("raw", name) for name in RAW_TABLES}
    erased = spark.createDataFrame([(1,)], "cst_id long")
    kept = erasure.without_customers(raw, erased, erasure.erased_numbers(raw["crm_cust_info"], erased))["crm_sales_details"]
    assert kept._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert sorted((r.sls_ord_num, r.sls_cust_id or 0) for r in kept.collect()) == [("a", 0), ("a", 0), ("b", 0), ("c", 3), ("d", 0), ("e", 9)]


def test_only_numbers_without_a_remaining_customer_are_erased(store, spark):
    customers = store.read("raw", "crm_cust_info")
    numbers = erasure.erased_numbers(customers, spark.createDataFrame([(1,), (4,), (5,)], "cst_id long"))
    assert numbers._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {r.number for r in numbers.where("number IS NOT NULL").collect()} == {"AW1", "AW1B"}


def test_counted_tables_are_not_read_again(store):
    store.forget("raw", ("crm_prd_info",))
    rows = table_rows(store, [("raw", ("crm_cust_info", "crm_prd_info", "erp_loc_a101"))], {("raw", "crm_cust_info"): 70})
    assert [r.rows for r in rows.collect()] == [70, 0, 3]
