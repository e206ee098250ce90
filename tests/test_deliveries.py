"""Comparing deliveries, lasting keys, and resetting and naming a warehouse. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from strata.plans.changes import delivery_changes
from strata.plans.lasting_keys import assign_lasting_keys
from strata.plans.storage import TableStore
from strata.plans.warehouse import create_tables, load_cleansed_layer, publish_sales_mart, reset_warehouse
from strata.sources.tables import read_raw_tables


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="strata-test-"))


def lines(spark, files):
    """Delivered lines of files given as (name, day of arrival) -> data lines."""
    rows = [
        (name, dt.datetime(2025, 1, day), number, line)
        for (name, day), body in files.items()
        for number, line in enumerate(["header", *body], 1)
    ]
    return spark.createDataFrame(rows, "file_name string, delivered_at timestamp_ntz, line_no bigint, line string")


def customer(number, name):
    return f"{number},KC{number},{name},Lee,S,F,2020-01-01"


def test_delivery_changes(spark, store):
    files = {
        ("crm_cust_info/2024-12-01/chunk-1.csv", 1): [customer(9, "Older")],
        ("crm_cust_info/2025-01-06/chunk-1.csv", 6): [customer(1, "Ann"), customer(2, "Bo"), customer(3, "Cy"), customer(4, "Di")],
        ("crm_cust_info/2025-01-06/chunk-1.csv", 7): [customer(1, "Ann")],  # the same file once more
        ("crm_cust_info/2025-01-20/chunk-1.csv", 20): [customer("01", "Ann"), customer(2, "Bob"), customer(5, "Ed"), "bad"],
        ("crm_cust_info/2025-01-20/chunk-2.csv", 20): [customer(4, "Di"), customer(4, "Di"), ",KC,No,Id,S,F,2020-01-01"],
        ("erp_loc_a101/2025-01-06/chunk-1.csv", 6): ["KC-1,France", "KC-2,Spain"],
        ("erp_loc_a101/2025-01-20/chunk-1.csv", 20): ["kc1 ,France", "KC2,Italy"],
        ("erp_cust_az12/2025-01-06/chunk-1.csv", 6): ["NASKC1,1990-01-01,F"],
    }
    got = {tuple(r) for r in delivery_changes(store, lines(spark, files)).collect()}
    assert got == {
        ("crm_cust_info", "1", "changed", 1, 1),  # another customer number
        ("crm_cust_info", "2", "changed", 1, 1),
        ("crm_cust_info", "3", "removed", 1, 0),
        ("crm_cust_info", "4", "changed", 1, 2),
        ("crm_cust_info", "5", "added", 0, 1),
        ("erp_loc_a101", "KC2", "changed", 1, 1),
    }
    counts = {tuple(r) for r in store.read("quality", "delivery_change_counts").collect()}
    assert ("crm_cust_info", "changed", 3) in counts and len(counts) == 4


def test_lasting_keys_are_the_same_in_steps_and_at_once(spark, store):
    files = {
        ("crm_cust_info/2025-01-06/chunk-1.csv", 6): [customer(7, "Ann"), customer(3, "Bo"), "bad"],
        ("crm_prd_info/2025-01-06/chunk-1.csv", 6): ["5,AA-AA-P1,Saw,1,M,2020-01-01,"],
        ("crm_cust_info/2025-01-20/chunk-1.csv", 20): [customer(1, "Cy"), customer(3, "Bo"), customer("", "No")],
        ("crm_cust_info/2025-01-06/chunk-1.csv", 21): [customer(7, "Ann"), customer(3, "Bo")],
    }
    for day in (6, 20, 21, 21):
        got = assign_lasting_keys(store, lines(spark, {f: body for f, body in files.items() if f[1] <= day}))
    keys = {(r.dimension, r.source_id): (r.surrogate_key, r.first_seen.day) for r in got.collect()}
    assert keys == {("customer", 3): (1, 6), ("customer", 7): (2, 6), ("customer", 1): (3, 20), ("product", 5): (1, 6)}
    at_once = assign_lasting_keys(TableStore(spark, tempfile.mkdtemp(prefix="strata-test-")), lines(spark, files))
    assert set(at_once.collect()) == set(got.collect())


def test_mart_is_read_by_name_and_gone_after_a_reset(spark, store, sf0001):
    load_cleansed_layer(store, read_raw_tables(spark, sf0001))
    publish_sales_mart(store)
    fact, mart = store.read("star", "fact_sales"), spark.newSession().table("sales_mart")
    total = {"sales": "sum", "*": "count"}
    assert mart.agg(total).collect() == fact.agg(total).collect()
    assert mart.where("customer_id IS NULL").count() == fact.where("customer_key IS NULL").count()

    with store.together("star"):  # names follow the release, not the write
        store.replace("star", "sales_mart", store.read("star", "sales_mart").limit(3))
        assert spark.newSession().table("sales_mart").count() == fact.count()
    assert spark.newSession().table("sales_mart").count() == 3

    kept = {r.table_name: r for r in reset_warehouse(store).where("layer = 'cleansed'").collect()}
    assert kept["crm_sales_details"].rows_after == kept["crm_sales_details"].rows_before > 0
    after = reset_warehouse(store, drop_contents=True).collect()
    assert len(after) == 12 and all(r.rows_after == 0 for r in after)
    assert not store.exists("star", "fact_sales") and not spark.catalog.tableExists("sales_mart")
    create_tables(store)
    assert store.read("star", "fact_sales").isEmpty()
