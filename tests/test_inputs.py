"""Loads take their whole input, however it is stored and whenever it arrives. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.functions.amounts import repaired_amount
from strata.plans.checks import check_customer_id_duplicates_job
from strata.plans.deliveries import upsert_customers_from_deliveries
from strata.plans.storage import TableStore
from strata.plans.warehouse import load_raw_layer, refresh_warehouse
from strata.sources.schemas import RAW_SCHEMAS
from strata.streaming.facts import stream_quality_counts_by_order_month_job
from strata.streaming.ingest import ingested_sales_lines, start_sales_extract_ingest

CUSTOMERS = "crm_cust_info/2025-01-{day}/chunk-{chunk}.csv"
SALES = "crm_sales_details/2025-01-06/chunk-{chunk}.csv"
SALE = "SO{n},QZ-1,7,20240105,20240106,20240107,20,2,10"


def lines(spark, files):
    """Delivered lines of files given as name -> data lines; each gets a header."""
    rows = [
        (name, dt.datetime(2025, 1, 7), number, line)
        for name, body in files.items()
        for number, line in enumerate(["header", *body], 1)
    ]
    return spark.createDataFrame(rows, "file_name string, delivered_at timestamp_ntz, line_no bigint, line string")


def customer(number, name, day="2020-01-01"):
    return f"{number},KC{number},{name},Lee,S,F,{day}"


def folder():
    return tempfile.mkdtemp(prefix="strata-inputs-")


def test_streams_read_tables_stored_as_folders(spark, sf0001):
    root = folder()
    for name in RAW_SCHEMAS:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    counts = stream_quality_counts_by_order_month_job(spark, root).agg(F.sum("order_lines")).first()[0]
    assert counts == spark.read.parquet(f"{sf0001}/crm_sales_details.parquet").count()


def test_late_customer_chunks_are_merged(spark):
    store = TableStore(spark, folder())
    files = {CUSTOMERS.format(day="06", chunk=1): [customer(1, "Ann"), customer(2, "Old", "2019-01-01")]}
    files[CUSTOMERS.format(day="20", chunk=1)] = [customer(1, "Anna")]
    assert upsert_customers_from_deliveries(store, lines(spark, files)).count() == 2
    files[CUSTOMERS.format(day="06", chunk=2)] = [customer(1, "Late"), customer(2, "New"), customer(3, "Cy")]
    got = upsert_customers_from_deliveries(store, lines(spark, files)).collect()
    assert {r.cst_id: r.cst_firstname for r in got} == {1: "Anna", 2: "New", 3: "Cy"}
    before = store.read("cleansed", "customers_by_delivery").inputFiles()
    upsert_customers_from_deliveries(store, lines(spark, files))
    assert store.read("cleansed", "customers_by_delivery").inputFiles() == before


def test_ingest_starts_with_a_batch_without_sales(spark):
    store, root = TableStore(spark, folder()), folder()
    lines(spark, {CUSTOMERS.format(day="06", chunk=1): [customer(1, "Ann")]}).write.parquet(f"{root}/extract_lines.parquet")
    start_sales_extract_ingest(store, root).awaitTermination()
    assert ingested_sales_lines(store).count() == 0
    lines(spark, {SALES.format(chunk=1): [SALE.format(n=1)]}).write.mode("append").parquet(f"{root}/extract_lines.parquet")
    start_sales_extract_ingest(store, root).awaitTermination()
    assert ingested_sales_lines(store).count() == 1


def test_raw_load_counts_files_with_a_header_only(spark):
    files = {SALES.format(chunk=1): [SALE.format(n=1), "SO2,QZ-1,7\r,20240105,20240106,20240107,20,2,10"], SALES.format(chunk=2): []}
    files |= {CUSTOMERS.format(day="06", chunk=1): []}
    summary = {r.extract: r for r in load_raw_layer(TableStore(spark, folder()), lines(spark, files)).collect()}
    sales, customers = summary["crm_sales_details"], summary["crm_cust_info"]
    assert (sales.files, sales.data_lines, sales.rows_rejected, sales.rows_loaded, sales.status) == (2, 2, 1, 1, "loaded")
    assert (customers.files, customers.data_lines, customers.rows_loaded, customers.status) == (1, 0, 0, "loaded")


def test_refresh_fills_the_fact_under_a_limit_by_share(spark, sf0001):
    store = TableStore(spark, folder())
    delivered = spark.read.parquet(f"{sf0001}/extract_lines.parquet")
    rows = {(r.layer, r.table_name): r.rows for r in refresh_warehouse(store, delivered, max_errors=0, max_error_share=0.2).collect()}
    assert rows[("star", "fact_sales")] >= rows[("raw", "crm_sales_details")] > 0
    audit = store.read_appended("audit", "load_audit_log").groupBy("layer").count().collect()
    assert dict(map(tuple, audit)) == {"raw": 6, "cleansed": 6, "star": 3, "quality": 1}


def test_a_check_opens_only_the_tables_it_reads(spark):
    root = folder()
    spark.createDataFrame([], RAW_SCHEMAS["crm_cust_info"]).write.parquet(f"{root}/crm_cust_info.parquet")
    assert check_customer_id_duplicates_job(spark, root).count() == 0


@pytest.mark.parametrize(("row", "wanted"), [((None, 2, -3), 6), ((5, 2, 3), 6), ((None, 2**31 - 1, 2**31 - 1), None), ((7, 1, None), 7)])
def test_absurd_amounts_become_null(spark, row, wanted):
    df = spark.createDataFrame([row], "a int, q int, p int")
    assert df.select(repaired_amount("a", "q", "p")).first()[0] == wanted
