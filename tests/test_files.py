"""CSV files on disk land as numbered lines and parse like delivered lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from strata.plans.storage import TableStore
from strata.plans.warehouse import fact_with_source_ids, refresh_from_csv_files
from strata.sources.extracts import accepted_rows, parse_extract, rejected_lines
from strata.sources.files import land_extract_files


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_csv_round_trip(spark):
    root = tempfile.mkdtemp(prefix="strata-csv-")
    # Made-up product rows: CRLF line ends, another header, no final newline.
    _write(
        root,
        "crm_prd_info/2025-01-20/chunk-00000.csv",
        "id,key,name,cost,line,start,end\r\n"
        "1,ZZ-QQ-TEAPOT-1,Blue Teapot,,Q ,2021-04-05,\r\n"
        "2,ZZ-QQ-TEAPOT-2, Blue Teapot ,12,Q ,2021-04-05,2022-06-07\r\n"
        "3,BAD,row,x,Q,2021-04-05,\r\n"
        "4,ZZ-X,too,1,Q,2021-04-05",
    )
    _write(root, "erp_loc_a101/2025-01-20/chunk-00000.csv", "CID;CNTRY\nKC-90000001,Freedonia\nKC-90000002,\n")
    lines = land_extract_files(spark, root)
    got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    assert got[("crm_prd_info/2025-01-20/chunk-00000.csv", 5)] == "4,ZZ-X,too,1,Q,2021-04-05"
    assert len([k for k in got if k[0].startswith("erp_loc_a101")]) == 3
    products = accepted_rows(parse_extract(lines, "crm_prd_info"), "crm_prd_info").collect()
    assert sorted(r.prd_id for r in products) == [1, 2]
    second = [r for r in products if r.prd_id == 2][0]
    assert second.prd_name == " Blue Teapot " and second.prd_end_dt == dt.date(2022, 6, 7)
    assert [r.prd_cost for r in products if r.prd_id == 1] == [None]
    reasons = {(r.extract, r.line_no): r.reason for r in rejected_lines(lines).collect()}
    assert reasons == {("crm_prd_info", 4): "bad_integer", ("crm_prd_info", 5): "field_count"}
    locations = accepted_rows(parse_extract(lines, "erp_loc_a101"), "erp_loc_a101").collect()
    assert sorted((r.cid, r.cntry) for r in locations) == [("KC-90000001", "Freedonia"), ("KC-90000002", None)]


def test_a_file_read_by_several_tasks_keeps_its_line_numbers(spark):
    root = tempfile.mkdtemp(prefix="strata-csv-")
    # Made-up lines of uneven length, one of them empty.
    body = [f"{n},{'x' * (n % 50)}" if n != 700 else "" for n in range(1, 5001)]
    for name in ("a", "b"):
        _write(root, f"erp_loc_a101/2025-01-20/{name}.csv", "\n".join(body) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = land_extract_files(spark, f"{root}/erp_loc_a101")
        assert spark.read.text(f"{root}/erp_loc_a101/2025-01-20").rdd.getNumPartitions() > 4
        got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(f"erp_loc_a101/2025-01-20/{name}.csv", n): line for name in ("a", "b") for n, line in enumerate(body, 1)}


def test_warehouse_loads_from_csv_files(spark):
    root = tempfile.mkdtemp(prefix="strata-csv-")
    # Made-up rows: two sales files, one line of them bad.
    files = {
        "crm_cust_info/2025-01-20/a.csv": "9,ZQ9,Ida,Moe,S,F,2020-01-01",
        "crm_prd_info/2025-01-20/a.csv": "5,AB-CD-TEAPOT,Teapot,3,M,2020-01-01,",
        "crm_sales_details/2025-01-20/a.csv": "S1,TEAPOT,9,20240105,20240106,20240107,20,2,10\nbad",
        "crm_sales_details/2025-01-20/b.csv": "S2,KETTLE,9,20240105,20240106,20240107,20,2,10",
        "erp_cust_az12/2025-01-20/a.csv": "NASZQ9,1980-01-01,F",
        "erp_loc_a101/2025-01-20/a.csv": "ZQ-9,Freedonia",
        "erp_px_cat_g1v2/2025-01-20/a.csv": "AB_CD,Kitchen,Pots,No",
    }
    for name, body in files.items():
        _write(root, name, f"header\n{body}\n")
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-test-"))
    refresh_from_csv_files(store, {name.split("/")[0]: f"{root}/{name.split('/')[0]}" for name in files}, float("inf"))
    got = {r.order_number: (r.customer_id, r.product_id, r.sales) for r in fact_with_source_ids(store).collect()}
    assert got == {"S1": (9, 5, 20), "S2": (9, None, 20)}
    rejected = store.read("quality", "extract_rejects").collect()
    assert [(r.file_name, r.line_no) for r in rejected] == [("crm_sales_details/2025-01-20/a.csv", 3)]


def test_files_with_any_name_load_by_path(spark):
    """No folder names an extract or a date; customers lie in two files of the same name."""
    root = tempfile.mkdtemp(prefix="strata-csv-")
    files = {
        "in/customers/1/people.csv": "9,ZQ9,Ida,Moe,S,F,2020-01-01",
        "in/customers/2/people.csv": "8,ZQ8,Una,Moe,S,F,2020-01-01",
        "in/products.txt": "5,AB-CD-TEAPOT,Teapot,3,M,2020-01-01,",
        "in/sold": "S1,TEAPOT,9,20240105,20240106,20240107,20,2,10\nS2,TEAPOT,8,20240105,20240106,20240107,10,1,10",
        "in/born.csv": "NASZQ9,1980-01-01,F",
        "in/where.csv": "ZQ-9,Freedonia",
        "in/CATEGORIES.CSV": "AB_CD,Kitchen,Pots,No",
    }
    for name, body in files.items():
        _write(root, name, f"header\n{body}\n")
    paths = {
        "crm_cust_info": "in/customers", "crm_prd_info": "in/products.txt", "crm_sales_details": "in/sold",
        "erp_cust_az12": "in/born.csv", "erp_loc_a101": "in/where.csv", "erp_px_cat_g1v2": "in/CATEGORIES.CSV",
    }
    paths = {extract: f"{root}/{path}" for extract, path in paths.items()}
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-test-"))
    refresh_from_csv_files(store, paths)
    got = {r.order_number: (r.customer_id, r.product_id, r.sales) for r in fact_with_source_ids(store).collect()}
    assert got == {"S1": (9, 5, 20), "S2": (8, 5, 10)}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh_from_csv_files(store, paths | {"erp_loc_a101": f"{root}/missing.csv"})
    with pytest.raises(FileNotFoundError):
        land_extract_files(spark, f"{root}/in", "*.parquet", "erp_loc_a101")
    with pytest.raises(Exception, match="lies in no folder"):
        land_extract_files(spark, f"{root}/in").collect()


def test_lines_of_files_are_numbered_without_a_shuffle(spark):
    root = tempfile.mkdtemp(prefix="strata-csv-")
    _write(root, "erp_loc_a101/2025-01-20/a.csv", "cid,cntry\nKC-1,Freedonia\n")  # made-up lines
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were very many lines
    try:
        lines = land_extract_files(spark, root)
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r.line_no for r in lines.collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
