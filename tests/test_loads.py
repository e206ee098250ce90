"""Loads keep old contents on failure; streams survive restarts without repeats."""

from __future__ import annotations

import datetime as dt
import glob
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans.storage import TableStore
from strata.plans.warehouse import load_raw_layer
from strata.streaming.ingest import ingested_sales_lines, start_sales_extract_ingest

T = dt.datetime


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, delivered_at timestamp_ntz, line_no bigint, line string")


def cat_file(day, body):
    name = f"erp_px_cat_g1v2/{day}/chunk-00000.csv"
    at = T.fromisoformat(day)
    return [(name, at, 1, "ID,CAT,SUBCAT,MAINTENANCE")] + [(name, at, i + 2, b) for i, b in enumerate(body)]


def test_failed_raw_load_keeps_previous_contents(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-test-"))
    good = lines(spark, cat_file("2025-01-06", ["A_B,Cat,Sub,Yes", "C_D,Cat,Sub,No"]))
    first = {r.extract: r for r in load_raw_layer(store, good).collect()}
    assert first["erp_px_cat_g1v2"].status == "loaded"
    before = sorted(tuple(r) for r in store.read("raw", "erp_px_cat_g1v2").collect())
    # A later delivery with too many bad lines is refused.
    bad = lines(spark, cat_file("2025-01-20", ["X,Y"] * 11 + ["E_F,Cat,Sub,Yes"]))
    second = {r.extract: r for r in load_raw_layer(store, good.unionByName(bad)).collect()}
    assert second["erp_px_cat_g1v2"].status == "failed" and second["erp_px_cat_g1v2"].rows_rejected == 11
    assert sorted(tuple(r) for r in store.read("raw", "erp_px_cat_g1v2").collect()) == before
    # With a higher error limit the same delivery loads.
    third = {r.extract: r for r in load_raw_layer(store, good.unionByName(bad), max_errors=20).collect()}
    assert third["erp_px_cat_g1v2"].rows_loaded == 1
    audit = store.read_appended("audit", "load_audit_log")
    assert audit.filter(F.col("status") == "failed").count() >= 1


def test_rerun_gives_same_rows(spark, sf0001):
    from strata.plans.warehouse import build_warehouse_from_raw_tables
    from strata.sources.tables import read_raw_tables

    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-test-"))
    raw = read_raw_tables(spark, sf0001)
    first = sorted(tuple(r) for r in build_warehouse_from_raw_tables(store, raw).collect())
    fact1 = sorted((tuple(r) for r in store.read("star", "fact_sales").collect()), key=repr)
    second = sorted(tuple(r) for r in build_warehouse_from_raw_tables(store, raw).collect())
    fact2 = sorted((tuple(r) for r in store.read("star", "fact_sales").collect()), key=repr)
    assert first == second and fact1 == fact2


@pytest.mark.parametrize("split", [1, 3])
def test_ingest_stream_restart_neither_loses_nor_repeats(spark, split):
    source = tempfile.mkdtemp(prefix="strata-src-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-test-"))
    name = "crm_sales_details/2025-01-20/chunk-00000.csv"
    # Made-up order lines for the test.
    body = [(name, T(2025, 1, 20), 1, "h")] + [
        (name, T(2025, 1, 20), i, f"SO{i},P{i},1,20240101,20240102,20240103,10,1,10") for i in range(2, 12)
    ]
    again = [(n, T(2025, 1, 20, 1), i, line) for n, _, i, line in body]
    df = lines(spark, body + again)
    for part, chunk in enumerate(df.randomSplit([1.0] * split, seed=7)):
        chunk.coalesce(1).write.parquet(f"{source}/part{part}")
    # Streams read one folder; move each chunk file in turn and restart in between.
    inbox = tempfile.mkdtemp(prefix="strata-inbox-")
    for part in range(split):
        for i, f in enumerate(glob.glob(f"{source}/part{part}/*.parquet")):
            shutil.copy(f, f"{inbox}/extract_lines_{part}_{i}.parquet")
        start_sales_extract_ingest(store, inbox).awaitTermination()
    start_sales_extract_ingest(store, inbox).awaitTermination()
    got = ingested_sales_lines(store)
    assert got.count() == 10
    assert got.select("file_name", "line_no").distinct().count() == 10


def test_failed_cleansed_load_is_recorded_and_keeps_old_contents(spark, sf0001):
    from strata.plans.warehouse import load_cleansed_layer
    from strata.sources.tables import read_raw_tables

    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-test-"))
    raw = read_raw_tables(spark, sf0001)
    load_cleansed_layer(store, raw, dt.datetime(2025, 1, 1))
    before = store.read("cleansed", "crm_prd_info").count()
    broken = dict(raw)
    # A product table whose reading fails at run time, as a corrupt file would.
    broken["crm_prd_info"] = raw["crm_prd_info"].withColumn(
        "prd_name", F.when(F.col("prd_id").isNotNull(), F.raise_error(F.lit("corrupt product file")))
    )
    with pytest.raises(Exception):
        load_cleansed_layer(store, broken, dt.datetime(2025, 2, 1))
    assert store.read("cleansed", "crm_prd_info").count() == before
    stamps = store.read("cleansed", "crm_prd_info").select("dwh_create_date").distinct().collect()
    assert [r[0] for r in stamps] == [dt.datetime(2025, 1, 1)]
    # The customer table, loaded before the failure, holds the new run's rows.
    new_stamp = store.read("cleansed", "crm_cust_info").select("dwh_create_date").distinct().collect()
    assert [r[0] for r in new_stamp] == [dt.datetime(2025, 2, 1)]
    audit = store.read_appended("audit", "load_audit_log").filter(F.col("status") == "failed").collect()
    assert len(audit) == 1 and audit[0].table_name == "crm_prd_info" and "corrupt product file" in audit[0].error


def test_streamed_fact_restart_adds_nothing(spark, sf0001):
    from strata.sources.tables import read_raw_tables
    from strata.streaming.facts import publish_dimensions, start_sales_into_fact, streamed_fact

    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-test-"))
    store.ensure_layers()
    customers, products = publish_dimensions(store, read_raw_tables(spark, sf0001))
    start_sales_into_fact(store, sf0001, customers, products).awaitTermination()
    first = streamed_fact(store).count()
    start_sales_into_fact(store, sf0001, customers, products).awaitTermination()
    assert streamed_fact(store).count() == first
    from strata.plans.star import fact_sales_job

    assert first == fact_sales_job(spark, sf0001).count()


def test_quality_counts_keep_state_across_restarts(spark, sf0001):
    from strata.sources.tables import read_raw_table
    from strata.streaming.facts import quality_counts, start_quality_counts

    sales = read_raw_table(spark, sf0001, "crm_sales_details")
    first, second = sales.randomSplit([0.5, 0.5], seed=3)
    staging = tempfile.mkdtemp(prefix="strata-src-")
    first.coalesce(1).write.parquet(f"{staging}/a")
    second.coalesce(1).write.parquet(f"{staging}/b")
    inbox = tempfile.mkdtemp(prefix="strata-inbox-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-test-"))
    store.ensure_layers()
    shutil.copy(glob.glob(f"{staging}/a/*.parquet")[0], f"{inbox}/crm_sales_details_1.parquet")
    start_quality_counts(store, inbox).awaitTermination()
    # The second file arrives after a restart; its rows include late rows for months already counted.
    shutil.copy(glob.glob(f"{staging}/b/*.parquet")[0], f"{inbox}/crm_sales_details_2.parquet")
    start_quality_counts(store, inbox).awaitTermination()
    got = sorted((tuple(r) for r in store.read("quality", "sales_counts_by_month").collect()), key=repr)
    expected = sorted((tuple(r) for r in quality_counts(sales).collect()), key=repr)
    assert got == expected


def test_create_tables_gives_every_table_its_layout(spark, sf0001):
    from strata.plans.warehouse import build_warehouse_from_raw_tables, create_tables
    from strata.sources.tables import read_raw_tables

    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-test-"))
    create_tables(store)
    layouts = {
        (layer, t): store.read(layer, t).schema.simpleString()
        for layer, tables in (("cleansed", ("crm_cust_info", "crm_prd_info")), ("star", ("dim_customers", "fact_sales")))
        for t in tables
    }
    assert all(store.read(layer, t).count() == 0 for layer, t in layouts)
    build_warehouse_from_raw_tables(store, read_raw_tables(spark, sf0001))
    for (layer, t), layout in layouts.items():
        assert store.read(layer, t).schema.simpleString() == layout


def test_stored_tables_are_compressed_with_zstd(spark):
    stored = TableStore(spark).stored("state", "numbers", spark.range(10))
    assert stored.count() == 10
    assert all(name.endswith(".zstd.parquet") for name in stored.inputFiles())
