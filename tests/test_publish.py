"""Star tables are published as one unit, under names that other sessions read."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators.joins import estimated_bytes
from strata.plans.layers import Layers
from strata.plans.storage import TableStore
from strata.plans.warehouse import load_cleansed_layer, publish_star_schema, run_quality_suite_job
from strata.sources.tables import read_raw_tables


def contents(store):
    return {t: store.read("star", t).collect() for t in ("dim_customers", "dim_products", "fact_sales")}


def test_a_failed_fact_leaves_all_three_tables_as_they_were(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-test-"))
    raw = dict(read_raw_tables(spark, sf0001))
    load_cleansed_layer(store, raw)
    sizes = {r.table_name: r.rows for r in publish_star_schema(store).collect()}
    before = contents(store)
    assert {t: len(rows) for t, rows in before.items()} == sizes

    # Fewer customers get other surrogate keys; then the fact cannot be written.
    store.replace("cleansed", "crm_cust_info", store.read("cleansed", "crm_cust_info").where("cst_id % 2 = 0"))
    sales = store.read("cleansed", "crm_sales_details")
    failing = F.when(F.col("sls_ord_num").isNotNull(), F.raise_error(F.lit("unreadable")).cast("int"))
    read = store.read
    store.read = lambda layer, table: sales.withColumn("sls_sales", failing) if table == "crm_sales_details" else read(layer, table)
    with pytest.raises(Exception, match="unreadable"):
        publish_star_schema(store)
    store.read = read
    assert contents(store) == before
    assert contents(TableStore(spark, store.root)) == before

    publish_star_schema(store)
    assert store.read("star", "dim_customers").count() < sizes["dim_customers"]
    other = spark.newSession()
    for table, rows in contents(store).items():
        assert other.table(table).count() == len(rows)


def test_tables_replaced_together_appear_at_the_end(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-test-"))
    reader = TableStore(spark, store.root)
    store.replace("star", "a", spark.range(1))
    with store.together("star"):
        store.replace("star", "a", spark.range(2))
        store.replace("star", "b", spark.range(3))
        assert store.read("star", "a").count() == 2
        assert reader.read("star", "a").count() == 1 and not reader.exists("star", "b")
    assert reader.read("star", "a").count() == 2 and reader.read("star", "b").count() == 3
    reader.replace("star", "a", spark.range(4))
    assert store.read("star", "a").count() == 4 and store.read("star", "b").count() == 3


def test_small_dimensions_are_broadcast(spark, sf0001):
    star = Layers(spark, sf0001).star
    assert estimated_bytes(star["dim_customers"]) < 1 << 20
    assert "SortMergeJoin" not in star["fact_sales"]._jdf.queryExecution().executedPlan().toString()


def test_the_suite_counts_what_each_check_returns(spark, sf0001):
    summary = {r.check_name: r for r in run_quality_suite_job(spark, sf0001).collect()}
    assert len(summary) == 19
    for row in summary.values():
        assert row.status == ("info" if row.kind == "listing" else "fail" if row.rows else "pass")
    assert summary["check_customer_surrogate_duplicates"].rows == 0
    assert summary["check_sales_amounts_inconsistent"].kind == "violation"


def test_names_can_be_read_after_every_change_of_mode(spark, sf0001):
    """The two modes give the fact's keys different types."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-test-"))
    load_cleansed_layer(store, read_raw_tables(spark, sf0001))
    for mode in ("repaired", "as_written", "repaired"):
        sizes = {r.table_name: r.rows for r in publish_star_schema(store, mode).collect()}
        for table, rows in sizes.items():
            assert len(spark.newSession().table(table).collect()) == rows
        keys = dict(spark.table("fact_sales").dtypes)["product_key"]
        assert keys == ("string" if mode == "as_written" else "bigint")


def test_replaced_folders_are_removed_on_request_only(spark):
    root = tempfile.mkdtemp(prefix="strata-test-")
    store, other = TableStore(spark, root), TableStore(spark, root)
    other.replace("star", "a", spark.range(7))
    for rows in (2, 3):
        store.replace("star", "a", spark.range(rows))
    store.replace("raw", "b", spark.range(4))

    def stored(layer, table):
        return spark.read.option("recursiveFileLookup", True).parquet(store.table_path(layer, table)).count()

    assert stored("star", "a") == 12
    store.remove_replaced("star")
    assert stored("star", "a") == 10 and store.read("star", "a").count() == 3  # what another object wrote stays
    store.remove_replaced("star")
    assert stored("star", "a") == 10 and stored("raw", "b") == 4
