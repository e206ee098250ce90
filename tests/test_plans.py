"""Physical plans: no Python evaluation, no needless shuffles, no single-task steps over whole tables."""

from __future__ import annotations

import pytest

from strata.plans import checks, extracts, profiling, reports, star
from strata.plans.cleansed import cleanse_all
from strata.sources.extracts import parse_extract
from strata.sources.tables import read_raw_tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "table", ["crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]
)
def test_projection_cleansers_do_not_shuffle(spark, sf0001, table):
    plan = physical(cleanse_all(read_raw_tables(spark, sf0001))[table])
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, folder: cleanse_all(read_raw_tables(spark, folder))["crm_cust_info"],
        lambda spark, folder: cleanse_all(read_raw_tables(spark, folder))["crm_prd_info"],
        lambda spark, folder: star.build_star(cleanse_all(read_raw_tables(spark, folder)))["fact_sales"],
        checks.check_fact_orphans_job,
        reports.revenue_by_country_month_job,
        reports.product_pair_cooccurrence_job,
        extracts.quarantine_extract_rejects_job,
        profiling.approx_profile_raw_columns_job,
    ],
)
def test_no_python_evaluation(spark, sf0001, job):
    plan = physical(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_customer_dedup_limits_before_the_shuffle(spark, sf0001):
    plan = physical(cleanse_all(read_raw_tables(spark, sf0001))["crm_cust_info"])
    assert "WindowGroupLimit" in plan


def test_dense_keys_range_partition_full_rows(spark, sf0001):
    c = cleanse_all(read_raw_tables(spark, sf0001))
    df = star.dim_customers(c["crm_cust_info"], c["erp_cust_az12"], c["erp_loc_a101"])
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" not in text
    plan = physical(df)
    assert "rangepartitioning" in plan
    # The only single-partition exchange is the one over the per-partition counts.
    assert plan.count("SinglePartition") <= 1


def test_filters_reach_the_scan(spark, sf0001):
    plan = physical(parse_extract(extracts.read_lines(spark, sf0001), "crm_sales_details"))
    assert "StringStartsWith(file_name,crm_sales_details/)" in plan


@pytest.fixture
def nothing_broadcast(spark):
    """Joins as on tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_of_a_common_product_are_not_sorted_to_find_their_version(spark, nothing_broadcast):
    lines = spark.sql("SELECT concat('O', id) sls_ord_num, 'hot ' sls_prd_key, DATE'2024-02-01' sls_order_dt, 5 sls_sales FROM range(500)")
    lines = lines.unionByName(spark.sql("SELECT 'N' sls_ord_num, CAST(NULL AS string) sls_prd_key, DATE'2024-02-01' sls_order_dt, 5 sls_sales"))
    products = spark.sql(
        "SELECT * FROM VALUES (1, 'HOT', 7, 'C', DATE'2024-01-01', DATE'2024-01-31'), (2, 'HOT', 8, 'C', DATE'2024-02-01', NULL)"
        " AS t(prd_id, prd_key, prd_cost, cat_id, prd_start_dt, prd_end_dt)"
    )
    found = reports.sales_with_product_version_at_order(lines, products)
    assert "ShuffledHashJoin" in physical(found) and "SortMergeJoin" not in physical(found)
    assert {(r["prd_id"], r["count"]) for r in found.groupBy("prd_id").count().collect()} == {(2, 500), (None, 1)}


def test_lines_of_a_common_customer_are_not_sorted_to_find_their_key(spark, nothing_broadcast):
    lines = spark.sql(
        "SELECT concat('O', id) sls_ord_num, 'P' sls_prd_key, CASE WHEN id < 500 THEN 1L WHEN id = 501 THEN 9L END sls_cust_id,"
        " DATE'2024-02-01' sls_order_dt, DATE'2024-02-02' sls_ship_dt, DATE'2024-02-03' sls_due_dt, 5 sls_sales, 1 sls_quantity, 5 sls_price FROM range(502)"
    )
    products = spark.sql("SELECT 'p' product_number, DATE'2024-01-01' product_start_date, 1L product_id, 3L product_key")
    customers = spark.sql("SELECT * FROM VALUES (1L, 7L), (2L, 8L) AS t(customer_id, customer_key)")
    fact = star.fact_sales(lines, products, customers)
    assert "ShuffledHashJoin" in physical(fact) and "SortMergeJoin" not in physical(fact)
    counts = fact.groupBy("customer_key", "product_key").count().collect()
    assert {tuple(r) for r in counts} == {(7, 3, 500), (None, 3, 2)}
