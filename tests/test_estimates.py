"""Queries without a fixed answer, checked against brute-force results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import profiling
from strata.plans.deliveries import upsert_customers_from_deliveries_job
from strata.plans.forecast import forecast_monthly_revenue
from strata.plans.layers import Layers
from strata.streaming.facts import stream_quality_counts_by_order_month_job
from tests.compare import duckdb_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def _within(estimate: float, exact: int) -> bool:
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_approx_profile_matches_exact_profile(spark, folder):
    exact = {(r.table_name, r.column_name): r for r in profiling.profile_raw_columns_job(spark, folder).collect()}
    approx = profiling.approx_profile_raw_columns_job(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        assert (r.rows, r.nulls) == (e.rows, e.nulls)
        assert _within(r.approx_distinct, e.distinct_values), (r, e.distinct_values)


def test_profile_matches_duckdb(spark, sf001):
    got = {(r.table_name, r.column_name): r for r in profiling.profile_raw_columns_job(spark, sf001).collect()}
    for (table, column), r in got.items():
        _, rows = duckdb_rows(
            sf001,
            f"""SELECT count(*), count(*) - count({column}), count(DISTINCT {column}),
                  min(length(CAST({column} AS VARCHAR))), max(length(CAST({column} AS VARCHAR))),
                  count(*) FILTER (WHERE rtrim(CAST({column} AS VARCHAR), ' ') = '')
                FROM {table}""",
        )
        n, nulls, distinct, lo, hi, blanks = rows[0]
        assert (r.rows, r.nulls, r.distinct_values) == (n, nulls, distinct), (table, column)
        if r.min_length is not None:
            assert (r.min_length, r.max_length, r.blank_values) == (lo, hi, blanks), (table, column)


def test_approx_distinct_customers_within_bounds(spark, folder):
    layers = Layers(spark, folder)
    star = layers.star
    approx = profiling.approx_distinct_customers_by_country_month(star["fact_sales"], star["dim_customers"])
    fact = star["fact_sales"].join(
        star["dim_customers"].select("customer_key", "country"), "customer_key", "left"
    )
    exact = fact.groupBy("country", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count_distinct("customer_key").alias("exact")
    )
    e = exact.withColumnRenamed("country", "c").withColumnRenamed("order_month", "m")
    cond = approx["country"].eqNullSafe(e["c"]) & approx["order_month"].eqNullSafe(e["m"])
    rows = approx.join(e, cond, "full").collect()
    for r in rows:
        assert r.approx_customers is not None and r.exact is not None
        assert _within(r.approx_customers, r.exact), r


def test_heavy_hitters_follow_the_thresholds(spark, folder):
    sales = Layers(spark, folder).cleansed["crm_sales_details"]
    got = {r.product: r.approx_lines for r in profiling.approx_heavy_hitter_products(sales).collect()}
    keyed = sales.select(F.upper(F.rtrim("sls_prd_key")).alias("p")).filter(F.col("p").isNotNull())
    n = keyed.count()
    exact = {r.p: r["count"] for r in keyed.groupBy("p").count().collect()}
    for product, lines in exact.items():
        if lines >= 0.01 * n:
            assert product in got
        if lines < 0.009 * n:
            assert product not in got
    for product, lines in got.items():
        assert abs(lines - exact[product]) <= 0.001 * n


def test_quantile_ranks_within_bounds(spark, folder):
    star = Layers(spark, folder).star
    got = profiling.approx_sales_quantiles_by_category(star["fact_sales"], star["dim_products"]).collect()
    values = (
        star["fact_sales"]
        .join(star["dim_products"].select("product_key", "product_category"), "product_key", "left")
        .filter(F.col("sales").isNotNull())
        .groupBy("product_category")
        .agg(F.sort_array(F.collect_list("sales")).alias("v"))
        .collect()
    )
    exact = {r.product_category: r.v for r in values}
    for r in got:
        v = exact.get(r.product_category, [])
        assert r.n == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for y in v if y < x) + 1
            hi = sum(1 for y in v if y <= x)
            assert lo - 0.01 * r.n <= q * r.n + 0.01 * r.n and hi >= q * r.n - 0.01 * r.n, (r, q)


def test_streamed_quality_counts_equal_batch_counts(spark, sf001):
    got = {r.order_month: tuple(r)[1:] for r in stream_quality_counts_by_order_month_job(spark, sf001).collect()}
    _, rows = duckdb_rows(
        sf001,
        """
        WITH s AS (
          SELECT CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 AND sls_order_dt > 0
                   THEN TRY_CAST(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS o,
                 CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8 AND sls_ship_dt > 0
                   THEN TRY_CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sh,
                 CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8 AND sls_due_dt > 0
                   THEN TRY_CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS du,
                 sls_sales, sls_quantity, sls_price
          FROM crm_sales_details)
        SELECT count(*) FROM s""",
    )
    assert sum(v[0] for v in got.values()) == rows[0][0]
    from strata.plans.checks import check_sales_amounts_inconsistent, check_sales_dates_out_of_order

    sales = Layers(spark, sf001).cleansed["crm_sales_details"]
    assert sum(v[1] for v in got.values()) == check_sales_dates_out_of_order(sales).count()
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = (a != q * p) | a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
    assert sum(v[2] for v in got.values()) == sales.filter(bad).count()
    assert check_sales_amounts_inconsistent(sales).count() <= sales.filter(bad).count()


def test_customer_merge_keeps_latest_delivery_row(spark, sf001):
    from strata.plans.cleansed import clean_customers
    from strata.plans.extracts import read_lines
    from strata.sources.extracts import accepted_rows, parse_extract

    lines = read_lines(spark, sf001)
    merged = {r.cst_id: r for r in upsert_customers_from_deliveries_job(spark, sf001).collect()}
    expected = {}
    for day in ("2025-01-06", "2025-01-20"):
        rows = clean_customers(accepted_rows(parse_extract(lines, "crm_cust_info", day), "crm_cust_info")).collect()
        for r in rows:
            expected[r.cst_id] = (r, dt.date.fromisoformat(day))
    assert set(merged) == set(expected)
    for cid, (row, day) in expected.items():
        assert merged[cid].delivery_date == day
        assert merged[cid].cst_create_date == row.cst_create_date


def test_forecast_beats_last_value_on_held_out_months(spark, sf001):
    from strata.plans.forecast import monthly_sales_by_category

    star = Layers(spark, sf001).star
    fact, products = star["fact_sales"], star["dim_products"]
    cutoff = dt.date(2024, 10, 1)
    history = fact.filter(F.col("order_date") < F.lit(cutoff))
    forecast = forecast_monthly_revenue(history, products, horizon=3).collect()
    actual = {(r.product_category, r.order_month): r.sales for r in monthly_sales_by_category(fact, products).collect()}
    last = {c: v for (c, m), v in actual.items() if m == dt.date(2024, 9, 1)}
    months = [dt.date(2024, 10, 1), dt.date(2024, 11, 1), dt.date(2024, 12, 1)]
    assert sorted({r.forecast_month for r in forecast}) == months
    def truth(r):
        return actual.get((r.product_category, r.forecast_month), 0)

    error = sum(abs(r.forecast_sales - truth(r)) for r in forecast)
    naive = sum(abs(last.get(r.product_category, 0) - truth(r)) for r in forecast)
    assert all(r.forecast_sales >= 0 for r in forecast)
    assert error <= naive
