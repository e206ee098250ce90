"""Reports over rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from strata.plans import reports

SALES = "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_sales int, sls_quantity int"
PRODUCTS = "prd_id bigint, cat_id string, prd_key string, prd_cost int, prd_start_dt date, prd_end_dt date"


def day(text):
    return dt.date.fromisoformat(text)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_gross_margin_takes_the_cost_of_the_order_date(spark):
    products = [
        (1, "AA_AA", "P-1", 10, day("2020-01-01"), None),
        (2, "AA_AA", "p-1 ", 20, day("2021-01-01"), None),
        (3, "ZZ_ZZ", "P-1", 30, day("2021-01-01"), None),
        (4, "AA_AA", "P-2", 5, None, None),
    ]
    categories = [("aa_aa", "Tools"), ("AA_AA", "Garden")]
    sales = [
        ("1", "P-1", 1, day("2020-12-31"), 100, 2),  # cost 10 each
        ("1", "P-1", 1, day("2020-12-31"), 100, 2),  # repeated line
        ("2", "p-1", 1, day("2021-01-01"), 100, 1),  # of equal starts the greatest id, whose category is unknown
        ("3", "P-1", 1, day("2020-06-01"), None, 1),  # no amount: counted, without margin
        ("4", "P-1", 1, day("2019-06-01"), 7, 1),  # before the first version
        ("5", "P-2", 1, None, 7, 1),
    ]
    got = reports.gross_margin_by_category_year(
        spark.createDataFrame(sales, SALES),
        spark.createDataFrame(products, PRODUCTS),
        spark.createDataFrame(categories, "id string, cat string"),
    )
    assert rows(got) == {
        ("Garden", 2020, 3, 2, 200, 40, 160, 0.8),
        ("Unknown", 2021, 1, 1, 100, 30, 70, 0.7),
        (None, 2019, 1, 0, 0, 0, 0, None),
        (None, None, 1, 0, 0, 0, 0, None),
    }


def test_retention_counts_each_customer_once_a_month(spark):
    sales = [
        ("1", "P", 1, day("2020-11-05"), 10, 1),
        ("2", "P", 1, day("2020-11-30"), None, 1),
        ("3", "P", 1, day("2021-02-01"), 5, 1),
        ("4", "P", 2, day("2020-11-01"), 1, 1),
        ("5", "P", None, day("2020-11-01"), 99, 1),
        ("6", "P", 3, None, 99, 1),
    ]
    got = reports.customer_retention_by_first_month(spark.createDataFrame(sales, SALES))
    november = day("2020-11-01")
    assert rows(got) == {(november, 0, 2, 2, 1.0, 11), (november, 3, 2, 1, 0.5, 5)}


def test_version_gaps_reports_only_faulty_histories(spark):
    def version(number, key, start, end):
        return number, "AA_AA", key, 1, start and day(start), end and day(end)

    products = [
        version(1, "FINE", "2020-01-01", "2020-12-31"),
        version(2, "FINE", "2021-01-01", None),
        version(3, "gap", "2020-01-01", "2020-01-10"),
        version(4, "GAP ", "2020-01-13", None),
        version(5, "TWICE", "2020-01-01", None),
        version(5, "TWICE", "2020-01-01", None),
        version(6, "INSIDE", "2020-01-01", "2020-12-31"),
        version(7, "INSIDE", "2020-02-01", "2020-02-02"),
        version(8, "INSIDE", "2021-01-01", None),
        version(9, "EMPTY", "2020-01-01", "2019-12-31"),
        version(10, "EMPTY", None, None),
        version(11, None, "2020-01-01", "2019-12-31"),
    ]
    got = reports.product_version_gaps(spark.createDataFrame(products, PRODUCTS))
    assert rows(got) == {("GAP", 2, 0, 0, 2), ("TWICE", 2, 0, 2, 0), ("INSIDE", 3, 0, 2, 0), ("EMPTY", 2, 2, 0, 0)}


def test_reports_of_empty_tables_are_empty(spark):
    sales, products = spark.createDataFrame([], SALES), spark.createDataFrame([], PRODUCTS)
    assert reports.product_version_gaps(products).isEmpty()
    assert reports.customer_retention_by_first_month(sales).isEmpty()
    assert reports.gross_margin_by_category_year(sales, products, spark.createDataFrame([], "id string, cat string")).isEmpty()


PAIR_SALES = [
    ("1", "P-b"), ("1", "p-A "), ("1", "P-B "), ("1", "P-C"),  # P-B twice
    ("2", "P-A"), ("2", "P-B"), ("2", None), ("2", "P-D"), ("2", ""),
    ("3", "P-A"), ("3", "P-C"), ("3", "P-E"), ("3", "P-E"), ("3", ""),  # P-E on two lines of one order
    (None, "P-A"), (None, "P-D"), (None, "P-D"), (None, "P-E"),  # no order
    ("4", "P-A"), ("5", None),
]


def test_product_pairs_count_orders_not_lines(spark):
    sales = spark.createDataFrame(PAIR_SALES, "sls_ord_num string, sls_prd_key string")
    twice = {("P-A", "P-B", 2), ("P-A", "P-C", 2), ("", "P-A", 2)}
    assert rows(reports.product_pair_cooccurrence(sales)) == twice
    assert rows(reports.product_pair_cooccurrence(sales.unionByName(sales))) == twice
    assert len(rows(reports.product_pair_cooccurrence(sales, 1))) == 3 + 6 + 6 - 3
    assert rows(reports.product_pair_cooccurrence(sales.limit(0))) == set()


def test_product_pairs_shuffle_order_lines_once(spark, monkeypatch):
    sales = spark.createDataFrame(PAIR_SALES, "sls_ord_num string, sls_prd_key string")
    monkeypatch.setattr(reports, "DIMENSION_BROADCAST_BYTES", 10 * reports.PRODUCT_KEY_BYTES)  # room for ten products
    monkeypatch.setattr("strata.operators.joins.estimated_bytes", lambda df: 1 << 40)
    monkeypatch.setattr(reports, "estimated_bytes", lambda df: 1 << 40)
    pairs = reports.product_pair_cooccurrence(sales)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(order") == 1 and "SortMergeJoin" not in plan
    assert len(rows(pairs)) == 3
