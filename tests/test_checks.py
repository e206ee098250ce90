"""Every standard check on rows written by hand: what it reports and what it leaves alone. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import quality
from strata.plans import checks
from strata.plans.storage import TableStore

D = dt.date
CUSTOMER = "cst_id long, cst_key string, cst_material_status string"
PRODUCT = "prd_id long, prd_name string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
SALE = "sls_ord_num string, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, dwh_create_date timestamp_ntz"
CATEGORY = "id string, cat string, subcat string, maintance string"


def product(number, name="Pot", cost=1, line="Road", start=D(2020, 1, 1), end=None):
    return number, name, cost, line, start, end, None


def sale(order, ordered=D(2024, 1, 1), shipped=D(2024, 1, 2), due=D(2024, 1, 3), sales=6, quantity=2, price=3):
    return order, ordered, shipped, due, sales, quantity, price, None


CASES = {
    # Repeated and missing ids are reported with their number of rows, single ones aren't.
    "customer_ids": (checks.check_customer_id_duplicates, CUSTOMER, [(1, "a", None), (1, "b", None), (2, "c", None), (None, "d", None), (None, "e", None)], {(1, 2), (None, 2)}),
    "one_missing_customer_id": (checks.check_customer_id_duplicates, CUSTOMER, [(3, "a", None), (None, "d", None)], {(None, 1)}),
    "no_repeated_customer_id": (checks.check_customer_id_duplicates, CUSTOMER, [(1, "a", None), (2, "a", None)], set()),
    # Only U+0020 counts as a space.
    "customer_keys": (checks.check_customer_key_untrimmed, CUSTOMER, [(1, " K1", None), (2, "K2 ", None), (3, "K 3", None), (4, "K4\t", None), (5, None, None)], {(" K1",), ("K2 ",)}),
    "marital_status": (checks.list_marital_status_values, CUSTOMER, [(1, "a", "Single"), (2, "b", "Single"), (3, "c", None)], {("Single",), (None,)}),
    "product_ids": (checks.check_product_id_duplicates, PRODUCT, [product(1), product(1), product(2), product(None)], {(1, 2), (None, 1)}),
    "product_names": (checks.check_product_name_untrimmed, PRODUCT, [product(1, " Pot"), product(2, "Pot "), product(3, "Pot"), product(4, None)], {(" Pot",), ("Pot ",)}),
    "product_costs": (checks.check_product_cost_invalid, PRODUCT, [product(1, cost=-1), product(2, cost=None), product(3, cost=0)], {(-1,), (None,)}),
    "product_lines": (checks.list_product_line_values, PRODUCT, [product(1), product(2), product(3, line=None)], {("Road",), (None,)}),
    "product_dates": (
        checks.check_product_dates_out_of_order, PRODUCT,
        [product(1, end=D(2019, 12, 31)), product(2, end=D(2020, 1, 1)), product(3), product(4, start=None, end=D(2000, 1, 1))],
        {product(1, end=D(2019, 12, 31))[:-1]},
    ),
    # 0 is shown as NULL; eight digits between 1900 and 2050 pass, whether or not they are a date.
    "due_dates": (
        checks.check_raw_due_dates_invalid, "sls_due_dt int", [(0,), (2024011,), (20991231,), (18991231,), (-20240101,), (20240101,), (20241345,), (None,)],
        {(None,), (2024011,), (20991231,), (18991231,), (-20240101,)},
    ),
    "sales_dates": (
        checks.check_sales_dates_out_of_order, SALE,
        [sale("late", D(2024, 1, 3)), sale("after due", due=D(2023, 1, 1)), sale("same day", D(2024, 1, 2)), sale("unknown", None)],
        {sale("late", D(2024, 1, 3))[:-1], sale("after due", due=D(2023, 1, 1))[:-1]},
    ),
    "sales_amounts": (
        checks.check_sales_amounts_inconsistent, SALE,
        [sale("a"), sale("b", sales=7), sale("c", sales=7), sale("d", price=None), sale("e", sales=0, price=0), sale("f", sales=6, quantity=-2, price=-3)],
        {(7, 2, 3), (6, 2, None), (0, 2, 0), (6, -2, -3)},
    ),
    "gender": (checks.list_erp_gender_values, "gen string", [("Female",), ("Female",), (" F",), (None,)], {("Female",), (" F",), (None,)}),
    "country": (checks.list_country_values, "cntry string", [("Peru",), (None,), ("Peru",), ("Chad",)], {(None,), ("Chad",), ("Peru",)}),
    "categories": (
        checks.check_category_untrimmed, CATEGORY, [("A", " Cat", "Sub", "Yes"), ("B", "Cat", "Sub ", None), ("C", "Cat", None, " Yes"), ("D ", "Cat", "Sub", "No")],
        {("A", " Cat", "Sub", "Yes"), ("B", "Cat", "Sub ", None), ("C", "Cat", None, " Yes")},
    ),
    "maintenance": (checks.list_maintenance_values, CATEGORY, [("A", None, None, "Yes"), ("B", None, None, None), ("C", None, None, "Yes")], {("Yes",), (None,)}),
    "customer_surrogates": (checks.check_customer_surrogate_duplicates, "customer_key long", [(1,), (2,), (2,), (2,)], {(2, 3)}),
    "product_surrogates": (checks.check_product_surrogate_duplicates, "product_key long", [(1,), (2,), (3,)], set()),
    "repeated_product_surrogates": (checks.check_product_surrogate_duplicates, "product_key long", [(5,), (5,), (3,)], {(5, 2)}),
}


@pytest.mark.parametrize("case", CASES)
def test_check(spark, case):
    check, schema, rows, wanted = CASES[case]
    found = [tuple(r) for r in check(spark.createDataFrame(rows, schema)).collect()]
    assert set(found) == wanted and len(found) == len(wanted)
    assert check(spark.createDataFrame([], schema)).count() == 0


def test_birth_dates(spark):
    rows = [(D(1923, 12, 31),), (D(1923, 12, 31),), (D(1924, 1, 1),), (D(2025, 1, 2),), (D(2025, 1, 1),), (None,)]
    found = checks.check_birthdates_out_of_range(spark.createDataFrame(rows, "bdate date"), dt.datetime(2025, 1, 1))
    assert {r.bdate for r in found.collect()} == {D(1923, 12, 31), D(2025, 1, 2)} and found.count() == 2


def test_fact_orphans(spark):
    """A row is reported once, whichever key finds nothing; NULL keys, here most of them, find nothing either."""
    fact = [("both", 1, 1), ("no customer", 9, 1), ("no product", 1, 9), ("neither", 9, 9)] + [("no key", None, 1)] * 50
    found = checks.check_fact_orphans(
        spark.createDataFrame(fact, "order_number string, customer_key long, product_key long"),
        spark.createDataFrame([(1, 11), (None, 12)], "customer_key long, customer_id long"),
        spark.createDataFrame([(1, "P1")], "product_key long, product_number string"),
    ).collect()
    ids = [(r.order_number, r.customer_id, r.product_number) for r in found]
    assert sorted(ids, key=repr) == sorted(
        [("no customer", None, "P1"), ("no product", 11, None), ("neither", None, None)] + [("no key", None, "P1")] * 50, key=repr
    )


FACT = "order_number string, product_key {key}, customer_key long"


def test_only_lines_with_a_missing_key_are_joined(spark):
    fact = spark.createDataFrame([("ok", 1, 1), ("ok", 2, 2), ("gone", 1, 9), ("gone", 1, 9), ("none", None, 1)], FACT.format(key="long"))
    customers = spark.createDataFrame([(1, 11), (2, 12), (2, 12)], "customer_key long, customer_id long")
    products = spark.createDataFrame([(1, "A"), (2, "B")], "product_key long, product_number string")
    keys = [(F.col(k), d, F.col(k)) for k, d in (("customer_key", customers), ("product_key", products))]
    store, stored = TableStore(spark), {}

    def keep(name, rows):
        stored[name] = sorted(r[0] for r in rows.collect())
        return store.stored("state", name, rows)

    left = quality.with_missing_key(fact, keys, keep)
    assert sorted(r.order_number for r in left.collect()) == ["gone", "gone", "none"]
    assert stored == {"absent_keys_0": [9], "absent_keys_1": []}
    found = checks.check_fact_orphans(fact, customers, products).select("order_number", "customer_id", "product_number").collect()
    assert sorted(map(tuple, found)) == [("gone", None, "A"), ("gone", None, "A"), ("none", 11, None)]


def test_lines_without_a_customer_pair_with_every_product_version(spark):
    fact = spark.createDataFrame([("ok", "a ", 11), ("no customer", "A", 99), ("no product", "Z", 12), ("neither", None, None)], FACT.format(key="string"))
    customers = spark.createDataFrame([(1, 11), (2, 12), (3, 12)], "customer_key long, customer_id long")
    products = spark.createDataFrame([(1, "A"), (2, "a")], "product_key long, product_number string")
    found = checks.check_fact_orphans_as_written(fact, customers, products)
    pairs = found.select("order_number", "dim_customer_key", "dim_product_key").collect()
    assert set(map(tuple, pairs)) == {("no customer", None, 1), ("no customer", None, 2), ("no product", 2, None), ("no product", 3, None), ("neither", None, None)}
    assert len(pairs) == 5


def test_repeated_lines_are_sought_by_a_stored_list(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), (None, 2), (None, 2), ("b", 1)], "line string, n int")
    listed = []

    def keep(name, hashes):
        listed.extend(hashes.collect())
        return hashes

    assert set(map(tuple, quality.repeated_rows(rows, keep=keep).collect())) == {("a", 1, 2), (None, 2, 3)}
    assert len(listed) == 2
