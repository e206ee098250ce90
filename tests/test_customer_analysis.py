"""Waits, joint shipments, price repair, alike customers and shared months against plain versions; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from strata.plans import duplicate_customers, order_timing, shared_customers
from strata.plans.storage import TableStore

DAY = dt.date(2024, 1, 1)
SALES = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
    "sls_sales int, sls_quantity int, sls_price int"
)


def after(days):
    return None if days is None else DAY + dt.timedelta(days=days)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_open_waits_count_until_the_latest_order(spark):
    orders = [(1, 0), (1, 0), (1, 3), (2, 0), (2, 10), (3, 8), (None, 20), (4, None)]
    sales = spark.createDataFrame([("o", "p", c, after(d), None, 1, 1, 1) for c, d in orders], SALES)
    # Waits: 3 and 10 days ended; 7, 0 and 2 days still open.
    assert rows(order_timing.time_to_next_order(sales)) == [(10, 1, 1, 0.0), (3, 3, 1, 1 - 1 / 3)]
    assert rows(order_timing.time_to_next_order(sales.limit(0))) == []


def test_orders_that_share_a_day_ship_together(spark):
    spans = [("a", 1, 0, 3), ("b", 1, 3, 5), ("c", 1, 4, 4), ("c", 1, 4, 4), ("a", 2, 0, 9), ("d", 1, 6, 2), ("e", 1, None, 4)]
    sales = spark.createDataFrame([(o, "p", c, after(a), after(b), 1, 1, 1) for o, c, a, b in spans], SALES)
    got = {(r["sls_ord_num"], r["sls_cust_id"]): r["waiting_together"] for r in order_timing.orders_to_ship_together(sales).collect()}
    assert got == {("a", 1): 1, ("b", 1): 2, ("c", 1): 1, ("a", 2): 0}


def alike(a, b):
    """At most one character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def groups_of_alike(people):
    """Groups by comparing every two customers; ``people`` maps ids to (names, birth dates)."""
    group = {i: i for i in people}
    for a, b in combinations(people, 2):
        (names_a, births_a), (names_b, births_b) = people[a], people[b]
        if any(alike(x, y) for x in names_a for y in names_b) and (not births_a or not births_b or births_a & births_b):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    members = list(group.values())
    return sorted((i, g, members.count(g)) for i, g in group.items() if members.count(g) > 1)


def test_alike_customers_equal_all_pairs(spark):
    draw = random.Random(7)
    customers, births, people = [], [], {}
    for number in range(250):
        names = {f"{''.join(draw.choices('aé𝒳', k=draw.randint(1, 4)))} {''.join(draw.choices('bc', k=draw.randint(2, 5)))}" for _ in range(draw.choice([1, 1, 2]))}
        days = {after(draw.randint(0, 25)) for _ in range(draw.choice([0, 1, 1, 1, 2]))}
        people[number] = (names, days)
        customers += [(number, f"K{number}", *name.split(" ")) for name in names] * draw.choice([1, 2])
        births += [(f"k{number} ", day) for day in days]
    customers += [(900, "K900", "  A  ", "BB"), (901, None, "a", "\tbb "), (902, "K902", " ", "bb"), (None, "K1", "a", "bb")]
    people |= {900: ({"a bb"}, set()), 901: ({"a bb"}, set())}
    for chosen in (people, {i: p for i, p in people.items() if i % 9 == 0}):
        raw = spark.createDataFrame([c for c in customers if c[0] in chosen or c[0] in (None, 902)], "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string")
        known = spark.createDataFrame([*births, (None, DAY), ("K900", None)], "cid string, bdate date")
        got = duplicate_customers.find_duplicate_customers(TableStore(spark), raw, known)
        assert sorted(tuple(r) for r in got.collect()) == groups_of_alike(chosen)


def test_name_patterns_are_shuffled_once(spark):
    first = spark.createDataFrame([("ann b", DAY, 1), ("ann b", None, 2), ("anna b", after(1), 3)], "name string, bdate date, first bigint")
    links = duplicate_customers.pattern_links(first)
    assert links._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert set(rows(links)) >= {(1, 2), (3, 2), (1, 1)}


def test_monthly_sketches_grow_by_new_lines_only(spark):
    store = TableStore(spark)
    bought = {0: range(0, 30_000), 40: range(20_000, 60_000), 70: range(59_999, 60_010)}

    def lines(day, ids):
        return spark.range(ids.start, ids.stop).selectExpr("id AS sls_cust_id", f"DATE'{after(day)}' AS sls_order_dt")

    shared_customers.add_order_lines(store, lines(0, range(0, 20_000)).union(lines(40, bought[40])))
    shared_customers.add_order_lines(store, lines(0, range(10_000, 30_000)))  # partly added before
    months = shared_customers.add_order_lines(store, lines(70, bought[70]))
    got = {(r[0], r[1]): r[2] for r in shared_customers.customers_shared_by_months(months).collect()}
    assert len(got) == 3
    for a, b in combinations(bought, 2):
        exact, either = len(set(bought[a]) & set(bought[b])), len(set(bought[a]) | set(bought[b]))
        assert abs(got[after(a).replace(day=1), after(b).replace(day=1)] - exact) <= max(1, 0.05 * either)
