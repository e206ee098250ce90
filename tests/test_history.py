"""Customer history over deliveries, and loads that remove what they replace. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from strata.plans.history import build_customer_history
from strata.plans.storage import TableStore
from strata.plans.warehouse import refresh_by_delivery

DAYS = ("2025-01-06", "2025-01-13", "2025-01-20", "2025-01-27")


def lines(spark, files):
    """Delivered lines of files given as (extract, day, chunk) -> data lines; each gets a header."""
    rows = [
        (f"{extract}/{day}/{chunk}.csv", dt.datetime(2025, 2, 1), number, line)
        for (extract, day, chunk), body in files.items()
        for number, line in enumerate(["header", *body], 1)
    ]
    return spark.createDataFrame(rows, "file_name string, delivered_at timestamp_ntz, line_no bigint, line string")


def found(df):
    return sorted((r.customer_id, r.first_name, r.country, str(r.valid_from), str(r.valid_to)) for r in df.collect())


def test_versions_follow_what_each_delivery_holds(spark):
    def ann(first="Ann"):
        return f"1,K1,{first},Lee,S,F,2020-01-01"

    bob = "2,K2,Bob,Lee,S,M,2020-01-01"
    files = {
        ("crm_cust_info", DAYS[0], "a"): [ann(), bob, ",K9,No,Id,S,F,2020-01-01"],
        ("erp_loc_a101", DAYS[0], "a"): ["K-1,Peru", "K-2,Peru"],
        ("crm_cust_info", DAYS[1], "a"): [ann()],  # Bob is missing
        ("crm_cust_info", DAYS[2], "a"): [ann("Anna"), bob, "2,K2,Al,Lee,S,M,2020-01-01"],  # tied records: the smaller one
        ("crm_cust_info", DAYS[3], "a"): [ann("Anna"), bob],
        ("erp_loc_a101", DAYS[3], "a"): ["K-1,Chad", "K-2,Peru", "K-1,Cuba"],  # a repeated id: the smaller one
    }
    wanted = [
        (1, "Ann", "Peru", DAYS[0], "2025-01-19"), (1, "Anna", "Chad", DAYS[3], "None"), (1, "Anna", "Peru", DAYS[2], "2025-01-26"),
        (2, "Al", "Peru", DAYS[2], "2025-01-26"), (2, "Bob", "Peru", DAYS[0], "2025-01-12"), (2, "Bob", "Peru", DAYS[3], "None"),
    ]
    assert found(build_customer_history(TableStore(spark, tempfile.mkdtemp(prefix="strata-test-")), lines(spark, files))) == wanted

    store, so_far = TableStore(spark, tempfile.mkdtemp(prefix="strata-test-")), {}
    late = ("erp_loc_a101", DAYS[0], "a")
    for name in [*(n for n in files if n != late), late]:  # file by file, the first locations last
        so_far[name] = files[name]
        history = build_customer_history(store, lines(spark, so_far))
    assert found(history) == wanted
    before = history.inputFiles()
    assert build_customer_history(store, lines(spark, files)).inputFiles() == before
    assert build_customer_history(TableStore(spark, tempfile.mkdtemp(prefix="strata-test-")), lines(spark, {})).count() == 0


def test_only_current_tables_stay_on_disk(spark):
    def delivery(day, order, products):
        return {
            ("crm_cust_info", day, "a"): ["1,K1,Ann,Lee,S,F,2020-01-01"],
            ("crm_sales_details", day, "a"): [f"{order},POT,1,20240105,20240106,20240107,20,2,10"] * 2,
            **({("crm_prd_info", day, "a"): ["5,AB-CD-POT,Pot,3,M,2020-01-01,"]} if products else {}),
        }

    delivered = lines(spark, delivery(DAYS[0], "S1", True) | delivery(DAYS[1], "S2", False))
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-test-"))
    rows = {(r.layer, r.table_name): (r.rows, r.stored_rows) for r in refresh_by_delivery(store, delivered, remove_replaced=True).collect()}
    assert len(rows) == 15 and all(named == stored for named, stored in rows.values())
    assert rows["star", "fact_sales"] == (2, 2) and rows["raw", "crm_prd_info"] == (1, 1)
    assert {r.order_number for r in store.read("star", "fact_sales").collect()} == {"S2"}
    assert store.read_appended("audit", "load_audit_log").count() > 0
