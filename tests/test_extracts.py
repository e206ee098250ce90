"""Positional parsing of delivered lines, on lines made up for the test."""

from __future__ import annotations

import datetime as dt

from strata.sources.extracts import accepted_rows, chosen_files, delivery_manifest, parse_extract, rejected_lines, split_rejects

T = dt.datetime


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, delivered_at timestamp_ntz, line_no bigint, line string")


def test_parse_rules_and_reasons(spark):
    f1 = "erp_cust_az12/2025-01-06/chunk-00000.csv"
    f2 = "erp_cust_az12/2025-01-20/chunk-00000.csv"
    rows = [
        (f1, T(2025, 1, 6), 1, "CID;BDATE;GEN\r"),
        (f1, T(2025, 1, 6), 2, "OLD,1990-01-01,F\r"),
        (f2, T(2025, 1, 20), 1, "a,b,c"),
        (f2, T(2025, 1, 20), 2, 'NAS1,1990-02-28,"F"\r'),
        (f2, T(2025, 1, 20), 3, "NAS2,,\r"),
        (f2, T(2025, 1, 20), 4, "NAS3,2023-02-29,F"),
        (f2, T(2025, 1, 20), 5, "NAS4,01/02/1990,F"),
        (f2, T(2025, 1, 20), 6, "NAS5,1990-01-01,FFFFFFFFFFF"),
        (f2, T(2025, 1, 20), 7, "NAS6,1990-01-01"),
        (f2, T(2025, 1, 20), 8, "NAS7,1990-01-01,F,x"),
        # The same file delivered again an hour later adds nothing.
        (f2, T(2025, 1, 20, 1), 1, "a,b,c"),
        (f2, T(2025, 1, 20, 1), 2, 'NAS1,1990-02-28,"F"\r'),
    ]
    df = lines(spark, rows)
    parsed = parse_extract(df, "erp_cust_az12")
    got = sorted(tuple(r) for r in accepted_rows(parsed, "erp_cust_az12").collect())
    assert got == [("NAS1", dt.date(1990, 2, 28), '"F"'), ("NAS2", None, None)]
    reasons = {r.line_no: r.reason for r in rejected_lines(df).collect()}
    assert reasons == {4: "bad_date", 5: "bad_date", 6: "too_long", 7: "field_count", 8: "field_count"}
    good, bad = split_rejects(parsed, "erp_cust_az12")
    assert good.count() == 2 and sorted(r.line_no for r in bad.collect()) == [4, 5, 6, 7, 8]
    older = accepted_rows(parse_extract(df, "erp_cust_az12", "2025-01-06"), "erp_cust_az12").collect()
    assert [r.cid for r in older] == ["OLD"]


def test_bad_integers(spark):
    f = "crm_prd_info/2025-01-20/chunk-00000.csv"
    rows = [
        (f, T(2025, 1, 20), 1, "h"),
        (f, T(2025, 1, 20), 2, "1,K,N,-5,M,2024-01-01,"),
        (f, T(2025, 1, 20), 3, "2,K,N, 5,M,2024-01-01,"),
        (f, T(2025, 1, 20), 4, "3,K,N,99999999999,M,2024-01-01,"),
        (f, T(2025, 1, 20), 5, "x4,K,N,+5,M,2024-01-01,"),
    ]
    df = lines(spark, rows)
    assert [r.prd_cost for r in accepted_rows(parse_extract(df, "crm_prd_info"), "crm_prd_info").collect()] == [-5]
    reasons = {r.line_no: r.reason for r in rejected_lines(df).collect()}
    assert reasons == {3: "bad_integer", 4: "bad_integer", 5: "bad_integer"}


def test_manifest_flags(spark):
    a1 = "erp_loc_a101/2025-01-06/chunk-00000.csv"
    a2 = "erp_loc_a101/2025-01-20/chunk-00000.csv"
    rows = [
        (a1, T(2025, 1, 21), 1, "h"), (a1, T(2025, 1, 21), 2, "K1,US"),
        (a2, T(2025, 1, 20), 1, "h"), (a2, T(2025, 1, 20), 2, "K1,US,x"),
        (a2, T(2025, 1, 20, 1), 1, "h"), (a2, T(2025, 1, 20, 1), 2, "K1,US,x"),
    ]
    out = {(r.file_name, r.delivered_at): r for r in delivery_manifest(lines(spark, rows)).collect()}
    late = out[(a1, T(2025, 1, 21))]
    assert late.arrived_late and not late.is_repeat and late.data_lines == 1 and late.rejected_lines == 0
    again = out[(a2, T(2025, 1, 20, 1))]
    assert again.is_repeat and not again.arrived_late and again.rejected_lines == 1


def test_delivery_dates_are_read_from_files_not_from_every_line(spark):
    # Made-up lines of two deliveries.
    names = ["erp_loc_a101/2025-01-06/a.csv", "erp_loc_a101/2025-01-20/a.csv", "erp_loc_a101/2025-01-20/b.csv"]
    rows = [(name, dt.datetime(2025, 1, 21), n, "KC-1,Freedonia") for name in names for n in (1, 2)]
    files = chosen_files(lines(spark, rows), ["erp_loc_a101"], dt.date(2025, 1, 20))
    assert sorted(r.file_name for r in files.collect()) == names[1:]
    before_grouping = files._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[-1]
    assert "2025-01-20" not in before_grouping and "Filter" not in before_grouping
