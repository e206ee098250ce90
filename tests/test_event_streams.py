"""Streams of events and deliveries against plain versions, in several batches and with restarts; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from strata.plans.storage import TableStore
from strata.streaming import events, restatements
from strata.streaming.sources import LINES_SCHEMA, stream_table

START = dt.datetime(2024, 3, 1)
MINUTE = dt.timedelta(minutes=1)


def some_events(count):
    """Events of few users, some at the same moment, some exactly 30 minutes or 24 hours apart, some repeated."""
    draw = random.Random(3)
    kinds = ["purchase", "click", "view", "Click", None]
    made = [
        (draw.randint(1, count), START + draw.choice([10, 30]) * MINUTE * draw.randint(0, 300), draw.randint(1, 4), draw.choice(kinds), draw.choice([1.5, None]), None)
        for _ in range(count)
    ]
    edge = [(1, START - dt.timedelta(days=1), 9, "click", None, None), (2, START, 9, "purchase", 1.0, "x"), (3, dt.datetime(1960, 1, 1), 9, "view", None, None)]
    return made + made[:10] + edge + [(5, None, 1, "click", None, None), (5, START, None, "click", None, None)]


def plain_visits(rows):
    found = {}
    for _, ts, user, kind, *_ in sorted({r for r in rows if r[1] and r[2]}, key=lambda r: r[1]):
        mine = found.setdefault(user, [])
        if not mine or ts - mine[-1][1] > 30 * MINUTE:
            mine.append([ts, ts, 0, 0])
        mine[-1][1] = ts
        mine[-1][2] += 1
        mine[-1][3] += kind == "purchase"
    return sorted((user, *visit) for user, visits in found.items() for visit in visits)


def plain_purchases(rows):
    rows = {r for r in rows if r[1] and r[2]}
    found = []
    for number, ts, user, kind, value, _ in rows:
        if kind == "purchase":
            clicks = [(r[1], r[0]) for r in rows if r[3] == "click" and r[2] == user and ts - dt.timedelta(hours=24) <= r[1] <= ts]
            at, click = max(clicks, default=(None, None))
            found.append((number, user, ts, value, click, at))
    return sorted(found, key=str)


def deliver(spark, rows, folder, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("lateness", [None, dt.timedelta(days=40_000), dt.timedelta(hours=2)])
def test_visits_and_clicks_don_t_depend_on_batches(spark, tmp_path, lateness):
    rows = some_events(300)
    if lateness is None or lateness.days:
        random.Random(1).shuffle(rows)
    else:
        rows.sort(key=lambda r: r[1] or START)  # in order, so nothing comes too late
    if lateness:
        rows = [r for r in rows if not r[1] or r[1].year > 1970]
    by_visit, by_click = TableStore(spark, f"{tmp_path}/visits"), TableStore(spark, f"{tmp_path}/clicks")
    folder = f"{tmp_path}/in"
    for part in range(3):  # every part restarts the streams
        deliver(spark, rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3], folder, events.EVENTS_SCHEMA, "events")
        read = [stream_table(spark, folder, "events", events.EVENTS_SCHEMA) for _ in range(3)]
        events.start_visits(by_visit, read[0], lateness=lateness).awaitTermination()
        events.start_purchases_with_last_click(by_click, read[1], read[2], lateness=lateness).awaitTermination()
    assert sorted(tuple(r) for r in events.visits(by_visit).collect()) == plain_visits(rows)
    assert sorted((tuple(r) for r in events.purchases_with_last_click(by_click).collect()), key=str) == plain_purchases(rows)
    if lateness == dt.timedelta(hours=2):
        kept = spark.read.parquet(f"{tmp_path}/clicks/state/{events.CLICKS}/batches")
        last = kept.agg({"batch_id": "max"}).first()[0]
        assert kept.where(f"batch_id = {last}").count() < sum(r[3] == "click" for r in rows)
        assert spark.read.parquet(f"{tmp_path}/visits/state/{events.VISITS}/batches").where("settled = 'true'").count() > 0


def test_late_files_restate_their_own_delivery_and_the_next(spark, tmp_path):
    def file(day, chunk, orders, hour=1):
        lines = ["header"] + [f"SO1,P,1,{date},{date},{date},{amount},1,{amount}" for date, amount in orders] + ["bad line"]
        return [(f"crm_sales_details/{day}/chunk-{chunk}.csv", START + hour * 60 * MINUTE, n, line) for n, line in enumerate(lines, 1)]

    store, folder = TableStore(spark, f"{tmp_path}/store"), f"{tmp_path}/in"
    arriving = [
        file("2025-01-20", 1, [(20240105, 10), (20240106, 5), (0, 7)]),
        file("2025-01-06", 1, [(20240105, 4), (20240205, 6)]),
        file("2025-01-20", 1, [(20240105, 10), (20240106, 5), (0, 7)], hour=2) + file("2025-01-06", 2, [(20240107, 1)]),
    ]
    for rows in arriving:
        deliver(spark, rows, folder, LINES_SCHEMA, "extract_lines")
        restatements.start_sales_restatements(store, folder).awaitTermination()
    first, second, january, february = dt.date(2025, 1, 6), dt.date(2025, 1, 20), dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert {tuple(r) for r in restatements.sales_restatements(store).collect()} == {
        (first, january, 2, 5, None, None),
        (first, february, 1, 6, None, None),
        (second, january, 2, 15, 0, 10),
        (second, february, 0, 0, -1, -6),
        (second, None, 1, 7, 1, 7),
    }
