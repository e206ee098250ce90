"""Visits, and purchases with the click before them, from users' events as they stream in.

Both keep what later events may still change in batch tables and settle the
rest once the allowed lateness has passed. Without such a limit every event
counts, however late, and nothing is forgotten. Events equal in every column
count once; Spark's own state remembers them for as long.

A user may cause a large share of all events. So events are first reduced or
split by spans of time; no user's events are gathered as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.storage import TableStore
from strata.streaming.batches import batch_path, read_batches, write_batch
from strata.streaming.sources import stream_table

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)
SILENCE = dt.timedelta(minutes=30)
CLICK_COUNTS_FOR = dt.timedelta(hours=24)
VISITS, PURCHASES, CLICKS = "visits", "purchases_with_clicks", "recent_clicks"
VISITS_SCHEMA = "user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, events bigint, purchases bigint"
PURCHASES_SCHEMA = (
    "purchase_id bigint, user_id bigint, purchased_at timestamp_ntz, value double, click_id bigint, clicked_at timestamp_ntz"
)
CLICKS_SCHEMA = "user_id bigint, clicked_at timestamp_ntz, click_id bigint"


def _span(ts: str, length: dt.timedelta) -> Column:
    """Number of the span of time, ``length`` long, that a time falls into."""
    seconds = F.expr(f"CAST(CAST({ts} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS INTERVAL SECOND) AS DECIMAL(20, 6))")
    return F.floor(seconds / F.lit(length.total_seconds()).cast("decimal(20,6)"))


def distinct_events(events: DataFrame, lateness: dt.timedelta | None) -> DataFrame:
    """A stream of events that name a user and a time, repeated rows once."""
    events = events.where("user_id IS NOT NULL AND ts IS NOT NULL")
    if lateness is None:
        return events.dropDuplicates()
    # Watermarks need a time with a zone; the events' own times stay as they are.
    seen = events.withColumn("seen_at", F.col("ts").cast("timestamp"))
    return seen.withWatermark("seen_at", f"{int(lateness.total_seconds())} seconds").dropDuplicates().drop("seen_at")


def _open_rows(store: TableStore, table: str, schema: str, batch_id: int) -> DataFrame:
    """Rows that the batch before left open."""
    rows = read_batches(store, batch_path(store, "state", table), f"{schema}, settled boolean")
    return rows.where((F.col("batch_id") == batch_id - 1) & ~F.col("settled")).drop("batch_id", "settled")


def _all_rows(store: TableStore, table: str, schema: str) -> DataFrame:
    """Rows settled by any batch, and those that the last one left open."""
    rows = read_batches(store, batch_path(store, "state", table), f"{schema}, settled boolean")
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("settled") | (F.col("batch_id") == F.lit(last))).drop("batch_id", "settled")


def _write_rows(store: TableStore, table: str, rows: DataFrame, settled: Column, batch_id: int) -> None:
    write_batch(rows.withColumn("settled", settled), batch_path(store, "state", table), batch_id, ("settled",))


def _latest(rows: DataFrame, column: str) -> dt.datetime | None:
    return rows.agg(F.max(column)).first()[0]


# ---- visits -------------------------------------------------------------------------

def joined_visits(visits: DataFrame, silence: dt.timedelta) -> DataFrame:
    """Join a user's visits where at most ``silence`` lies between them."""
    in_order = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    before = F.max("visit_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("visit_start") > before + F.lit(silence), F.lit(True))
    numbered = visits.withColumn("begins", begins.cast("int")).withColumn(
        "visit", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("user_id", "visit").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    ).drop("visit")


def add_to_visits(store: TableStore, events: DataFrame, batch_id: int, silence: dt.timedelta, lateness: dt.timedelta | None) -> None:
    """Extend, join and begin visits by one batch of distinct events (idempotent per batch id)."""
    still_open = _open_rows(store, VISITS, VISITS_SCHEMA, batch_id)
    latest = _latest(still_open, "visit_end")
    if latest and lateness is not None:
        events = events.where(F.col("ts") >= F.lit(latest - lateness))
    # Events within one span as long as the silence always share a visit, so a user has at most one row per span.
    pieces = events.groupBy("user_id", _span("ts", silence).alias("span")).agg(
        F.min("ts").alias("visit_start"),
        F.max("ts").alias("visit_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    ).drop("span")
    visits = joined_visits(still_open.unionByName(pieces), silence)
    settled = F.lit(False)
    newest = max(filter(None, (latest, _latest(events, "ts"))), default=None)
    if newest and lateness is not None:
        settled = F.col("visit_end") < F.lit(newest - lateness - silence)
    _write_rows(store, VISITS, visits, settled, batch_id)


def start_visits(
    store: TableStore,
    events: DataFrame,
    silence: dt.timedelta = SILENCE,
    lateness: dt.timedelta | None = None,
):
    """Start grouping a stream of events into visits that end after ``silence``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_to_visits(store, batch, batch_id, silence, lateness)

    return (
        distinct_events(events, lateness).writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{store.root}/state/checkpoints/visits")
        .trigger(availableNow=True)
        .start()
    )


def visits(store: TableStore) -> DataFrame:
    """All visits so far, open ones included."""
    return _all_rows(store, VISITS, VISITS_SCHEMA)


# ---- purchases with the click before them ---------------------------------------------

def with_last_click(purchases: DataFrame, clicks: DataFrame, within: dt.timedelta) -> DataFrame:
    """Each purchase with its user's latest click up to it, at most ``within`` before; of clicks at once, the greatest id.

    A click that counts lies in the purchase's own span of that length or in the
    one before. Within a span clicks are carried forward in order of time; of the
    span before, only its last click matters.
    """
    clicks = clicks.groupBy("user_id", "clicked_at").agg(F.max("click_id").alias("click_id"))
    click = F.struct("clicked_at", "click_id").alias("click")
    clicks = clicks.select("user_id", F.col("clicked_at").alias("at"), click, _span("clicked_at", within).alias("span"))
    bought = purchases.select("user_id", F.col("purchased_at").alias("at"), _span("purchased_at", within).alias("span"), F.struct("purchase_id", "value").alias("purchase"))
    # Clicks come before purchases of the same moment.
    in_span = Window.partitionBy("user_id", "span").orderBy("at", F.col("purchase").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = clicks.unionByName(bought, allowMissingColumns=True).select("*", F.last("click", ignorenulls=True).over(in_span).alias("own"))
    span_before = clicks.groupBy("user_id", (F.col("span") + 1).alias("span")).agg(F.max("click").alias("earlier"))
    found = placed.where("purchase IS NOT NULL").join(span_before, ["user_id", "span"], "left").withColumn("found", F.coalesce("own", "earlier"))
    counts = F.col("found.clicked_at") >= F.col("at") - F.lit(within)
    return found.select(
        "purchase.purchase_id",
        "user_id",
        F.col("at").alias("purchased_at"),
        "purchase.value",
        F.when(counts, F.col("found.click_id")).alias("click_id"),
        F.when(counts, F.col("found.clicked_at")).alias("clicked_at"),
    )


def add_purchases_and_clicks(store: TableStore, events: DataFrame, batch_id: int, within: dt.timedelta, lateness: dt.timedelta | None) -> None:
    """Match one batch of distinct purchases and clicks with those that wait (idempotent per batch id)."""
    waiting = _open_rows(store, PURCHASES, PURCHASES_SCHEMA, batch_id)
    recent = _open_rows(store, CLICKS, CLICKS_SCHEMA, batch_id)

    def too_late_before(purchases: DataFrame, clicks: DataFrame) -> dt.datetime | None:
        """Events before this time come too late; the stream that lags behind decides."""
        ends = _latest(purchases, "purchased_at"), _latest(clicks, "clicked_at")
        return min(ends) - lateness if lateness is not None and all(ends) else None

    if limit := too_late_before(waiting, recent):
        events = events.where(F.col("ts") >= F.lit(limit))
    bought = events.where("event_type = 'purchase'").select(
        F.col("event_id").alias("purchase_id"), "user_id", F.col("ts").alias("purchased_at"), "value"
    )
    clicked = events.where("event_type = 'click'").select("user_id", F.col("ts").alias("clicked_at"), F.col("event_id").alias("click_id"))
    purchases = waiting.select(*bought.columns).unionByName(bought)
    clicks = recent.unionByName(clicked)
    limit = too_late_before(purchases, clicks)
    settled = F.lit(False) if limit is None else F.col("purchased_at") < F.lit(limit)
    _write_rows(store, PURCHASES, with_last_click(purchases, clicks, within), settled, batch_id)
    # Clicks too old for any purchase still to come are forgotten.
    kept = clicks if limit is None else clicks.where(F.col("clicked_at") >= F.lit(limit - within))
    _write_rows(store, CLICKS, kept, F.lit(False), batch_id)


def start_purchases_with_last_click(
    store: TableStore,
    purchases: DataFrame,
    clicks: DataFrame,
    within: dt.timedelta = CLICK_COUNTS_FOR,
    lateness: dt.timedelta | None = None,
):
    """Start attaching clicks to purchases, each of them a stream of events of its own."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_purchases_and_clicks(store, batch, batch_id, within, lateness)

    both = distinct_events(purchases.where("event_type = 'purchase'"), lateness).unionByName(
        distinct_events(clicks.where("event_type = 'click'"), lateness)
    )
    return (
        both.writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{store.root}/state/checkpoints/purchases_with_clicks")
        .trigger(availableNow=True)
        .start()
    )


def purchases_with_last_click(store: TableStore) -> DataFrame:
    """All purchases so far, also those that a late click may still change."""
    return _all_rows(store, PURCHASES, PURCHASES_SCHEMA)


# ---- jobs over a folder's events ------------------------------------------------------

def stream_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of all users in a folder's streamed events."""
    store = TableStore(spark)
    start_visits(store, stream_table(spark, tables_dir, "events", EVENTS_SCHEMA)).awaitTermination()
    return visits(store)


def stream_purchases_with_last_click_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases of a folder's events with the click before them, both read as streams."""
    store = TableStore(spark)
    purchases, clicks = (stream_table(spark, tables_dir, "events", EVENTS_SCHEMA) for _ in range(2))
    start_purchases_with_last_click(store, purchases, clicks).awaitTermination()
    return purchases_with_last_click(store)
