"""Loading the warehouse: raw, cleansed and star layers, checks and the audit log.

Every table refresh goes through :class:`TableStore`, so a table always
holds either its previous or its complete new contents. Every load appends
one audit row (run id, layer, table, start, seconds, rows, rejects, status,
error); a failure is recorded before it is raised.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.plans.checks import run_quality_suite
from strata.plans.cleansed import CLEANERS, CLEANSED_TABLES
from strata.plans.layers import Layers
from strata.plans.star import MODES, STAR_TABLES, build_star
from strata.plans.storage import TableStore
from strata.sources.extracts import chosen_files, delivered_files, parse_all, typed_rows
from strata.sources.files import land_extract_files
from strata.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from strata.plans.extracts import read_lines
from strata.sources.tables import read_raw_tables

AUDIT_SCHEMA = (
    "run_id string, layer string, table_name string, started_at timestamp_ntz, seconds double, "
    "rows bigint, rejected bigint, status string, error string"
)
DEFAULT_MAX_ERRORS = 10  # rejected lines a raw load tolerates, as the source loader did


class LoadFailed(RuntimeError):
    """A table load failed; its previous contents were kept."""


class Audit:
    """Collects audit rows of one run and appends them to the audit table.

    Rows are appended in batches by :meth:`flush`; a failed load flushes at
    once, so its row is stored before the error propagates.
    """

    def __init__(self, store: TableStore, run_id: str | None = None) -> None:
        self.store = store
        self.run_id = run_id or uuid.uuid4().hex
        self._pending: list[tuple] = []

    def record(self, layer, table, started_at, seconds, rows, rejected, status, error=None) -> None:
        row = (self.run_id, layer, table, started_at, float(seconds), int(rows), int(rejected), status, error)
        self._pending.append(row)
        if status == "failed" and error is not None and "error limit" not in error:
            self.flush()

    def flush(self) -> None:
        if self._pending:
            df = self.store.spark.createDataFrame(self._pending, AUDIT_SCHEMA)
            self.store.append("audit", "load_audit_log", df)
            self._pending = []

    def timed(self, layer: str, table: str, load: Callable[[], tuple[int, int, str]]) -> tuple[int, int, str]:
        """Run ``load`` (returning rows, rejected, status) and record it; on error record and raise."""
        started = dt.datetime.now()
        clock = time.monotonic()
        try:
            rows, rejected, status = load()
        except Exception as exc:
            self.record(layer, table, started, time.monotonic() - clock, 0, 0, "failed", str(exc))
            raise
        error = None if status == "loaded" else f"{rejected} rejected lines exceed the error limit"
        kept = rows if status == "loaded" else 0
        self.record(layer, table, started, time.monotonic() - clock, kept, rejected, status, error)
        return rows, rejected, status


# ---- raw layer -------------------------------------------------------------------

RAW_SUMMARY_SCHEMA = (
    "extract string, delivery_date date, files bigint, data_lines bigint, rows_rejected bigint, "
    "rows_loaded bigint, status string"
)


def load_raw_layer(
    store: TableStore,
    lines: DataFrame,
    delivery_date: object | None = None,
    max_errors: float = DEFAULT_MAX_ERRORS,
    audit: Audit | None = None,
    max_error_share: float = 0.0,
) -> DataFrame:
    """Load the chosen delivery of every extract into its raw table.

    Rejected lines go to ``quality.extract_rejects`` with file and line
    number; every line is parsed once, into ``raw.parsed_lines``. An extract with more than ``max_errors`` rejected lines, and more
    than ``max_error_share`` of its lines, is not loaded: its raw table keeps
    its previous contents and the summary says ``failed``. Returns one
    summary row per extract.
    """
    store.ensure_layers()
    for name in RAW_TABLES:
        store.create_if_missing("raw", name, RAW_SCHEMAS[name])
    audit = audit or Audit(store)
    store.replace("raw", "parsed_lines", parse_all(lines, delivery_date), partition_by=["extract"])
    parsed = store.read("raw", "parsed_lines")
    try:
        store.replace(
            "quality",
            "extract_rejects",
            parsed.filter(F.col("reason").isNotNull()).select("extract", "file_name", "line_no", "line", "reason"),
        )
        stats = {
            r["extract"]: r
            for r in parsed.groupBy("extract")
            .agg(
                F.count(F.lit(1)).alias("data_lines"),
                F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            )
            .collect()
        }
        # From the files, not their lines: a file may hold a header only.
        files = chosen_files(lines, list(RAW_TABLES), delivery_date).groupBy("extract")
        delivered = {
            r["extract"]: r
            for r in files.agg(F.max("delivery_date").alias("delivery_date"), F.count(F.lit(1)).alias("files")).collect()
        }
        summary = []
        for extract in RAW_TABLES:
            info, counted = delivered.get(extract), stats.get(extract)
            data_lines = int(counted["data_lines"]) if counted else 0
            rejected = int(counted["rejected"]) if counted else 0
            limit = max(max_errors, max_error_share * data_lines)

            def load(extract=extract, rejected=rejected, info=info, limit=limit):
                if info is None:
                    raise LoadFailed(f"no delivery of {extract} was found")
                if rejected > limit:
                    return 0, rejected, "failed"
                return store.replace("raw", extract, typed_rows(parsed, extract)), rejected, "loaded"

            try:
                rows, _, status = audit.timed("raw", extract, load)
            except LoadFailed:
                rows, status = 0, "failed"
            summary.append(
                (
                    extract,
                    info["delivery_date"] if info else None,
                    int(info["files"]) if info else 0,
                    data_lines,
                    rejected,
                    rows,
                    status,
                )
            )
    finally:
        audit.flush()
    return store.spark.createDataFrame(summary, RAW_SUMMARY_SCHEMA)


# ---- cleansed layer --------------------------------------------------------------

CLEANSED_SUMMARY_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, status string"


def load_cleansed_layer(
    store: TableStore,
    raw: dict[str, DataFrame] | None = None,
    load_time: dt.datetime | None = None,
    audit: Audit | None = None,
) -> DataFrame:
    """Refresh the six cleansed tables from the raw tables, with one load time.

    ``raw`` defaults to the raw tables of ``store``. Each cleansed table is
    replaced whole; a failure is recorded and raised, and the tables not yet
    replaced keep their previous contents.
    """
    store.ensure_layers()
    audit = audit or Audit(store)
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    raw = raw or {name: store.read("raw", name) for name in RAW_TABLES}
    summary = []
    for name in CLEANSED_TABLES:
        rows_read = raw[name].count()

        def load(name=name):
            return store.replace("cleansed", name, CLEANERS[name](raw[name], load_time)), 0, "loaded"

        rows, _, status = audit.timed("cleansed", name, load)
        summary.append((name, rows_read, rows, status))
    audit.flush()
    return store.spark.createDataFrame(summary, CLEANSED_SUMMARY_SCHEMA)


# ---- star schema -----------------------------------------------------------------

STAR_SUMMARY_SCHEMA = "table_name string, rows bigint"


def publish_star_schema(store: TableStore, mode: str = "repaired", audit: Audit | None = None) -> DataFrame:
    """Publish ``dim_customers``, ``dim_products`` and ``fact_sales`` from the cleansed tables.

    The fact is built from the dimensions as written, so its surrogate keys
    refer to their rows. Their names are pointed at the new tables after the
    last one is written; if one fails, all keep the previous contents.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    audit = audit or Audit(store)
    cleansed = {name: store.read("cleansed", name) for name in CLEANSED_TABLES}
    summary = []

    def keep(table: str, rows: DataFrame) -> DataFrame:
        count, _, _ = audit.timed("star", table, lambda: (store.replace("star", table, rows), 0, "loaded"))
        summary.append((table, count))
        return store.read("star", table)

    with store.together("star"):
        keep("fact_sales", build_star(cleansed, mode, keep)["fact_sales"])
    audit.flush()
    store.publish("star", STAR_TABLES)
    return store.spark.createDataFrame(summary, STAR_SUMMARY_SCHEMA)


def create_tables(store: TableStore) -> None:
    """Create the layer folders and every missing raw, cleansed and star table, empty.

    Cleansed and star layouts come from the plans themselves, built over
    empty raw tables, so they cannot drift from what the loads write.
    """
    for table, df in build_star(_create_inputs(store)).items():
        store.create_if_missing("star", table, df.schema)


def _create_inputs(store: TableStore) -> dict[str, DataFrame]:
    """Create missing raw and cleansed tables, empty; return the plans of empty cleansed ones."""
    store.ensure_layers()
    spark = store.spark
    empty_raw = {name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in RAW_TABLES}
    for name in RAW_TABLES:
        store.create_if_missing("raw", name, RAW_SCHEMAS[name])
    cleansed = {name: CLEANERS[name](empty_raw[name], dt.datetime(2000, 1, 1)) for name in CLEANSED_TABLES}
    for name in CLEANSED_TABLES:
        store.create_if_missing("cleansed", name, cleansed[name].schema)
    return cleansed


def reset_warehouse(store: TableStore, drop_contents: bool = False) -> DataFrame:
    """Drop the raw, cleansed and star layers and create their raw and cleansed tables anew, empty.

    Only with ``drop_contents``; without it, existing tables keep their rows.
    The star tables are gone until they are published again. Returns
    ``layer, table_name, rows_before, rows_after`` per raw and cleansed table.
    """
    layers = [("raw", RAW_TABLES), ("cleansed", CLEANSED_TABLES)]
    before = table_rows(store, layers).withColumnRenamed("rows", "rows_before")
    if drop_contents:
        for layer in ("star", "cleansed", "raw"):
            store.forget(layer)
    with store.together("raw"), store.together("cleansed"):
        _create_inputs(store)
    return before.join(table_rows(store, layers).withColumnRenamed("rows", "rows_after"), ["layer", "table_name"])


def sales_mart(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The fact with the attributes of the customer and product that its keys refer to; NULL without a key."""
    c = customers.select("customer_key", "customer_id", "country", "marital_status", "gender", "birthdate")
    p = products.select(
        "product_key", "product_id", "product_number", "product_name", "product_line", "product_category", "product_subcategory"
    )
    joined = fact.join(broadcast_if_small(p), "product_key", "left").join(broadcast_if_small(c), "customer_key", "left")
    return joined.select(*[n for n in fact.columns if n not in ("product_key", "customer_key")], *c.columns[1:], *p.columns[1:])


def publish_sales_mart(store: TableStore) -> None:
    """Publish the star tables and the wide table ``sales_mart`` from the cleansed tables, once all four are written."""
    star = ("fact_sales", "dim_customers", "dim_products")
    with store.together("star"):
        built = build_star({n: store.read("cleansed", n) for n in CLEANSED_TABLES}, "repaired", partial(store.stored, "star"))
        store.replace("star", "fact_sales", built["fact_sales"])
        store.replace("star", "sales_mart", sales_mart(*[store.read("star", t) for t in star]))
    store.publish("star", (*star, "sales_mart"))


def run_stored_checks(
    store: TableStore,
    mode: str = "repaired",
    as_of: dt.datetime | None = None,
    raw: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run the quality suite on the stored tables and keep what each check returns."""
    layers = Layers(
        store.spark,
        raw=raw or {n: store.read("raw", n) for n in RAW_TABLES},
        cleansed={n: store.read("cleansed", n) for n in CLEANSED_TABLES},
        star={t: store.read("star", t) for t in STAR_TABLES},
        star_mode=mode,
    )
    summary = run_quality_suite(layers, lambda name, rows: store.replace("quality", name, rows), mode, as_of)
    return store.stored("quality", "check_summary", summary)


# ---- whole runs --------------------------------------------------------------------

RUN_SCHEMA = "layer string, table_name string, rows bigint"


def table_rows(
    store: TableStore, layers: list[tuple[str, tuple[str, ...]]], written: Mapping[tuple[str, str], int] | None = None
) -> DataFrame:
    """Rows per table, 0 if it doesn't exist; those in ``written`` were counted by the load and aren't read again."""
    rows = []
    for layer, tables in layers:
        for t in tables:
            if written and (layer, t) in written:
                rows.append((layer, t, written[layer, t]))
            else:
                rows.append((layer, t, store.read(layer, t).count() if store.exists(layer, t) else 0))
    return store.spark.createDataFrame(rows, RUN_SCHEMA)


def refresh_warehouse(
    store: TableStore,
    lines: DataFrame,
    delivery_date: object | None = None,
    max_errors: float = DEFAULT_MAX_ERRORS,
    load_time: dt.datetime | None = None,
    mode: str = "repaired",
    as_of: dt.datetime | None = None,
    run_id: str | None = None,
    max_error_share: float = 0.0,
) -> DataFrame:
    """Raw load, cleansing, star schema and checks from delivered lines.

    Each table is replaced atomically, so a stopped run leaves every table
    as before or complete, and rerunning with the same inputs finishes the
    work. Cleansing reads the raw tables as the raw load left them; a raw
    table with no committed version yet makes cleansing fail, recorded.
    """
    create_tables(store)
    audit = Audit(store, run_id)
    raw = load_raw_layer(store, lines, delivery_date, max_errors, audit, max_error_share).collect()
    cleansed = load_cleansed_layer(store, None, load_time, audit).collect()
    star = publish_star_schema(store, mode, audit).collect()
    audit.timed("quality", "check_summary", lambda: (run_stored_checks(store, mode, as_of).count(), 0, "loaded"))
    audit.flush()
    rows = [
        ("raw", r["extract"], r["rows_loaded"] if r["status"] == "loaded" else store.read("raw", r["extract"]).count())
        for r in raw
    ]
    rows += [("cleansed", r["table_name"], r["rows_written"]) for r in cleansed]
    rows += [("star", r["table_name"], r["rows"]) for r in star]
    return store.spark.createDataFrame(rows, RUN_SCHEMA)


def refresh_by_delivery(store: TableStore, lines: DataFrame, remove_replaced: bool = False) -> DataFrame:
    """:func:`refresh_warehouse` once per delivery date, earliest first, without an error limit.

    An extract that a date lacks keeps its raw table. With ``remove_replaced``,
    what this store wrote for tables of the raw, cleansed and star layers and
    has replaced since is deleted afterwards; the audit log and the rejected
    lines stay. Returns ``layer, table_name``, the ``rows`` that the table's name leads
    to, and the ``stored_rows`` in all files kept for it.
    """
    days = delivered_files(lines).select("delivery_date").where("delivery_date IS NOT NULL").distinct()
    for row in sorted(days.collect()):
        refresh_warehouse(store, lines, row["delivery_date"], max_errors=float("inf"))
    layers = [("raw", RAW_TABLES), ("cleansed", CLEANSED_TABLES), ("star", STAR_TABLES)]
    if remove_replaced:
        for layer, _ in layers:
            store.remove_replaced(layer)
    stored = [(layer, table, store.stored_rows(layer, table)) for layer, tables in layers for table in tables]
    stored = store.spark.createDataFrame(stored, "layer string, table_name string, stored_rows bigint")
    return table_rows(store, layers).join(stored, ["layer", "table_name"])


def refresh_from_csv_files(
    store: TableStore,
    paths: Mapping[str, str],
    max_errors: float = DEFAULT_MAX_ERRORS,
    pattern: str = "*",
    delivery_date: dt.date | None = None,
) -> DataFrame:
    """:func:`refresh_warehouse` from CSV files; ``paths`` names each extract's file or folder.

    Files may have any name. Of files in folders named by date, the latest
    date is loaded; all others are one delivery of ``delivery_date``, by
    default today. The files are read once, into the table
    ``raw.landed_lines``. An infinite ``max_errors`` turns the error limit off.
    """
    unknown = set(paths) - set(RAW_TABLES)
    if unknown:
        raise ValueError(f"unknown extracts: {sorted(unknown)}")
    landed = [land_extract_files(store.spark, path, pattern, extract, delivery_date) for extract, path in paths.items()]
    lines = store.stored("raw", "landed_lines", reduce(DataFrame.unionByName, landed))
    return refresh_warehouse(store, lines, max_errors=max_errors)


def fact_with_source_ids(store: TableStore) -> DataFrame:
    """The stored sales fact with the customer and product ids that its surrogate keys stand for."""
    customers = store.read("star", "dim_customers").select("customer_key", "customer_id")
    products = store.read("star", "dim_products").select("product_key", "product_id")
    fact = store.read("star", "fact_sales").join(customers, "customer_key", "left").join(products, "product_key", "left")
    return fact.select(
        "order_number", "customer_id", "product_id", "order_date", "shipping_date", "due_date", "sales", "quantity", "price"
    )


def build_warehouse_from_raw_tables(
    store: TableStore,
    raw: dict[str, DataFrame],
    load_time: dt.datetime | None = None,
    mode: str = "repaired",
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Cleansed and star layers and the checks, starting from typed raw tables."""
    store.ensure_layers()
    audit = Audit(store)
    for name in RAW_TABLES:
        store.replace("raw", name, raw[name])
    load_cleansed_layer(store, None, load_time, audit)
    publish_star_schema(store, mode, audit)
    run_stored_checks(store, mode, as_of)
    return table_rows(store, [("cleansed", CLEANSED_TABLES), ("star", STAR_TABLES)])


def materialize_fact_by_order_year(store: TableStore, mode: str = "repaired") -> DataFrame:
    """Write the fact partitioned by order year, beside both dimensions.

    Reads the cleansed tables of ``store``; returns rows and sales per
    written partition, read back from the written folder.
    """
    publish_star_schema(store, mode)
    fact = store.read("star", "fact_sales").withColumn("order_year", F.year("order_date")).hint("rebalance", "order_year")
    store.replace("star", "fact_sales_by_year", fact, partition_by=["order_year"])
    written = store.read("star", "fact_sales_by_year")
    return written.groupBy("order_year").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.sum("sales").cast("long").alias("sales_total")
    )


# ---- jobs over a folder of tables --------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir)


def load_raw_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the latest delivery of every extract into a fresh warehouse; summary per extract."""
    return load_raw_layer(TableStore(spark), _lines(spark, tables_dir))


def load_cleansed_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse the raw tables of a folder into a fresh warehouse; summary per table."""
    return load_cleansed_layer(TableStore(spark), read_raw_tables(spark, tables_dir))


def publish_star_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse the raw tables of a folder and publish the star schema; rows per table."""
    store = TableStore(spark)
    load_cleansed_layer(store, read_raw_tables(spark, tables_dir))
    return publish_star_schema(store)


def refresh_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole warehouse from delivered lines, in a fresh warehouse; rows per table."""
    return refresh_warehouse(TableStore(spark), _lines(spark, tables_dir))


def remove_replaced_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a folder's deliveries one after the other and delete what each has replaced; rows per table and on disk."""
    return refresh_by_delivery(TableStore(spark), _lines(spark, tables_dir), remove_replaced=True)


def load_audit_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads of raw and cleansed tables in the audit log after one whole-warehouse run from delivered lines."""
    store = TableStore(spark)
    refresh_warehouse(store, _lines(spark, tables_dir))
    return store.read_appended("audit", "load_audit_log").filter(F.col("layer").isin("raw", "cleansed"))


def run_quality_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nineteen checks over a folder's raw tables and the layers built from them, in a fresh warehouse.

    What each check returns is kept in the ``quality`` layer.
    """
    store, raw = TableStore(spark), read_raw_tables(spark, tables_dir)
    load_cleansed_layer(store, raw)
    publish_star_schema(store)
    return run_stored_checks(store, raw=raw)


def build_warehouse_from_raw_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed and star layers plus checks from the raw tables of a folder."""
    return build_warehouse_from_raw_tables(TableStore(spark), read_raw_tables(spark, tables_dir))


def materialize_fact_by_order_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact partitioned by order year; rows and sales per year."""
    store = TableStore(spark)
    load_cleansed_layer(store, read_raw_tables(spark, tables_dir))
    return materialize_fact_by_order_year(store)


def reset_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a fresh warehouse from a folder's raw tables and reset it; rows per table before and after."""
    store, raw = TableStore(spark), read_raw_tables(spark, tables_dir)
    for name in RAW_TABLES:
        store.replace("raw", name, raw[name])
    load_cleansed_layer(store)
    publish_star_schema(store)
    return reset_warehouse(store, drop_contents=True)


def publish_sales_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the wide sales table of a folder's raw tables; its rows, as a new session reads them by name."""
    store = TableStore(spark)
    load_cleansed_layer(store, read_raw_tables(spark, tables_dir))
    publish_sales_mart(store)
    return spark.newSession().table("sales_mart")
