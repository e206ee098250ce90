"""What differs between two deliveries of the same extract."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators.joins import broadcast_if_few_rows
from strata.operators.keys import normalize_key
from strata.plans.cleansed import DEMOGRAPHIC_ID_PREFIX
from strata.plans.extracts import read_lines
from strata.plans.storage import TableStore
from strata.sources.extracts import accepted_lines, delivered_files, delivery_date_of, parse_lines
from strata.sources.schemas import EXTRACTS

FEW_FILES = 1_000_000  # largest file list that is broadcast


def latest_two_deliveries(files: DataFrame) -> dict[str, tuple]:
    """The two latest delivery dates, earlier first, of every extract that has two."""
    days = files.groupBy("extract").agg(F.slice(F.sort_array(F.collect_set("delivery_date"), asc=False), 1, 2).alias("days"))
    return {r["extract"]: (r["days"][1], r["days"][0]) for r in days.collect() if len(r["days"]) == 2}


def compared_id(extract: str, field: Column) -> Column:
    """The first field of a line as ids are compared: cleansed, upper case, without trailing spaces."""
    if extract == "erp_cust_az12":
        field = normalize_key(field, strip_prefix=DEMOGRAPHIC_ID_PREFIX)
    if extract == "erp_loc_a101":
        field = normalize_key(field, remove="-")
    return match_key(field.cast("string"))


def delivery_changes(store: TableStore, lines: DataFrame, deliveries: Mapping[str, tuple] | None = None) -> DataFrame:
    """Ids that one delivery added, removed or changed: ``extract, id, change, rows_before, rows_after``.

    ``deliveries`` gives each extract's earlier and later delivery date, by
    default its two latest. An id has changed if its accepted lines differ in
    any value besides the id or in how often they repeat. Equal lines are
    counted before the shuffle, so an id with very many lines is no burden.
    The result is stored in the ``quality`` layer, with the number of ids per
    extract and change beside it.
    """
    # A file delivered more than once is read from its first arrival only.
    files = delivered_files(lines).filter(F.col("extract").isin(list(EXTRACTS)))
    files = files.groupBy("file_name", "extract", "delivery_date").agg(F.min("delivered_at").alias("delivered_at"))
    files = store.stored("quality", "compared_files", files)
    days = latest_two_deliveries(files) if deliveries is None else deliveries

    def values(extract: str) -> DataFrame:
        before, after = (F.lit(day).cast("date") for day in days.get(extract, (None, None)))
        day = F.col("delivery_date")
        chosen = files.filter((F.col("extract") == extract) & ((day == before) | (day == after)))
        chosen = broadcast_if_few_rows(chosen.select("file_name", "delivered_at"), FEW_FILES)
        mine = lines.filter(F.col("file_name").startswith(f"{extract}/")).join(chosen, ["file_name", "delivered_at"], "left_semi")
        first, *others = EXTRACTS[extract].columns
        return accepted_lines(parse_lines(mine, EXTRACTS[extract])).select(
            F.lit(extract).alias("extract"),
            compared_id(extract, F.col(first)).alias("id"),
            F.array(*[F.col(c).cast("string") for c in others]).alias("others"),
            (delivery_date_of(F.col("file_name")) == after).alias("later"),
        )

    both = reduce(DataFrame.unionByName, map(values, EXTRACTS)).filter(F.col("id").isNotNull())
    per_line = both.groupBy("extract", "id", "others").agg(
        F.count_if(~F.col("later")).alias("before"), F.count_if("later").alias("after")
    )
    per_id = per_line.groupBy("extract", "id").agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.bool_or(F.col("before") != F.col("after")).alias("differs"),
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    changed = per_id.filter("differs").select("extract", "id", change.alias("change"), "rows_before", "rows_after")
    changed = store.stored("quality", "delivery_changes", changed)
    store.replace("quality", "delivery_change_counts", changed.groupBy("extract", "change").agg(F.count("id").alias("ids")))
    return changed


def delivery_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that differ between the two latest deliveries of a folder's lines."""
    return delivery_changes(TableStore(spark), read_lines(spark, tables_dir))
