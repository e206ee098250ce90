"""Delivered CSV files on a file system, landed as numbered lines.

Large files are split over several tasks. The rows have the shape of the
``extract_lines`` table: file_name (extract, delivery date, file), delivered_at (the file's
modification time), line_no (from 1) and line. The positional parser in
:mod:`strata.sources.extracts` then applies unchanged, and rejects keep
their file and line number. Line ends may be LF or CRLF; a missing final
newline is fine.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


_DATED = r"/(\d{4}-\d{2}-\d{2}/[^/].*)$"  # a folder named by date and what follows


def land_extract_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    pattern: str = "*",
    extract: str | None = None,
    delivery_date: dt.date | None = None,
) -> DataFrame:
    """All files matching ``pattern`` among and within the given paths, as numbered lines.

    All are files of ``extract``, delivered on the date that a folder on their
    way is named by, or else on ``delivery_date``, by default today. Without
    ``extract``, they must lie in folders ``<extract>/<delivery date>/``; any
    other file raises an error when it is read, and so does a path without files.

    Spark reads a file in blocks, each by one task and in order. A first pass
    counts the lines of every block; a line's number is its place in its
    block plus the lines of the blocks before it. The counts, one row per
    block, are sent to every task, so the lines aren't shuffled.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = spark.read.option("recursiveFileLookup", True).text(paths, lineSep="\n", pathGlobFilter=pattern)
    if not files.inputFiles():
        raise FileNotFoundError(f"no files match {pattern} in {paths}")
    lines = (
        files.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
            F.col("value").alias("line"),
            F.monotonically_increasing_id().alias("at"),
        )
    )
    blocks = lines.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    up_to_here = F.sum("lines").over(Window.partitionBy("path").orderBy("block"))
    blocks = blocks.select("path", "block", (up_to_here - F.col("lines") - F.col("first") + 1).alias("shift"))
    return lines.join(F.broadcast(blocks), ["path", "block"]).select(
        _file_name(F.col("path"), extract, delivery_date or dt.date.today()).alias("file_name"),
        "delivered_at",
        (F.col("at") + F.col("shift")).alias("line_no"),
        "line",
    )


def _file_name(path: Column, extract: str | None, delivery_date: dt.date) -> Column:
    """``<extract>/<delivery date>/<rest of the path>``."""
    if extract is None:
        found = F.regexp_extract(path, f"([^/]+{_DATED})", 1)
        lost = F.concat(path, F.lit(" lies in no folder <extract>/<delivery date>"))
        return F.when(found != "", found).otherwise(F.raise_error(lost))
    dated = F.regexp_extract(path, _DATED, 1)
    plain = F.concat(F.lit(f"{delivery_date}/"), F.regexp_replace(path, "^[a-z0-9]+:/*|^/+", ""))
    return F.concat(F.lit(f"{extract}/"), F.when(dated != "", dated).otherwise(plain))
