"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What separates words: the ASCII white space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="strata-package-"), "strata")
        parent, name = os.path.split(package)
        context.addPyFile(shutil.make_archive(archive, "zip", root_dir=parent, base_dir=name))
        _shipped.add(context.applicationId)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table, for a job whose tasks may run this package's Python code."""
    ship_library(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; only a session without one, such as a test's, gets a temporary one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="strata-checkpoint-"))
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and continue from there; survives lost executors."""
    _shared_folder(df.sparkSession)
    return df.checkpoint()


def write_scratch(df: DataFrame) -> DataFrame:
    """As ``cut_lineage``, but as a Parquet table: a third of the space for many narrow rows."""
    path = f"{_shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
