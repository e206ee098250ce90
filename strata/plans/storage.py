"""The tables of a warehouse: Parquet folders, named in Spark's catalog.

Every layer is a database of the session's catalog, every table a view in it.
A load writes its rows to a new folder; once Spark has committed the write, one
catalog statement points the view there. A load that fails or is stopped half
way leaves the previous contents in place, and a rerun simply writes again.

How long the names last is up to the catalog: Spark's default one ends with the
application, a metastore keeps them for all that follow.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("raw", "cleansed", "star", "quality", "audit", "state")
COMPRESSION = "zstd"  # order lines take a quarter less room than with Spark's default, and no more time


def default_root(spark: SparkSession) -> str:
    """A fresh folder under the session's checkpoint directory.

    The checkpoint directory is the cluster's shared scratch area; when the
    session names none, a session on one machine gets a temporary folder; on
    a cluster, whose machines would not see it, this is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares, or give a root")
    if not base:
        import tempfile

        base = tempfile.mkdtemp(prefix="strata-")
    return f"{str(base).rstrip('/')}/strata-warehouse/{uuid.uuid4().hex}"


class TableStore:
    """Tables of one warehouse; ``name`` starts the names of its databases and by default follows from the root."""

    def __init__(self, spark: SparkSession, root: str | None = None, name: str | None = None) -> None:
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")
        self.name = name or f"strata_{sha256(self.root.encode()).hexdigest()[:12]}"
        self._pending: dict[str, dict[str, str]] = {}
        self._written: dict[tuple[str, str], list[str]] = {}
        self._current: dict[tuple[str, str], str] = {}

    # -- names ---------------------------------------------------------------
    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def table_name(self, layer: str, table: str) -> str:
        """The table's name in the catalog."""
        return f"`{self.name}_{layer}`.`{table}`"

    def ensure_layers(self) -> None:
        """Create the databases of all layers if missing."""
        for layer in LAYERS:
            self._ensure_layer(layer)

    def _ensure_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}_{layer}` LOCATION '{self.root}/{layer}/names'")

    def _point(self, layer: str, table: str, folder: str) -> None:
        self._ensure_layer(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(layer, table)} AS SELECT * FROM parquet.`{folder}`")
        self._current[layer, table] = folder

    def exists(self, layer: str, table: str) -> bool:
        return table in self._pending.get(layer, {}) or self.spark.catalog.tableExists(self.table_name(layer, table))

    @contextmanager
    def together(self, layer: str) -> Iterator[None]:
        """Tables of ``layer`` replaced within the block get their new contents when it ends.

        Until then only this store reads them. If the block fails or is
        stopped, every table keeps its previous contents.
        """
        self._pending[layer] = {}
        try:
            yield
            for table, folder in self._pending[layer].items():
                self._point(layer, table, folder)
        finally:
            del self._pending[layer]

    def publish(self, layer: str, tables: tuple[str, ...]) -> None:
        """Give tables of a layer their plain names in the current database; they follow every later load.

        A name is taken anew by each call, since a table's columns may have
        changed.
        """
        for table in tables:
            self.spark.sql(f"CREATE OR REPLACE VIEW `{table}` AS SELECT * FROM {self.table_name(layer, table)}")

    def tables(self, layer: str) -> list[str]:
        """Names of a layer's tables."""
        self._ensure_layer(layer)
        return [r["viewName"] for r in self.spark.sql(f"SHOW VIEWS IN `{self.name}_{layer}`").where("NOT isTemporary").collect()]

    def forget(self, layer: str, tables: tuple[str, ...] | None = None) -> None:
        """Drop the names of tables of a layer, by default all, and their plain names; other views of the same name stay.

        The files stay until they are removed.
        """
        for table in self.tables(layer) if tables is None else tables:
            if self.spark.catalog.tableExists(table):
                about = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED `{table}`").collect()}
                if self.table_name(layer, table) in (about.get("View Text") or ""):
                    self.spark.sql(f"DROP VIEW `{table}`")
            self.spark.sql(f"DROP VIEW {self.table_name(layer, table)}")
            self._current.pop((layer, table), None)

    # -- reading and writing -------------------------------------------------
    def read(self, layer: str, table: str) -> DataFrame:
        if folder := self._pending.get(layer, {}).get(table):
            return self.spark.read.parquet(folder)
        if not self.exists(layer, table):
            raise FileNotFoundError(f"{layer}.{table} has not been loaded under {self.root}")
        return self.spark.table(self.table_name(layer, table))

    def replace(self, layer: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the table's new contents and return its row count.

        The count is observed during the write, so the data is read once.
        """
        folder = f"{self.table_path(layer, table)}/{uuid.uuid4().hex}"
        self._written.setdefault((layer, table), []).append(folder)
        observation = Observation(f"rows_{uuid.uuid4().hex}")
        writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write
        writer.parquet(folder, partitionBy=partition_by, compression=COMPRESSION)
        if layer in self._pending:
            self._pending[layer][table] = folder
        else:
            self._point(layer, table, folder)
        return int(observation.get["rows"])

    def stored(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents by ``df`` and return what is stored."""
        self.replace(layer, table, df)
        return self.read(layer, table)

    def create_if_missing(self, layer: str, table: str, schema) -> None:
        """Create a table without rows unless it exists."""
        if not self.exists(layer, table):
            self.replace(layer, table, self.spark.createDataFrame([], schema))

    def remove_replaced(self, layer: str) -> None:
        """Delete the folders that this object wrote to tables of ``layer`` and has replaced since.

        Whatever others wrote stays. Readers that still use an old folder fail.
        """
        for (own, table), folders in self._written.items():
            for folder in [f for f in folders if own == layer and f != self._current.get((layer, table))]:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                folders.remove(folder)

    def stored_rows(self, layer: str, table: str) -> int:
        """Rows in all files kept for a table, whichever load wrote them."""
        return self.spark.read.option("recursiveFileLookup", True).parquet(self.table_path(layer, table)).count()

    # -- append-only tables ----------------------------------------------------
    def append(self, layer: str, table: str, df: DataFrame) -> None:
        """Append rows to an append-only table (one folder, never rewritten)."""
        df.write.mode("append").parquet(f"{self.table_path(layer, table)}/log")

    def read_appended(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.table_path(layer, table)}/log")

    def path_exists(self, path: str) -> bool:
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return bool(found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(found))

    def has_appended(self, layer: str, table: str) -> bool:
        return self.path_exists(f"{self.table_path(layer, table)}/log")
