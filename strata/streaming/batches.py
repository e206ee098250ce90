"""Tables that a stream writes batch by batch.

Every batch has its own partition, which a batch repeated after a failure
replaces. So nothing is written twice, and a batch can read what earlier ones
left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.storage import TableStore


def batch_path(store: TableStore, layer: str, table: str) -> str:
    return f"{store.table_path(layer, table)}/batches"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Store what a batch adds; ``partition_by`` splits it further."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_by)
        .parquet(path)
    )


def read_batches(store: TableStore, path: str, schema: str) -> DataFrame:
    """All batches so far, with their ``batch_id``; no rows before the first one."""
    if store.path_exists(path):
        return store.spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    return store.spark.createDataFrame([], schema + ", batch_id bigint")
