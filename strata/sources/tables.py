"""Reading typed tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.schemas import RAW_SCHEMAS


class LazyTables(Mapping[str, DataFrame]):
    """Tables by name, each opened or planned when it is first asked for."""

    def __init__(self, names: Iterable[str], build: Callable[[str], DataFrame]) -> None:
        self._names, self._build, self._built = tuple(names), build, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table and cast it to its declared layout, in column order."""
    schema = RAW_SCHEMAS[name]
    df = read_table(spark, folder, name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_tables(spark: SparkSession, folder: str) -> Mapping[str, DataFrame]:
    """All six raw tables of a folder, keyed by table name; only those used need to exist."""
    return LazyTables(RAW_SCHEMAS, lambda name: read_raw_table(spark, folder, name))
