"""Lazy access to every layer built from one folder of raw tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from strata.plans.cleansed import cleanse_all
from strata.plans.star import build_star
from strata.plans.storage import TableStore
from strata.sources.tables import read_raw_tables


class Layers:
    """Raw, cleansed and star tables of one folder, each built once per object.

    Raw and cleansed tables are DataFrame plans. Dimensions are written to a
    scratch warehouse when first used. Stored cleansed or star tables may be
    passed in to be used instead of building them.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str | None = None,
        *,
        raw: Mapping[str, DataFrame] | None = None,
        cleansed: Mapping[str, DataFrame] | None = None,
        star: Mapping[str, DataFrame] | None = None,
        star_mode: str = "repaired",
        load_time: dt.datetime | None = None,
    ) -> None:
        if raw is None and tables_dir is None:
            raise ValueError("give a folder of raw tables or the raw tables")
        self.spark = spark
        self.tables_dir = tables_dir
        self._raw = raw
        self._cleansed = cleansed
        self._star = {star_mode: star} if star is not None else {}
        self.load_time = load_time

    @cached_property
    def raw(self) -> Mapping[str, DataFrame]:
        return self._raw if self._raw is not None else read_raw_tables(self.spark, self.tables_dir)

    @cached_property
    def cleansed(self) -> Mapping[str, DataFrame]:
        if self._cleansed is not None:
            return self._cleansed
        return cleanse_all(self.raw, self.load_time)

    def _scratch(self) -> Callable[[str, DataFrame], DataFrame]:
        return partial(TableStore(self.spark).stored, "star")

    @cached_property
    def star(self) -> Mapping[str, DataFrame]:
        return self._star.get("repaired") or build_star(self.cleansed, "repaired", self._scratch())

    @cached_property
    def star_as_written(self) -> Mapping[str, DataFrame]:
        return self._star.get("as_written") or build_star(self.cleansed, "as_written", self._scratch())

    def star_for(self, mode: str) -> Mapping[str, DataFrame]:
        return self.star if mode == "repaired" else self.star_as_written
