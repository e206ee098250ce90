"""Approximate nearest neighbours by cross-polytope hashing.

Pseudo-rotations (random signs and a fast Hadamard transform, three times)
turn the vectors; each is filed under its nearest signed axis, once per table.
A query also looks under the next nearest axes of every table, and what it
finds is ranked by the exact inner product of the original vectors.

Vectors are brought to unit length by one more component, so that nearest
means largest inner product whatever their lengths. That component would hide
the direction of vectors much shorter than the longest, so each range of
lengths is scaled by its own longest vector and has its own tables; a query
looks in all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import cut_lineage, read_table
from strata.llm.vectors import Best, distinct_vectors, finite_vectors, ranked_neighbours, stacked

TABLES = 8
PROBES = 24
SEED = 20
PER_GROUP = 8_192  # vectors, and queries, that meet in one group
QUERIES_MERGED = 4_096  # ids in a row whose results are merged together


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, scaled to keep lengths; the width is a power of two."""
    width, step = rows.shape[1], 1
    while step < width:
        pairs = rows.reshape(len(rows), width // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), width)
        step *= 2
    return rows / math.sqrt(width)


def nearest_axes(rows: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each row after the table's rotation, in no order.

    Axis ``i`` is number ``i``, its opposite ``i + width``.
    """
    random = np.random.default_rng([SEED, table])
    for _ in range(3):
        rows = hadamard(rows * random.choice([-1.0, 1.0], rows.shape[1]))
    both = np.hstack([rows, -rows])
    if count == 1:
        return both.argmax(1)[:, None]
    return np.argpartition(-both, min(count, both.shape[1]) - 1, axis=1)[:, :count]


def _filed(found: DataFrame, width: int, longest: list[float], tables: int, probes: int, with_vectors: bool) -> DataFrame:
    """``bucket, rep, asking`` and the vector: candidates under their own axis, queries under all they look at.

    ``longest`` holds the largest squared length of each range of lengths, in rising order.
    """
    padded = 1 << math.ceil(math.log2(width + 1))
    limits = np.array(longest)
    step = tables * 2 * padded  # buckets of a range
    kept = ["rep", "vector"] if with_vectors else ["rep"]

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            original = stacked(batch["vector"], width)
            asked = np.flatnonzero(batch["asked"])
            unit = np.zeros((len(batch), padded))
            # Sums may differ in their last digits from those the limits were taken from.
            own = np.searchsorted(limits * (1 + 1e-9), (original**2).sum(1)).clip(max=len(limits) - 1)
            unit[:, :width] = original / np.sqrt(limits[own])[:, None]
            unit[:, width] = np.sqrt(np.maximum(1 - (unit**2).sum(1), 0))
            turned = np.zeros((len(asked), padded))
            turned[:, :width] = original[asked] / np.linalg.norm(original[asked], axis=1)[:, None]
            for table in range(tables):
                first = table * 2 * padded
                yield batch[kept].assign(asking=False, bucket=own * step + first + nearest_axes(unit, table, 1)[:, 0])
                axes = nearest_axes(turned, table, probes)
                asking = batch[kept].iloc[np.repeat(asked, axes.shape[1])]
                for at in range(len(limits)):
                    yield asking.assign(asking=True, bucket=at * step + first + axes.ravel())

    return found.mapInPandas(file, f"rep long,{' vector array<double>,' * with_vectors} asking boolean, bucket long")


def _found_in_buckets(
    found: DataFrame, width: int, longest: list[float], k: int, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """``query, rep, score``: the ``k`` best candidates of each query among those it shares a bucket with.

    A bucket with many candidates or queries is dealt over several groups,
    so one crowded axis is no task of its own.
    """
    sizes = _filed(found, width, longest, tables, probes, with_vectors=False).groupBy("bucket")
    parts = [
        F.greatest(F.lit(1), F.ceil(F.count_if(which) / PER_GROUP)).cast("int").alias(name)
        for which, name in ((~F.col("asking"), "across"), (F.col("asking"), "down"))
    ]
    # One row per axis and table, however many vectors there are.
    filed = _filed(found, width, longest, tables, probes, with_vectors=True).join(F.broadcast(sizes.agg(*parts)), "bucket")

    def part(own: Column, count: str) -> Column:
        every = F.sequence(F.lit(0), F.col(count) - 1)
        return F.explode(F.when(own, F.array(F.pmod(F.xxhash64("rep"), F.col(count)).cast("int"))).otherwise(every))

    filed = filed.withColumn("across", part(~F.col("asking"), "across")).withColumn("down", part(F.col("asking"), "down"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asking = group["asking"].to_numpy(bool)
        names, ids = group["rep"].to_numpy()[asking], group["rep"].to_numpy()[~asking]
        best = Best(len(names), k)
        if len(names) and len(ids):
            queries, candidates = stacked(group["vector"][asking], width), stacked(group["vector"][~asking], width)
            for at in range(0, len(ids), 1024):
                best.add(np.arange(len(names)), ids[at : at + 1024], queries @ candidates[at : at + 1024].T)
        starts = np.flatnonzero(np.diff(best.query, prepend=-1))
        lists = {
            name: pd.Series(np.split(values, starts[1:])[: len(starts)], dtype=object)
            for name, values in (("reps", best.id), ("scores", best.score))
        }
        return pd.DataFrame({"query": names[best.query[starts]], **lists})

    lists = filed.groupBy("bucket", "across", "down").applyInPandas(search, "query long, reps array<long>, scores array<double>")

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["reps"].map(len)
        rows = pd.DataFrame({
            "query": np.repeat(group["query"].to_numpy(), lengths),
            "rep": np.concatenate(group["reps"].to_numpy()),
            "score": np.concatenate(group["scores"].to_numpy()),
        })
        rows = rows.drop_duplicates(["query", "rep"]).sort_values(["query", "score", "rep"], ascending=[True, False, True])
        return rows.groupby("query").head(k)

    several = F.floor(F.col("query") / QUERIES_MERGED).alias("several")
    return cut_lineage(lists.groupBy(several).applyInPandas(merge, "query long, rep long, score double"))


def approximate_top_k(rows: DataFrame, k: int, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest rows found for every query row, nearest first, the query itself left out.

    Takes and returns what ``exact_top_k`` does; zero vectors take no part.
    A query that meets fewer than ``k`` others looks under every axis instead,
    so it gets all there are.
    """
    found, members = distinct_vectors(rows.where(F.exists("vector", lambda x: x != 0)))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    # Within a range, squared lengths differ by a factor of two at most; 1, which is common, lies amid one.
    ranges = found.select(F.size("vector").alias("width"), length.alias("length")).groupBy(F.round(F.log2("length")))
    ranges = ranges.agg(F.max("width").alias("width"), F.max("length").alias("longest")).collect()
    width, longest = max((r.width for r in ranges), default=1), sorted(r.longest for r in ranges) or [1.0]
    best = _found_in_buckets(found, width, longest, k + 1, tables, probes)
    full = best.groupBy("query").count().where(F.col("count") > k).select(F.col("query").alias("rep"))
    short = found.where("asked").join(full, "rep", "left_anti").select("rep")
    if not short.isEmpty():
        again = found.join(short.withColumn("short", F.lit(True)), "rep", "left")
        again = again.select("rep", "vector", F.coalesce("short", F.lit(False)).alias("asked"))
        more = _found_in_buckets(again, width, longest, k + 1, tables=1, probes=1 << 30)
        best = best.join(short, best["query"] == short["rep"], "left_anti").unionByName(more)
    return ranked_neighbours(best, members, k)


def approximate_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest found among all vectors for every twentieth id."""
    rows = read_table(spark, tables_dir, "embeddings")
    return approximate_top_k(finite_vectors(rows, F.col("embedding"), F.col("vec_id") % 20 == 0), 20)
