"""Exact top-k search by inner product with a pivot table.

Candidates get one more component that gives all of them the same length. The
inner product then falls as the distance grows. Distances from every candidate
to a set of pivots are computed once. By the triangle inequality, the largest
difference between a query's and a candidate's distance to the same pivot is a
lower bound of their distance. Candidates are sorted into tiles by pivot, each
query takes the tiles in the order of their bounds, and a tile whose bound
can't beat the query's ``k``-th best is never evaluated.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import cut_lineage, read_table
from strata.llm.vectors import Best, distinct_vectors, finite_vectors, ranked_neighbours, stacked

PIVOTS = 32
TILE = 512
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
EXACT = 2.0**53  # integers below are exact in double precision


_integers = np.vectorize(int, otypes=[object])  # of any size


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


def pivot_search(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """The ``k`` candidates with the largest inner product for each query; ties to the smaller id."""
    best = Best(len(queries), k)
    lengths = (candidates**2).sum(1)
    longest = lengths.max()
    level = np.hstack([candidates, np.sqrt(np.maximum(longest - lengths, 0))[:, None]])
    flat = np.hstack([queries, np.zeros((len(queries), 1))])
    pivots = level[np.linspace(0, len(level) - 1, min(PIVOTS, len(level))).astype(int)]
    table = _distances(level, pivots)
    order = np.lexsort((table.min(1), table.argmin(1)))
    candidates, ids, table = candidates[order], ids[order], table[order]
    starts = np.arange(0, len(ids), TILE)
    nearest, farthest = np.minimum.reduceat(table, starts), np.maximum.reduceat(table, starts)
    own = _distances(flat, pivots)
    bound = np.zeros((len(queries), len(starts)))
    for p in range(len(pivots)):
        bound = np.maximum(bound, np.maximum(nearest[:, p] - own[:, p, None], own[:, p, None] - farthest[:, p]))
    # From a distance to the largest inner product it allows, with room for rounding.
    squares = (queries**2).sum(1)[:, None] + longest
    most = (squares - bound**2) / 2 + 1e-9 * (squares + 1)
    turns = np.argsort(-most, axis=1, kind="stable")
    integral = math.sqrt(longest * max((queries**2).sum(1).max(), 1)) < EXACT
    for turn in range(len(starts)):
        tiles = turns[:, turn]
        open_ = most[np.arange(len(queries)), tiles] >= best.least
        if not open_.any():
            break
        for tile in np.unique(tiles[open_]):
            asking = np.flatnonzero(open_ & (tiles == tile))
            part = slice(starts[tile], starts[tile] + TILE)
            if integral:
                scores = queries[asking] @ candidates[part].T
            else:
                scores = (_integers(queries[asking]) @ _integers(candidates[part]).T).astype(float)
            best.add(asking, ids[part], scores)
    return best


def exact_top_k(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row, the query itself left out.

    ``rows`` holds ``vec_id``, ``vector`` of whole numbers and ``is_query``
    (see ``finite_vectors``); shorter vectors count as filled up with zeros.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller
    ``vec_id``. The queries meet all candidates in blocks of bounded size.
    """
    found, members = distinct_vectors(rows)
    total, asked, width = found.agg(F.count(F.lit(1)), F.count_if("asked"), F.max(F.size("vector"))).first()
    across = max(1, math.ceil(total / CANDIDATES_PER_BLOCK))
    down = max(1, math.ceil(asked / QUERIES_PER_BLOCK))
    own_across, own_down = (F.pmod(F.xxhash64("rep"), F.lit(n)).cast("int") for n in (across, down))
    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = found.select("rep", "vector", own_across.alias("across"), every(down).alias("down"))
    queries = found.where("asked").select("rep", "vector", own_down.alias("down"), every(across).alias("across"))

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asking.empty:
            return pd.DataFrame({"query": [], "rep": [], "score": []})
        ids, names = block["rep"].to_numpy(), asking["rep"].to_numpy()
        best = pivot_search(stacked(asking["vector"], width), stacked(block["vector"], width), ids, k + 1)
        return pd.DataFrame({"query": names[best.query], "rep": best.id, "score": best.score})

    best = candidates.groupBy("across", "down").cogroup(queries.groupBy("across", "down"))
    best = cut_lineage(best.applyInPandas(search, "query long, rep long, score double"))
    return ranked_neighbours(best, members, k)


def scaled(x: Column, factor: int) -> Column:
    """``floor(factor * x)`` as a double; NaN and infinity stay what they are."""
    x = x.cast("double") * factor
    return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)


def exact_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best of all vectors, scaled to whole numbers, for every twentieth id; a score beyond 63 bits is NULL."""
    rows = read_table(spark, tables_dir, "embeddings")
    vector = F.transform("embedding", lambda x: scaled(x, 64))
    found = exact_top_k(finite_vectors(rows, vector, F.col("vec_id") % 20 == 0), 20)
    return found.withColumn("score", F.col("score").try_cast("long"))
