"""What the two vector searches share.

Equal vectors have equal scores, and ties go to the smaller id, so each
distinct vector is searched once, for the ``k + 1`` best: a query's own row is
dropped afterwards. However often one vector is repeated, only the smallest
``k + 1`` of its ids can be among the results of any query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import cut_lineage


def finite_vectors(rows: DataFrame, vector: Column, query: Column) -> DataFrame:
    """``vec_id, vector, is_query`` of the rows that take part.

    Vectors that are NULL or hold a NULL or non-finite component take none,
    nor do rows without an id.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return rows.select("vec_id", vector.cast("array<double>").alias("vector"), query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~bad
    )


def distinct_vectors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors ``rep, vector, asked`` and members ``vec_id, rep, is_query``.

    ``rep`` is the smallest id of a vector; ``asked`` tells whether any of its
    rows is a query. Of different vectors under one id the smallest counts.
    """
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    found = cut_lineage(rows.groupBy("vector").agg(F.min("vec_id").alias("rep"), F.max("is_query").alias("asked"), F.count(F.lit(1)).alias("rows")))
    # Only repeated vectors need a join to find their members.
    single = found.where("rows = 1").select(F.col("rep").alias("vec_id"), "rep", F.col("asked").alias("is_query"))
    repeated = found.where("rows > 1").select("vector", "rep")
    members = single.unionByName(rows.join(repeated, "vector").select("vec_id", "rep", "is_query"))
    return found.select("rep", "vector", "asked"), cut_lineage(members)


def ranked_neighbours(best: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` from the best distinct vectors of each distinct query.

    ``best`` holds ``query, rep, score``, each pair once.
    """
    order = [F.col("score").desc(), F.col("vec_id")]
    smallest = Window.partitionBy("rep").orderBy("vec_id")
    targets = members.withColumn("_n", F.row_number().over(smallest)).where(F.col("_n") <= k + 1).select("vec_id", "rep")
    found = best.join(targets, "rep")
    found = found.withColumn("_n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("_n") <= k + 1)
    queries = members.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("rep").alias("query"))
    found = queries.join(found.drop("rep", "_n"), "query").where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    if len(vectors) and (vectors.map(len) == width).all():
        return np.stack(vectors.to_numpy()).astype(np.float64)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


class Best:
    """The ``k`` best candidates of each query so far: highest score first, then smallest id.

    Each query has a row of its own, so an offer sorts only the candidates of
    the queries that it is for.
    """

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.ids = np.zeros((queries, k), np.int64)
        self.scores = np.zeros((queries, k))
        self.filled = np.zeros((queries, k), bool)
        self.least = np.full(queries, -np.inf)  # a candidate below this score can't enter

    @property
    def query(self) -> np.ndarray:
        """The query of each candidate in ``id`` and ``score``, in rising order."""
        return np.nonzero(self.filled)[0]

    @property
    def id(self) -> np.ndarray:
        return self.ids[self.filled]

    @property
    def score(self) -> np.ndarray:
        return self.scores[self.filled]

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer a matrix of scores: a row per query number, each number once, and a column per candidate id."""
        k = self.k
        if scores.shape[1] > 4 * k:  # the k-th best of a row alone already bounds what can enter
            bound = np.maximum(self.least[queries], np.partition(scores, -k, axis=1)[:, -k])
        else:
            bound = self.least[queries]
        row, column = np.nonzero(scores >= bound[:, None])
        held = self.filled[queries]
        query = np.concatenate([queries[np.nonzero(held)[0]], queries[row]])
        id_ = np.concatenate([self.ids[queries][held], ids[column]])
        score = np.concatenate([self.scores[queries][held], scores[row, column]])
        order = np.lexsort((id_, -score, query))
        query, id_, score = query[order], id_[order], score[order]
        first = np.flatnonzero(np.diff(query, prepend=-1))
        place = np.arange(len(query)) - np.repeat(first, np.diff(first, append=len(query)))
        kept = place < k
        query, place = query[kept], place[kept]
        self.ids[query, place], self.scores[query, place], self.filled[query, place] = id_[kept], score[kept], True
        last = place == k - 1
        self.least[query[last]] = self.scores[query[last], k - 1]
