"""Compress vectors to a byte per part, with codebooks found by Lloyd's method on cover trees.

Vectors are cut into equal parts; every part position has a codebook, and a
vector's code names the nearest entry for each part. Each round of Lloyd's
method assigns all parts to their nearest entries and moves every entry to the
mean of its parts.

The parts of each block of vectors are put into a cover tree once. A node stands
for its centre and all parts within its radius. If the second nearest entry is
farther from the centre than the nearest by more than twice the radius, the
nearest is the same for the whole subtree. Cumulative sums over the parts in tree
order then give the subtree's share of the new mean at once. Only the other
nodes are opened, down to single parts, which are compared exactly.

Everything is counted in whole numbers, so results don't depend on how the rows
are dealt over tasks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table, write_scratch
from strata.operators.joins import broadcast_if_small

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BLOCK = 512  # vectors that share a tree per part; building one takes time in proportion to its square
# Longer vectors could lie farther from an entry, squared, than 63 bits hold.
LONGEST = 2.0**29 / SCALE


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of whole numbers."""
    most = max(int(np.abs(points).max(initial=0)), int(np.abs(others).max(initial=0)))
    if 4 * most**2 * points.shape[1] < 1 << 53:  # then double precision, which is faster, is exact too
        points, others = points.astype(float), others.astype(float)
    return (points**2).sum(1)[:, None] + (others**2).sum(1) - 2 * (points @ others.T)


@dataclass
class CoverTree:
    """Points in tree order, as cumulative sums, and where the nodes of every level begin.

    ``order`` gives each point's row before sorting. The first point of a node
    is its centre. Nodes of the last level hold equal points only.
    """

    order: np.ndarray
    sums: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]  # first points and radii of the nodes

    @classmethod
    def over(cls, points: np.ndarray) -> CoverTree:
        """Centres of a level lie farther apart than its reach, which halves from level to level."""
        apart = np.sqrt(squared_distances(points, points).astype(float))
        reach = apart[0].max(initial=0)
        centres, near = np.array([0]), apart[0].copy()
        kept, parents = [centres], []
        while near.max(initial=0) > 0:
            reach = min(reach, near.max()) / 2
            new = []
            while near[far := int(near.argmax())] > reach:
                new.append(far)
                np.minimum(near, apart[far], out=near)
            parent = np.arange(len(points))
            parent[new] = centres[apart[np.ix_(new, centres)].argmin(axis=1)]
            parents.append(parent)
            centres = np.concatenate([centres, new])
            kept.append(centres)
        # Who each point belongs to on every level, from the last one up.
        owner = centres[apart[:, centres].argmin(axis=1)]
        owners = [owner]
        for parent in reversed(parents):
            owner = parent[owner]
            owners.append(owner)
        owners.reverse()
        # The child that shares its parent's centre comes first, so a node's first point is its centre.
        finer = [*owners[1:], np.arange(len(points))]
        keys = [owners[0]] + [key for own, below in zip(owners, finer, strict=True) for key in (below != own, below)]
        order = np.lexsort(keys[::-1])
        levels = []
        for own in owners:
            own = own[order]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            levels.append((starts, np.maximum.reduceat(apart[own, order], starts)))
        sums = np.zeros((len(points) + 1, points.shape[1]), np.int64)
        np.cumsum(points[order], axis=0, out=sums[1:])
        return cls(order.astype(np.int32), sums, levels)

    def assigned(self, codebook: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Runs ``(first points, ends, nearest entries)`` that cover all points; ties go to the lower entry."""
        points = np.diff(self.sums, axis=0)
        nearest = np.full(len(points), -1)
        gap = np.zeros(len(points))  # from the nearest entry to the second nearest
        open_ = np.ones(1, bool)
        for depth, (starts, radii) in enumerate(self.levels):
            ends = np.append(starts[1:], len(points))
            asked = starts[open_]
            new = asked[nearest[asked] < 0]
            if len(new):
                found = squared_distances(points[new], codebook)
                nearest[new] = found.argmin(axis=1)
                if found.shape[1] > 1:
                    least = np.sqrt(np.partition(found, 1, axis=1)[:, :2].astype(float))
                    gap[new] = least[:, 1] * (1 - 1e-12) - least[:, 0] * (1 + 1e-12)  # room for rounding
                else:
                    gap[new] = np.inf
            closed = open_ & ((gap[starts] > 2 * radii) | (radii == 0))
            yield starts[closed], ends[closed], nearest[starts[closed]]
            if depth + 1 < len(self.levels):
                node = np.searchsorted(starts, self.levels[depth + 1][0], side="right") - 1
                open_ = (open_ & ~closed)[node]


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows: the kept columns as lists, and the pickled trees over the last column's vectors."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            block = batch.slice(at, BLOCK)
            vectors = np.stack(block.column(block.num_columns - 1).to_numpy(zero_copy_only=False))
            trees = [CoverTree.over(part) for part in np.split(vectors.astype(np.int64), PARTS, axis=1)]
            ends = pa.array([0, block.num_rows], pa.int32())
            columns = [pa.ListArray.from_arrays(ends, column) for column in block.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([pickle.dumps(trees)])], [*block.schema.names[:-1], "trees"])


def _sums(trees: DataFrame, codebooks: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per part position the sum and the number of the parts nearest to every entry."""
    width = codebooks[0].shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, len(codebooks[0]), width + 1), np.int64)
        for batch in batches:
            for block in batch.column(0):
                for own, tree, codebook in zip(total, pickle.loads(block.as_py()), codebooks, strict=True):
                    for starts, ends, nearest in tree.assigned(codebook):
                        np.add.at(own[:, :width], nearest, tree.sums[ends] - tree.sums[starts])
                        np.add.at(own[:, width], nearest, ends - starts)
        part, entry = np.nonzero(total[:, :, width])
        values = pa.FixedSizeListArray.from_arrays(pa.array(total[part, entry].ravel()), width + 1).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), values], ["part", "entry", "values"])

    found = trees.select("trees").mapInArrow(add, "part long, entry long, values array<long>")
    columns = [F.sum(F.get("values", F.lit(i)).cast("decimal(38,0)")).alias(f"v{i}") for i in range(width + 1)]
    out = [(np.zeros((len(c), width), object), np.zeros(len(c), object)) for c in codebooks]
    for part, entry, *values in found.groupBy("part", "entry").agg(*columns).collect():  # a row per entry
        out[part][0][entry], out[part][1][entry] = [int(v) for v in values[:-1]], int(values[-1])
    return out


def _moved(codebook: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Every entry at the mean of its parts, rounded down; an entry without parts stays."""
    used = counts > 0
    moved = codebook.copy()
    moved[used] = (sums[used] // counts[used, None]).astype(np.int64)
    return moved


def _coded(trees: DataFrame, codebooks: list[np.ndarray], kept: str) -> DataFrame:
    """The rows of all blocks with their ``code`` and ``error``."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.column("trees")):
                codes, errors = [], 0
                for tree, codebook in zip(pickle.loads(block.as_py()), codebooks, strict=True):
                    own = np.empty(len(tree.order), np.int64)
                    for starts, ends, nearest in tree.assigned(codebook):
                        for start, end, entry in zip(starts, ends, nearest, strict=True):
                            own[start:end] = entry
                    away = ((np.diff(tree.sums, axis=0) - codebook[own]) ** 2).sum(axis=1)
                    back = np.argsort(tree.order)
                    codes.append(own[back])
                    errors = errors + away[back]
                text = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
                columns = [column[i].values for column in batch.columns[:-1]]
                columns += [pa.array([text[at : at + 2 * PARTS] for at in range(0, len(text), 2 * PARTS)]), pa.array(errors)]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "code", "error"])

    return trees.mapInArrow(code, f"{kept}, code string, error long")


def compress_vectors(rows: DataFrame, vector: str) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of every part position.

    Adds ``code``, two hex digits per part, and ``error``, the squared distance
    to what the code stands for, to the other columns of ``rows``. Components
    count as ``floor(1024 * x)``. The codebooks start from the vectors with the
    smallest ``vec_id``; with fewer than 256 vectors they have fewer entries.

    Rows without a usable vector are left out: NULL, a NULL or non-finite
    component, or a length of 2^19 or more. Shorter vectors are filled up with
    zeros, as are all if their length can't be divided by four.
    """
    others = [c for c in rows.columns if c != vector]
    squares = F.aggregate(F.col(vector), F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = rows.where(F.coalesce(squares < LONGEST**2, F.lit(False)))
    width = usable.agg(F.max(F.size(vector))).first()[0] or 1
    width += -width % PARTS
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    filled = F.slice(F.concat(whole, F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    usable = usable.select(*others, filled.alias("_whole"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in usable.schema.fields[:-1])
    lists = ", ".join(f"`{f.name}` array<{f.dataType.simpleString()}>" for f in usable.schema.fields[:-1])
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "_whole").select("_whole").limit(ENTRIES).collect()
    codebooks = np.split(np.array([r[0] for r in first], np.int64).reshape(-1, width), PARTS, axis=1)
    trees = write_scratch(usable.mapInArrow(_plant, f"{lists}, trees binary"))
    if first:
        for _ in range(ROUNDS):
            codebooks = [_moved(c, *found) for c, found in zip(codebooks, _sums(trees, codebooks), strict=True)]
    return _coded(trees, codebooks, kept), codebooks


def codebooks_hash(codebooks: list[np.ndarray]) -> str:
    """One hash over all numbers of all entries, part by part."""
    return sha256(",".join(str(x) for codebook in codebooks for x in codebook.ravel().tolist()).encode()).hexdigest()


def with_total(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows with the same ``key``, NULL being a key like any other."""
    totals = broadcast_if_small(write_scratch(rows.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias(name))))
    return rows.join(totals, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def compress_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all stored vectors with their errors, also summed by label, and a hash of the codebooks."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, codebooks = compress_vectors(rows, "embedding")
    coded = with_total(write_scratch(coded), "label", "error", "label_error")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(codebooks_hash(codebooks)).alias("codebooks_sha256"))
