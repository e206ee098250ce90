"""A Merkle manifest of a document table, and proofs for single documents.

Documents are the leaves of one tree per source; the tops of these trees are the
leaves of one more, whose top, the root, stands for the whole table. Every node
is the hash of the up to ``FANOUT`` nodes below it.

Of a tree's levels only every ``LEVELS``-th is stored, so the manifest holds
little more than the leaves. A proof needs the levels between as well: the
siblings of every node from the document to the root. Each aligned subtree
between two stored levels is built again from its stored nodes, gives its part
of the proofs, and is forgotten. What lies above a subtree is handed down to it
once, not to each of its documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from strata.llm.common import write_scratch
from strata.operators.joins import broadcast_if_small
from strata.operators.keys import surrogate_key

FANOUT = 16
LEVELS = 3
SUBTREE = FANOUT**LEVELS  # stored nodes below one node of the next stored level
_NODE_SCHEMA = "tree long, at long, size long, node string"
_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_PATH_SCHEMA = "path array<struct<left:string,right:string>>, top string"


def document_hash(*values: Column) -> Column:
    """Hash of a row: every value as its length in bytes, a colon and the value; NULL as a hyphen."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _levels(nodes: list[str], alone: bool) -> list[list[str]]:
    """A subtree's levels from its stored nodes up; one that is ``alone`` in its tree ends where a single node is left."""
    levels = [nodes]
    while len(levels[-1]) > 1 if alone else len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _subtree(nodes: pa.Table) -> tuple[pa.Table, list[list[str]], int]:
    """The stored nodes of a subtree in order, all its levels, and the size of its tree."""
    nodes = nodes.sort_by("at")
    size = nodes["size"][0].as_py()
    return nodes, _levels(nodes["node"].to_pylist(), size <= SUBTREE), size


def _top(nodes: pa.Table) -> pa.Table:
    """The subtree's node in the next stored level."""
    nodes, levels, size = _subtree(nodes)
    row = {"tree": nodes["tree"][0].as_py(), "at": nodes["subtree"][0].as_py(), "size": -(-size // SUBTREE), "node": levels[-1][0]}
    return pa.Table.from_pylist([row], pa.schema([("tree", pa.int64()), ("at", pa.int64()), ("size", pa.int64()), ("node", pa.string())]))


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The stored nodes with their siblings up to the root; ``above`` is what the subtree's own top has."""
    nodes, levels, _ = _subtree(nodes)
    higher, top = above["path"][0].as_py(), above["top"][0].as_py()
    paths = []
    for place in range(len(nodes)):
        path = []
        for level in levels[:-1]:
            start = place - place % FANOUT
            path.append({"left": "".join(level[start:place]), "right": "".join(level[place + 1 : start + FANOUT])})
            place //= FANOUT
        paths.append(path + higher)
    nodes = nodes.drop_columns(["subtree"]).append_column("path", pa.array(paths, _PATH))
    return nodes.append_column("top", pa.array([top] * len(nodes), pa.string()))


def _by_subtree(nodes: DataFrame) -> GroupedData:
    """Aligned runs of at most ``SUBTREE`` nodes."""
    return nodes.withColumn("subtree", F.floor(F.col("at") / SUBTREE).cast("long")).groupBy("tree", "subtree")


@dataclass
class Forest:
    """Trees as every ``LEVELS``-th of their levels, from the leaves to one top per tree.

    A level holds ``tree``; ``at``, the place in the tree's level from 0 on;
    ``size``, the nodes there; and ``node``, the hash. Leaves may have more.
    """

    levels: list[DataFrame]

    @classmethod
    def over(cls, leaves: DataFrame) -> Forest:
        levels = [leaves]
        while not levels[-1].where("size > 1").isEmpty():
            nodes = levels[-1].select("tree", "at", "size", "node")
            levels.append(write_scratch(_by_subtree(nodes).applyInArrow(_top, _NODE_SCHEMA)))
        return cls(levels)

    @property
    def tops(self) -> DataFrame:
        return self.levels[-1]

    def paths(self, above: DataFrame) -> DataFrame:
        """All leaves with their ``path`` of siblings; ``above`` holds ``tree, path, top`` for each tree's top.

        ``path`` lists, from the leaf up, the siblings before and after each
        node, joined. ``top`` is passed on unchanged.
        """
        found = above.select("tree", F.lit(0).cast("long").alias("at"), "path", "top")
        if len(self.levels) == 1:
            return self.tops.join(found, ["tree", "at"])
        for nodes in self.levels[-2::-1]:
            higher = found.select("tree", F.col("at").alias("subtree"), "path", "top").groupBy("tree", "subtree")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
            found = _by_subtree(nodes).cogroup(higher).applyInArrow(_paths, f"{columns}, {_PATH_SCHEMA}")
        return found


@dataclass
class Manifest:
    """The stored trees of all sources and the tree over them."""

    documents: Forest
    sources: Forest

    def root(self) -> str | None:
        """The hash that stands for the whole table; none for a table without rows."""
        top = self.sources.tops.first()
        return top["node"] if top else None

    def proofs(self) -> DataFrame:
        """Every document with its ``path`` to the root and its source's ``subroot``."""
        spark = self.sources.tops.sparkSession
        start = spark.createDataFrame([(0, [], None)], "tree long, " + _PATH_SCHEMA)
        subroots = self.sources.paths(start).select(F.col("at").alias("tree"), "path", F.col("node").alias("top"))
        found = self.documents.paths(subroots).withColumnsRenamed({"node": "leaf", "top": "subroot"})
        return found.drop("tree", "at", "size")


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of documents given as ``source, doc_id, leaf``; more columns are kept beside the leaves.

    Sources follow each other in the order of their bytes, the documents of a
    source by ``doc_id``, NULL first in both; rows that share an id are ordered
    by their hash. The names ``tree``, ``at``, ``size`` and ``node`` are taken.
    """
    leaves = write_scratch(leaves.withColumnRenamed("leaf", "node"))
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("node")]
    numbered = write_scratch(surrogate_key(leaves, "number", order))
    sources = numbered.groupBy("source").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = write_scratch(surrogate_key(write_scratch(sources), "tree", [F.col("source").asc_nulls_first()]))
    sources = sources.withColumn("tree", F.col("tree") - 1)
    placed = numbered.alias("n").join(broadcast_if_small(sources).alias("s"), F.col("n.source").eqNullSafe(F.col("s.source")))
    placed = placed.select("n.*", "s.tree", "s.size", (F.col("number") - F.col("first")).alias("at")).drop("number")
    documents = Forest.over(placed)
    total = sources.count()
    subroots = documents.tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(total).cast("long").alias("size"), "node")
    return Manifest(documents, Forest.over(subroots))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda below, run: F.sha2(F.concat(run["left"], below, run["right"]), 256))


def siblings_hash(path: Column) -> Column:
    """One hash over all siblings of a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def verify_copies(docs: DataFrame) -> DataFrame:
    """Check received copies of documents against the manifest of the originals.

    ``docs`` holds ``doc_id, source, lang, n_chars, text`` and
    ``received_text``, the text as it came back. Returns per row ``doc_id``;
    ``leaf``, ``subroot`` and ``root`` of the originals; ``proof_sha256``, a
    hash over the siblings that prove the document; ``folded_root``, the root
    that follows from the copy and those siblings; and ``verified``, whether
    both roots agree. A NULL text differs from an empty one; repeated rows are
    leaves of their own; no rows, no result.
    """
    def leaf(text: str) -> Column:
        return document_hash(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))

    manifest = build_manifest(docs.select("source", "doc_id", leaf("text").alias("leaf"), leaf("received_text").alias("received")))
    root = F.lit(manifest.root()).cast("string")
    return manifest.proofs().select(
        "doc_id", "leaf", "subroot", root.alias("root"), siblings_hash(F.col("path")).alias("proof_sha256"),
        folded(F.col("received"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
