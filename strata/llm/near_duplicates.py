"""Near-duplicate documents by b-bit MinHash.

1. Documents with equal shingle sets form a class; only its smallest id goes on.
2. Minima of 128 hash functions are cut into 32 bands. Classes that share a
   band, directly or through others, form a candidate group.
3. Each group is linked in one task. Four low bits of every minimum are packed
   into a signature; counting equal bits, corrected for those equal by chance,
   estimates the similarity. Pairs that may reach the threshold are confirmed
   on their full shingle sets, until each document has met every other part
   of its group.
4. A group too large for one task is dealt over several by its bands; what that
   leaves outside the group's largest part then meets the whole group in blocks.

A pair at the threshold shares no band in 5 of a million cases. No step lists
the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import cut_lineage, read_table
from strata.llm.graph import connected_components
from strata.llm.shingles import MinHash, band_keys, shingle_set
from strata.operators.joins import broadcast_if_few_rows

THRESHOLD_PERCENT = 75
HASHES, BANDS, BITS = 128, 32, 4
# Estimates scatter by 0.04 around a similarity at the threshold; five times that is let through.
ESTIMATE_MARGIN = 0.2
GROUP_SHINGLES = 4_000_000  # one task links at most about so many
SPREAD_BANDS = 8  # bands by which a larger group is dealt out
FEW_ROWS = 200_000

_EACH = np.uint64(0x1111111111111111)


def packed(minima: np.ndarray) -> np.ndarray:
    """The low four bits of every minimum, 16 to a number."""
    bits = (minima & np.uint32(15)).astype(np.uint64).reshape(-1, 16)
    return (bits << (np.arange(16, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1, dtype=np.uint64)


def estimated_similarity(signatures: np.ndarray, signature: np.ndarray) -> np.ndarray:
    """Similarity of each row of packed signatures to one, corrected for bits that agree by chance."""
    unlike = signatures ^ signature
    unlike |= unlike >> np.uint64(1)
    unlike |= unlike >> np.uint64(2)
    alike = 1 - np.bitwise_count(unlike & _EACH).sum(axis=1) / HASHES
    chance = 1 / (1 << BITS)
    return (alike - chance) / (1 - chance)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted shingle sets have a Jaccard similarity of at least the threshold."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= THRESHOLD_PERCENT * (len(a) + len(b) - shared)


def linked_parts(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first of those it is linked with, directly or through others."""
    minhash = MinHash(HASHES)
    signatures = np.array([packed(minhash(s)) for s in sets])
    sizes = np.array([len(s) for s in sets])
    part = np.arange(len(sets))
    for i in range(1, len(sets)):
        near = estimated_similarity(signatures[:i], signatures[i])
        possible = 100 * np.minimum(sizes[:i], sizes[i]) >= THRESHOLD_PERCENT * np.maximum(sizes[:i], sizes[i])
        others = np.flatnonzero(possible & (near >= THRESHOLD_PERCENT / 100 - ESTIMATE_MARGIN))
        others = others[np.argsort(-near[others], kind="stable")]
        while len(others):
            if similar(sets[others[0]], sets[i]):
                low, high = sorted((part[others[0]], part[i]))
                part[part == high] = low
                others = others[part[others] != low]
            else:
                others = others[1:]
    return part


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document the size and two hashes of its shingle set, and its band keys."""
    minhash = MinHash(HASHES)
    for batch in batches:
        rows: dict[str, list] = {"doc_id": batch.column(0), "n_shingles": [], "set_sum": [], "set_mix": [], "bands": []}
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            rows["n_shingles"].append(len(shingles))
            rows["set_sum"].append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            mixed = (shingles ^ (shingles >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            rows["set_mix"].append(int((mixed ^ (mixed >> np.uint64(32))).sum(dtype=np.uint64).view(np.int64)))
            rows["bands"].append(band_keys(minhash(shingles), BANDS) if len(shingles) else None)
        yield pa.RecordBatch.from_pydict({**rows, "bands": pa.array(rows["bands"], pa.list_(pa.int64()))})


def _link(group: pd.DataFrame) -> pd.DataFrame:
    """``a, b``: each document of a group and the smallest id of its part."""
    group = group.sort_values("id")
    ids = group["id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[linked_parts([shingle_set(t) for t in group["text"]])]})


def _links_in_large_groups(link: Callable[..., DataFrame], shared: DataFrame, members: DataFrame) -> DataFrame:
    """``a, b``: each member of a group too large for one task and the smallest id it is linked with.

    Documents that share a band are linked first, a bounded number at a time,
    which joins nearly all of a group into one part. A link that this missed
    has at least one end outside the largest part, so the documents outside
    it then meet the whole group, both in blocks.
    """
    load = F.sum("n_shingles").over(Window.partitionBy("key"))
    near = shared.where(F.col("band") < SPREAD_BANDS).join(members.select("id"), "id").withColumn("load", load)
    near = near.withColumn("block", F.pmod(F.xxhash64("id", "band"), F.ceil(F.col("load") / GROUP_SHINGLES)))
    first = cut_lineage(link(near, "key", "block"))
    parts = connected_components(first).withColumnRenamed("component", "part")
    parts = cut_lineage(members.join(parts, "id", "left").withColumn("part", F.coalesce("part", "id")))

    sizes = parts.groupBy("component", "part").agg(F.sum("n_shingles").alias("of_part"))
    largest = sizes.groupBy("component").agg(F.max(F.struct("of_part", "part")).alias("largest"), F.sum("of_part").alias("all"))
    half = GROUP_SHINGLES / 2
    largest = largest.select(
        "component", F.col("largest.part").alias("largest"), F.ceil(F.col("all") / half).cast("int").alias("across"),
        F.ceil((F.col("all") - F.col("largest.of_part")) / half).cast("int").alias("down"),
    )
    rows = parts.join(largest.where("down > 0"), "component")

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(count)), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    everyone = rows.select("id", "component", block("across").alias("column"), every("down").alias("row"))
    outside = rows.where("part <> largest").select("id", "component", every("across").alias("column"), block("down").alias("row"))
    second = link(everyone.unionByName(outside).distinct(), "component", "column", "row")
    return connected_components(first.unionByName(second)).select(F.col("id").alias("a"), F.col("component").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles is at least 0.75. ``component_id`` is the smallest id
    that links lead to, and ``kept`` marks that document. NULL and empty texts
    have no shingles and no links. Rows that share a ``doc_id`` should share
    their text and are then kept or not together; rows without ``doc_id`` are
    their own and kept, with a NULL component.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    prints = cut_lineage(
        texts.mapInArrow(_fingerprints, "doc_id long, n_shingles long, set_sum long, set_mix long, bands array<long>")
    )
    same = ["n_shingles", "set_sum", "set_mix"]
    known = prints.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = known.groupBy(*same).agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("rows"))
    classes = cut_lineage(classes)
    copied = classes.where("rows > 1").drop("rows")
    further = known.join(copied, same).where("doc_id <> class_id").select("doc_id").distinct()
    firsts = known.join(broadcast_if_few_rows(further, FEW_ROWS), "doc_id", "left_anti").dropDuplicates(["doc_id"])

    keys = firsts.select(F.col("doc_id").alias("id"), "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    shared = cut_lineage(keys.join(shared, "key").select("id", "first", "n_shingles", "band", "key"))
    groups = connected_components(shared.select(F.col("id").alias("a"), F.col("first").alias("b")))

    members = cut_lineage(shared.select("id", "n_shingles").distinct().join(groups, "id"))
    size = F.sum("n_shingles").alias("size")
    large = cut_lineage(members.groupBy("component").agg(size).where(F.col("size") > GROUP_SHINGLES))

    def link(rows: DataFrame, *by: str) -> DataFrame:
        rows = broadcast_if_few_rows(rows.select("id", *by), FEW_ROWS)
        return texts.join(rows, texts["doc_id"] == rows["id"]).groupBy(*by).applyInPandas(_link, "a long, b long")

    links = link(members.join(broadcast_if_few_rows(large, FEW_ROWS), "component", "left_anti"), "component")
    if not large.isEmpty():
        links = links.unionByName(_links_in_large_groups(link, shared, members.join(large, "component")))
    links = links.where("a <> b").select(F.col("a").alias("class_id"), F.col("b").alias("linked"))

    out = prints.select("doc_id", *same).join(broadcast_if_few_rows(copied, FEW_ROWS), same, "left")
    out = out.withColumn("class_id", F.coalesce("class_id", "doc_id"))
    out = out.join(broadcast_if_few_rows(cut_lineage(links.distinct()), FEW_ROWS), "class_id", "left")
    out = out.withColumn("component_id", F.coalesce("linked", "class_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return out.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, columns unchanged.

    Of rows that share a ``doc_id`` one stays; rows without one all stay.
    """
    groups = cut_lineage(near_duplicates(docs))
    copies = groups.where("NOT kept").select("doc_id").distinct()
    rest = docs.join(broadcast_if_few_rows(copies, FEW_ROWS), "doc_id", "left_anti").select(docs.columns)
    again = groups.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if again.isEmpty():
        return rest
    again = broadcast_if_few_rows(cut_lineage(again), FEW_ROWS)
    once = rest.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return rest.join(again, "doc_id", "left_anti").select(docs.columns).unionByName(once)
