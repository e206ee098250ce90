"""Passages that repeat across documents, by MinHash over paragraphs of 50 words.

Line breaks don't tell where a copied passage begins, so every run of 50 words
counts as a paragraph. Its minimum is taken for each of a few hash functions;
neighbouring paragraphs mostly share their minima, so there are few. A paragraph
is filed under its minimum together with the smallest shingle just before, and
again with the one just after. So a phrase alone, however common, joins nothing.

A document that shares a key with others is compared with the first of them, on
the whole texts: a passage counts if it has at least 50 words and every 50 words
of it reach a Jaccard similarity of 0.75 on five-word shingles.

The other documents under a key may share more with each other than with the
first. A passage among them that covers the key's place reaches far enough to one
side of it. So each of them is filed again under the run of shingles that goes on
from the place to the left, and under the one to the right, both long enough to
hold something that the first lacks. Runs grow until they are as long as a passage,
which takes six rounds at most, and a line that many documents hold in different
surroundings falls apart instead of being compared pair by pair. A passage that
goes on in others where the first breaks off is looked for once, by the paragraphs
that reach just beyond its ends.

Documents linked by passages form clusters; in each, the first copy stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import cut_lineage, read_table
from strata.llm.graph import connected_components
from strata.llm.shingles import SHINGLE_WORDS, MinHash, paired_keys, rolling, stretch_minima, word_hashes

MIN_WORDS = 50
HASHES = 4
BESIDE = 10  # shingles before or after a minimum that a key covers too
SIMILARITY = 0.75
WINDOW = MIN_WORDS - SHINGLE_WORDS + 1  # shingles of the shortest passage
FIRST_STEP = 15  # shingles that a single one is extended by; a changed word leaves more than that on one side
RUN_LENGTHS = 64  # a run is kept as one number, its start times this plus its length, as most of what is shuffled are runs
SENT_IDS = 1_000_000  # ids, at most, that every executor gets to pick the texts to compare


def paragraph_keys(text: str | None, minhash: MinHash) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a text's paragraphs and the places of their minima; none for texts shorter than a passage.

    A key that repeats within the length of a paragraph is given once.
    """
    shingles = rolling(word_hashes(text), SHINGLE_WORDS)
    if len(shingles) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places = stretch_minima(shingles, WINDOW, minhash)
    beside = np.lib.stride_tricks.sliding_window_view(shingles, BESIDE).min(axis=1)
    before, after = places[places >= BESIDE], places[places < len(beside) - 1]
    keys = np.concatenate([paired_keys(beside[before - BESIDE], shingles[before]), paired_keys(shingles[after], beside[after + 1])])
    places = np.concatenate([before, after])
    order = np.lexsort((places, keys))
    keys, places = keys[order], places[order]
    new = np.ones(len(keys), bool)
    new[1:] = (np.diff(keys) != 0) | (np.diff(places // WINDOW) != 0)
    return keys[new], places[new]


def longer_runs(known: list[int], start: int, end: int) -> set[tuple[int, int]]:
    """Runs around the shingles from ``start`` to ``end`` that hold something not ``known``.

    ``known`` counts the known shingles before each place. Every passage that
    covers the given run covers one of these too, as it goes on by at least half
    of what the run lacks on one side.
    """
    found, open_ = set(), {(start, end)}
    while open_:
        start, end = open_.pop()
        if end - start >= WINDOW:
            continue
        step = FIRST_STEP if end - start == 1 else math.ceil((WINDOW - end + start) / 2)
        for first, last in ((start - step, end), (start, end + step)):
            if first >= 0 and last < len(known):
                (open_ if known[last] - known[first] == last - first else found).add((first, last))
    return found


def run_keys(shingles: np.ndarray, runs: set[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """``(start, end, key)`` of runs of shingles; equal runs have equal keys."""
    data = shingles.tobytes()
    return [(a, b, xxhash.xxh3_64_intdigest(data[8 * a : 8 * b]) - (1 << 63)) for a, b in runs]


class Words:
    """A text's hashed shingles, and what comparisons derive from them, each computed once."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""
        self.shingles = rolling(word_hashes(text), SHINGLE_WORDS)

    @cached_property
    def ordered(self) -> np.ndarray:
        return np.sort(self.shingles)

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Where every word starts and ends, in code points."""
        letters = np.frombuffer(self.text.encode("utf-32-le"), "<u4")
        inside = np.zeros(len(letters) + 2, np.int8)
        inside[1:-1] = (letters != 32) & ((letters < 9) | (letters > 13))
        turns = np.diff(inside)
        return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)

    def held_by(self, other: Words) -> np.ndarray:
        """Which of the shingles another text has too."""
        if not len(other.shingles):
            return np.zeros(len(self.shingles), bool)
        return other.ordered[np.searchsorted(other.ordered, self.shingles).clip(max=len(other.ordered) - 1)] == self.shingles


def shared_passages(found: np.ndarray) -> list[tuple[int, int]]:
    """Passages ``(first word, end)`` of a text that another holds too, given which shingles are ``found`` there."""
    size = WINDOW
    if len(found) < size:
        return []
    counts = np.concatenate([[0], np.cumsum(found)])
    shared = counts[size:] - counts[:-size]
    starts = np.flatnonzero(shared >= SIMILARITY * (2 * size - shared))
    passages = []
    for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []:
        hits = run[0] + np.flatnonzero(found[run[0] : run[-1] + size])
        first, end = int(hits[0]), int(hits[-1]) + SHINGLE_WORDS
        if end - first >= MIN_WORDS:
            passages.append((first, end))
    return passages


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    minhash = MinHash(HASHES)
    for batch in batches:
        filed = [paragraph_keys(text.as_py(), minhash) for text in batch.column(1)]
        ids = np.repeat(np.array(batch.column(0)), [len(keys) for keys, _ in filed])
        keys, places = (np.concatenate(column) for column in zip(*filed, strict=True)) if filed else (ids, ids)
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "key": pa.array(keys, pa.int64()), "run": pa.array(places * RUN_LENGTHS + 1, pa.int64())})


def _compare(batches: Iterator[pd.DataFrame], go_on: bool = True) -> Iterator[pd.DataFrame]:
    """The passages that two documents share, once as they lie in either.

    Rows without words are keys of runs of shingles to file the document under
    next: around the keys outside of all passages and, to ``go_on``, of the
    paragraphs that reach one shingle beyond a passage.
    """
    for batch in batches:
        rows, other = [], Words(None)
        for doc, first, filed, text, first_text in batch[["doc_id", "first", "runs", "text", "first_text"]].itertuples(index=False):
            own = Words(text)
            if first_text != other.text:  # the same first document often comes many times in a row
                other = Words(first_text)
            known = own.held_by(other)
            shared = shared_passages(known)
            inside = np.zeros(len(known), bool)
            for a, b, words, passages, stays in (
                (doc, first, own, shared, False),
                (first, doc, other, shared_passages(other.held_by(own)), True),
            ):
                rows += [(a, words.spans[0][s], words.spans[1][e - 1], e - s, b, stays, 0) for s, e in passages]
            for s, e in shared:
                inside[s : e - SHINGLE_WORDS + 1] = True
            # Rows that share an id may hold a shorter text than the one that was filed.
            filed = [(run // RUN_LENGTHS, run // RUN_LENGTHS + run % RUN_LENGTHS) for run in filed.tolist()]
            left = {(a, b) for a, b in filed if b <= len(known) and not inside[a:b].all()}
            runs = set()
            if left:
                before = np.concatenate([[0], np.cumsum(known)]).tolist()
                runs.update(*(longer_runs(before, a, b) for a, b in left))
            if go_on:
                beyond = [a for s, e in shared for a in (s - 1, e - SHINGLE_WORDS + 2 - WINDOW)]
                runs.update((a, a + WINDOW) for a in beyond if 0 <= a <= len(known) - WINDOW)
            rows += [(doc, a, b, 0, first, False, key) for a, b, key in run_keys(own.shingles, runs)]
        yield pd.DataFrame(rows, columns=["doc_id", "start", "end", "n_words", "other_id", "stays", "key"])


def _compare_with_first(filed: DataFrame, texts: DataFrame, go_on: bool) -> DataFrame:
    """What ``_compare`` finds between every document and the first one under each of its keys."""
    # Dealt by key once: the firsts and the join read the same columns, so that Spark uses that shuffle for both.
    filed = filed.where("doc_id IS NOT NULL AND key IS NOT NULL").repartition("key")
    first, last = (least(F.struct("doc_id", "run"))["doc_id"] for least in (F.min, F.max))
    shared = filed.groupBy("key").agg(first.alias("first"), last.alias("last")).where("first < last")
    pairs = filed.join(shared.drop("last").hint("merge"), "key").where("doc_id <> first").groupBy(F.col("doc_id").alias("own"), "first")
    pairs = cut_lineage(pairs.agg(F.collect_list("run").alias("runs")))
    ids = cut_lineage(pairs.select(F.explode(F.array("own", "first")).alias("doc_id")).distinct())
    if ids.count() <= SENT_IDS:
        texts = texts.join(F.broadcast(ids), "doc_id", "left_semi")
    # Both joins take the texts under the same names, so that Spark shuffles them once and reads that twice.
    compared = pairs.join(texts.alias("t"), F.col("own") == F.col("t.doc_id")).select("own", "first", "runs", F.col("t.text").alias("own_text"))
    compared = compared.join(texts.alias("o"), F.col("first") == F.col("o.doc_id")).select(
        F.col("own").alias("doc_id"), "first", "runs", F.col("own_text").alias("text"), F.col("o.text").alias("first_text")
    )
    schema = "doc_id long, start long, end long, n_words long, other_id long, stays boolean, key long"
    return cut_lineage(compared.mapInPandas(lambda batches: _compare(batches, go_on), schema))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that another document holds too.

    Columns: ``doc_id``; ``start`` and ``end`` in code points; ``n_words``;
    ``other_id``, a document with the same passage; ``stays``, false where a
    smaller ``doc_id`` holds the passage; ``cluster_id``, the smallest id
    among documents linked by passages. Documents without such passages, with
    fewer than 50 words, or without id or text, give no row. Rows that share
    a ``doc_id`` count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    filed = texts.mapInArrow(_file, "doc_id long, key long, run long")
    found = None
    while found is None or not filed.isEmpty():
        compared = _compare_with_first(filed, texts, go_on=found is None)
        passages = compared.where("n_words > 0").drop("key")
        found = passages if found is None else found.unionByName(passages)
        filed = compared.where("n_words = 0").select("doc_id", "key", (F.col("start") * RUN_LENGTHS + F.col("end") - F.col("start")).alias("run"))
    clusters = connected_components(found.where("NOT stays").select(F.col("doc_id").alias("a"), F.col("other_id").alias("b")))
    found = found.groupBy("doc_id", "start", "end", "n_words").agg(F.min("other_id").alias("other_id"), F.min("stays").alias("stays"))
    return found.join(clusters.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster_id")), "doc_id")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of at least 50 words that repeat across documents."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
