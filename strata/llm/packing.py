"""Pack documents, in their order, into training sequences of a fixed length.

The tokens of all documents of a partition follow each other, each document
closed by a separator. A dynamic program chooses where one sequence ends and
the next begins. It minimises padding plus a penalty for cutting a document:
small at the end of a sentence, larger inside one, none between documents.
The best start of the sequence that ends at a given cut lies in a sliding
window over the earlier cuts, which a monotone queue holds. A sequence whose
length is a power of two needs no padding, so such lengths are tried too.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0
SENTENCE_PENALTY = 2  # in tokens of padding
INSIDE_PENALTY = 24
EXTRA_SEQUENCE_PENALTY = 4
CUT_SPACING = 16  # cuts inside a document lie at least this far apart ...
FORCED_SPACING = 64  # ... and at most this far
BLOCK_TOKENS = 1 << 18  # tokens that one run of the dynamic program covers
CACHED_WORDS = 200_000

# How this family of byte-level vocabularies splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WIDE_SPACE = re.compile(r"\s \s")
PIECE_COLUMNS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(),
}
PIECE_SCHEMA = ", ".join(f"`{name}` bigint" for name in PIECE_COLUMNS)


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Token ids of whole texts, as the ``tokenizers`` library gives them for a byte-level BPE file.

    Most words of a text have occurred before. They are kept with their ids;
    only the new ones go through the merges, all of a text at once. The library's
    own tokenizer takes much memory in every worker, so it is loaded only for texts
    that spell out an added token.
    """

    def __init__(self, tokenizer_json: str) -> None:
        import tiktoken

        self.tokenizer_json = tokenizer_json
        settings = json.loads(tokenizer_json)
        byte_of, vocabulary = _byte_of(), settings["model"]["vocab"]
        added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        core = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.encode_ordinary = core.encode_ordinary
        self.width = np.zeros(max([*vocabulary.values(), *added.values()]) + 1, np.int64)
        self.ends_sentence = np.zeros(len(self.width), bool)
        for token, i in ranks.items():
            self.width[i] = len(token)
            self.ends_sentence[i] = token.rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n"))
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.words = {"": b""}  # a text that starts with a space has an empty first part

    @cached_property
    def plain(self) -> Tokenizer:
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.tokenizer_json)

    def _learn(self, new: list[str]) -> None:
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words = {"": b""}
        ids = np.array(self.encode_ordinary("".join(new)), "<u4")
        ends = np.cumsum(self.width[ids])
        stops = np.searchsorted(ends, np.cumsum([len(w.encode()) for w in new])) + 1
        joined, at = ids.tobytes(), 0
        for word, stop in zip(new, stops.tolist(), strict=True):
            self.words[word] = joined[4 * at : 4 * stop]
            at = stop

    def encode(self, text: str) -> np.ndarray:
        if self.added and self.added.search(text):
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, "<u4")
        if _WIDE_SPACE.search(text) or "\0" in text:  # words can't be told apart by single spaces
            return np.array(self.encode_ordinary(text), "<u4")
        parts = text.replace(" ", "\0 ").split("\0")
        new = [w for w in dict.fromkeys(parts) if w not in self.words]
        if len(new) > CACHED_WORDS // 2:
            return np.array(self.encode_ordinary(text), "<u4")
        if new:
            self._learn(new)
            if missing := [w for w in dict.fromkeys(parts) if w not in self.words]:  # the store was emptied in between
                self._learn(missing)
        return np.frombuffer(b"".join(map(self.words.__getitem__, parts)), "<u4")


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, kept over its tasks."""
    return WordEncoder(tokenizer_json)


def cut_points(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[list[int], list[int]]:
    """Places where a sequence may end, and the penalty of each.

    ``ends`` are the ends of documents in ``ids``, the last one included.
    """
    penalty = np.full(len(ids) + 1, INSIDE_PENALTY)
    sentences = np.flatnonzero(ends_sentence[ids]) + 1
    sentences = sentences[np.diff(sentences // CUT_SPACING, prepend=-1) > 0]
    penalty[sentences] = SENTENCE_PENALTY
    penalty[ends] = 0
    places = np.unique(np.concatenate([[0], np.arange(0, len(ids), FORCED_SPACING), sentences, ends]))
    return places.tolist(), penalty[places].tolist()


def best_cuts(places: list[int], penalty: list[int], size: int = SEQUENCE_TOKENS) -> list[int]:
    """Ends of the sequences that cover everything up to the last place at the least cost.

    Neighbouring places lie at most ``size`` apart; the first place is 0.
    """
    powers = [1 << k for k in range(size.bit_length()) if 1 << k < size]
    index = {p: i for i, p in enumerate(places)}
    cost, came = [0], [0]
    queue, standing = deque([0]), [0]  # cuts of rising cost + place; that sum for each cut
    for j in range(1, len(places)):
        end = places[j]
        while places[queue[0]] < end - size:
            queue.popleft()
        best = queue[0]
        least = standing[best] + size - end
        for length in powers:
            i = index.get(end - length)
            if i is not None and cost[i] < least:
                best, least = i, cost[i]
        least += penalty[j] + EXTRA_SEQUENCE_PENALTY
        cost.append(least)
        came.append(best)
        standing.append(least + end)
        while queue and standing[queue[-1]] >= least + end:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(places) - 1
    while j > 0:
        cuts.append(places[j])
        j = came[j]
    return cuts[::-1]


def pack_stream(
    documents: Iterable[tuple[int | None, np.ndarray]], ends_sentence: np.ndarray, size: int = SEQUENCE_TOKENS
) -> Iterator[list[tuple]]:
    """Lists of pieces ``(document id, start, ids, document's tokens, sequence, offset)``, in order.

    Holds one block of tokens at a time. All sequences of a block but the
    last few are final; the rest moves into the next block.
    """
    held: list[tuple[int | None, int, np.ndarray, int]] = []  # document, its ids before these, ids, all its tokens
    waiting, sequence = 0, 0

    def close(last: bool) -> Iterator[tuple]:
        nonlocal held, waiting, sequence
        ids = np.concatenate([h[2] for h in held])
        ends = np.cumsum([len(h[2]) for h in held])
        cuts = best_cuts(*cut_points(ids, ends, ends_sentence), size)
        cuts = cuts if last else cuts[:-3]
        at, offset, k, rest = 0, 0, 0, []
        for doc, before, tokens, total in held:
            done = 0
            while done < len(tokens) and k < len(cuts):
                take = min(len(tokens) - done, cuts[k] - at)
                yield doc, before + done, tokens[done : done + take], total, sequence, offset
                at, done, offset = at + take, done + take, offset + take
                if at == cuts[k]:
                    k, offset, sequence = k + 1, 0, sequence + 1
            if done < len(tokens):
                rest.append((doc, before + done, tokens[done:], total))
        held, waiting = rest, sum(len(h[2]) for h in rest)

    for doc, ids in documents:
        held.append((doc, 0, ids, len(ids)))
        waiting += len(ids)
        if waiting >= BLOCK_TOKENS:
            yield list(close(last=False))
    if held:
        yield list(close(last=True))


def pack_documents(docs: DataFrame, tokenizer_path: str, with_ids: bool = True) -> DataFrame:
    """One row per piece: which part of which document lies where in which sequence.

    ``docs`` holds ``doc_id`` and ``text``. Columns: ``doc_id``; ``start``,
    the document's ids before the piece; ``length``; ``ids_crc32`` over the
    ids as little-endian 32-bit numbers; ``doc_tokens`` with the separator;
    ``sequence_id``; ``offset`` in the sequence; and ``ids`` on request.

    Each partition is packed for itself, in its rows' order, so a lost task
    is simply run again. NULL and empty texts give the separator alone; rows
    with the same or no ``doc_id`` are packed one by one; no rows, no pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        first = TaskContext.get().partitionId() << 33
        separator = np.array([SEPARATOR_ID], "<u4")

        def encoded() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    yield doc, np.concatenate([encoder.encode(text.as_py() or ""), separator])

        for pieces in pack_stream(encoded(), encoder.ends_sentence):
            docs_, starts, ids, totals, sequences, offsets = zip(*pieces, strict=True) if pieces else [()] * 6
            columns = [
                docs_, starts, array("q", map(len, ids)), array("q", map(zlib.crc32, ids)), totals,
                [first + s for s in sequences], offsets,
            ]
            arrays = [pa.array(c, pa.int64()) for c in columns]
            names = list(PIECE_COLUMNS)
            if with_ids:
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate([*ids, separator[:0]]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(pack, schema)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents, encoded with the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path, with_ids=False)
