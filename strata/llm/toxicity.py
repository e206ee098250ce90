"""Score texts for toxicity with a small convolutional network.

Words are hashed, whole and by their first letters, so that inflected forms of
a known stem are recognised; the embeddings of a word's hashes are added up.
Filters over one, two and three words slide along the whole text, and the
strongest response of each decides. All labelled documents train the network:
their words are counted together, then each task trains on a share of them, and
what the tasks learned is averaged. Thresholds are calibrated by language. Texts
are shuffled once, to their labels, and stay in these shares for every step.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table

WIDTHS = (1, 2, 3)
FILTERS, DIMENSIONS = 8, 8
BUCKETS = 1 << 17
PREFIXES = (4, 5, 6, 7)
DOCS_PER_SHARE = 4_000  # documents, about, that one task trains on
EPOCHS = 6
RATE = 0.1
SETTLED = 0.05  # a text scored this close to its label changes nothing, and rests for an epoch
THRESHOLD = 0.3
CACHED_WORDS = 100_000
STRETCH = 1 << 16  # words of a text that are convolved at once
STEPS = 10_000  # thresholds are told apart by this fraction of 1

TEXTS_AT_ONCE = 64  # whose new words are looked up together
LONGEST_IN_STEP = 32  # bytes; longer words are hashed one by one

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_NOT_LETTERS_IN_LINE = re.compile(r"(?:(?!\n)[\W\d_])+")
_CRC = np.array([zlib.crc32(bytes([i ^ 0xFF])) ^ 0xFF000000 for i in range(256)], np.uint32)  # by the state's low byte


def word_buckets(word: str) -> list[int]:
    """Buckets of a lower-case word and of its beginnings; 0, which stays empty, fills up the list."""
    word = _NOT_LETTERS.sub("", word)
    parts = [word] if word else []
    parts += [f"{word[:n]}*" for n in PREFIXES if len(word) >= n]
    return [1 + zlib.crc32(p.encode()) % (BUCKETS - 1) for p in parts] + [0] * (len(PREFIXES) + 1 - len(parts))


def buckets_of(words: list[str]) -> np.ndarray:
    """``word_buckets`` of every word, a row each; all words are hashed together, byte by byte."""
    out = np.zeros((len(words), len(PREFIXES) + 1), np.int32)
    letters = np.frombuffer((_NOT_LETTERS_IN_LINE.sub("", "\n".join(words)) + "\n").encode(), np.uint8)
    ends = np.flatnonzero(letters == ord("\n"))[: len(words)]
    starts = np.concatenate([[0], ends + 1])[: len(words)]
    lengths = ends - starts
    for i in np.flatnonzero(lengths > LONGEST_IN_STEP):
        out[i] = word_buckets(words[i])
    rows = np.flatnonzero((lengths > 0) & (lengths <= LONGEST_IN_STEP))
    rows = rows[np.argsort(-lengths[rows], kind="stable")]
    starts, lengths = starts[rows], lengths[rows]
    state, characters = np.full(len(rows), 0xFFFFFFFF, np.uint32), np.zeros(len(rows), np.int32)

    def advance(state: np.ndarray, byte: np.ndarray | np.uint32) -> np.ndarray:
        return _CRC[(state ^ byte) & np.uint32(0xFF)] ^ (state >> np.uint32(8))

    def bucket(state: np.ndarray) -> np.ndarray:
        return 1 + (~state % np.uint32(BUCKETS - 1)).astype(np.int32)

    for done in range(1, int(lengths.max(initial=0)) + 1):
        left = np.searchsorted(-lengths, -done, side="right")  # the longest words come first
        state[:left] = advance(state[:left], letters[starts[:left] + done - 1])
        ended = letters[starts[:left] + done] & 0xC0 != 0x80  # the next byte begins another character
        characters[:left] += ended
        for column, size in enumerate(PREFIXES, 1):
            if size <= done:
                at = np.flatnonzero(ended & (characters[:left] == size))
                out[rows[at], column] = bucket(advance(state[at], np.uint32(ord("*"))))
    out[rows, 0] = bucket(state)
    return out


def _summed(table: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """The embedding of each row of buckets."""
    total = table.take(buckets[:, 0], axis=0)
    for column in buckets.T[1:]:
        total += table.take(column, axis=0)
    return total


class ToxicityModel:
    """Embeddings, filters and output weights; ``score`` gives 0 to 1."""

    def __init__(self, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        self.table = random.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.table[0] = 0
        self.kernels = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        for kernel in self.kernels:
            kernel[0, 0] += 1  # the first dimension starts as how telling a word is
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.output = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.level = np.full(1, -1, np.float32)
        self._rows: dict[str, int] = {}
        self._vectors = np.zeros((1024, DIMENSIONS), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, _rows={}, _vectors=np.zeros((1024, DIMENSIONS), np.float32))

    def _pooled(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter, and the word where it begins."""
        short = max(WIDTHS) - len(vectors)
        if short > 0:
            vectors = np.vstack([vectors, np.zeros((short, DIMENSIONS), np.float32)])
        most, where = [], []
        for width, kernel in zip(WIDTHS, self.kernels, strict=True):
            last = len(vectors) - width + 1
            response = vectors[:last] @ kernel[0]
            for i in range(1, width):
                response += vectors[i : i + last] @ kernel[i]
            at = response.argmax(axis=0)
            where.append(at)
            most.append(response[at, np.arange(FILTERS)])
        return np.concatenate(most), np.concatenate(where)

    def _learn_words(self, words: list[str]) -> None:
        """Keep the embeddings of ``words`` at hand; earlier ones go if there are too many."""
        rows = self._rows
        new = [w for w in dict.fromkeys(words) if w not in rows]
        if new:
            if len(rows) + len(new) > CACHED_WORDS:
                rows.clear()
                new = list(dict.fromkeys(words))
            first = len(rows)
            while len(self._vectors) < first + len(new):
                self._vectors = np.vstack([self._vectors, np.zeros_like(self._vectors)])
            self._vectors[first : first + len(new)] = _summed(self.table, buckets_of(new))
            rows.update(zip(new, range(first, first + len(new)), strict=True))

    def _look_up(self, words: list[str]) -> np.ndarray:
        try:
            at = np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))
        except KeyError:
            self._learn_words(words)
            at = np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))
        return self._vectors.take(at, axis=0)

    def score(self, text: str | None) -> float:
        """Toxicity of a whole text; one without words gets the score of no evidence."""
        words = (text or "").lower().split()
        most = None
        for at in range(0, max(len(words), 1), STRETCH):
            found = self._pooled(self._look_up(words[at : at + STRETCH + max(WIDTHS) - 1]))[0]
            most = found if most is None else np.maximum(most, found)
        logit = np.maximum(most + self.bias, 0) @ self.output + self.level[0]
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    def scores(self, texts: list[str | None]) -> list[float]:
        """``score`` of every text; the new words of neighbouring short texts are looked up together."""
        out = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts[at : at + TEXTS_AT_ONCE]
            self._learn_words([w for t in some if t and len(t) < STRETCH for w in t.lower().split()])
            out += map(self.score, some)
        return out

    def fit(self, texts: list[str | None], labels: list[int]) -> ToxicityModel:
        """Train on labelled texts; without both labels present the model keeps its start."""
        y = np.array(labels, np.float32)
        if 0 < y.sum() < len(y):
            docs, of_word = _encoded(texts)
            self.start_from_counts(*_bucket_counts(docs, of_word, y), y.mean())
            self._descend(docs, of_word, y)
        return self

    def weights(self) -> list[np.ndarray]:
        return [self.table, *self.kernels, self.bias, self.output, self.level]

    def learned(self, texts: list[str | None], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """What training on further texts changes, and how much each weight was pulled; both in rows as ``_in_rows`` cuts them."""
        before = _in_rows(self.weights())
        pulled = self._descend(*_encoded(texts), np.array(labels, np.float32))
        return _in_rows(self.weights()) - before, _in_rows(pulled)

    def add(self, rows: np.ndarray, change: np.ndarray) -> None:
        """Change the weights in some of the rows that ``_in_rows`` cuts."""
        flat = _in_rows(self.weights())
        flat[rows] += change
        at = 0
        for weight in self.weights():
            weight[...] = flat.reshape(-1)[at : at + weight.size].reshape(weight.shape)
            at += weight.size
        self._rows.clear()

    def _descend(self, docs: list[np.ndarray], of_word: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Train by stochastic descent; the sums of squared gradients of all weights."""
        weights = self.weights()
        past = [np.full(w.shape, 0.1, np.float32) for w in weights]

        def step(number: int, index: tuple | np.ndarray | slice, gradient: np.ndarray) -> None:
            past[number][index] += gradient**2
            weights[number][index] -= RATE * gradient / np.sqrt(past[number][index])

        random = np.random.default_rng(1)
        resting = np.zeros(len(docs), bool)
        for _ in range(EPOCHS):
            for d in random.permutation(len(docs)):
                if resting[d]:
                    resting[d] = False
                    continue
                vectors = _summed(self.table, of_word[docs[d]])
                most, where = self._pooled(vectors)
                response = np.maximum(most + self.bias, 0)
                wrong = 1 / (1 + np.exp(-(response @ self.output + self.level[0]))) - y[d]
                if abs(wrong) < SETTLED:
                    resting[d] = True
                    continue
                back = wrong * self.output * (response > 0)
                for i, width in enumerate(WIDTHS):
                    own = slice(i * FILTERS, (i + 1) * FILTERS)
                    for offset in range(width):
                        at = where[own] + offset
                        inside = at < len(vectors)
                        if inside.any():
                            seen, pull = vectors[at[inside]], back[own][inside]
                            filters = np.flatnonzero(inside)
                            moved = self.kernels[i][offset][:, filters].T * pull[:, None]
                            gradient = np.zeros((DIMENSIONS, FILTERS), np.float32)
                            gradient[:, filters] = (seen * pull[:, None]).T
                            step(1 + i, (offset,), gradient)
                            word, first = np.unique(at[inside], return_inverse=True)
                            total = np.zeros((len(word), DIMENSIONS), np.float32)
                            np.add.at(total, first, moved)
                            buckets = of_word[docs[d][word]]
                            for column in range(buckets.shape[1]):
                                step(0, buckets[:, column], total)
                            self.table[0] = 0
                step(4, slice(None), back)
                step(5, slice(None), wrong * response)
                step(6, slice(None), np.array([wrong], np.float32))
        self._rows.clear()
        return [np.maximum(p - np.float32(0.1), 0) for p in past]

    def start_from_counts(self, seen: np.ndarray, toxic: np.ndarray, share: float) -> None:
        """Set the first dimension to how far a bucket's toxic documents exceed what chance gives."""
        expected = seen * np.float32(share)
        self.table[:, 0] += np.clip((toxic - expected) / np.sqrt(expected + 1), -1, 8) / 4
        self.table[0] = 0


def _encoded(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """Every text as numbers of its words, and the buckets of each word."""
    known: dict[str, int] = {}
    docs = []
    for text in texts:
        words = (text or "").lower().split()
        for word in words:
            if word not in known:
                known[word] = len(known)
        docs.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
    return docs, buckets_of(list(known))


def _bucket_counts(docs: list[np.ndarray], of_word: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents that each bucket occurs in, and the toxic ones among them."""
    seen, toxic = np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32)
    for words, label in zip(docs, y, strict=True):
        own = np.unique(of_word[np.unique(words)])
        seen[own] += 1
        toxic[own] += label
    return seen, toxic


def _in_rows(weights: list[np.ndarray]) -> np.ndarray:
    """All weights one after the other, in rows as wide as an embedding; zeros fill the last."""
    flat = np.concatenate([w.ravel() for w in weights])
    return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)


def train(docs: DataFrame, labels: DataFrame, docs_per_share: int = DOCS_PER_SHARE) -> tuple[ToxicityModel, dict[str, float]]:
    """A model and a threshold per language from all labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic``; rows without either are left
    out, and one toxic label outweighs others of the same document. A fifth of
    the documents is kept from training; each language's threshold is set
    there, halfway between the scores that its labels separate best, if it has
    at least ten toxic texts. Tasks of about ``docs_per_share`` documents each
    train from the same start; a weight takes the mean of their changes, in
    which a task counts by how much its documents pulled at that weight.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")).dropna()
    number = F.crc32(F.concat(F.lit("apart "), F.col("doc_id").cast("string")))
    # Ids alone tell how many shares there are, before any text moves.
    total, positive = docs.select("doc_id").join(known, "doc_id").where(number % 5 != 0).agg(F.count("toxic"), F.sum("toxic")).first()
    model = ToxicityModel()
    if not 0 < (positive or 0) < total:
        return model, {}
    shares = -(-total // docs_per_share)
    dealt = docs.select("doc_id", "text", "lang").repartition(shares, "doc_id")
    labelled = dealt.join(known.repartition(shares, "doc_id"), "doc_id").persist(StorageLevel.DISK_ONLY)
    try:
        used = labelled.where(number % 5 != 0).select("doc_id", "text", "toxic", F.xxhash64("doc_id", F.lit(5)).alias("order"))
        model.start_from_counts(*_counts_of_all(used), positive / total)
        model.add(*_learned_by_shares(used, model))
        return model, _thresholds(labelled.where(number % 5 == 0), model)
    finally:
        labelled.unpersist()


def _counts_of_all(used: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """``_bucket_counts`` of all documents together."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, toxic = np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32)
        for batch in batches:
            own = _bucket_counts(*_encoded(batch["text"].tolist()), batch["toxic"].to_numpy(np.float32))
            seen, toxic = seen + own[0], toxic + own[1]
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": found, "seen": seen[found], "toxic": toxic[found]})

    counted = used.select("text", "toxic").mapInPandas(counts, "bucket int, seen double, toxic double")
    counted = counted.groupBy("bucket").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")).toPandas()
    seen, toxic = np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32)
    seen[counted["bucket"]], toxic[counted["bucket"]] = counted["seen"], counted["toxic"]
    return seen, toxic


def _learned_by_shares(used: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Rows of weights and their mean change, after each partition of ``used`` has trained from ``model``."""
    start = pickle.dumps(model)
    columns = ["row", *[f"{kind}_{i}" for kind in ("change", "pulled") for i in range(DIMENSIONS)]]

    def share_learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        if parts:
            rows = pd.concat(parts).sort_values(["order", "doc_id"])
            change, pulled = pickle.loads(start).learned(rows["text"].tolist(), rows["toxic"].tolist())
            moved = np.flatnonzero(pulled.any(axis=1))
            yield pd.DataFrame(np.column_stack([moved, (change * pulled)[moved], pulled[moved]]), columns=columns)

    learned = used.mapInPandas(share_learned, ", ".join(f"{c} double" for c in columns))
    learned = learned.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns[1:]]).toPandas().sort_values("row")
    change, pulled = np.split(learned[columns[1:]].to_numpy(), 2, axis=1)
    return learned["row"].to_numpy(np.int64), (change / np.maximum(pulled, 1e-30)).astype(np.float32)


def _thresholds(kept: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """The best threshold of each language with at least ten toxic texts."""
    score = F.round(toxicity(F.col("text"), model) * STEPS) / STEPS
    scores = kept.select("lang", score.alias("score"), "toxic").groupBy("lang", "score").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("docs"))
    return {
        str(lang): best_threshold(part["score"].to_numpy(), part["toxic"].to_numpy(), part["docs"].to_numpy())
        for lang, part in scores.toPandas().groupby("lang")
        if part["toxic"].sum() >= 10
    }


def best_threshold(scores: np.ndarray, toxic: np.ndarray, docs: np.ndarray) -> float:
    """The score from which on texts are called toxic with the highest F1, between 0.1 and 0.9.

    Each score comes once, with its number of documents and of toxic ones.
    """
    order = np.argsort(-scores)
    ranked, hits = scores[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.cumsum(docs[order]) + toxic.sum())
    at = int(f1.argmax())
    below = ranked[at + 1] if at + 1 < len(ranked) else 0.0
    return float(np.clip((ranked[at] + below) / 2, 0.1, 0.9))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text under ``model``."""

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()), dtype="float64")

    scores.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(scores, "double")(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, whose labels training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score at or above their language's threshold.

    Columns and all other rows stay as they are; NULL and empty texts stay.
    """
    model, thresholds = train(docs, labels.where(~held_out(F.col("doc_id"))))
    limit = F.lit(THRESHOLD)
    for lang, value in thresholds.items():
        limit = F.when(F.col("lang") == lang, F.lit(value)).otherwise(limit)
    empty = F.coalesce(F.trim("text") == "", F.lit(True))
    return docs.where(empty | (toxicity(F.col("text"), model) < limit))


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, trained on labels outside the held-out quarter."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model, _ = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
