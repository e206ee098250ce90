"""Score texts for quality with a generalised additive model with pairwise interactions.

Every text becomes a row of simple measures. Each measure is cut into bins and
has a table with one number per bin; pairs of measures that act together have a
table with one number per pair of bins. A text's score follows from the sum of
the numbers that its bins name, so the tables tell which measure lowered it.

The tables are learned by boosting in cycles: each measure in turn gets a
shallow tree, fitted to what all others leave unexplained, and the tree's leaves
are added to the table. The pairs follow in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import cut_lineage, read_table

SAMPLE = 50_000  # labelled documents, at most, that training sees
THRESHOLD = 0.3
BINS, PAIR_BINS = 48, 8
PAIRS = 8
CYCLES = 120
RATE = 0.15
SMOOTHING = 4.0  # added to every leaf's weight, so that few documents move it little

MEASURES = (
    "words", "word_length", "longest_word", "distinct_words", "repeated_neighbours", "distinct_triples", "lines",
    "repeated_lines", "sentence_length", "upper", "digits", "sentence_marks", "symbols", "non_ascii",
)
_CHARACTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?'\"-()", "#$%&*+/<=>@[\\]^_`{|}~")
_CLASSES = np.array([np.bincount(np.frombuffer(c.encode(), np.uint8), minlength=256) for c in _CHARACTERS])


def measures(text: str | None) -> list[float]:
    """The measures of a whole text, in the order of ``MEASURES``; NULL counts as empty."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    count = max(len(words), 1)
    bytes_ = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size = max(int(bytes_.sum()), 1)
    upper, digits, marks, symbols = (_CLASSES @ bytes_ / size).tolist()
    return [
        np.log1p(len(words)),
        len(text) / count,
        np.log1p(max(map(len, words), default=0)),
        len(set(words)) / count,
        sum(map(eq, words, words[1:])) / count,
        len(set(zip(words, words[1:], words[2:]))) / count,
        len(lines) / count,
        1 - len(set(lines)) / len(lines),
        count / (1 + int(bytes_[[33, 46, 63]].sum())),
        upper,
        digits,
        marks,
        symbols,
        int(bytes_[128:].sum()) / size,
    ]


def _gain(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return pull**2 / (weight + SMOOTHING)


def _tree(pull: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of the tree that lowers the loss most; ``pull`` and ``weight`` are sums per bin."""
    if depth and len(pull) > 1:
        low, low_weight = np.cumsum(pull)[:-1], np.cumsum(weight)[:-1]
        gains = _gain(low, low_weight) + _gain(pull.sum() - low, weight.sum() - low_weight)
        cut = int(gains.argmax()) + 1
        return np.concatenate([_tree(pull[:cut], weight[:cut], depth - 1), _tree(pull[cut:], weight[cut:], depth - 1)])
    return np.full(len(pull), pull.sum() / (weight.sum() + SMOOTHING))


def _pair_tree(pull: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values per cell, and their gain, of the tree that cuts rows once and each part's columns once."""
    best = (-np.inf, 0, 0, 0)
    left, left_weight = np.cumsum(pull, axis=1)[:, :-1], np.cumsum(weight, axis=1)[:, :-1]
    total, total_weight = pull.sum(axis=1, keepdims=True), weight.sum(axis=1, keepdims=True)
    sides = [(left, left_weight), (total - left, total_weight - left_weight)]
    tops = [(np.cumsum(p, axis=0), np.cumsum(w, axis=0)) for p, w in sides]
    above = sum(_gain(p[:-1], w[:-1]) for p, w in tops)
    below = sum(_gain(p[-1] - p[:-1], w[-1] - w[:-1]) for p, w in tops)
    for row in range(len(pull) - 1):
        first, second = int(above[row].argmax()), int(below[row].argmax())
        best = max(best, (float(above[row, first] + below[row, second]), row + 1, first + 1, second + 1))
    gain, row, first, second = best
    values = np.zeros(pull.shape)
    for part in (np.s_[:row, :first], np.s_[:row, first:], np.s_[row:, :second], np.s_[row:, second:]):
        values[part] = pull[part].sum() / (weight[part].sum() + SMOOTHING)
    return values, gain


class AdditiveModel:
    """Bin limits, tables per measure and per pair of measures; ``score`` gives 0 to 1."""

    def __init__(self) -> None:
        self.level = 0.0
        self.limits: list[np.ndarray] = []
        self.coarse: list[np.ndarray] = []
        self.tables: list[np.ndarray] = []
        self.pairs: dict[tuple[int, int], np.ndarray] = {}

    def _bins(self, rows: np.ndarray, limits: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(own, column) for own, column in zip(limits, rows.T, strict=True)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Quality of texts given by their measures, one row each; 0.5 for all from a model without training."""
        total = np.full(len(rows), self.level)
        if self.tables and len(rows):
            for table, own in zip(self.tables, self._bins(rows, self.limits), strict=True):
                total += table[own]
            coarse = self._bins(rows, self.coarse)
            for (i, j), table in self.pairs.items():
                total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Learn from measures and labels of 0 or 1; without both labels, every text gets the same score."""
        y = labels.astype(float)
        if not len(y):
            return self
        share = (y.sum() + 1) / (len(y) + 2)
        self.level = float(np.log(share / (1 - share)))
        if y.min() == y.max():
            return self
        self.limits, self.coarse = (
            [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in rows.T]
            for bins in (BINS, PAIR_BINS)
        )
        self.tables = [np.zeros(len(own) + 1) for own in self.limits]
        bins, coarse = self._bins(rows, self.limits), self._bins(rows, self.coarse)
        total = np.full(len(y), self.level)

        def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-total))
            return np.bincount(cells, y - chance, size), np.bincount(cells, chance * (1 - chance), size)

        for _ in range(CYCLES):
            for table, own in zip(self.tables, bins, strict=True):
                step = RATE * _tree(*sums(own, len(table)))
                table += step
                total += step[own]

        def grid(i: int, j: int) -> tuple[tuple[int, int], np.ndarray]:
            shape = len(self.coarse[i]) + 1, len(self.coarse[j]) + 1
            return shape, coarse[i] * shape[1] + coarse[j]

        def pair_tree(i: int, j: int) -> tuple[np.ndarray, float]:
            shape, cells = grid(i, j)
            pull, weight = sums(cells, shape[0] * shape[1])
            return _pair_tree(pull.reshape(shape), weight.reshape(shape))

        usable = [i for i, own in enumerate(self.coarse) if len(own)]
        ranked = sorted(combinations(usable, 2), key=lambda pair: -pair_tree(*pair)[1])[:PAIRS]
        self.pairs = {(i, j): np.zeros(grid(i, j)[0]) for i, j in ranked}
        for _ in range(CYCLES // 4):
            for (i, j), table in self.pairs.items():
                step = RATE * pair_tree(i, j)[0]
                table += step
                total += step[coarse[i], coarse[j]]
        return self


def _measured(texts: pd.Series) -> pd.Series:
    return texts.map(measures, na_action=None)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """A model from at most ``sample`` labelled documents, drawn by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``quality``; rows without either are left
    out, and of contradictory labels of a document the lower one counts. Only
    the measures of the sampled texts leave the cluster.
    """
    known = labels.groupBy("doc_id").agg(F.min(F.col("quality").cast("int")).alias("quality")).dropna()
    drawn = cut_lineage(known.orderBy(F.xxhash64("doc_id", F.lit(12)), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # bounded by the limit
    rows = rows.select("doc_id", "quality", F.pandas_udf(_measured, "array<double>")("text").alias("measures"))
    # Rows that share an id count once, so the limit holds for them too.
    found = rows.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("measures").alias("measures")).toPandas()
    found = found.sort_values("doc_id")
    matrix = np.stack(found["measures"]) if len(found) else np.zeros((0, len(MEASURES)))
    return AdditiveModel().fit(matrix, found["quality"].to_numpy())


def quality(text: Column, model: AdditiveModel) -> Column:
    """Score of each whole text under ``model``; NULL and empty texts are scored by their length of zero."""

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([measures(t) for t in texts]).reshape(-1, len(MEASURES))))

    scores.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(scores, "double")(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, whose labels training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, trained on labels outside the held-out fifth."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
