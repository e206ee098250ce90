"""Count the tokens of a unigram vocabulary without building them.

An Aho-Corasick automaton lists the vocabulary's pieces that end at every
character of a word. A dynamic program keeps the best score of the word so
far and how many tokens it takes, nothing else. Ties are settled as the
``tokenizers`` library settles them: of equal scores, the longer last piece
wins. Characters outside the vocabulary count as their bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table

SPACE = "▁"  # stands for a space within pieces
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 500_000
_SPACED = re.compile(" +[^ ]*")


class TokenCounter:
    """Tokens of whole texts under ``pieces``, a list of ``(piece, score)``."""

    def __init__(self, pieces: list[tuple[str, float]]) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        # Words can be counted one by one if no piece reaches into the next one.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)
        self.words: dict[str, int] = {}

    def _pieces(self, text: str) -> int:
        """Number of tokens on the best path through ``text``."""
        score, tokens = [0.0] * (len(text) + 1), [0] * (len(text) + 1)
        reached = 0  # places up to here are settled

        def step_over(until: int) -> None:
            """Settle places where no piece ends: only an unknown character leads there."""
            nonlocal reached
            while reached < until:
                character = text[reached]
                reached += 1
                score[reached] = float("-inf")
                if character not in self.single:
                    score[reached] = score[reached - 1] + self.unknown
                    tokens[reached] = tokens[reached - 1] + len(character.encode())

        # Matches come by their end, the longest first.
        last, unknown = -1, False
        for end, (length, value) in self.automaton.iter(text):
            end += 1
            if end != last:
                step_over(end - 1)
                last, reached = end, end
                score[end], unknown = float("-inf"), text[end - 1] not in self.single
            candidate = score[end - length] + value
            if candidate > score[end]:
                score[end], tokens[end] = candidate, tokens[end - length] + 1
            if unknown:
                candidate = score[end - 1] + self.unknown
                if candidate > score[end]:
                    score[end], tokens[end] = candidate, tokens[end - 1] + len(text[end - 1].encode())
        step_over(len(text))
        return tokens[-1]

    def count(self, text: str | None) -> int:
        """Tokens of ``text`` with a space put before it; 0 for NULL and empty texts."""
        if not text:
            return 0
        if not self.by_word:
            return self._pieces(SPACE + text.replace(" ", SPACE))
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [w[1:] for w in _SPACED.findall(" " + text)]
        else:
            words = text.split(" ")
        known, total = self.words, 0
        for word in words:
            tokens = known.get(word)
            if tokens is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                tokens = known[word] = self._pieces(SPACE + word.replace(" ", SPACE))
            total += tokens
        return total


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece file, without control, byte and unknown pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [
        (model.id_to_piece(i), model.get_score(i))
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))
    ]


@lru_cache(maxsize=2)
def _counter(pieces: tuple[tuple[str, float], ...]) -> TokenCounter:
    """One counter per worker process, kept over its tasks."""
    return TokenCounter(list(pieces))


def token_count(text: Column, pieces: list[tuple[str, float]]) -> Column:
    """Number of tokens of each whole text."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tuple(pieces))
        for texts in batches:
            yield texts.map(counter.count, na_action=None).astype("int64")

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(count, "long")(text)


def count_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 32k pieces in ``TOKENIZER_DIR``, read as a unigram vocabulary."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", token_count(F.col("text"), pieces).alias("n_tokens"), F.length("text").alias("n_characters"))
