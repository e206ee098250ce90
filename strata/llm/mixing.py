"""Mix sources to target weights by repeating and sampling whole documents.

Tokens are added up per source, the source's share of the mix is turned into
a repetition rate, and every document is emitted ``floor(rate)`` times plus
one more time with probability equal to the rate's fraction. The coin is a
hash of the document id, so reruns agree. Several coins are tried per source
and the one whose total lands nearest the target is kept: large documents
would otherwise move a small source far from its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import cut_lineage, read_table, word_count
from strata.operators.joins import broadcast_if_few_rows
from strata.operators.keys import surrogate_key

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
COINS = 32
# A row per source is sent to every task up to this many sources; beyond it the join shuffles.
FEW_SOURCES = 100_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Target size per source: ``source, source_size, target``.

    ``sizes`` holds ``source`` and ``size``. Sources in code point order,
    NULL last, take the weights in turn and share the whole size by weight. A
    target stops at ``max_repeats`` times its source's size and the excess is
    shared again by weight among the others. A source without words gets 0.
    """
    totals = cut_lineage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    ranked = surrogate_key(totals, "rank", [F.col("source").asc_nulls_last()])
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = cut_lineage(
        ranked.select(
            "source",
            "source_size",
            F.get(turn, ((F.col("rank") - 1) % len(weights)).cast("int")).alias("weight"),
            (F.col("source_size") * F.lit(float(max_repeats))).alias("most"),
        )
    )
    total = float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    # The size per unit of weight only rises as sources reach their limit, so this ends.
    unit, before = 0.0, -1.0
    while unit > before:
        stopped = F.col("most") <= F.lit(unit) * F.col("weight")
        taken, open_weight = ranked.agg(
            F.sum(F.when(stopped, F.col("most")).otherwise(0.0)), F.sum(F.when(~stopped, F.col("weight")).otherwise(0.0))
        ).first()
        before, unit = unit, (total - taken) / open_weight if open_weight else unit
    return ranked.select(
        "source", "source_size", F.least("most", F.lit(max(unit, before)) * F.col("weight")).alias("target")
    )


def _coin(doc_id: Column, number: int | Column) -> Column:
    """A number in [0, 1) that depends on the document id and the coin's number only."""
    number = F.lit(number) if isinstance(number, int) else number
    return F.shiftrightunsigned(F.xxhash64(doc_id, number.cast("int")), 11) / F.lit(float(1 << 53))


def _copies(doc_id: Column, rate: Column, coin: int | Column) -> Column:
    whole = F.floor(rate)
    return whole + (_coin(doc_id, coin) < rate - whole).cast("long")


def mixing_rates(sizes: DataFrame, coins: int = COINS, **targets) -> DataFrame:
    """``source_targets`` with each source's ``rate`` and the number of its ``coin``.

    ``sizes`` holds ``doc_id``, ``source`` and ``size``.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = cut_lineage(source_targets(sizes, **targets).withColumn("rate", rate))
    drawn = _with_source(sizes, rates).groupBy("source").agg(
        *[F.sum(F.col("size") * _copies(F.col("doc_id"), F.col("rate"), k)).alias(f"drawn_{k}") for k in range(coins)]
    )
    missed = _with_source(drawn, rates)
    best = F.array_min(
        F.array(*[F.struct(F.abs(F.col(f"drawn_{k}") - F.col("target")), F.lit(k).alias("coin")) for k in range(coins)])
    )
    return cut_lineage(missed.select("source", "source_size", "target", "rate", best["coin"].alias("coin")))


def _with_source(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Add the columns of a one-row-per-source table; NULL matches NULL."""
    right = broadcast_if_few_rows(by_source.withColumnRenamed("source", "_of"), FEW_SOURCES)
    return rows.join(right, rows["source"].eqNullSafe(right["_of"])).drop("_of")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the words of every document."""
    return cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Every document of ``docs`` as often as the mix takes it, columns unchanged.

    Documents without words have rate 0 only if their whole source has none.
    Rows with the same ``doc_id`` are taken equally often. An empty table
    gives an empty table.
    """
    rates = mixing_rates(document_sizes(docs), **options).select("source", "rate", "coin")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source")
    copies = _copies(F.col("row.doc_id"), F.col("rate"), F.col("coin")).cast("int")
    return _with_source(rows, rates).select("row", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, next to its source's size and target."""
    sizes = document_sizes(read_table(spark, tables_dir, "documents"))
    mixed = _with_source(sizes, mixing_rates(sizes))
    copies = _copies(F.col("doc_id"), F.col("rate"), F.col("coin"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), "source", copies.alias("copies")
    )
