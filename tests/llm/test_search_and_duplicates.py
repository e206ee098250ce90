"""Vector search and deduplication against brute force; all rows are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import near_duplicates as near
from strata.llm.common import ship_library
from strata.llm.exact_search import exact_top_k, exact_top_k_job
from strata.llm.graph import connected_components
from strata.llm.near_search import approximate_top_k
from strata.llm.repeated_passages import HASHES, WINDOW, longer_runs, paragraph_keys, repeated_passages
from strata.llm.shingles import MinHash, word_hashes
from strata.llm.vectors import Best, finite_vectors


def vectors(spark, rows):
    ship_library(spark)
    found = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return finite_vectors(found, F.col("embedding"), F.col("vec_id") % 5 == 0)


def brute(rows, k):
    usable = {i: v for i, v in rows if v is not None and None not in v and np.isfinite(v).all()}
    for q in (i for i in usable if i % 5 == 0):
        scored = sorted((-float(np.dot(usable[q], v)), i) for i, v in usable.items() if i != q)
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1))


@pytest.fixture(scope="module")
def rows():
    """Whole numbers with many ties, one vector a hundred times, and vectors that take no part."""
    draw = np.random.default_rng(7)
    rows = [(i, draw.integers(-4, 5, 6).astype(float).tolist()) for i in range(700)]
    rows += [(i, [1.0, 2.0, 0.0, 0.0, -1.0, 3.0]) for i in range(700, 800)]
    return [*rows, (800, None), (801, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (805, [float("nan")] * 6), (806, [float("inf")] * 6)]


def test_best_candidates_offered_in_parts():
    scores = np.random.default_rng(5).integers(0, 6, (9, 40)).astype(float)  # many ties
    ids = np.random.default_rng(6).permutation(40)
    best = Best(9, 4)
    for start in range(0, 40, 8):
        for asking in (np.arange(0, 9, 2), np.arange(1, 9, 2)):
            best.add(asking, ids[start : start + 8], scores[asking, start : start + 8])
    wanted = [(q, i, -s) for q in range(9) for s, i in sorted(zip(-scores[q], ids, strict=True))[:4]]
    assert list(zip(best.query, best.id, best.score, strict=True)) == wanted
    assert (best.least == [s for _, _, s in wanted[3::4]]).all()
    few = Best(3, 4)
    few.add(np.array([2]), np.array([7, 5]), np.array([[-np.inf, np.nan]]))
    assert (few.query.tolist(), few.id.tolist(), few.least.tolist()) == ([2], [7], [-np.inf] * 3)


def test_an_offer_sorts_only_the_candidates_of_its_queries(monkeypatch):
    best, sorted_, lexsort = Best(1000, 4), [], np.lexsort
    best.add(np.arange(1000), np.arange(4), np.ones((1000, 4)))
    monkeypatch.setattr(np, "lexsort", lambda keys: sorted_.append(len(keys[0])) or lexsort(keys))
    best.add(np.array([3]), np.array([9, 8]), np.array([[2.0, 0.0]]))
    assert sorted_ == [5]
    assert best.id[best.query == 3].tolist() == [9, 0, 1, 2]


def test_exact_search(spark, rows):
    assert sorted(map(tuple, exact_top_k(vectors(spark, rows), 7).collect())) == sorted(brute(rows, 7))
    assert exact_top_k(vectors(spark, []), 7).count() == 0


def test_exact_search_over_a_stored_table(spark, tmp_path):
    """Components are scaled to whole numbers; NULL, NaN and infinity take no part, very long vectors do."""
    draw = np.random.default_rng(8)
    rows = [(i, draw.normal(size=4).tolist()) for i in range(300)]
    rows += [(300, None), (320, [math.nan] * 4), (340, [1.0, math.inf, 0.0, 0.0]), (360, [1.0, None, 0.0, 0.0]), (361, [1e12, 0.0, 0.0, -1e3])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and None not in v and np.isfinite(v).all()}
    wanted = []
    for q in (i for i in whole if i % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:20], 1)]
    assert sorted(map(tuple, exact_top_k_job(spark, str(tmp_path)).collect())) == sorted(wanted)


def test_approximate_search(spark, rows):
    found = {(r.query_id, r.vec_id) for r in approximate_top_k(vectors(spark, rows), 7).collect()}
    wanted = {(q, i) for q, _, i, _ in brute([r for r in rows if r[1] != [0.0] * 6], 7)}
    assert len(found & wanted) >= 0.9 * len(wanted)
    few = [(i, [float(i), -1.0]) for i in range(6)] + [(10, [0.0, 0.0])]
    assert sorted(map(tuple, approximate_top_k(vectors(spark, few), 20).collect())) == sorted(brute(few[:-1], 20))
    assert approximate_top_k(vectors(spark, []), 20).count() == 0


def test_approximate_search_beside_very_long_vectors(spark):
    draw = np.random.default_rng(3)
    found = draw.normal(size=(6000, 64))
    found *= np.where(np.arange(6000) % 1501 == 1, 10, 1)[:, None] / np.linalg.norm(found, axis=1)[:, None]
    rows = [(i if i % 5 or i < 1000 else i + 10_001, v.tolist()) for i, v in enumerate(found)]
    near = {(r.query_id, r.vec_id) for r in approximate_top_k(vectors(spark, rows), 10).collect()}
    ids = np.array([i for i, _ in rows])
    scores = found[:1000:5] @ found.T
    scores[np.arange(200), np.arange(0, 1000, 5)] = -np.inf
    wanted = {(5 * q, int(i)) for q, best in enumerate(np.argsort(-scores, axis=1)[:, :10]) for i in ids[best]}
    assert len(near & wanted) >= 0.9 * len(wanted), len(near & wanted) / len(wanted)


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 7), (200, 201), (202, 201), (300, 300)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys([*range(41), 100], 0), **dict.fromkeys((200, 201, 202), 200)}


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    """Groups of edited copies of invented texts, around the threshold, and odd ones."""
    draw = random.Random(9)
    word = lambda: f"w{draw.randrange(3000)}"
    rows, number = [], 10
    for _ in range(40):
        base = [word() for _ in range(draw.randrange(6, 160))]
        for _ in range(draw.randrange(1, 9)):
            rows.append((number, " ".join(edited(draw, base, draw.randrange(0, 1 + len(base) // 25)))))
            number += 1
    return [*rows, (1, None), (2, ""), (3, "two words"), (4, "TWO\twords"), (5, "x " * 50_000), (6, "x " * 40_000), (6, "x " * 40_000), (None, "two words")]


def brute_components(texts):
    sets = {}
    for i, text in texts:
        words = re_split(text)
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return {i: (len(sets[i]), p) for i, p in part.items()}


def re_split(text):
    return (text or "").lower().split()


@pytest.mark.parametrize("largest", [near.GROUP_SHINGLES, 400])
def test_near_duplicates(spark, texts, monkeypatch, largest):
    monkeypatch.setattr(near, "GROUP_SHINGLES", largest)  # the smaller one deals groups over several tasks
    ship_library(spark)
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("class_id", F.lit("own"))
    found = near.near_duplicates(docs).collect()
    assert len(found) == len(texts)
    wanted = brute_components([t for t in texts if t[0] is not None])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == wanted
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted([0, *(i for i, (_, p) in wanted.items() if i == p)])


def test_no_documents(spark):
    ship_library(spark)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near.near_duplicates(none).count() == near.drop_near_duplicates(none).count() == repeated_passages(none).count() == 0


def test_repeated_passages(spark):
    """Passages of 51 words are found in any surroundings; shorter ones are left alone."""
    ship_library(spark)
    draw = random.Random(11)
    word = lambda: f"w{draw.randrange(10**6)}"
    rows, wanted = [(1, None), (2, ""), (3, "few words")], set()
    for i in range(60):
        passage = [word() for _ in range(51 if i % 2 else 40)]
        for doc in (10 + 2 * i, 11 + 2 * i):
            before, after = ([word() for _ in range(draw.randrange(80))] for _ in range(2))
            rows.append((doc, " ".join([*before, *passage, *after])))
            if i % 2:
                wanted.add((doc, " ".join(passage)))
    found = repeated_passages(spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string")).collect()
    assert {(r.doc_id, dict(rows)[r.doc_id][r.start : r.end]) for r in found} == wanted
    assert all(r.cluster_id == min(r.doc_id, r.other_id) and r.stays == (r.doc_id < r.other_id) for r in found)


def test_passages_that_the_first_document_breaks_off(spark):
    """Later documents share what the first holds too little of, also where a line of it recurs everywhere."""
    ship_library(spark)
    draw = random.Random(12)
    some = lambda count: [f"w{draw.randrange(10**6)}" for _ in range(count)]
    rows, wanted, line = [], set(), some(45)
    for i in range(0, 120, 4):
        passage = some(55)
        texts = [[*some(30), *passage[:45], *some(30)], [*some(30), *passage, *some(30)], [*some(30), *passage, *some(30)], [*some(30), *line, *some(30)]]
        rows += [(i + n, " ".join(text)) for n, text in enumerate(texts)]
        wanted |= {(i + n, " ".join(passage), i + 1) for n in (1, 2)}
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, dict(rows)[r.doc_id][r.start : r.end], r.cluster_id) for r in found} == wanted
    assert all(r.stays == (r.doc_id == r.cluster_id) for r in found)


def test_passages_that_go_on_where_the_first_document_breaks_off(spark):
    """Documents 2 and 3 share 140 words, of which document 1 holds 60 in the middle."""
    ship_library(spark)
    draw = random.Random(13)
    some = lambda count: [f"w{draw.randrange(10**6)}" for _ in range(count)]
    rows, wanted = [], set()
    for i in range(1, 121, 3):
        passage = some(140)
        texts = [[*some(30), *passage[40:100], *some(30)], [*some(20), *passage, *some(30)], [*some(30), *passage, *some(9)]]
        rows += [(i + n, " ".join(text)) for n, text in enumerate(texts)]
        wanted |= {(i + n, " ".join(passage)) for n in (1, 2)}
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert wanted <= {(r.doc_id, dict(rows)[r.doc_id][r.start : r.end]) for r in found}


def test_equal_words_alone_have_equal_hashes():
    draw = random.Random(3)
    words = ["".join(draw.choices("abAB\0é\u00a0中", k=draw.choice([1, 2, 3, 9, 70]))) for _ in range(70_000)]
    text = "".join(word + draw.choice([" ", "\n", "\t \r", "\x0b\x0c"]) for word in words)
    lowered = [word.encode().lower() for word in words]
    for given in (text, " " + text[:-1].rstrip(" ")):
        found = word_hashes(given).tolist()
        assert len(found) == len(words)
        assert len(set(zip(lowered, found, strict=True))) == len(set(lowered)) == len(set(found))
    assert len(word_hashes(None)) == len(word_hashes("")) == len(word_hashes(" \n")) == 0


def test_longer_runs_reach_into_every_passage():
    """Whatever a passage covers around a shared phrase, it covers one of the runs that go on from it."""
    for phrase in (1, 15, 20, 41, 45):
        for before in range(WINDOW - phrase + 1):
            known = np.zeros(200, int)
            known[80 : 80 + phrase] = 1
            runs = longer_runs(np.concatenate([[0], np.cumsum(known)]).tolist(), 85 if phrase > 5 else 80, 86 if phrase > 5 else 81)
            start, end = 80 - before, 80 - before + WINDOW
            assert any(start <= a and b <= end for a, b in runs)
            assert all(b - a <= WINDOW and not known[a:b].all() for a, b in runs)


def test_passages_with_a_changed_word_share_a_key():
    draw, minhash = random.Random(1), MinHash(HASHES)
    some = lambda count: [f"w{draw.randrange(10**6)}" for _ in range(count)]
    missed = 0
    for _ in range(1500):
        passage = some(51)
        changed = list(passage)
        changed[draw.randrange(5, 46)] = "changed"
        one, other = (paragraph_keys(" ".join([*some(draw.randrange(80)), *p, *some(draw.randrange(80))]), minhash)[0] for p in (passage, changed))
        missed += not np.isin(one, other).any()
    assert missed <= 0.005 * 1500
