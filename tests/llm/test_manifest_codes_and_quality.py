"""Merkle proofs, vector codes and quality scores against plain versions; all rows are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np

from strata.llm.common import ship_library
from strata.llm.merkle_manifest import verify_copies
from strata.llm.quality import MEASURES, AdditiveModel, held_out, measures, quality, train
from strata.llm.vector_codes import CoverTree, codebooks_hash, compress_vectors, with_total

COPIES = "doc_id long, source string, lang string, n_chars long, text string, received_text string, tree string, path int"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The top of a tree and the siblings of each of its leaves, level by level."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, place in zip(siblings, places, strict=True):
            start = place - place % 16
            own.append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + 16])))
        places = [place // 16 for place in places]
        nodes = [hashed(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def plain_proofs(rows):
    by_source = defaultdict(list)
    for row in rows:
        doc, source, lang, size, text, received = row[:6]
        by_source[source].append((doc is not None, doc or 0, plain_leaf(doc, source, lang, size, text), doc, plain_leaf(doc, source, lang, size, received)))
    trees = [sorted(by_source[s]) for s in sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))]
    tops = [plain_tree([row[2] for row in tree]) for tree in trees]
    root, above = plain_tree([top for top, _ in tops])
    for tree, (top, siblings), higher in zip(trees, tops, above, strict=True):
        for (_, _, leaf, doc, node), own in zip(tree, siblings, strict=True):
            for before, after in own + higher:
                node = hashed(before, node, after)
            yield doc, leaf, top, root, hashed(*[a + b for a, b in own + higher]), node, node == root


def test_copies_are_verified_against_the_manifest(spark):
    ship_library(spark)
    draw = random.Random(11)
    rows = [(i, f"s{min(i % 40, 20)}", "en", i, f"Text {i}", f"Text {i}" if i % 7 else f"text {i}", "own", 1) for i in range(9000)]
    rows += [(9001, None, None, None, None, None, None, None), (9002, None, "é", 0, "", None, None, None), (9003, "é", "en", 1, "A", "a", None, None)]
    rows += [rows[-1], (None, "é", "en", 1, "B", "B", None, None), (9004, "long", "en", 1, "x" * 10**6, "x" * 10**6, None, None)]
    rows += [(i, "large", None, None, "T", "T", None, None) for i in range(10_000, 14_200)]  # more than one stored subtree
    draw.shuffle(rows)
    found = sorted(map(tuple, verify_copies(spark.createDataFrame(rows, COPIES)).collect()), key=repr)
    assert found == sorted(plain_proofs(rows), key=repr)
    assert verify_copies(spark.createDataFrame([], COPIES)).count() == 0


def test_cover_trees_assign_every_point_to_its_nearest_entry():
    draw = np.random.default_rng(13)
    for points, width, spread in ((1, 3, 5), (40, 1, 2), (900, 2, 50), (600, 8, 900), (300, 4, 1 << 28)):
        rows = draw.integers(-spread, spread, (points, width))
        entries = draw.integers(-spread, spread, (min(points, 30), width))
        tree, nearest = CoverTree.over(rows), np.full(points, -1)
        for starts, ends, found in tree.assigned(entries):
            for start, end, entry in zip(starts, ends, found, strict=True):
                assert (nearest[tree.order[start:end]] == -1).all()
                nearest[tree.order[start:end]] = entry
        assert (nearest == ((rows[:, None] - entries[None]) ** 2).sum(-1).argmin(1)).all()


def test_whole_clusters_are_assigned_without_opening_them():
    draw = np.random.default_rng(2)
    centres = draw.integers(-5000, 5000, (6, 4))
    tree = CoverTree.over(np.repeat(centres, 200, axis=0) + draw.integers(-9, 10, (1200, 4)))
    assert sum(len(starts) for starts, _, _ in tree.assigned(centres)) < 30


def plain_codes(rows):
    """Lloyd's method by comparing everything with everything."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    whole = np.array([[math.floor(1024 * x) for x in vector] for _, vector, _ in rows])
    books = [part[:256].copy() for part in np.split(whole, 4, axis=1)]

    def nearest(part, book):
        away = ((part[:, None] - book[None]) ** 2).sum(-1)
        return away.argmin(1), away.min(1)

    for _ in range(4):
        for part, book in zip(np.split(whole, 4, axis=1), books, strict=True):
            own, _ = nearest(part, book)
            for entry in set(own):
                book[entry] = part[own == entry].sum(0) // (own == entry).sum()
    found = [nearest(part, book) for part, book in zip(np.split(whole, 4, axis=1), books, strict=True)]
    for i, (vec_id, _, label) in enumerate(rows):
        yield vec_id, label, "".join(f"{own[i]:02x}" for own, _ in found), int(sum(away[i] for _, away in found))


def test_codes_equal_plain_lloyd(spark):
    ship_library(spark)
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(0, 1, 8).round(1).tolist(), i % 3 or None) for i in range(900)]
    rows += [(i, [0.5] * 8, 1) for i in range(900, 1000)] + [(1000, None, 1), (1001, [None] * 8, 1), (1002, [math.nan] * 8, 1), (1003, [math.inf] * 8, 1)]
    rows += [rows[3], (7, [9.0] * 8, 2)]
    for some in (rows, rows[:9]):
        coded, books = compress_vectors(spark.createDataFrame(some, "vec_id long, code_of array<double>, label int"), "code_of")
        assert sorted(map(tuple, coded.collect()), key=repr) == sorted(plain_codes(some), key=repr)
        assert len(codebooks_hash(books)) == 64
        totals = {r.label: r.total for r in with_total(coded, "label", "error", "total").collect()}
        assert totals == {key: sum(r[3] for r in plain_codes(some) if r[1] == key) for key in totals}
    assert compress_vectors(spark.createDataFrame([], "vec_id long, v array<float>"), "v")[0].count() == 0


def written(count):
    """Invented texts; every fifth is spoiled by symbols, repeated words or repeated lines."""
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(400)]
    for i in range(count):
        text = draw.choices(words, k=draw.randrange(30, 200))
        if i % 5 == 0:
            text = [[w + "#$%"[j % 3] * 3 for j, w in enumerate(text)], [w for w in text[::6] for _ in range(6)], [*text[:8], "\n"] * 9][i % 3]
        yield " ".join(text), int(i % 5 > 0)


def test_quality_is_learned_and_holds_on_new_texts(spark):
    ship_library(spark)
    rows = list(written(1500))
    docs = spark.createDataFrame([(i, t, "own") for i, (t, _) in enumerate(rows)] + [(0, rows[0][0], None), (None, "no id", None)], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = train(docs, labels.where(~held_out(labels.doc_id)))
    scored = docs.select("doc_id", held_out(docs.doc_id).alias("new"), quality(docs.text, model).alias("score")).where("new").collect()
    assert len(scored) > 250
    assert np.mean([(r.score >= 0.3) == rows[r.doc_id][1] for r in scored]) > 0.97


def test_quality_of_odd_texts_and_without_labels(spark):
    ship_library(spark)
    odd = [None, "", " \n ", "a", "word " * 200_000, "é" * 100_000, "\n" * 1000]
    assert all(len(measures(t)) == len(MEASURES) and np.isfinite(measures(t)).all() for t in odd)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    untrained = train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in docs.select(quality(docs.text, untrained)).collect()} == {0.5}
    one_kind = AdditiveModel().fit(np.array([measures(t) for t in odd]), np.ones(len(odd)))
    assert (one_kind.score(np.array([measures(t) for t in odd])) > 0.5).all()


def test_pairs_learn_what_single_measures_cannot():
    """The label is whether two measures lie on the same side, which neither tells alone."""
    rows = np.random.default_rng(1).random((3000, 3))
    labels = ((rows[:, 0] > 0.5) == (rows[:, 1] > 0.5)).astype(int)
    model = AdditiveModel().fit(rows[:2000], labels[:2000])
    assert ((model.score(rows[2000:]) >= 0.5) == labels[2000:]).mean() > 0.9
