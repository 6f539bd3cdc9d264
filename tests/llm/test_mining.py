"""Hard negatives, approximate neighbours and phrases against brute force on small invented rows."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import hard_negatives as negatives_module
from reelhouse.llm.hard_negatives import LEAF, hard_negatives, packed_tree
from reelhouse.llm.multi_index import Index, nearest_by_index, visited_cells
from reelhouse.llm.phrases import collocations


def labelled(spark, vectors, labels):
    """Vectors with an extra column named like one of the results, and rows that take no part."""
    rows = [(i, int(label), [int(x) for x in v], -1) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(None, 1, [1, 2, 3], 0), (900, None, [1, 2, 3], 0), (901, 1, None, 0), (902, 1, [], 0), (903, 7, [9, 9], 0)]
    return spark.createDataFrame([*rows, rows[5], *odd], "vec_id long, label int, vector array<long>, rank int")


def brute_negatives(vectors, labels, anchors):
    expected = set()
    for a in anchors:
        scores = [int(s) for s in vectors @ vectors[a]]
        order = sorted((i for i in range(len(vectors)) if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            expected |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fit[:5], 1)}
    return expected


@pytest.mark.parametrize("limit", [1 << 20, 200])
def test_hard_negatives_match_brute_force(spark, monkeypatch, limit):
    # Small tiles, and in one case boxes of several tiles; half of the rows are copies, and all scores have ties.
    monkeypatch.setattr(negatives_module, "TILE", 40)
    monkeypatch.setattr(negatives_module, "BROADCAST_BYTES", limit)
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-9, 10, (150, 3)), np.tile([[5, 4, 3]], (150, 1))])
    labels = rng.integers(0, 3, 300)
    got = hard_negatives(labelled(spark, vectors, labels), F.col("vec_id") % 25 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == sorted(brute_negatives(vectors, labels, range(0, 300, 25)))


def test_boxes_surround_their_rows_and_leaves_stay_small():
    points = np.random.default_rng(2).normal(size=(2000, 5))
    stack, leaves = [packed_tree(points, np.arange(2000))], []
    while stack:
        node = stack.pop()
        assert (points[node.members] >= node.low).all() and (points[node.members] <= node.high).all()
        stack += node.children
        leaves += [] if node.children else [node.members]
    assert max(map(len, leaves)) <= LEAF and sorted(np.concatenate(leaves)) == list(range(2000))


def embeddings(spark, vectors):
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [(None, [1.0] * 6, ""), (9000, None, ""), (9020, [1.0, None], ""), (9040, [float("nan")] * 6, ""), (9060, [0.0] * 6, ""), (9080, [], ""), (9100, [2.0], "")]
    return spark.createDataFrame([*rows, rows[3], *odd], "vec_id long, embedding array<double>, score string")


def test_index_finds_most_of_the_nearest_with_exact_scores(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 6))
    vectors[1000:2000] = vectors[0]  # a third of the rows are copies
    got = nearest_by_index(embeddings(spark, vectors), F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(3000) if i != query), key=lambda i: (-scores[i].round(9), i))[:10]
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and np.allclose(own["score"], scores[own["vec_id"]], rtol=1e-12)
        assert list(own["vec_id"]) == sorted(own["vec_id"], key=lambda i: (-scores[i].round(9), i))
        hits += len(set(best) & set(own["vec_id"]))
    assert got["query_id"].nunique() == 150 and hits >= 0.9 * 1500


def test_few_vectors_are_all_found(spark):
    got = nearest_by_index(embeddings(spark, np.eye(6)[:5]), F.col("vec_id") % 20 == 0, k=10).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in sorted(got)] == [(0, i, i, 0.0) for i in range(1, 5)]


def test_cells_are_visited_by_summed_distance():
    rng = np.random.default_rng(4)
    index = Index((rng.normal(size=(7, 2)), rng.normal(size=(9, 3))), rng.integers(0, 3, 63), np.zeros(63, int), np.ones(63, int))
    query = rng.normal(size=5)
    distance = -((index.centroids[0] @ query[:2])[:, None] + (index.centroids[1] @ query[2:])[None]).ravel()
    order = [i for i in np.argsort(distance) if index.sizes[i]]
    assert visited_cells(query, index, 1 << 30) == order
    some = visited_cells(query, index, 20)
    assert some == order[: len(some)] and index.sizes[some].sum() >= 20 > index.sizes[some[:-1]].sum()


def brute_phrases(rows, least, top):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    expected = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(a for p, a in f.items() if len(p) == 1)
        expected += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(expected)


@pytest.mark.parametrize("top", [2000, 5])
def test_phrases_match_brute_force(spark, top):
    rng = np.random.default_rng(5)
    words = ["Die", "the", "ÄB", "日本", "a.b", "x", "new\tyork", "city;", "stop!\n", " "]
    rows = [("en" if i % 3 else None, " ".join(rng.choice(words, 30))) for i in range(60)]
    rows += [("en", None), ("en", ""), ("de", " \n "), ("de", "one"), ("en", "new york " * 4000), (None, "x x x x"), ("", "a b " * 12)] + [("de", "ein  Satz, der oft steht")] * 12
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "lang string, text string, phrase string").repartition(7)
    got = collocations(docs, top=top)
    assert sorted(map(tuple, got.collect())) == brute_phrases(rows, 10, top)


def test_counts_beyond_64_bits_stay_exact(spark):
    from reelhouse.llm.phrases import _scored

    many = 3_000_000_001
    counts = spark.createDataFrame([("en", 1, "a", many), ("en", 1, "b", many + 2), ("en", 2, "a b", many - 5)], "lang string, words int, phrase string, n long")
    assert _scored(counts).first().score == 10**6 * (many - 5) ** 2 // (many * (many + 2))


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>, embedding array<float>")
    docs = spark.createDataFrame([], "lang string, text string")
    for result in (hard_negatives(none, F.col("vec_id") == 1), nearest_by_index(none, F.col("vec_id") == 1), collocations(docs)):
        assert result.count() == 0
