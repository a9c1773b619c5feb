"""Clusters, greatest products and source divergence against plain Python on small rows made up for the tests."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoutkit.llm import clusters, divergence, integers, nearest

VECTORS = "vec_id bigint, embedding array<float>, label int, id string, vector string, cluster string, seen int"


def vector_rows(n: int, width: int, centres: int = 6, noise: float = 0.05, seed: int = 3):
    draw = np.random.default_rng(seed)
    middle = draw.normal(size=(centres, width))
    rows = [(middle[i % centres] + noise * draw.normal(size=width)).astype(np.float32).tolist() for i in range(n)]
    rows[1] = rows[2] = rows[3]  # ties
    return rows


def vector_table(spark, rows, more=()):
    return spark.createDataFrame([(i, v, 1, "x", "y", "z", 4) for i, v in [*enumerate(rows), *more]], VECTORS).repartition(5)


def whole(vector, scale):
    return [math.floor(scale * float(np.float32(x))) for x in vector]


ODD_VECTORS = [(900, None), (1000, [1.0, None, 2.0, 0.5]), (1100, [float("nan"), 0.0, 1.0, 1.0]), (1200, [float("inf"), 0.0, 1.0, 1.0]), (1300, [])]


def plain_clusters(rows: dict, k: int, rounds: int, scale: int):
    vectors = {i: whole(v, scale) for i, v in rows.items()}
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in first]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        own = {i: min(range(len(centroids)), key=lambda c: (apart(v, centroids[c]), c)) for i, v in vectors.items()}
        if turn < rounds:
            for c in set(own.values()):
                mine = [vectors[i] for i in own if own[i] == c]
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return {i: (own[i], apart(vectors[i], centroids[own[i]]), centroids[own[i]]) for i in vectors}


@pytest.mark.parametrize("n,k,rounds", [(300, 8, 5), (5, 8, 2)])
def test_clusters_equal_plain_rounds(spark, n, k, rounds):
    rows = vector_rows(n, 4, noise=0.4)
    found = clusters.cluster_vectors(vector_table(spark, rows, ODD_VECTORS), clusters=k, rounds=rounds, width=4).collect()
    expected = plain_clusters(dict(enumerate(rows)), k, rounds, 64)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in found} == expected
    inertia = Counter()
    for cluster, distance, _ in expected.values():
        inertia[cluster] += distance
    assert all(r["cluster_inertia"] == inertia[r["cluster"]] and r["inertia"] == inertia.total() for r in found)


def test_bounds_save_distances_without_changing_clusters():
    draw = np.random.default_rng(0)
    rows = np.floor(np.concatenate([draw.normal(c, 20, (400, 6)) for c in (0, 500, 1000, 1500)])).astype(np.int64)
    history = [rows[::200].copy()]
    own, known, seen = np.zeros(len(rows), np.int32), np.zeros((len(rows), 8)), np.zeros((len(rows), 8), np.int32)
    computed = []
    for _ in range(6):
        computed.append(clusters.Centroids(history).assign(rows, own, known, seen))
        assert (own == integers.squared_distances(rows, history[-1]).argmin(1)).all()
        history.append(np.stack([rows[own == c].sum(0) // max(1, (own == c).sum()) if (own == c).any() else history[-1][c] for c in range(8)]))
    assert computed[-1] < computed[0] / 3


def test_no_vectors_no_clusters(spark):
    empty = vector_table(spark, vector_rows(4, 4)).filter("vec_id < 0")
    assert clusters.cluster_vectors(empty, width=4).count() == 0
    assert nearest.greatest_products(empty, F.lit(True)).count() == 0


def plain_products(rows: dict, asked, k: int):
    vectors = {i: whole(v, 1024) for i, v in rows.items()}
    found = {}
    for q in (i for i in vectors if asked(i)):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        found |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("n", [4, 400])
def test_greatest_products_equal_brute_force(spark, n, monkeypatch):
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 10)  # several groups and blocks on few rows
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 8)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 50)
    rows = vector_rows(n, 4)
    table = vector_table(spark, rows, [*ODD_VECTORS, (2000, [1.0, 2.0]), (2001, [0.5, 2.0]), (None, [1.0] * 4), (3, rows[3])])
    found = nearest.greatest_products(table, F.col("vec_id") % 5 == 0, k=6).collect()
    usable = dict(enumerate(rows)) | {1300: [], 2000: [1.0, 2.0], 2001: [0.5, 2.0]}
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == plain_products(usable, lambda i: i % 5 == 0, 6)


def test_bounds_exclude_far_groups():
    rows = [[int(1024 * x) for x in v] for v in vector_rows(600, 8, centres=12, noise=0.02)]
    vectors = pa.array(rows, pa.list_(pa.int32()))
    pivots = nearest.Pivots(vectors.slice(0, 12))
    group, distance, norm = pivots.place(vectors)
    pivots.bound([(8, int(g), distance[group == g].max(), norm[group == g].max()) for g in set(group)], [(8, int(g), d) for g, d in zip(group, distance)], 10)
    assert len(pivots.needed(vectors)[0]) < 0.5 * len(rows) * len(set(group))


def plain_divergence(docs, least, top):
    docs = [(l or "", s or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t or "")) for l, s, t in docs]
    docs = [(l, s, ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in ws]) for l, s, ws in docs]
    groups, held, whole_lang = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for l, s, ws in docs:
        groups[l, s].update(ws)
        held[l].update(set(ws))
        whole_lang[l].update(ws)
    rows = set()
    for l in {l for l, _ in groups}:
        kept = [t for t, n in held[l].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(count) for (other, s), count in groups.items() if other == l}
        q = shares(whole_lang[l])
        for s in p:
            pairs = [(sum(abs(p[s][t] - p[h][t]) for t in kept), h) for h in p if h != s]
            terms = [(p[s][t] - q[t], t) for t in kept if groups[l, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                rows |= {(l, s, part, item, value, rank) for rank, (value, item) in enumerate(found, 1) if part == "pair" or rank <= top}
    return rows


@pytest.mark.parametrize("block,stripe", [(2_000_000, 1024), (7, 2)])
def test_divergence_equals_plain_counts(spark, block, stripe, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(divergence, "STRIPE", stripe)
    draw = np.random.default_rng(5)
    words = ["The", "the", "été", "Été", "ab1cd", "x", "zz", "naïve", "under_score", "it's", "日本", "q"]
    docs = [("en" if i % 3 else "fr", f"s{i % 7}" if i % 11 else None, " ".join(draw.choice(words, draw.integers(0, 30), p=draw.dirichlet(np.ones(12))))) for i in range(90)]
    docs += [("en", "empty", None), ("en", "blank", " 12 \n"), (None, None, "alone x x"), ("de", "a", None), ("de", "b", ""), ("en", "s1", "the " * 4000)]
    table = spark.createDataFrame([(i, *d, 0, 1) for i, d in enumerate(docs)], "doc_id bigint, lang string, source string, text string, n int, p int")
    found = {tuple(r) for r in divergence.compare_sources(table, least_docs=9, top=3).select("lang", "source", "part", "item", "value", "rank").collect()}
    assert found == plain_divergence(docs, 9, 3)
    assert divergence.compare_sources(table.filter("doc_id < 0")).count() == 0


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 10)
    text = "one TWO threeandfourandfive six, ééééééééé b".encode()
    assert [w.decode() for ws in divergence.words_of(text) for w in ws] == ["one", "two", "threeandfourandfive", "six", "ééééééééé", "b"]
