"""Shards, passages, lines, near copies and vectors against brute force on small rows."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scoutkit.llm import lines, near_copies, passages, shuffle, vectors
from scoutkit.llm.batches import WHITE_SPACE, Words
from scoutkit.llm.components import connected_components
from tests.llm.rows import SCHEMA, odd_documents, prose


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation_holds_each_number_once(n):
    assert sorted(shuffle.permute(np.arange(n), n, 7)) == list(range(n))


def test_shards_are_even_gapless_and_reproducible(spark, tmp_path):
    docs = spark.range(1003).withColumnRenamed("id", "doc_id")
    found = {r["doc_id"]: (r["shard"], r["slot"]) for r in shuffle.assign_shards(docs, 7, ["doc_id"]).collect()}
    again = {r["doc_id"]: (r["shard"], r["slot"]) for r in shuffle.assign_shards(docs.repartition(5), 7, ["doc_id"]).collect()}
    assert found == again and len(set(found.values())) == 1003
    sizes = Counter(shard for shard, _ in found.values())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(slot < sizes[shard] for shard, slot in found.values())
    shuffle.write_shards(shuffle.assign_shards(docs, 7, ["doc_id"]), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 1003


def test_passages_go_wherever_they_repeat(spark):
    shared = prose(9, 40)
    docs, texts = odd_documents(spark, [prose(10, 30) + " " + shared + " " + prose(11, 9), shared + "\n" + prose(12, 60), "a b " * 30])
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i: i + 35]) for w in split for i in range(len(w) - 34))
    found = passages.remove_repeated_passages(docs).orderBy("doc_id").collect()
    for row, words in zip(found, split, strict=True):
        gone = {j for i in range(len(words) - 34) if counts[tuple(words[i: i + 35])] > 1 for j in range(i, i + 35)}
        assert (row["n_words"], row["n_removed"]) == (len(words), len(gone))
        assert row["kept"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_places_in_very_long_texts():
    """A passage has the same minimiser at both ends of a text of five million words, and sketches pick the least shingles."""
    random = np.random.default_rng(0)
    letters = random.integers(97, 123, (5_000_000, 4), np.uint8)
    letters[4_500_000:4_500_040] = letters[1_000:1_040]
    text = np.concatenate([letters, np.full((len(letters), 1), 32, np.uint8)], axis=1).tobytes().decode()
    words = Words(pa.array([text], pa.large_string()), WHITE_SPACE)
    _, first, n, minimiser = passages.minimiser_runs(words, 35)
    assert n.sum() == len(letters) - 34 and (np.diff(first) == n[:-1]).all()
    at = lambda window: minimiser[np.searchsorted(first, window, "right") - 1]
    assert [at(1_000 + i) for i in range(6)] == [at(4_500_000 + i) for i in range(6)]

    shingles, counts = near_copies.labelled_shingles(words)
    picked = np.sort(np.argsort(near_copies.mix(shingles ^ near_copies.mix(np.full(1, 1, np.uint64))))[: near_copies.PICKED])
    few = near_copies.order_sketches(shingles[picked], np.array([near_copies.PICKED]))
    assert near_copies.order_sketches(shingles, counts)[0, 0] == few[0, 0]


def test_lines_one_word_apart_go(spark):
    texts = ["a b c d e f\nx\n\nlast", "a b c D e f\na b c e f\nnew line here", "x\nz a b c d e f", None, "", "one two\none three", "a b c d X Y"]
    rows = [(i, t, None, None, None, None, None) for i, t in enumerate(texts)]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == ["a b c d e f\nx\n\nlast", "new line here", "", None, "", "one two\none three", "a b c d X Y"]
    assert [r["n_dropped"] for r in found] == [0, 2, 2, 0, 0, 0, 0]


def test_lines_of_four_words_go_only_beside_one_of_five(spark):
    texts = ["a b c d", "a b c X", "p q r s t", "p q r s\nd a b c"]
    rows = [(i, t, None, None, None, None, None) for i, t in enumerate(texts)]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == ["a b c d", "a b c X", "p q r s t", "d a b c"]


def test_near_copies_share_a_group(spark):
    docs, texts = odd_documents(spark)
    found = {r["doc_id"]: (r["group_id"], r["kept"]) for r in near_copies.near_copy_groups(docs).collect()}
    assert [found[i] for i in range(3)] == [(0, True), (0, False), (0, False)]
    assert found[3] == (3, True) and found[4] == (3, False)  # NULL is as the empty text
    assert all(found[i] == (i, True) for i in range(5, len(texts)))


def test_copies_closer_to_their_original_than_to_each_other_share_a_group(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 100)
    original = prose(20, 200).split(" ")
    texts = [" ".join(original)]
    for i in range(300):
        words = list(original)
        for place in np.random.default_rng(i).choice(np.arange(5, 195, 10), 4, replace=False):
            words[place] = f"edit{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([((i * 7) % 301, t, None, None, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert {r["group_id"] for r in near_copies.near_copy_groups(docs).collect()} == {0}


def test_a_chain_of_links_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_vector_links_are_those_of_brute_force(spark):
    random = np.random.default_rng(5)
    base = random.normal(size=(150, 16))
    rows = np.concatenate([base, base[:60] + random.normal(scale=0.04, size=(60, 16)), base[:5]])
    labels = [int(x) for x in random.integers(0, 2, len(rows))]
    table = [(i, [float(x) for x in v], y) for i, (v, y) in enumerate(zip(rows, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, table[0][1], None), (904, [1.0, None], 1), (905, [1.0, 2.0], 1), (906, [], 0)]
    found = {r["vec_id"]: r for r in vectors.link_vectors(spark.createDataFrame(table + odd, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    assert near.any()
    assert [found[i]["n_links"] for i in range(len(rows))] == near.sum(1).tolist()
    assert all(found[i]["component_id"] <= i and found[i]["kept"] == (found[i]["component_id"] == i) for i in found)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, *_ in odd)


def test_empty_tables_stay_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert passages.remove_repeated_passages(empty).count() == 0
    assert lines.drop_repeated_lines(empty).count() == 0
    assert near_copies.near_copy_groups(empty).count() == 0
    assert shuffle.assign_shards(empty, 3, ["doc_id"]).count() == 0
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
