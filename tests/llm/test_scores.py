"""Benchmark matches, quality scores, text probabilities and the pipeline."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoutkit.llm import contexts, mixing, phrase_index, quality
from tests.llm.rows import SCHEMA, odd_documents, prose


def test_benchmark_passages_are_found_exactly(spark):
    item = prose(20, 14)
    docs, texts = odd_documents(spark, [prose(21, 5) + " " + item.title().replace("É", "é").replace(" ", ", ") + " end", " ".join(item.split(" ")[:9]), "so SHORT, an item"])
    items = spark.createDataFrame([(1, item), (2, "short an"), (3, None), (4, ""), (5, item)], "item_id bigint, text string")
    found = {r["doc_id"]: r for r in phrase_index.match_benchmark(spark, docs, items).collect()}
    n = len(texts)
    assert len(found) == n and found[n - 3]["spans"][0]["end"] - found[n - 3]["spans"][0]["start"] == len(item.split(" "))
    assert (found[n - 3]["items"], found[n - 2]["items"], found[n - 1]["items"]) == ([1, 5], [], [2])
    assert all(not found[i]["spans"] for i in range(n - 3))


def test_a_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    texts = [prose(i, 60) for i in range(4)]
    docs, _ = odd_documents(spark, [" ".join(texts), texts[2], texts[1].upper()])
    # items overlap each other in the documents, and one item stands twice
    cut = lambda i, a, b: " ".join(texts[i].split(" ")[a:b])
    items = spark.createDataFrame([(0, cut(0, 0, 30)), (1, cut(0, 21, 50)), (2, None), (3, texts[2]), (3, texts[2]), (4, cut(1, 5, 9)), (5, "nowhere to be found")], "item_id int, text string")
    rows = lambda: sorted((r["doc_id"], r["n_words"], sorted(r["items"]), r["spans"]) for r in phrase_index.match_benchmark(spark, docs, items).collect())
    whole = rows()
    assert sum(len(r[2]) for r in whole) > 6
    monkeypatch.setattr(phrase_index, "BENCHMARK_BYTES", 200)
    assert rows() == whole


@pytest.mark.parametrize("module, job", [
    (phrase_index, lambda docs: phrase_index.match_benchmark(docs.sparkSession, docs, docs.limit(0), item_key="doc_id")),
    (mixing, lambda docs: mixing.score_texts(docs, F.lit(True)))])
def test_no_file_holds_many_blocks_of_texts(spark, tmp_path, monkeypatch, module, job):
    folders = []
    monkeypatch.setattr(module, "fresh_dir", lambda _, name: folders.append(f"{tmp_path}/{name}") or folders[-1])
    docs = spark.range(0, 6, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("word"), "id", F.lit(" ")), 1_500_000).alias("text"))
    job(docs)
    rows = [r["count"] for r in spark.read.parquet(folders[0]).groupBy(F.input_file_name()).count().collect()]
    assert sum(rows) == 6 and max(rows) <= 4


def test_slop_allows_a_word_between(spark):
    docs = spark.createDataFrame([(1, "we saw red and blue birds"), (2, "red birds")], "doc_id int, text string")
    items = spark.createDataFrame([("q", "red blue birds")], "item_id string, text string")
    hits = lambda slop: [r["doc_id"] for r in phrase_index.match_benchmark(spark, docs, items, slop=slop).filter(F.size("spans") > 0).collect()]
    assert hits(0) == [] and hits(1) == [1]


def test_classifier_tells_held_out_texts_apart(spark):
    good = [(1, prose(i, 40)) for i in range(100)]
    bad = [(0, prose(i, 40).upper().replace(" ", "!! ")) for i in range(100, 140)]
    rows = [(i, y, t) for i, (y, t) in enumerate([*good[:80], *bad[:30], (None, "x"), (1, None)])]
    known = spark.createDataFrame([*rows, rows[0], (None, 1, "y")], "doc_id int, quality int, text string")
    model = quality.fit(known.drop("quality"), known.drop("text"))
    assert (model.score(pa.array([t for _, t in good[80:]], pa.large_string())) > 0.5).all()
    assert (model.score(pa.array([t for _, t in bad[30:]], pa.large_string())) < 0.5).all()
    docs, texts = odd_documents(spark)
    scores = [r[0] for r in docs.select(quality.score(docs, model, F.col("text"))).collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)


def test_classifier_notices_repeated_words(spark):
    # both kinds are made up for the test, of the same words
    once = [prose(i, 60) for i in range(200, 320)]
    again = [" ".join(w for w in prose(i, 8).split(" ") for _ in range(8)) for i in range(320, 400)]
    rows = [(i, y, t) for i, (y, t) in enumerate([*((1, t) for t in once[:100]), *((0, t) for t in again[:60])])]
    known = spark.createDataFrame(rows, "doc_id int, quality int, text string")
    model = quality.fit(known.drop("quality"), known.drop("text"))
    assert (model.score(pa.array(once[100:], pa.large_string())) >= quality.LEAST_SCORE).all()
    assert (model.score(pa.array(again[60:], pa.large_string())) < quality.LEAST_SCORE).all()


def test_text_probabilities_count_words_and_learn(spark):
    docs, texts = odd_documents(spark, [prose(i, 80) for i in range(50, 60)])
    found = mixing.score_texts(docs, F.col("doc_id") % 5 != 0, group="lang").orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == [len((t or "").replace(" ", "_").split()) + 1 for t in texts]
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = mixing.score_texts(docs, F.col("doc_id") % 5 != 0, group="lang").filter(~F.col("learned")).collect()
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert mixing.score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_text_probabilities_follow_the_order_of_words(spark):
    """Made-up texts that go round in one order of words: the same words in another order are less likely."""
    ring = prose(9, 12).split(" ")
    texts = [" ".join((ring * 9)[i % 12: i % 12 + 60]) for i in range(60)]
    texts += [" ".join((ring * 9)[:72]), " ".join((ring * 9)[:72][::-1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r for r in mixing.score_texts(docs, F.col("doc_id") < 60).collect()}
    assert abs(found[60]["base_score"] - found[61]["base_score"]) < 1e-6
    assert found[60]["score"] > 0.6 * found[61]["score"]


def test_word_bits_are_a_distribution():
    draw = np.random.default_rng(0)
    texts = contexts.Sequence(draw.integers(0, 1 << 32, 300, np.uint32), np.array([100, 0, 200]))
    counter = contexts.Counter()
    counter.add(texts, np.array([0, 1, 3]))
    mixer = contexts.Mixer(counter.common.reshape(contexts.GROUPS, -1, 2), np.stack([contexts.pack_counts(c) for c in counter.counts]))
    assert mixer.known().sum() == 300
    marks = np.arange(1 << contexts.BITS, dtype=np.uint32) << np.uint32(32 - contexts.BITS)
    names = np.stack([np.full(len(marks), texts.contexts[0][0]), marks], axis=1).ravel()
    found = mixer.read(contexts.Sequence(names, np.full(len(marks), 2)))[0]
    assert np.isclose(np.exp(found[1::2]).sum(), 1, atol=1e-3)


def test_spelling_is_a_distribution():
    counts = np.random.default_rng(0).integers(0, 3, (len(mixing.ORDERS), mixing.SLOTS, 2))
    speller = mixing.Speller(counts)
    short = [bytes(x).decode() for n in (0, 1) for x in itertools.product(range(1, 128), repeat=n) if 10 not in x]
    assert 0 < (2.0 ** speller.log2(pa.array(short))).sum() < 1


def test_pipeline_keeps_clean_documents(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = corpus_pipeline.run(spark, data)
    assert 0 < found.count() < spark.read.parquet(f"{data}/documents.parquet").count()
    assert {"doc_id", "ids", "decoded"} <= set(found.columns)


@pytest.mark.parametrize("marks", [[], [0, 0, 0], [1, None, 2]])
def test_quality_stage_keeps_all_documents_without_telling_labels(spark, tmp_path, marks):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs, texts = odd_documents(spark)
    spark.createDataFrame([(i, m) for i, m in enumerate(marks)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).count() == len(texts)


def test_quality_stage_keeps_empty_texts(spark, tmp_path):
    """Made-up texts, half good and half bad: bad ones go, and what holds no words stays."""
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    texts = [prose(i, 40) if i % 2 else "#$ %% 00 " * 20 + str(i) for i in range(80)] + [None, "", " \n\t"]
    docs = spark.createDataFrame([(i, t, None, None, None, "k", "l") for i, t in enumerate(texts)], SCHEMA)
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    kept = {r["doc_id"] for r in found.collect()}
    assert {80, 81, 82} <= kept and set(range(1, 80, 2)) <= kept and not set(range(0, 80, 2)) & kept
    assert found.columns == docs.columns
