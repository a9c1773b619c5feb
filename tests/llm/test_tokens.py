"""Encoding, decoding and token files against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scoutkit.llm import batches, bpe, rans
from tests.llm.rows import SCHEMA, odd_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_any_text_encodes_as_the_library_does(path, library):
    own, draw = bpe.Encoder(open(path, encoding="utf-8").read()), random.Random(3)
    letters = "aabbthein'slre<|>ndoftx.,!12 \n\té̀́ß日İΣ "
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 150))) for _ in range(1500)] + ["ab" * 3000, "aaaa" * 50]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_documents_encode_and_decode(spark, path, library):
    docs, texts = odd_documents(spark)
    found = bpe.decode_documents(spark, bpe.encode_documents(spark, docs, path), path)
    assert found.columns == [*docs.columns, "ids", "decoded"]
    for row, text in zip(found.orderBy("doc_id").collect(), texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row["ids"], row["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))


@pytest.mark.parametrize("n", [1, 2, 257, 70_001, 1_100_000])
def test_packed_ids_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 49_000).astype(np.uint32)
    table, blocks = rans.pack(ids)
    assert (rans.unpack(table, blocks) == ids).all()


def test_a_damaged_block_is_noticed():
    table, blocks = rans.pack(np.arange(5000, dtype=np.uint32) % 99)
    words = bytearray(blocks[0]["words"])
    words[8] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        rans.unpack(table, [blocks[0] | {"words": bytes(words)}])


def test_token_file_holds_all_documents_in_order(spark, path, library, tmp_path):
    docs, texts = odd_documents(spark)
    rans.write_token_file(spark, docs.repartition(3), path, str(tmp_path / "file"))
    start = 0
    for row, text in zip(rans.read_token_file(spark, str(tmp_path / "file")).orderBy("doc_id").collect(), texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_a_batch_is_encoded_once_for_ids_and_decoding():
    class Lengths(batches.WordMemory):
        asked = []

        def encode(self, texts):
            self.asked += texts
            return [len(t).to_bytes(4, "little") for t in texts]

    own = Lengths()
    for texts in (["one", None], ["one", None], ["one", ""], ["three"], []):
        assert bpe.encode_batch(own, pa.array(texts, pa.string())).to_pylist() == [[len(t or "")] for t in texts]
    assert own.asked == ["one", "", "one", "", "three"]


def test_an_empty_table_makes_an_empty_token_file(spark, path, tmp_path):
    rans.write_token_file(spark, spark.createDataFrame([], SCHEMA), path, str(tmp_path / "file"))
    assert rans.read_token_file(spark, str(tmp_path / "file")).count() == 0


def test_frequent_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(batches, "REMEMBERED_WORDS", 20)

    class Lengths(batches.WordMemory):
        asked = []

        def encode_words(self, words):
            self.asked += words
            return [bytes([len(w)]) for w in words]

    memory = Lengths()
    for i in range(50):
        assert memory.encode([f"often {'x' * i}\nand", "", "and often"]) == [bytes([5, *[i] * (i > 0), 3]), b"", bytes([3, 5])]
    assert sorted(memory.asked) == sorted(["often", "and", *["x" * i for i in range(1, 50)]])
    assert len(memory.known) + len(memory.older) <= 20
