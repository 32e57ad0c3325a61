import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.bpe import ByteBpe, bpe_columns
from shelfwise.llm.packing import fill, pack_documents
from shelfwise.llm.queries import vocabulary


def odd_texts():
    """Made-up texts of spaces, marks, special tokens and several scripts."""
    random.seed(1)
    parts = ["a", "aa", " ", "  ", "\n", "é", "<|endoftext|>", "'s", "'ll", "1", "22", "!!", "日本", "\U0001F600", "\x00", "\xa0", "é"]
    return [None, "", " ", "a ", " a", "aaaa" * 300, *("".join(random.choices(parts, k=random.randrange(1, 30))) for _ in range(300))]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_bpe_equals_the_tokenizers_library_and_decodes_back(spark):
    path, texts = vocabulary("byte_bpe_50k.json"), odd_texts()
    expected = Tokenizer.from_file(path)
    encode, decode = bpe_columns(spark, path)
    rows = documents(spark, texts).select("doc_id", encode("text").alias("t")).select("doc_id", "t", decode("t").alias("back")).collect()
    for r in rows:
        assert r.t == expected.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.back == (texts[r.doc_id] or "")


def test_words_that_drop_white_space_are_merged_once_wherever_they_stand(monkeypatch):
    path, merged = vocabulary("word_bpe_49k.json"), []
    with open(path, encoding="utf-8") as f:
        encoder = ByteBpe(f.read())
    merge = encoder.merge_words
    monkeypatch.setattr(encoder, "merge_words", lambda words: merged.extend(map(str, words)) or merge(words))
    text = "Reading reading, and reading."
    assert encoder.encode(pa.array([text])).to_pylist() == [Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids]
    assert sorted(merged) == [",", ".", "and", "reading"]


def test_packing_places_every_token_once_without_padding(spark):
    path = vocabulary("word_bpe_49k.json")
    texts = odd_texts() + ["many words " * 900]
    expected = Tokenizer.from_file(path)
    pieces = pack_documents(documents(spark, texts).repartition(3), path, length=256, window=4).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        total = len(expected.encode(texts[doc_id] or "", add_special_tokens=False).ids) + 1
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() == total == own.doc_tokens.iloc[0]
    assert set(pieces.doc_id) == set(range(len(texts)))
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        size = int(own.length.sum())
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]]
        assert size <= 256 and size & (size - 1) == 0


def test_long_documents_spread_over_sequences():
    placed = fill([60, 60, 5, 5], [100, 100], lambda n: n * n)
    assert {d: k for d, _, _, k, _ in placed}[0] != {d: k for d, _, _, k, _ in placed}[1]


def test_empty_table(spark):
    none = documents(spark, []).where(F.lit(False))
    assert pack_documents(none, vocabulary("word_bpe_49k.json")).count() == 0


def test_vocabulary_folder_is_a_parameter():
    assert vocabulary("v.json", "/some/folder") == os.path.join("/some/folder", "v.json")
