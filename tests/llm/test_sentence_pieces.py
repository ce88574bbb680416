"""Piece ids and decoded texts against the sentencepiece library, with the model that TOKENIZER_DIR holds."""

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

from questline.llm.sentence_pieces import encode_documents, read_model

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")

# Made up for the test: odd spaces, letters outside the vocabulary, and one text without a space.
TEXTS = [None, "", " ", "two  spaces ", "Grüße, 中文 ☃ \U0001f600", "tab\tand\nline", "x" * 40_000, "word " * 30_000,
         "word " * 30_000]


def test_ids_and_texts_equal_the_library(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("ids", F.lit(1))
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    found = encode_documents(docs, read_model()).orderBy("doc_id").collect()
    assert len(found) == len(TEXTS)
    for row, text in zip(found, TEXTS):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert row.text == text and row.n_tokens == len(expected)
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in expected)
        assert row.decoded == library.decode(expected)
    assert encode_documents(docs.limit(0), read_model()).count() == 0
