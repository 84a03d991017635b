"""Test the shared array utilities and each operator's handling of a batch with no words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm.byte_bpe import BacktrackingEncoder, Decoder
from rosterflow.llm.language_id import LanguageTagger
from rosterflow.llm.near_copies import sign_texts
from rosterflow.llm.quality import extract_text_features
from rosterflow.llm.texts import map_texts, slice_text_batches
from rosterflow.llm.toxicity import ToxicityModel
from rosterflow.llm.words import TokenizedTexts
from tests.llm.corpora import plain_words
from tests.support import collect_sorted_rows


@settings(database=None, deadline=None)
@given(st.lists(st.text("aBé \t\n\v\x1c\xa0")), st.integers(1, 20))
def test_tokenization_is_independent_of_slice_size(texts, slice_size):
    actual = []
    for batch in slice_text_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], slice_size
    ):
        words = TokenizedTexts.split(pc.ascii_lower(batch["text"]))
        decoded_words = np.array(words.vocabulary.take(words.codes).to_pylist(), object)
        actual += map(list, np.split(decoded_words, words.offsets[1:-1]))
    assert actual == list(map(plain_words, texts))


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The malformed text is synthetic test data.
    docs = spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text")
    assert collect_sorted_rows(
        map_texts(docs, lambda texts: [texts], "seen string")
    ) == [(1, "a\ufffd")]


@pytest.mark.parametrize("text", ["", " \n"])
def test_operators_handle_batch_without_words(text):
    texts = pa.array([text])
    ranks = {bytes([byte]): byte for byte in range(256)}
    tagger = LanguageTagger(["en"], pa.array(["the"]), np.zeros(2**17, np.float32))
    assert tagger.tag(texts)[0].to_pylist() == ["und"]
    assert [list(column) for column in sign_texts(texts, 5, 160)] == [
        [0],
        [None],
        [None],
    ]
    assert np.isfinite(extract_text_features(texts)).all()
    assert ToxicityModel().score(texts)[1] == [0]
    decoded = Decoder(ranks).decode_all(BacktrackingEncoder(ranks).encode_all(texts))
    assert decoded.to_pylist() == [text.encode()]
