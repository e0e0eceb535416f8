"""Piecewise encoding against encoding whole texts."""

from __future__ import annotations

import os
import string

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeops.llm.tokens import TextEncoder, tokenizer_path

from ..conftest import data_root

NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json", "byte_bpe_50k.tiktoken"]
ENCODERS = {name: TextEncoder(tokenizer_path(name)) for name in NAMES}
PLAIN = {name: Tokenizer.from_file(tokenizer_path(name.replace(".tiktoken", ".json"))) for name in NAMES}
for plain in PLAIN.values():
    plain.encode_special_tokens = True


def same(name: str, text: str) -> None:
    ids = b"".join(i.to_bytes(4, "little") for i in PLAIN[name].encode(text, add_special_tokens=False).ids)
    assert ENCODERS[name].encode(text) == ids, repr(text)


@pytest.mark.parametrize("name", NAMES)
@settings(max_examples=1500, deadline=None)
@given(text=st.text(st.sampled_from("aBé ß'sdtÉ  \n\n\t \x1c.,!1²_<|>é中À×÷"), max_size=24))
def test_odd_texts(name, text):
    same(name, text)


@pytest.mark.parametrize("name", NAMES)
def test_documents(name):
    path = os.path.join(data_root(), "sf0.001", "documents.parquet")
    for (text,) in duckdb.sql(f"SELECT text FROM '{path}'").fetchall():
        same(name, text)
    same(name, "<|endoftext|> x<|startoftext|>y")
    same(name, "")


@pytest.mark.parametrize("name", NAMES)
def test_signs_after_words(name):
    for sign in string.punctuation:
        same(name, f"Word{sign} word{sign}{sign}, é{sign}. a{sign}b {sign}s{sign}'s")


def test_words_are_encoded_once():
    encoder, asked = TextEncoder(tokenizer_path("word_bpe_49k.json")), []

    class Model:
        def tokenize(self, word, model=encoder._model):
            asked.append(word)
            return model.tokenize(word)

    encoder._model = Model()
    encoder.encode("the one, the one. one&&& the one")
    assert sorted(asked) == ["one", "the", "the"]  # "the" stands with and without a space before it


def test_vocabulary_is_read_once():
    path = tokenizer_path("word_bpe_49k.json")
    assert TextEncoder(path)._tokenizer is TextEncoder(path)._tokenizer
