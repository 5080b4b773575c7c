"""The streaming encoder gives the tokens of the tokenizers library, and decodes them."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.llm import bpe


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_tokens_equal_the_library(path, library):
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyz" * 3 + "  \n\t'.,-=!ABCéßñ0123<|>\x1c\x85　½²́"
    cases = ["", "a <|endoftext|> b<|endoftext|>", "aaaa" * 500, " " * 700 + "x", "=" * 3000, "ab" * 1000 + "c", "don't we'll I'M", "日本語 " * 30, "\x00\x01"]
    cases += ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(5000)]
    cases += ["".join(rng.choices("aeionrst", k=6000)) for _ in range(10)]
    coder = bpe.encoder(path)
    for text in cases:
        ids = np.frombuffer(coder.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert bpe.Decoder(coder.vocabulary).feed(ids, True) == text


def test_tokens_of_a_long_piece_come_early(path):
    vocabulary = bpe.encoder(path).vocabulary
    stream = bpe.Transducer(vocabulary).encode(b"ab" * 10_000_000)
    assert vocabulary.text[next(stream)]


def test_decoding_in_steps(path, library):
    coder = bpe.encoder(path)
    ids = library.encode("naïve 日本 👩", add_special_tokens=False).ids
    machine = bpe.Decoder(coder.vocabulary)
    assert "".join(machine.feed([i]) for i in ids) + machine.feed([], True) == "naïve 日本 👩"
    assert bpe.Decoder(coder.vocabulary).feed(ids[:-1], True) == library.decode(ids[:-1], skip_special_tokens=False)


def test_tables(docs, no_docs, texts, path, library):
    encoded = bpe.encode_texts(docs, path)
    assert {r.doc_id: r.tokens for r in encoded.collect()} == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in bpe.decode_tokens(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert bpe.round_trip_digests(docs, path).count() == len(texts)
    assert bpe.encode_texts(no_docs, path).count() == bpe.round_trip_digests(no_docs, path).count() == 0
