import hashlib
import sys
from array import array

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from centrifuge.llm import tokens
from tests.llm.corpus import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def codec():
    return tokens.TextCodec(tokens.default_tokenizer())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokens.default_tokenizer())


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("aeinrst'ABC 12.-", max_size=80), st.text("ab", max_size=200)))
def test_equal_to_the_library(codec, library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    ids = codec.encode(text.encode())
    assert list(array("I", ids)) == expected
    assert codec.decode(ids).decode() == library.decode(expected, skip_special_tokens=False)


def test_every_character(codec, library):
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if not 0xD800 <= ord(c) < 0xE000]
    for start in range(0, len(letters), 4000):
        text = "x".join(letters[start:start + 4000])
        assert list(array("I", codec.encode(text.encode()))) == library.encode(text, add_special_tokens=False).ids


def test_digests_and_round_trip(spark, library):
    texts = [*ODD_TEXTS, "mark <|endoftext|>x<|startoftext|>", "It's we'll THE ΣΑΣ İ"]
    docs = documents(spark, texts).selectExpr("*", "1 as tokens")
    rows = {r.doc_id: r for r in tokens.token_digests(docs).collect()}
    decoded = {r.doc_id: r.decoded for r in tokens.decode_tokens(tokens.encode_documents(docs)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        again = library.decode(ids, skip_special_tokens=False)
        assert rows[i].n_tokens == len(ids) and rows[i].ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(again.encode()).hexdigest() and decoded[i] == again
    assert tokens.token_digests(docs.limit(0)).count() == 0
