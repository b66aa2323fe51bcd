"""Piece ids equal the SentencePiece library's and decode to the same text."""

import os

import pytest
from sentencepiece import SentencePieceProcessor

from shopsignal.llm.pieces import PieceCoder, decode, encode


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_odd_texts(model):
    library, coder = SentencePieceProcessor(model_file=model), PieceCoder(model)
    texts = ["", " ", "a", " a  b\n\tc  é ☃ ", "   ", "x" * 50, "日本語 のテキスト", "été, don't 12.5!", "a\0b \0 c",
             "# " * 20, "▁ a", "aaaaaaaaaaa bbbbbbb abababab"]
    assert [x.tolist() for x in coder.encode(texts)] == [library.encode(t) for t in texts]


@pytest.mark.parametrize("table", ["documents", "odd_documents", "no_documents"])
def test_round_trip(table, model, request):
    docs = request.getfixturevalue(table)
    library = SentencePieceProcessor(model_file=model)
    given = docs.collect()
    found = decode(encode(docs, model), model).collect()
    assert sorted((str(r.doc_id), r.pieces, r.text) for r in found) == sorted(
        (str(r.doc_id), library.encode(r.text or ""), r.text or "") for r in given)
