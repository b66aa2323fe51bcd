"""Token files and packed sequences hold exactly the ids of a direct encoding."""

import os
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopsignal.llm.encoder import TextEncoder, tokenizer_file
from shopsignal.llm.packing import CAPACITY, cut_lengths, pack, with_checksums
from shopsignal.llm.token_files import open_sequences, read_documents, write_token_files
from shopsignal.session import checkpoint_dir


def direct(name, texts, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_library(documents, odd_documents, name):
    texts = [r.text for r in documents.limit(150).collect() + odd_documents.collect()]
    texts += ["a   b", "a \n b", "x\n", "\ny", " lead", "trail ", "don't 's, ok.", "a\t \tb", "ab.. c,d.",
              "<|endoftext|> hi", "a<|endoftext|>b  c <|startoftext|>\n", "é x", "\x1c a\x1c b", "İI", "1,5. 7."]
    encoder = TextEncoder(tokenizer_file(name))
    found = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)]
    assert found == [ids[:-1].tolist() for ids in direct(name, texts, 0)]


@pytest.mark.parametrize("table", ["documents", "odd_documents", "no_documents"])
def test_token_files_round_trip(spark, table, request):
    docs = request.getfixturevalue(table)
    path = f"{checkpoint_dir(spark)}/test-token-files-{uuid.uuid4().hex}"
    files = write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2, length=64)
    rows = read_documents(files).collect()
    given = sorted(((r.doc_id, r.text) for r in docs.collect()),
                   key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    ids = direct("byte_bpe_50k.json", [text for _, text in given], 2)
    starts = np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert sorted(((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in rows)) == [
        (s, doc, len(x), zlib.crc32(x.tobytes())) for s, (doc, _), x in zip(starts, given, ids, strict=True)]
    for row in files.collect():
        sequences = open_sequences(row.file)
        assert sequences.schema.field("input_ids").type.list_size == 64
        masks = sequences.column("attention_mask").combine_chunks().flatten()
        assert masks.true_count == row.n_tokens


def test_cut_lengths_cover_and_fit():
    for n in [*range(1, 5000), 100_001]:
        pieces = cut_lengths(n)
        assert sum(size for _, size in pieces) == n
        assert all(k * size <= CAPACITY for k, size in pieces)


@pytest.mark.parametrize("table", ["documents", "odd_documents", "no_documents"])
def test_packing_keeps_every_id_once(table, request):
    docs = request.getfixturevalue(table)
    rows = pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1).collect()
    given = docs.collect()
    ids = direct("word_bpe_49k.json", [r.text for r in given], 1)
    pieces = {}
    for r in sorted(rows, key=lambda r: r.start):
        pieces.setdefault((r.doc_id, r.doc_tokens), []).append(r)
    assert sum(r.length for r in rows) == sum(map(len, ids))
    if table == "documents":
        for r, x in zip(given, ids, strict=True):
            parts = pieces[r.doc_id, len(x)]
            assert b"".join(bytes(p.ids) for p in parts) == x.tobytes()
            assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= CAPACITY
    if table == "documents":
        assert len(sequences) * CAPACITY < 1.02 * sum(map(len, ids))


def test_packing_checksums(documents):
    rows = with_checksums(pack(documents.limit(3), tokenizer_file("word_bpe_49k.json"), end_id=1))
    assert rows.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert os.environ["TOKENIZER_DIR"]
