"""Token ids, sequences and encoded files give back what the tokenizer gives."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from cabflow.llm import packing, token_files, tokens
from made_up import ODD_TEXTS, documents, prose

TEXTS = [*ODD_TEXTS, prose(3000, 1), "It's  we'll, don't!\n\n ok.", "a\u00a0 b\u2003 c \u0085 d", "e\u0301 caf\u00e9, na\u00efve. 3 \u00d7 4", "<|endoftext|> end", "a<|startoftext|>b <|EndOfText|>  c" + " d" * 99,
         "tabs\t\tand  spaces   .", "x= \u0338 <\u0338", "\u0130 I\u0307 \u03a3\u03a3. 12,5 %", "'s 's", "A,b;C d.E", "".join(map(chr, range(32, 384))), " ".join(chr(c) + "x" + chr(c) for c in range(160, 384)),
         "Sch\u00f6ne Gr\u00fc\u00dfe. d\u00e9j\u00e0 VU \u00c9COLE  \u0301a \u0345"]


def plain_ids(name: str) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokens.tokenizer_definition(name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in TEXTS]


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
@pytest.mark.parametrize("chunk", [64, tokens.CHUNK_BYTES])
def test_encoding_units_equals_encoding_texts(monkeypatch, name, chunk):
    monkeypatch.setattr(tokens, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(tokens, "MAX_KNOWN_UNITS", 500)
    found = tokens.Encoder(tokens.tokenizer_definition(name)).encode([(t or "").encode() for t in TEXTS])
    assert [[*ids.tolist(), 1] for ids in found] == plain_ids(name)


def test_pieces_are_powers_of_two_and_give_back_the_documents(spark):
    packed = packing.pack(documents(spark, TEXTS), tokens.tokenizer_definition(packing.TOKENIZER)).collect()
    assert len({r["sequence_id"] for r in packed}) == len(packed)
    assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= 2048 and r["offset"] == 0 for r in packed)
    for doc_id, ids in enumerate(plain_ids(packing.TOKENIZER)):
        own = sorted((r for r in packed if r["doc_id"] == doc_id), key=lambda r: r["start"])
        assert [t for r in own for t in np.frombuffer(r["ids"], "<u4").tolist()] == ids
        assert [r["start"] for r in own] == np.cumsum([0, *[r["length"] for r in own[:-1]]]).tolist()
        assert {r["doc_tokens"] for r in own} == {len(ids)}


def test_lengths():
    assert packing.piece_lengths(4103) == [2048, 2048, 4, 2, 1]
    assert packing.piece_lengths(0) == []


@pytest.mark.parametrize("size", [1, 2, 255, 5000, 300_000])
def test_coding_round_trip(size):
    ids = np.random.default_rng(size).zipf(1.3, size).clip(0, 40_000).astype(np.uint16)
    found, counts = np.unique(ids, return_counts=True)
    frequencies = token_files.scaled_frequencies(dict(zip(found.tolist(), counts.tolist(), strict=True)))
    assert sum(frequencies.values()) == token_files.SCALE
    coder = token_files.Coder(tuple(sorted(frequencies.items())))
    segments = coder.encode(ids)
    assert np.concatenate([coder.decode(s) for s in segments]).tolist() == ids.tolist()
    share = counts / size
    ideal = -(share * np.log2(share)).sum() * size / 8
    assert sum(len(s["words"]) for s in segments) <= 1.02 * ideal + 16
    broken = segments[0] | {"crc": segments[0]["crc"] ^ 1}
    with pytest.raises(ValueError):
        coder.decode(broken)


def test_files_give_back_all_documents_in_order(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 1000)
    docs = documents(spark, TEXTS[::-1]).repartition(3).union(documents(spark, [None], first=-5))
    path = f"file:{tmp_path}/files"
    token_files.write_token_files(docs, path, tokens.tokenizer_definition(token_files.TOKENIZER))
    found = sorted(token_files.read_token_files(spark, path).collect())
    ids = [[1], *plain_ids(token_files.TOKENIZER)[::-1]]
    assert [r["id"] for r in found] == [-5, *range(len(TEXTS))]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in found] == ids
    assert [r["start"] for r in found] == np.cumsum([0, *map(len, ids[:-1])]).tolist()
    assert found[0]["n_tokens"] == 1 and zlib.crc32(found[0]["ids"]) == zlib.crc32(b"\1\0\0\0")


def test_no_documents(spark, tmp_path):
    docs = documents(spark, [])
    assert packing.pack(docs, tokens.tokenizer_definition(packing.TOKENIZER)).count() == 0
    path = os.path.join(f"file:{tmp_path}", "files")
    token_files.write_token_files(docs, path, tokens.tokenizer_definition(token_files.TOKENIZER))
    assert token_files.read_token_files(spark, path).count() == 0
