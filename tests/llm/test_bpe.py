"""Byte-level BPE against the library that the vocabulary was made for."""

import os
import random

import pytest
import tiktoken

from targetwise.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def plain(tokens):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    signs = ["a", "B", "'s", "'", " ", "  ", "\n", "\t", "1", "é", "\x00", "\x1c", "\x85", "　", ".", "|", "<|endoftext|>", "中", "𝔘", "'ll"]
    found = ["".join(pick.choices(signs, k=pick.randint(0, 14))) for _ in range(3000)]
    return found + ["", None, " ", " lead", "word " * 5000, "x" * 3000, "\n".join(["line"] * 5000), found[0]]


def test_round_trip(spark, tokens, plain, texts):
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = bpe.decode(bpe.encode(rows, tokens), tokens).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == plain.encode_ordinary(text), text
        assert bytes(row["decoded"]) == text.encode()


def test_every_character_is_split_alike(tokens, plain):
    encoder = bpe._Encoder(bpe.serialise_model(tokens))
    for code in [*range(0x3100), *range(0x3100, 0x110000, 101)]:
        if not 0xD800 <= code < 0xE000:
            text = f"x{chr(code)}{chr(code)}1 {chr(code)}y"
            assert encoder.ids(text) == b"".join(i.to_bytes(4, "little") for i in plain.encode_ordinary(text)), hex(code)


def test_small_blocks_and_caches_change_nothing(monkeypatch, tokens, plain, texts):
    monkeypatch.setattr(bpe, "_BLOCK", 5)
    monkeypatch.setattr(bpe, "_CACHED", 20)
    encoder = bpe._Encoder(bpe.serialise_model(tokens))
    for text in filter(None, texts[:300]):
        assert encoder.ids(text) == b"".join(i.to_bytes(4, "little") for i in plain.encode_ordinary(text)), text


def test_every_token_is_its_own_encoding(tokens):
    encoder = bpe._Encoder(bpe.serialise_model(tokens))
    assert all(encoder.model.encode(bpe._letters(token)) == [i] for i, token in enumerate(tokens))


def test_ids_of_no_rows(spark, tokens):
    assert bpe.decode(bpe.encode(spark.createDataFrame([], SCHEMA), tokens), tokens).count() == 0
