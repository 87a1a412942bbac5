"""Byte-level BPE encoding and decoding with a sentencepiece model made from the vocabulary."""

from __future__ import annotations

import re
import struct
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from targetwise.llm.batches import kept

# What a text is cut into before any merge: contractions, words, numbers, signs and white space, which is that of
# Unicode (the libraries for patterns also count four separators of ASCII).
_SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PARTS = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
         rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# A blank before a visible character always starts a part, so what lies between two of them is looked up as one word.
_WORD_START = re.compile(r"(?<!^)(?= \S)")
# Characters of the words that a worker remembers; beyond that it starts anew.
_CACHED = 1 << 21
# Characters of a text that are cut into words at once.
_BLOCK = 1 << 20
# Letters that stand for the 256 bytes; none is white space or changed by a normalisation.
_LETTERS = {b: 256 + b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """Token of each id, from a file with a base64 token and its rank a line."""
    with open(path, "rb") as file:
        ranks = {int(rank): b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _message(*fields: tuple[int, bytes | float | int]) -> bytes:
    """A protocol buffer message of numbered fields."""
    out = []
    for number, value in fields:
        if isinstance(value, bytes):
            out.append(_varint(number << 3 | 2) + _varint(len(value)) + value)
        elif isinstance(value, float):
            out.append(_varint(number << 3 | 5) + struct.pack("<f", value))
        else:
            out.append(_varint(number << 3) + _varint(value))
    return b"".join(out)


def _letters(token: bytes) -> str:
    return token.decode("latin-1").translate(_LETTERS)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are those of ``tokens``.

    A piece is a token with a letter for each byte; its score is its negative
    rank, so that merges come in order of rank. The piece for unknown letters,
    which the format demands, comes last and is never used. Nothing is
    normalised, no blank is added, removed or replaced.
    """
    pieces = [(1, _message((1, _letters(token).encode()), (2, -float(i)), (3, 1))) for i, token in enumerate(tokens)]
    unknown = (1, _message((1, b"<unk>"), (2, 0.0), (3, 2)))
    trainer = (2, _message((3, 2), (4, len(tokens) + 1)))
    normalizer = (3, _message((1, b"identity"), (2, b""), (3, 0), (4, 0), (5, 0)))
    return _message(*pieces, unknown, trainer, normalizer)


class _Encoder(dict):
    """Ids of words, as little-endian 32-bit numbers."""

    def __init__(self, model: bytes):
        self.model, self.parts = SentencePieceProcessor(model_proto=model), regex.compile(PARTS)
        self.size, self.bar = 0, self.model.unk_id()

    def _learn(self, words: list[str]) -> None:
        """Encode words in one call, their parts held apart by a letter that no piece has."""
        parts = [self.parts.findall(word) for word in words]
        ids = np.array(self.model.encode("|".join([_letters(p.encode()) for of in parts for p in of])), "<i4")
        bars = np.flatnonzero(ids == self.bar)
        ends = np.append(bars, len(ids)) - np.arange(len(bars) + 1)
        ends = 4 * ends[np.cumsum([len(of) for of in parts]) - 1]
        ids = np.delete(ids, bars).tobytes()
        self.update(zip(words, [ids[a:b] for a, b in zip([0, *ends], ends)]))
        self.size += sum(map(len, words))

    def ids(self, text: str) -> bytes:
        found = []
        for block in _blocks(text):
            words = _WORD_START.split(block)
            if self.size > _CACHED:
                self.clear()
                self.size = 0
            if new := [word for word in set(words) if word not in self]:
                self._learn(new)
            found.append(b"".join(map(self.__getitem__, words)))
        return b"".join(found)


def _blocks(text: str) -> Iterator[str]:
    start = 0
    while cut := _WORD_START.search(text, start + _BLOCK):
        yield text[start : cut.start()]
        start = cut.start()
    if start < len(text):
        yield text[start:]


def encode(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``ids``, the token ids of the whole ``text``, to ``docs(text)``.

    ``tokens`` holds the token of each id, as :func:`read_ranks` returns it; it
    must hold every single byte. Each part of the split pattern is encoded by
    itself; strings of special tokens are ordinary text. A null or empty text
    has no ids. Other columns stay; one named ``ids`` is replaced.
    """
    model = serialise_model(tokens)

    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        encoder = kept(_Encoder, model)
        found = [encoder.ids(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    # Spark would otherwise encode again for every column that is made of the ids.
    return docs.withColumn("ids", of.asNondeterministic()("text"))


def decode(rows: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to ``rows(ids)``.

    Null counts as no ids. Bytes need not form valid text, for ids may be cut
    anywhere. Other columns stay; one named ``decoded`` is replaced.
    """

    @F.arrow_udf("binary")
    def of(ids: pa.Array) -> pa.Array:
        ends = np.cumsum([0, *(pc.fill_null(pc.list_value_length(ids), 0).to_pylist())])
        parts = pa.array(tokens, pa.binary()).take(ids.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts), b"")

    return rows.withColumn("decoded", of("ids"))
