"""Packing of tokenized documents into sequences of a fixed length by length patterns."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from targetwise.llm.batches import kept, short_batches
from targetwise.session import checkpoint

CAPACITY = 1024
END_ID = 2
SWEEPS = 40
# Second length of the three-document patterns, in this step.
STEP = 32
# Words whose ids a worker remembers at once; beyond that it starts anew.
_CACHED = 1 << 19
# A single line end between visible characters.
_LINE_END = re.compile(r"(?<=\S)\n(?=\S)")

# Byte-level vocabularies write a byte as the character of that code if it is visible, else as one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class _Blank(Exception):
    """A part of a text that starts with white space, so it is no word."""


class _Words(dict):
    """Ids of words, as little-endian 32-bit numbers, each found when first asked for.

    ``blank`` stands before every word. Punctuation after a word and a single
    line end within one always start a new token, so their sides are looked up
    by themselves.
    """

    def __init__(self, tokenizer: Tokenizer, blank: str, others: _Words | None = None):
        self.tokenizer, self.model, self.blank = tokenizer, tokenizer.model, blank
        self.others = self if others is None else others

    def __missing__(self, word: str) -> bytes:
        if self.blank and (not word or word[0].isspace()):
            raise _Blank
        if "\n" in word:
            head, *lines = _LINE_END.split(word)
            if lines:
                return self.others["\n"].join([self[head], *map(self.others.__getitem__, lines)])
        if len(self) >= _CACHED:
            self.clear()
        core = word.rstrip(".,;:!?")
        if core != word and core[-1:].isalpha():
            ids = self[core] + self.others[word[len(core):]]
        elif word.isalpha():
            # A word of letters is split no further, so its merges can be asked for directly.
            letters = (self.blank + word).encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = np.array([t.id for t in self.model.tokenize(letters)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(self.blank + word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


class _Ids:
    """Token ids of texts, as little-endian 32-bit numbers.

    The vocabulary starts a token at every blank that a visible character
    follows, so the parts between such blanks can be looked up one by one.
    """

    def __init__(self, vocabulary: str):
        tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer, self.first = tokenizer, _Words(tokenizer, "")
        self.later = _Words(tokenizer, " ", self.first)

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self.later.__getitem__, rest))
        except _Blank:
            first, *rest = re.split(r" (?=\S)", text)
            return self.first[first] + b"".join(map(self.later.__getitem__, rest))


def _ids(vocabulary: str) -> _Ids:
    """The encoder of a tokenizer file's content; a process keeps one."""
    return kept(_Ids, vocabulary)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of ``docs(doc_id, text)``.

    ``tokenizer`` is the path of a tokenizer file that this process can read; its content goes to the
    tasks. Only documents longer than ``capacity`` are cut. Their first piece
    takes what full pieces leave over.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([end_id], "<u4").tobytes()
    kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def of(texts: pa.Array) -> pa.Array:
        encode, found = _ids(vocabulary), []
        for text in texts:
            ids = encode(text.as_py() or "") + end
            n = len(ids) // 4
            cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
            found.append([(i, a, b - a, crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])
        return pa.array(found, pa.list_(kind))

    return docs.select("doc_id", F.explode(of("text")).alias("p")).select("doc_id", "p.*")


def fit_patterns(histogram: np.ndarray, sweeps: int = SWEEPS, step: int = STEP) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each with how often to use it, that hold every piece of ``histogram`` once.

    ``histogram[n]`` counts the pieces of length ``n``; its last index is the
    capacity. Patterns of one to three lengths that fill a sequence are fitted
    to the histogram by non-negative least squares, one repeat count at a time,
    and rounded down. The rest goes best fit first, longest piece first; a
    sequence found that way is repeated while its lengths last.
    """
    capacity, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    shapes = {(a, capacity - a) for a in range((capacity + 1) // 2, capacity)}
    for a in range(1, capacity):
        for b in range(step, a + 1, step):
            if 0 < capacity - a - b <= b:
                shapes.add((a, b, capacity - a - b))
    uses = [np.unique(s, return_counts=True) for s in sorted(shapes, reverse=True) if all(left[n] for n in s)]
    miss, repeats = left.astype(float), np.zeros(len(uses))
    for _ in range(sweeps):
        for j, (lengths, times) in enumerate(uses):
            new = max(0.0, repeats[j] + (miss[lengths] @ times) / (times @ times))
            if new != repeats[j]:
                miss[lengths] -= (new - repeats[j]) * times
                repeats[j] = new
    for j in np.argsort(-repeats, kind="stable"):
        lengths, times = uses[j]
        if n := int(min(np.floor(repeats[j]), (left[lengths] // times).min())):
            left[lengths] -= n * times
            plan.append((tuple(np.repeat(lengths, times)[::-1].tolist()), n))
    while len(there := np.flatnonzero(left)):
        space, shape, free = capacity, [], left.copy()
        while len(fits := there[(there <= space) & (free[there] > 0)]):
            longest = int(fits[-1])
            shape.append(longest)
            free[longest] -= 1
            space -= longest
        lengths, times = np.unique(shape, return_counts=True)
        n = int((left[lengths] // times).min())
        left[lengths] -= n * times
        plan.append((tuple(shape), n))
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[int, np.ndarray]:
    """For each length, rows ``(first rank, first sequence, offset)``: where its pieces go, in order of rank."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    used, sequence = np.zeros(capacity + 1, np.int64), 0
    for shape, repeats in plan:
        offset = 0
        for length in shape:
            slots.setdefault(length, []).append((int(used[length]), sequence, offset))
            used[length] += repeats
            offset += length
        sequence += repeats
    return {length: np.array(rows) for length, rows in slots.items()}


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place every piece of ``docs(doc_id, text)`` in a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset`` to :func:`tokenized_pieces`. Only the
    histogram of lengths, at most ``capacity`` numbers, reaches the driver. It
    fixes how many sequences of each pattern there are; pieces of one length
    are numbered across partitions and take the places for that length in turn.

    A null text counts as empty: a piece of one end token. Repeated rows are
    packed each. Other columns are ignored.
    """
    with short_batches(docs.sparkSession):
        pieces = checkpoint(tokenized_pieces(docs, tokenizer, capacity, end_id).withColumn("part", F.spark_partition_id()))
    sizes = checkpoint(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    slots = _slots(fit_patterns(histogram), capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
        for length in np.unique(lengths):
            here, rows = lengths == length, slots[int(length)]
            at = rows[np.searchsorted(rows[:, 0], ranks[here], "right") - 1]
            sequence[here], offset[here] = at[:, 1] + ranks[here] - at[:, 0], at[:, 2]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.row_number().over(inside) - 1)
    return ranked.withColumn("place", place("length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
