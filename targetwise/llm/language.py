"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DIMENSIONS = 1024
SEED = 7
UNKNOWN = "und"
# Letter groups whose vectors a worker keeps at once; beyond that it starts anew.
_CACHED = 1 << 15
_BLOCK = 1 << 20
# Texts of a language that are summed at once.
_TEXTS = 500


@cache
def _lower_letters() -> np.ndarray:
    """Each character's lower-case letter, or 0 if it is none."""
    lower = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            lower[code] = ord(low) if len(low := char.lower()) == 1 else code
    return lower


class _Encoder:
    """Vectors of letter triples: the letters' random signs, shifted by place and multiplied.

    Each task has its own and drops it at its end, since Python workers outlive their tasks.
    """

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self.letters: dict[int, np.ndarray] = {}
        self.rows: dict[int, int] = {}
        self.table = np.empty((1024, dimensions), np.int8)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            signs = np.random.default_rng([SEED, code]).integers(0, 2, self.dimensions)
            self.letters[code] = (2 * signs - 1).astype(np.int8)
        return self.letters[code]

    def triples(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct letter triples of a text and their counts; any run of other characters is one gap."""
        found = []
        for i in range(0, len(text), _BLOCK):
            codes = _lower_letters()[np.frombuffer(text[i : i + _BLOCK].encode("utf-32-le", "replace"), np.uint32)]
            codes = np.r_[0, codes.astype(np.int64), 0]
            codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
            if len(codes) > 2:
                found.append(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])
        return np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.int64),) * 2

    def bundle(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum of the vectors of ``keys``, each ``counts`` times."""
        total = np.zeros(self.dimensions)
        for i in range(0, len(keys), 4096):
            places = self._places(keys[i : i + 4096].tolist())
            total += counts[i : i + 4096].astype(np.float32) @ self.table[places].astype(np.float32)
        return total

    def _places(self, keys: list[int]) -> list[int]:
        if len(self.rows) + len(keys) > _CACHED:
            self.rows.clear()
        for key in keys:
            if key not in self.rows:
                place = self.rows[key] = len(self.rows)
                if place == len(self.table):
                    self.table = np.concatenate([self.table, np.empty_like(self.table)])
                a, b, c = (self.letter(key >> shift & 0x1FFFFF) for shift in (42, 21, 0))
                self.table[place] = np.roll(a, 2) * np.roll(b, 1) * c
        return [self.rows[key] for key in keys]


def learn_profiles(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Unit profile vector of each language in ``docs(text, lang)``.

    Every labelled text counts. Each task sends one vector per language it
    meets, so what arrives here is one vector per language, whatever the data
    volume. Rows without text or language teach nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums, waiting = _Encoder(dimensions), {}, {}

        def add(lang: str) -> None:
            keys, shares = (np.concatenate(x) for x in zip(*waiting.pop(lang)))
            keys, which = np.unique(keys, return_inverse=True)
            sums[lang] = sums.get(lang, 0) + encoder.bundle(keys, np.bincount(which, shares))

        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                keys, counts = encoder.triples(text.as_py())
                if len(keys):
                    waiting.setdefault(lang, []).append((keys, counts / counts.sum()))
                    if len(waiting[lang]) >= _TEXTS:
                        add(lang)
        for lang in list(waiting):
            add(lang)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([list(v) for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "profile"])

    known = docs.select("text", "lang").where("text is not null and lang is not null")
    parts = known.mapInArrow(run, "lang string, profile array<double>")
    sums = parts.select("lang", F.posexplode("profile").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
    found: dict[str, np.ndarray] = {}
    for lang, i, x in sums.collect():
        found.setdefault(lang, np.zeros(dimensions))[i] = x
    return {lang: v / n for lang, v in sorted(found.items()) if (n := np.linalg.norm(v)) > 0}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs(text)``, by the whole text alone.

    The text's vector is compared with each profile by cosine; the closest
    language wins, the first by name if tied, and ``score`` is its cosine, at
    least 0. A null text, one without letters, and any text when there are no
    profiles get ``und`` and 0.
    """
    names = list(profiles)
    matrix = np.array([profiles[n] for n in names])

    def predict(texts: pa.Array, encoder: _Encoder) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            keys = counts = ()
            if text.is_valid and names:
                keys, counts = encoder.triples(text.as_py())
            if not len(keys):
                langs.append(UNKNOWN), scores.append(0.0)
                continue
            vector = encoder.bundle(keys, counts)
            cosines = matrix @ vector / max(np.linalg.norm(vector), 1e-12)
            best = int(cosines.argmax())
            langs.append(names[best]), scores.append(float(min(1.0, max(0.0, cosines[best]))))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    @F.arrow_udf("lang_pred string, score double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(matrix.shape[-1])
        for texts in batches:
            yield predict(texts, encoder)

    return docs.withColumn("lang_found", of("text")).select(
        *docs.columns, "lang_found.lang_pred", "lang_found.score")
