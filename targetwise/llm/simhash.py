"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetwise.llm.batches import short_batches
from targetwise.llm.components import connected_components
from targetwise.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text: a bit is set if it is set in over half the shingle hashes.

    Only ASCII letters change case and only ASCII white space separates words.
    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles, n = [tuple(tokens)], 1
    else:
        shingles, n = zip(*(tokens[i:] for i in range(words))), len(tokens) - words + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, _BLOCK):
        block = hashes[i : i + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fp`` of every row; a null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t.as_py() or b"", words) for t in texts.cast(pa.binary()))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return docs.select("doc_id", of("text").alias("fp"))


def _ball_keys(distance: int) -> Column:
    """Segment keys of ``fp`` and of its neighbours at one bit's distance in that segment.

    With ``distance // 2 + 1`` segments, two fingerprints that differ in at
    most ``distance`` bits differ in at most one bit of some segment.
    """
    parts = distance // 2 + 1
    bounds = [64 * i // parts for i in range(parts + 1)]
    keys = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        mask = (1 << (hi - lo)) - 1
        if parts == 1:
            own = F.col("fp")
        else:
            own = F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit(mask))
        flips = [F.lit(0)] + [F.lit((1 << b) - (1 << 64 if b == 63 else 0)) for b in range(hi - lo)]
        keys += [F.struct(F.lit(i).alias("part"), own.bitwiseXOR(f.cast("long")).alias("value")) for f in flips]
    return F.explode(F.array(*keys))


def _link(fps: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.uint64]]:
    """Groups of ``fps`` joined by chains of links, each with the member it started from."""
    found, rest = [], fps
    while len(rest) > 1:
        start, rest = rest[0], rest[1:]
        ahead = [start]
        while ahead and len(rest):
            near = np.bitwise_count(rest ^ ahead.pop()) <= distance
            if near.any():
                new, rest = rest[near], rest[~near]
                found.append((new, start))
                ahead.extend(new)
    return found


def _links(distance: int):
    """Function over rows sorted by key: links within each key's run, each member against those not yet reached."""

    def of(fps: np.ndarray) -> Iterator[tuple[np.ndarray, np.uint64]]:
        if len(fps := np.unique(fps)) > 1:
            yield from _link(fps, distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, open_run = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            part, value = batch.column("part").to_numpy(), batch.column("value").to_numpy()
            fps = batch.column("fp").to_numpy().view(np.uint64)
            cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(value) != 0)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(fps)]
            found = []
            if last == (part[0], value[0]):
                open_run.append(fps[: ends[0]])
                starts, ends = starts[1:], ends[1:]
            if len(starts):
                if len(open_run) > 1 or open_run and len(open_run[0]) > 1:
                    found += of(np.concatenate(open_run))
                for i in np.flatnonzero(ends[:-1] - starts[:-1] > 1):
                    found += of(fps[starts[i] : ends[i]])
                open_run, last = [fps[starts[-1] :].copy()], (part[-1], value[-1])
            if found:
                yield _as_batch(found)
        if open_run and (found := list(of(np.concatenate(open_run)))):
            yield _as_batch(found)

    return run


def _as_batch(found: list[tuple[np.ndarray, np.uint64]]) -> pa.RecordBatch:
    a = np.concatenate([x for x, _ in found])
    b = np.concatenate([np.full(len(x), y, np.uint64) for x, y in found])
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs(doc_id, text)``.

    Fingerprints that differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id reachable by links. Equal fingerprints
    are compared once, so copies cost nothing beyond their own row. Each
    distinct fingerprint looks up its segments and their one-bit neighbours;
    rows that meet in a segment are compared in full, and only as many links
    as connect them are kept. A task holds the distinct fingerprints that share
    one segment value (eight bytes each).

    Null and empty texts have fingerprint 0 and link like any other. Repeated
    rows stay repeated. Ids may be null; a group without any id has a null
    ``component_id``. Other columns are ignored.
    """
    with short_batches(docs.sparkSession):
        rows = checkpoint(fingerprints(docs, words))
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    keyed = distinct.select("fp", _ball_keys(distance).alias("k")).select("k.part", "k.value", "fp")
    links = (
        keyed.repartition("part", "value").sortWithinPartitions("part", "value")
        .mapInArrow(_links(distance), "a long, b long")
    )
    roots = connected_components(links)
    grouped = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
