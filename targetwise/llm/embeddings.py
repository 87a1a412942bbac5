"""Near-duplicate vectors by tiled comparison in order of principal components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetwise.llm.components import connected_components
from targetwise.session import checkpoint

THRESHOLD = 0.9
TILE = 8192
LEADING = 24
_ROWS = 1024
# Slack of single-precision bounds; whatever passes is compared in double precision.
_SLACK = 1e-4


def _packed(vectors: pa.Array) -> pa.Array:
    """Unit vector as little-endian doubles; null if null, zero, or with a null or non-finite part."""
    found = []
    for vector in vectors:
        values = np.array(vector.as_py() or [0.0], dtype=float)
        high = np.abs(values).max()
        if np.isfinite(high) and high > 0:
            values = values / high
            found.append((values / np.linalg.norm(values)).astype("<f8").tobytes())
        else:
            found.append(None)
    return pa.array(found, pa.binary())


def _matrix(blobs: pa.Array | pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(blobs), width))
    for i, blob in enumerate(blobs):
        values = np.frombuffer(blob if isinstance(blob, bytes) else blob.as_py())
        out[i, : len(values)] = values
    return out


def _principal_axes(units: DataFrame, width: int) -> np.ndarray:
    """Eigenvectors of the vectors' second moments, largest first; each task sends one square matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column("unit"), width)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["m"])

    moments = np.zeros(width * width)
    for i, x in units.mapInArrow(run, "m array<double>").select(F.posexplode("m").alias("i", "x")).groupBy("i").agg(
            F.sum("x")).collect():
        moments[i] = x
    return np.linalg.eigh(moments.reshape(width, width))[1][:, ::-1].copy()


def _tiles(axes: np.ndarray, tile: int):
    """Rotate the vectors and pack up to ``tile`` of them, in the order they come, into one row."""

    def pack(number: int, nodes: list, copies: list, rows: list) -> pd.DataFrame:
        x = np.concatenate(rows)
        return pd.DataFrame({
            "tile": [number], "low": [x[:, 0].min()], "high": [x[:, 0].max()], "nodes": [np.concatenate(nodes).tobytes()],
            "copies": [np.concatenate(copies).tobytes()], "vectors": [x.tobytes()]})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes, copies, rows, held, number = [], [], [], 0, 0
        for frame in frames:
            for i in range(0, len(frame), tile):
                part = frame.iloc[i : i + tile]
                if held + len(part) > tile:
                    yield pack(number, nodes, copies, rows)
                    nodes, copies, rows, held, number = [], [], [], 0, number + 1
                nodes.append(part["node"].to_numpy(np.int64))
                copies.append(part["copies"].to_numpy(np.int64))
                rows.append(_matrix(part["unit"], len(axes)) @ axes)
                held += len(part)
        if held:
            yield pack(number, nodes, copies, rows)

    return run


def _bounded(x: np.ndarray, leading: int) -> np.ndarray:
    """Leading parts and the norm of the rest: the product of two such rows is at least their cosine."""
    return np.c_[x[:, :leading], np.linalg.norm(x[:, leading:], axis=1)].astype(np.float32)


def _compare(width: int, threshold: float, leading: int):
    """Link counts, and one link per node towards its group, for a pair of tiles (or one with itself)."""

    def run(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("tile")
        read = lambda row: (np.frombuffer(row["nodes"], np.int64), np.frombuffer(row["copies"], np.int64),
                            np.frombuffer(row["vectors"]).reshape(-1, width))
        a, b = read(pair.iloc[0]), read(pair.iloc[-1])
        alone = len(pair) == 1
        nodes = a[0] if alone else np.r_[a[0], b[0]]
        shift = 0 if alone else len(a[0])
        group, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        right = _bounded(b[2], leading)
        for i in range(0, len(a[0]), _ROWS):
            own = a[2][i : i + _ROWS]
            r, c = np.nonzero(_bounded(own, leading) @ right.T >= threshold - _SLACK)
            if len(r) * 16 > len(own) * len(b[0]):
                r, c = np.nonzero(own @ b[2].T >= threshold)
            else:
                close = [np.einsum("ij,ij->i", own[r[k : k + 65536]], b[2][c[k : k + 65536]]) >= threshold
                         for k in range(0, len(r), 65536)]
                close = np.concatenate(close) if close else np.zeros(0, bool)
                r, c = r[close], c[close]
            if alone:
                r, c = r[r + i != c], c[r + i != c]
            np.add.at(links, r + i, b[1][c])
            if not alone:
                np.add.at(links, c + shift, a[1][r + i])
            starts = np.flatnonzero(np.diff(r, prepend=-1))
            for s, e in zip(starts, np.r_[starts[1:], len(r)]):
                met = np.r_[group[r[s] + i], group[c[s:e] + shift]]
                if (met != met[0]).any():
                    group[np.isin(group, met)] = met.min()
        linked = np.flatnonzero(links)
        return pd.DataFrame({"node": nodes[linked], "links": links[linked], "other": nodes[group[linked]]})

    return run


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, tile: int = TILE, leading: int = LEADING
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors(vec_id, embedding)``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``threshold``. Equal vectors are compared once and counted as often as they
    occur. The others are rotated to their principal components, sorted by the
    first one and cut into tiles. Tiles too far apart in that component cannot
    hold a link and never meet. For the rest, the leading components and the
    norms of what follows bound every cosine, and only vectors whose bound
    reaches the threshold are compared in full. A pair of tiles returns one row
    per linked vector, not one per link.

    A null or zero vector, or one with a null or non-finite part, has no links
    and is its own component. A shorter vector counts as ending in zeros.
    Repeated ids count as vectors of their own; null ids are never kept.
    """
    rows = checkpoint(vectors.select("vec_id", F.arrow_udf(_packed, "binary")("embedding").alias("unit")))
    same = checkpoint(
        rows.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()))
    total, width = same.agg(F.count("*"), F.max(F.octet_length("unit"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"),
                           F.expr("vec_id is not null").alias("kept"))
    width //= 8
    axes, leading = _principal_axes(same, width), min(leading, width)
    first = axes[:, 0].tolist()

    @F.arrow_udf("double")
    def along(units: pa.Array) -> pa.Array:
        return pa.array(_matrix(units, width) @ np.array(first))

    ordered = same.withColumn("x", along("unit")).repartitionByRange(total // tile + 1, "x").sortWithinPartitions("x")
    packed = checkpoint(
        ordered.select("node", "copies", "unit").mapInPandas(
            _tiles(axes, tile), "tile long, low double, high double, nodes binary, copies binary, vectors binary")
        .withColumn("tile", F.monotonically_increasing_id()))
    ranges = packed.select("tile", "low", "high").orderBy("tile").toPandas()
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + _SLACK
    partners = {
        int(t): [int(u) for u in ranges["tile"][(ranges["low"] <= high + reach) & (ranges["high"] >= low - reach)]]
        for t, low, high in ranges.itertuples(index=False)}

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def pairs(tiles: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array([[{"a": min(t, u), "b": max(t, u)} for u in partners[t]] for t in tiles.to_pylist()], kind)

    met = checkpoint(
        packed.withColumn("pair", F.explode(pairs("tile"))).select("pair.a", "pair.b", "tile", "nodes", "copies", "vectors")
        .groupBy("a", "b").applyInPandas(_compare(width, threshold, leading), "node long, links long, other long"))
    counts = met.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(met.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = same.join(counts, "node", "left").join(roots, "node", "left").select(
        "unit", "first_id", F.coalesce("root", "node").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    lowest = named.groupBy("root").agg(F.min("first_id").alias("lowest"))
    return rows.join(named.join(lowest, "root").select("unit", "n_links", "lowest"), "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("unit").isNull(), F.col("vec_id")).otherwise(F.col("lowest")).cast("long").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
