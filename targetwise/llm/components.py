"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetwise.session import checkpoint


def _stars(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of each batch by a star per component of that batch."""
    for frame in frames:
        if frame.empty:
            continue
        nodes, ends = np.unique(frame[["a", "b"]].to_numpy(), return_inverse=True)
        ends = ends.reshape(-1, 2)
        root = np.arange(len(nodes))
        while True:
            low = np.minimum(root[ends[:, 0]], root[ends[:, 1]])
            nxt = root.copy()
            np.minimum.at(nxt, root[ends[:, 0]], low)
            np.minimum.at(nxt, root[ends[:, 1]], low)
            nxt = nxt[nxt]
            if np.array_equal(nxt, root):
                break
            root = nxt
        moved = root != np.arange(len(nodes))
        yield pd.DataFrame({"a": nodes[moved], "b": nodes[root[moved]]})


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links``.

    ``links`` has two long columns ``a`` and ``b``, one row per link in either
    direction; repeats and self-links are harmless, rows with a null end are
    ignored. Returns ``node, root`` for every node with a link to another node.

    Batches are first contracted where they lie. The rest alternates two steps:
    each node passes its larger neighbours to its smallest one, then its smaller
    ones. Minima are combined before each shuffle. The joins with them meet all
    links of a node, streamed and never held together; adaptive execution
    splits them if they outgrow a task. Every step ends in a reliable
    checkpoint; the loop stops when the links no longer change.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .mapInPandas(_stars, "a long, b long")
        .distinct()
    )
    edges, before = checkpoint(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        up = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = checkpoint(down.unionByName(low.withColumnRenamed("low", "b")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
