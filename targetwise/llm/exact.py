"""Exact duplicates found through a minimal perfect hash of repeated digests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetwise.llm.batches import short_batches
from targetwise.session import checkpoint

SHARD_KEYS = 50_000
BUCKETS = 1 << 14
_PRIME = (1 << 31) - 1


def _digest(texts: pa.Array) -> pa.Array:
    return pa.array([sha256((t.as_py() or b"").lower()).digest() for t in texts.cast(pa.binary())], pa.binary())


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each text with A-Z in lower case; null counts as empty."""
    return docs.select("doc_id", F.arrow_udf(_digest, "binary")("text").alias("digest"))


def catalog(rows: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Every distinct digest, with the id that stays (``keep_id``) and the number of copies (``group_size``).

    ``rows`` come from ``digests``. ``history`` is the catalog of all earlier
    deliveries: a text that it holds keeps its id there, and copies add up. So
    the result, written as a table, is the history of the next delivery.
    """
    seen = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    if history is None:
        return seen
    earlier = history.select("digest", F.col("keep_id").alias("first_id"), F.col("group_size").alias("copies"))
    return seen.join(earlier, "digest", "full").select(
        "digest", F.when(F.col("copies").isNull(), F.col("keep_id")).otherwise(F.col("first_id")).alias("keep_id"),
        (F.coalesce("group_size", F.lit(0)) + F.coalesce("copies", F.lit(0))).alias("group_size"))


def _word(i: int) -> Column:
    """The ``i``-th group of seven hexadecimal digits of the digest, as a number."""
    return F.conv(F.substring(F.hex("digest"), 1 + 7 * i, 7), 16, 10).cast("long")


def _place(shards: int) -> list[Column]:
    return [F.pmod(_word(0), F.lit(shards)).alias("shard"), F.pmod(_word(1), F.lit(BUCKETS)).alias("bucket")]


def _build(keys: pd.DataFrame) -> pd.DataFrame:
    """Give the keys of one shard distinct slots from 0 on.

    The keys of a bucket share a pilot: a number that sends them all to free
    slots, searched for the largest buckets first. A bucket of one key names
    its slot outright, as ``-1 - slot``.
    """
    n = len(keys)
    x, y = keys["x"].to_numpy(), keys["y"].to_numpy()
    order = np.argsort(keys["bucket"].to_numpy(), kind="stable")
    buckets = np.split(order, np.flatnonzero(np.diff(keys["bucket"].to_numpy()[order])) + 1)
    taken, slot, pilot = np.zeros(n, bool), np.empty(n, np.int64), np.empty(n, np.int64)
    for members in sorted((b for b in buckets if len(b) > 1), key=len, reverse=True):
        p = 0
        while True:
            at = (x[members] + p * y[members] % _PRIME) % _PRIME % n
            if not taken[at].any() and len(set(at.tolist())) == len(at):
                break
            p += 1
        taken[at], slot[members], pilot[members] = True, at, p
    alone = np.array([b[0] for b in buckets if len(b) == 1], np.int64)
    slot[alone] = np.flatnonzero(~taken)
    pilot[alone] = -1 - slot[alone]
    return keys.assign(slot=slot, pilot=pilot, n=n)[
        ["shard", "bucket", "pilot", "n", "slot", "digest", "keep_id", "group_size"]]


def perfect_hash(keys: DataFrame, shards: int) -> DataFrame:
    """One row per row of ``keys``, a part of a catalog: its slot, its full digest, the winner, and its bucket's pilot."""
    id_type = keys.schema["keep_id"].dataType.simpleString()
    return keys.select(*_place(shards), _word(2).alias("x"), (_word(3) + 1).alias("y"), "digest", "keep_id",
                       "group_size").groupBy("shard").applyInPandas(
        _build, "shard long, bucket long, pilot long, n long, slot long, digest binary, "
                f"keep_id {id_type}, group_size long")


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if identical after lower-casing A-Z; of equal texts the
    largest id stays. Digests that occur more than once get a slot each in a
    minimal perfect hash, cut into shards of about ``SHARD_KEYS`` digests.
    Every row looks up its bucket's pilot, then its slot, and is a repeat only
    if the whole digest there is its own. Rows that are no member have a text
    of their own and form groups of one.

    Null counts as empty text. Repeated rows each stay in the result; when an
    id is repeated, every row that carries the largest id is ``kept``. A group
    whose ids are all null keeps its rows. Other columns are ignored.

    With ``history``, the ``catalog`` of earlier deliveries, a text delivered
    before is a repeat of the row that stayed then, also if it occurred once.
    """
    with short_batches(docs.sparkSession):
        rows = checkpoint(digests(docs))
    seen = checkpoint(catalog(rows, history).where("group_size > 1"))
    shards = seen.count() // SHARD_KEYS + 1
    table = checkpoint(perfect_hash(seen, shards))
    pilots = table.select("shard", "bucket", "pilot", "n").distinct()
    slots = table.select("shard", "slot", F.col("digest").alias("held"), "keep_id", "group_size")
    at = F.when(F.col("pilot") < 0, -1 - F.col("pilot")).otherwise(
        (_word(2) + F.col("pilot") * (_word(3) + 1) % _PRIME) % _PRIME % F.col("n"))
    found = (
        rows.select("doc_id", "digest", *_place(shards))
        .join(pilots, ["shard", "bucket"], "left").withColumn("slot", at)
        .join(slots, ["shard", "slot"], "left")
    )
    member = F.coalesce(F.expr("held = digest"), F.lit(False))
    return found.select(
        "doc_id", F.when(member, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.when(member, F.col("group_size")).otherwise(F.lit(1).cast("long")).alias("group_size"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    ).select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")
