"""Deterministic uniform draws.

A draw is the first 32 bits of an MD5 digest over the seed, a salt naming the
decision, and the row's key, scaled to [0, 1). It depends only on the row's
values, never on partitioning, row order or retries, so a split is stable
across reruns, executor loss and cluster sizes, and is reproducible in any SQL
engine with ``md5``. Each decision uses its own salt so draws do not correlate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing in for a NULL key part, so NULL and '' draw differently.
NULL_TOKEN = "\\N"


def draw_key(seed: int, salt: str, *parts) -> Column:
    cols = [F.coalesce(F.col(p).cast("string") if isinstance(p, str) else p.cast("string"), F.lit(NULL_TOKEN)) for p in parts]
    return F.concat_ws("|", F.lit(str(seed)), F.lit(salt), *cols)


def uniform(seed: int, salt: str, *parts) -> Column:
    """Uniform value in [0, 1) determined by ``seed``, ``salt`` and the key columns."""
    digest = F.md5(draw_key(seed, salt, *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
