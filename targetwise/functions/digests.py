"""Short digests that stand for whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_digest(df: DataFrame, columns) -> list[Column]:
    """Two numbers that are equal for equal values of ``columns`` and, at 128 bits, for no others in practice.

    NULLs are equal, and so are 0.0 and -0.0. A row takes 16 bytes however
    many columns it has, so comparing rows by digest needs little memory and
    shuffles little.
    """
    values = [F.col(c) + F.lit(0.0) if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)) else F.col(c) for c in columns]
    # Hashing skips NULLs, so the hash also takes the places where they stand.
    places = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(places, *values).alias("_digest_a"), F.xxhash64(F.lit("b"), *reversed(values), places).alias("_digest_b")]
