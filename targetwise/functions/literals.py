"""Small literal tables with known size.

A table of literals built as ``inline`` over a one-row range carries exact
size statistics, so joins against it are planned as broadcasts from the
start instead of waiting for adaptive execution to measure it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A DataFrame of ``rows`` (tuples) with the DDL ``schema``; an empty list gives an empty table."""
    st = T.StructType.fromDDL(schema)
    fields = st.fields
    rows = list(rows)
    if not rows:
        return spark.createDataFrame([], st)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, fields)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
