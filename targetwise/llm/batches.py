"""What the Python side of a task holds: how many texts at once, and which tables between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession

ROWS = 1000
T = TypeVar("T")
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def short_batches(spark: SparkSession, rows: int = ROWS) -> Iterator[None]:
    """Run what is computed inside with batches of at most ``rows`` rows.

    A batch of texts lies in memory twice, in the executor and in its Python
    worker. The session's own setting is put back at the end.
    """
    before = spark.conf.get(_SETTING, None)
    spark.conf.set(_SETTING, str(rows))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SETTING)
        else:
            spark.conf.set(_SETTING, before)


_kept: list[tuple] = []


def kept(make: Callable[..., T], *of: Hashable) -> T:
    """``make(*of)``, made once in this worker and kept until another call keeps something else.

    Workers outlive their tasks. With a cache for each operator, one that has
    served several stages would hold the tables of all of them.
    """
    if not _kept or _kept[0][:2] != (make, of):
        _kept.clear()
        _kept.append((make, of, make(*of)))
    return _kept[0][2]
