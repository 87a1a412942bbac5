"""Day-window scans over the snapshot table.

Windows are predicates on ``snapshot_date`` (and optionally ``region``), so a
partitioned table is pruned to the window's folders and a flat one is read
with Parquet row-group filters; no file listing per day, no union of scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(day) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def window_days(anchor, n_days: int, stride: int = 1) -> list[dt.date]:
    """Days ``anchor - k*stride`` for k = 0 .. n_days-1, newest first."""
    if n_days < 1 or stride < 1:
        raise ValueError("window size and stride must be at least 1")
    a = as_date(anchor)
    return [a - dt.timedelta(days=k * stride) for k in range(n_days)]


def day_predicate(anchor, n_days: int, stride: int = 1, column: str = "snapshot_date") -> Column:
    days = window_days(anchor, n_days, stride)
    col = F.col(column)
    if stride == 1:
        return col.between(F.lit(days[-1]), F.lit(days[0]))
    return col.isin(*[F.lit(d) for d in days])


def region_predicate(regions, column: str = "region") -> Column | None:
    if regions is None:
        return None
    if isinstance(regions, str):
        regions = [regions]
    return F.col(column).isin(*list(regions))


def snapshot_scan(snapshots: DataFrame, region: str, day) -> DataFrame:
    """All rows of one region and day, unchanged; a missing partition gives no rows."""
    return snapshots.where((F.col("region") == F.lit(region)) & (F.col("snapshot_date") == F.lit(as_date(day))))


def rolling_window_scan(snapshots: DataFrame, anchor, n_days: int, regions=None) -> DataFrame:
    """Rows of the ``n_days`` consecutive days ending at ``anchor``, anchor included."""
    pred = day_predicate(anchor, n_days)
    rp = region_predicate(regions)
    return snapshots.where(pred if rp is None else pred & rp)


def strided_window_scan(snapshots: DataFrame, anchor, n_days: int, stride: int, regions=None) -> DataFrame:
    """Rows of ``n_days`` days spaced ``stride`` apart back from ``anchor``."""
    pred = day_predicate(anchor, n_days, stride)
    rp = region_predicate(regions)
    return snapshots.where(pred if rp is None else pred & rp)
