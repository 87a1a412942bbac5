"""Order-insensitive comparison of result tables from Spark and DuckDB."""

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        if math.isinf(v):
            return v
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return round(v, 9)
    return v


def rows(df: pd.DataFrame):
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame):
    assert list(spark_pdf.columns) == list(duck_pdf.columns)
    a, b = rows(spark_pdf), rows(duck_pdf)
    assert len(a) == len(b)
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:3]
