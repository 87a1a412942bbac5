"""Small snapshot tables built in the tests. All values are made up for the tests."""

import datetime as dt

from targetwise.sources.tables import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA


def snapshot_rows(spark, rows):
    """Snapshot DataFrame from dicts; missing columns are NULL, ``snapshot_date`` may be a string."""
    out = []
    for r in rows:
        r = dict(r)
        if isinstance(r.get("snapshot_date"), str):
            r["snapshot_date"] = dt.date.fromisoformat(r["snapshot_date"])
        r.setdefault("region", "SG")
        r.setdefault("load_id", 1)
        out.append(tuple(r.get(c) for c in SNAPSHOT_COLUMNS))
    return spark.createDataFrame(out, SNAPSHOT_SCHEMA)


def user_day(user_id, day, label_fashion=None, age_range=None, gender=None, **kw):
    return {"user_id": user_id, "snapshot_date": day, "label_fashion": label_fashion, "age_range": age_range,
            "gender": gender, **kw}
