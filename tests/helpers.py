"""Small tables built by the tests themselves, with the declared schemas.

Every row the tests build this way is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from haulkpi.sources import TABLE_NAMES, TABLE_SCHEMAS, Tables


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def make_tables(spark, **rows) -> Tables:
    """Tables from lists of dicts (missing columns null, missing tables empty)."""
    frames = {}
    for name in TABLE_NAMES:
        schema = TABLE_SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(spark, frames)


def as_dicts(df, key=None):
    out = [r.asDict() for r in df.collect()]
    return sorted(out, key=key) if key else out
