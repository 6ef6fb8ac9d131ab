"""Builders for small raw dump rows used across tests."""

from __future__ import annotations

import datetime as dt

from postledger.schema import RAW_COLUMNS, RAW_SCHEMA


def raw_row(day: dt.date, **values) -> tuple:
    """A raw dump row: all 21 fields as text, defaults of a valid minimal post."""
    base = {"num_comments": "0", "over_18": "False", "score": "0", "ups": "0", "downs": "0",
            "created_utc": "1356998400.0"}
    base.update(values)
    return (day, *[base.get(c) for c in RAW_COLUMNS])


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
