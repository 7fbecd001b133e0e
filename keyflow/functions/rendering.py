"""Rendering readings as text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def render_reading(id_col: Column, ts: Column, vc: Column, label: Column | None = None) -> Column:
    """``WaterSensor(id=.., ts=.., vc=..)``, prefixed by ``label> `` when a label is given.

    Numbers are plain decimal text and a null field is written ``null``.
    """
    body = F.concat(
        F.lit("WaterSensor(id="), _text(id_col),
        F.lit(", ts="), _text(ts),
        F.lit(", vc="), _text(vc),
        F.lit(")"),
    )
    if label is None:
        return body
    return F.concat(label, F.lit("> "), body)
