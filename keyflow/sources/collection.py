"""Literal rows as a table, numbered in the order given."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: str, seq: str = "seq") -> DataFrame:
    """A table of ``rows`` with ``schema``, plus ``seq``: each row's 0-based position in ``rows``.

    For small literal inputs (settings, test cases, lookup rows); the
    position is the arrival order that order-sensitive operators need.
    """
    numbered = [(i, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(numbered, f"{seq} bigint, {schema}")
