"""Small helpers for jobs that write tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("keyflow")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, replacing what a previous attempt left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def report_counts(df: DataFrame, column: str, job: str) -> dict:
    """Count rows per value of ``column`` (a handful of values) and log them."""
    counts = {r[column]: r["count"] for r in df.groupBy(column).count().collect()}
    log.info("%s: %s", job, counts)
    return counts
