"""Generated sequences: ``Number:i`` records, bounded or paced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def numbered_records(spark: SparkSession, count: int, prefix: str = "Number:") -> DataFrame:
    """``prefix + i`` for ``i`` in ``0..count-1``, in ``count`` rows spread over the cluster."""
    return spark.range(count).select(F.col("id").alias("i"), F.concat(F.lit(prefix), F.col("id")).alias("value"))


def numbered_stream(spark: SparkSession, rows_per_second: int, prefix: str = "Number:") -> DataFrame:
    """An endless stream of ``prefix + i`` records paced at ``rows_per_second``."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(F.col("value").alias("i"), F.concat(F.lit(prefix), F.col("value")).alias("value"))
