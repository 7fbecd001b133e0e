"""Per-arrival running aggregates of the typed reading feed, as batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import aggregates as A
from keyflow.sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def running_sum_vc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and arrival: running total of ``vc``, with the sensor's first ``ts``."""
    return A.running_sum(_readings(spark, data_dir))


def running_max_vc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and arrival: running maximum of ``vc``, with the sensor's first ``ts``."""
    return A.running_extreme(_readings(spark, data_dir), largest=True)


def running_min_vc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and arrival: running minimum of ``vc``, with the sensor's first ``ts``."""
    return A.running_extreme(_readings(spark, data_dir), largest=False)


def running_max_by_vc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and arrival: the reading with the greatest ``vc`` so far (earliest on ties)."""
    return A.running_winner(_readings(spark, data_dir), largest=True)


def running_min_by_vc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and arrival: the reading with the smallest ``vc`` so far (earliest on ties)."""
    return A.running_winner(_readings(spark, data_dir), largest=False)


def running_reduce_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and arrival: the fold keeping the latest-arrived ``ts`` and the summed ``vc``."""
    return A.running_reduce(_readings(spark, data_dir))


def sensor_fault_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, runs of consecutive fault readings (level -1) in arrival order, with their extent."""
    return A.fault_runs(_readings(spark, data_dir), -1)
