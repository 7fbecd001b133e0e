"""Windowed aggregates of the typed reading feed, as batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import windows as W
from keyflow.sources.tables import read_table


def window_tumbling_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10 s event-time window: arrivals, last-arrived ts and total ``vc``."""
    return W.tumbling_windows(read_table(spark, data_dir, "sensor_readings"), "10 seconds").select(
        "id", "window_start", "window_end", "n", "last_ts", "sum_vc"
    )


def window_session_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, event-time sessions that end after more than 10 s without a reading."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return W.sessions(readings, W.seconds_to_time("ts"), "10 seconds", "id", dedup_on=["seq"])


def window_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, one window over all history: arrivals, total ``vc`` and last-arrived ts."""
    return W.global_window(read_table(spark, data_dir, "sensor_readings")).select("id", "n", "sum_vc", "last_ts")


def window_count_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, sums over consecutive groups of 5 arrivals; an incomplete tail never fires."""
    return W.count_tumbling(read_table(spark, data_dir, "sensor_readings"), 5)


def window_count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, at every second arrival, the sum over the last 5 arrivals."""
    return W.count_sliding(read_table(spark, data_dir, "sensor_readings"), 5, 2)
