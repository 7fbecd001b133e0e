"""Reports on sensors' levels, as batch jobs over the typed reading feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import levels as L
from keyflow.sources.tables import read_table


def sensor_alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, alarms raised at level 300 and cleared at 250 or less, with their extent and peak."""
    return L.alarm_episodes(read_table(spark, data_dir, "sensor_readings"), 300, 250)


def sensor_hourly_mean_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and hour, the mean level weighted by how long each level lasted."""
    return L.hourly_mean_level(read_table(spark, data_dir, "sensor_readings"))


def sensor_level_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three quartile distances outside their sensor's quartiles."""
    return L.level_outliers(read_table(spark, data_dir, "sensor_readings"), 3)
