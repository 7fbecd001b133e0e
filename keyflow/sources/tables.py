"""Typed readers for the feed tables.

Every table has a declared schema, so nothing is inferred from the data and a
stream reader can be built before any file exists.  ``read_table`` gives the
bounded form; ``stream_table`` reads the same location as a file stream, a
bounded number of files per micro-batch (``keyflow.stream.maxFilesPerTrigger``,
32 by default), oldest first, which replays stored feeds in file order and caps
how much one key can bring into a single batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keyflow.session import int_conf, table_path

SCHEMAS = {
    "reading_lines": "seq bigint, arrived_at timestamp, value string",
    "sensor_readings": "seq bigint, id string, ts bigint, vc int",
    "text_lines": "line_id bigint, file_name string, value string",
    "topic_records": (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    ),
    "pair_left": "k bigint, l string, ts timestamp",
    "pair_right": "k bigint, r string, n int, ts timestamp",
    "numbers": "seq bigint, value int",
    "number_texts": "seq bigint, value string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Bounded read of one feed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_location(path: str) -> str:
    """A path a file stream source accepts: a folder, or a glob naming one file."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


FILES_PER_BATCH_CONF = "keyflow.stream.maxFilesPerTrigger"
DEFAULT_FILES_PER_BATCH = 32


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read one feed table as a stream of Parquet files, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is None:
        files_per_batch = int_conf(spark, FILES_PER_BATCH_CONF, DEFAULT_FILES_PER_BATCH)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_location(table_path(data_dir, name)))
