"""Text files as bounded tables and as streams of lines.

Only a newline ends a line, so a carriage return stays part of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``: ``value``, without the newline."""
    return spark.read.text(path, lineSep="\n")


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the text files in ``folder`` as a stream; each file is read once."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)
