"""Word counts over the text-line feed, as batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import aggregates as A
from keyflow.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of every token over all lines."""
    return A.word_count(read_table(spark, data_dir, "text_lines"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token: ``line_id, pos, token``."""
    return A.tokenize(read_table(spark, data_dir, "text_lines"))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token occurrence in line and position order, the word's count so far."""
    return A.running_word_count(read_table(spark, data_dir, "text_lines"))


def text_files_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index of a folder of text files, one subfolder ``file_name=<name>`` each: how often each word
    occurs in each file, and how strongly it sets that file apart."""
    lines = spark.read.schema("value string, file_name string").option("lineSep", "\n").text(folder)
    # Listing the files counts those without lines too; their content isn't read.
    n_files = spark.read.format("binaryFile").load(folder).select("path").count()
    return A.word_index(lines, n_files)
