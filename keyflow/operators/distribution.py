"""Row placement across partitions.

Each function returns the rows with ``part``, the index of the partition that
holds the row after redistribution, read with ``spark_partition_id()`` right
after the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.parsing import parse_int_text


def _tag(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.spark_partition_id())


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash placement: equal keys (nulls too) share a partition."""
    return _tag(df.repartition(n, *keys))


def at_random(df: DataFrame, n: int, identity: list[str], seed: int = 7) -> DataFrame:
    """Random placement from a seeded hash of each row's identity columns (not its values).

    Hashing with a seed (rather than ``rand()``) keeps the placement the same
    when a lost task is recomputed.
    """
    target = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]), F.lit(n)).cast("int")
    return _tag(df.repartitionById(n, target))


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Round-robin placement: part sizes differ by at most the number of input partitions."""
    return _tag(df.repartition(n))


def rescale(df: DataFrame, n: int) -> DataFrame:
    """Fewer partitions by merging neighbours, without a shuffle (``coalesce``)."""
    return _tag(df.coalesce(n))


def to_every_partition(df: DataFrame, n: int) -> DataFrame:
    """Every row copied to each of ``n`` partitions."""
    copies = df.withColumn("_target", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return _tag(copies.repartitionById(n, F.col("_target"))).drop("_target")


def to_first_partition(df: DataFrame) -> DataFrame:
    """All rows in one partition, to export an already reduced result as one file."""
    return _tag(df.repartition(1))


def by_value(df: DataFrame, n: int, target: Column) -> DataFrame:
    """Placement given by an integer expression, taken modulo ``n`` into ``0..n-1``."""
    return _tag(df.repartitionById(n, F.pmod(target, F.lit(n)).cast("int")))


def number_texts_by_value(texts: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Place integer texts by parsed value modulo ``n``; return ``(placed, rejects)``."""
    parsed = texts.withColumn("_v", parse_int_text("value", "int"))
    placed = by_value(parsed.where(F.col("_v").isNotNull()), n, F.col("_v")).select("seq", "value", "part")
    rejects = parsed.where(F.col("_v").isNull()).select("seq", F.col("value").alias("text"))
    return placed, rejects
