"""Jobs over the integer feeds: splits, unions, merges, per-task maps and placement."""

from __future__ import annotations

import tempfile
from typing import IO

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import combine as C
from keyflow.operators import distribution as D
from keyflow.operators import transforms as T
from keyflow.plans._io import write_parquet
from keyflow.session import run_dir
from keyflow.sources.tables import read_table


def split_even_odd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even and odd branches of the integer feed, each delivered as its own output folder."""
    out = run_dir(spark, "split_even_odd")
    write_parquet(T.branch_of_parity(read_table(spark, data_dir, "numbers")), out, ["branch"])
    return spark.read.schema("seq bigint, value int, branch string").parquet(out)


def union_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer feed and integer-text feed as one integer feed; unparsable texts quarantined."""
    out = run_dir(spark, "union_numbers")
    texts = read_table(spark, data_dir, "number_texts")
    write_parquet(C.number_text_rejects(texts), f"{out}/quarantine")
    return C.union_numbers(read_table(spark, data_dir, "numbers"), texts)


def connect_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer and text feeds as one text feed, each value after its origin's prefix."""
    return C.connect_prefixed(read_table(spark, data_dir, "numbers"), read_table(spark, data_dir, "number_texts"))


def open_task_log(task: int) -> IO[str]:
    """A scratch log of one task on its executor; the file is gone once it is closed."""
    log = tempfile.TemporaryFile("w+", prefix=f"keyflow-task-{task}-")
    log.write(f"task {task} began\n")
    return log


def close_task_log(log: IO[str]) -> None:
    log.close()


def map_with_task_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """``value + 1`` per row, tagged with the task index; each task keeps a log file open while it runs."""
    return T.plus_one_with_task(read_table(spark, data_dir, "numbers"), open_task_log, close_task_log)


def partition_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings hash-placed by sensor id over 8 partitions."""
    return D.by_key(read_table(spark, data_dir, "sensor_readings"), 8, "id")


def partition_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers placed at random over 4 partitions."""
    return D.at_random(read_table(spark, data_dir, "numbers"), 4, ["seq"])


def partition_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers placed round-robin over 4 partitions."""
    return D.round_robin(read_table(spark, data_dir, "numbers"), 4)


def partition_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers merged into 2 partitions without a shuffle."""
    return D.rescale(read_table(spark, data_dir, "numbers"), 2)


def partition_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every integer copied to each of 4 partitions."""
    return D.to_every_partition(read_table(spark, data_dir, "numbers"), 4)


def partition_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """All integers in the first partition, exported as a single file; returns the file's rows."""
    out = run_dir(spark, "partition_global")
    placed = D.to_first_partition(read_table(spark, data_dir, "numbers"))
    write_parquet(placed, out)
    return spark.read.schema(placed.schema).parquet(out).select("seq", "value", "part")


def partition_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer texts placed by parsed value modulo 2; unparsable texts quarantined."""
    out = run_dir(spark, "partition_custom")
    placed, rejects = D.number_texts_by_value(read_table(spark, data_dir, "number_texts"), 2)
    write_parquet(rejects, f"{out}/quarantine")
    return placed


def keyed_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Many-to-many inner join of the two keyed feeds on ``k`` over all history."""
    return C.keyed_inner_join(read_table(spark, data_dir, "pair_left"), read_table(spark, data_dir, "pair_right"))


def keyed_latest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each left row with the right row of its key that was current when it arrived."""
    return C.latest_match(read_table(spark, data_dir, "pair_left"), read_table(spark, data_dir, "pair_right"))
