"""Stateless transforms: projection, filtering, flat-mapping, parsing and routing.

All are column expressions, so one definition serves tables and streams and
stays inside whole-stage code generation.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.parsing import parse_int_text, with_parsed_reading


def sensor_ids(readings: DataFrame) -> DataFrame:
    """One row per reading: ``seq, id``."""
    return readings.select("seq", "id")


def only_sensor(readings: DataFrame, sensor: str = "s1") -> DataFrame:
    """Readings whose id equals ``sensor`` exactly."""
    return readings.where(F.col("id") == F.lit(sensor))


def sensor_fields(readings: DataFrame) -> DataFrame:
    """``s1`` emits its ts; ``s2`` emits ts then vc; other ids emit nothing.

    One row per emitted value: ``seq, pos, value`` with the number as text.
    """
    fields = (
        F.when(F.col("id") == "s1", F.array(F.col("ts").cast("string")))
        .when(F.col("id") == "s2", F.array(F.col("ts").cast("string"), F.col("vc").cast("string")))
        .otherwise(F.array().cast("array<string>"))
    )
    return readings.select("seq", F.posexplode(fields).alias("pos", "value")).select(
        "seq", F.col("pos").cast("int").alias("pos"), "value"
    )


def parse_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse ``value`` reading lines: adds ``id, ts, vc`` and ``reason`` (null when valid)."""
    keep = lines.columns if keep is None else keep
    return with_parsed_reading(lines.select(*dict.fromkeys([*keep, "value"])), "value").select(
        *keep, "id", "ts", "vc", "reason"
    )


def valid_readings(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_lines`` output that parsed."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_lines`` output that did not parse: ``seq, line, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("seq", F.col("value").alias("line"), "reason")


def route(readings: DataFrame, routes: tuple[str, ...] = ("s1", "s2"), default: str = "main") -> DataFrame:
    """Add ``route``: the first sensor id in ``routes`` equal to ``id``, else ``default``."""
    expr: Column | None = None
    for r in routes:
        cond = F.col("id") == F.lit(r)
        expr = F.when(cond, F.lit(r)) if expr is None else expr.when(cond, F.lit(r))
    return readings.withColumn("route", expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))


def split_even_odd(numbers: DataFrame) -> DataFrame:
    """Two independent branches by ``value % 2``; negative odd numbers and nulls match neither.

    Returns ``seq, value, branch``.  ``%`` keeps the sign of ``value``, as the tests demand.
    """
    rem = F.col("value") % 2
    even = numbers.where(rem == 0).withColumn("branch", F.lit("even"))
    odd = numbers.where(rem == 1).withColumn("branch", F.lit("odd"))
    return even.unionByName(odd)


def branch_of_parity(numbers: DataFrame) -> DataFrame:
    """The same branches as ``split_even_odd`` in one pass: each row tagged once, or dropped."""
    rem = F.col("value") % 2
    branch = F.when(rem == 0, F.lit("even")).when(rem == 1, F.lit("odd"))
    return numbers.withColumn("branch", branch).where(F.col("branch").isNotNull())


def parse_numbers(texts: DataFrame) -> DataFrame:
    """Integer texts parsed strictly to int: adds ``parsed`` (null when not a plain int)."""
    return texts.withColumn("parsed", parse_int_text("value", "int"))


def plus_one_with_task(
    numbers: DataFrame,
    setup: Callable[[int], object] | None = None,
    teardown: Callable[[object], None] | None = None,
) -> DataFrame:
    """``value + 1`` as bigint, tagged with the index of the task that handled the row.

    Each task calls ``setup(task)`` before its first row and ``teardown(resource)``
    after its last, also when the task fails.  Batches move through Arrow.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx is not None else 0
        resource = setup(task) if setup else None
        try:
            for pdf in batches:
                value1 = pdf["value"].astype("Int64") + 1
                yield pd.DataFrame({"seq": pdf["seq"], "value1": value1, "task": task}).astype(
                    {"task": "int32"}
                )
        finally:
            if teardown:
                teardown(resource)

    return numbers.select("seq", "value").mapInPandas(run, "seq bigint, value1 bigint, task int")
