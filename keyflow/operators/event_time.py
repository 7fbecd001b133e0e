"""Event time, lateness and event-time window reports over bounded tables.

The lateness rule: a reading is late when the greatest event time of all
readings that arrived before it (smaller ``seq``, any key) is at least the end
of its window plus the delay.  A reading behind that maximum whose window is
still open is kept.  The greatest earlier event time is an exclusive running
maximum over the whole feed, computed with the chunked scan, so the feed is
split into ``seq`` ranges rather than funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import RunningExtreme, running_aggregates
from keyflow.operators.windows import _interval_seconds


def stamp_event_time(df: DataFrame, ts: str = "ts", delay: str | None = None) -> DataFrame:
    """Add ``event_time`` (timestamp) from epoch seconds in ``ts``; with ``delay``, also
    Spark's watermark on it (``"0 seconds"`` for no tolerated disorder).

    Spark updates a stream's watermark between micro-batches, so its windows
    accept rows from one batch more than the per-arrival rule of ``flag_late``.
    """
    stamped = df.withColumn("event_time", F.timestamp_seconds(F.col(ts)))
    return stamped.withWatermark("event_time", delay) if delay is not None else stamped


def window_start_seconds(ts: str, size_s: int):
    """Start of the epoch-aligned window of ``size_s`` seconds holding ``ts`` (seconds)."""
    return F.floor(F.col(ts) / size_s) * size_s


def flag_late(
    readings: DataFrame,
    size: str = "10 seconds",
    delay: str = "3 seconds",
    prior_max: int | None = None,
) -> DataFrame:
    """Add ``window_start`` (timestamp), ``window_end`` and ``late`` to readings with ``seq`` and ``ts``.

    ``prior_max`` is the greatest event time seen before this input began,
    for a feed processed in parts.
    """
    size_s, delay_s = _interval_seconds(size), _interval_seconds(delay)
    cols = readings.columns
    scanned = running_aggregates(
        readings, [], ["seq"], [RunningExtreme("_prior", F.col("ts"), True)], keep=cols, inclusive=False,
    )
    prior = F.col("_prior")
    if prior_max is not None:
        prior = F.greatest(prior, F.lit(prior_max).cast("bigint"))
    start = window_start_seconds("ts", size_s)
    late = F.coalesce(prior >= start + size_s + delay_s, F.lit(False))
    return scanned.select(
        *cols,
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + size_s).alias("window_end"),
        late.alias("late"),
    )


def window_report(kept: DataFrame, key: str = "id") -> DataFrame:
    """Per key and window: ``n`` and all readings ``(seq, ts, vc)`` in ``seq`` order."""
    return kept.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("seq", "ts", "vc"))).alias("readings"),
    )


def window_stats(kept: DataFrame, key: str = "id") -> DataFrame:
    """Per key and window: ``n``, bigint sum, min and max of ``vc``."""
    return kept.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("vc").cast("bigint")).alias("sum_vc"),
        F.min("vc").alias("min_vc"),
        F.max("vc").alias("max_vc"),
    )


def window_summary(kept: DataFrame, key: str = "id") -> DataFrame:
    """Per key and window: ``n``, ts of the last arrival and bigint sum of ``vc``."""
    return kept.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("ts", "seq").alias("last_ts"),
        F.sum(F.col("vc").cast("bigint")).alias("sum_vc"),
    )


def late_share_by_delay(
    readings: DataFrame, delays_s: list[int], size: str = "10 seconds"
) -> DataFrame:
    """For each candidate delay, how many readings a window of ``size`` would drop as late.

    The greatest earlier event time does not depend on the delay, so one scan
    serves every candidate: ``delay_s, readings, late, late_share``.
    """
    size_s = _interval_seconds(size)
    scanned = running_aggregates(
        readings.select("seq", "ts"), [], ["seq"], [RunningExtreme("_prior", F.col("ts"), True)],
        inclusive=False,
    )
    end = window_start_seconds("ts", size_s) + size_s
    per_delay = scanned.select(
        F.explode(F.array(*[F.lit(d).cast("int") for d in delays_s])).alias("delay_s"), "_prior", end.alias("_end")
    )
    late = F.coalesce(F.col("_prior") >= F.col("_end") + F.col("delay_s"), F.lit(False))
    return per_delay.groupBy("delay_s").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(late.cast("bigint")).alias("late"),
    ).withColumn("late_share", F.round(F.col("late") / F.col("readings"), 6))
