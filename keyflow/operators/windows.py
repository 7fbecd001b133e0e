"""Keyed windows over bounded tables: time windows, sessions, count windows, global.

Every function emits one row per key and window.  Arrivals are distinct
``seq`` values: exact copies of an arrival count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.aggregates import arrival_numbers
from keyflow.session import checkpointed


def seconds_to_time(c: Column | str) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(F.col(c) if isinstance(c, str) else c)


def _interval_seconds(size: str) -> int:
    amount, unit = size.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600,
             "day": 86400, "days": 86400}[unit]
    return int(amount) * scale


def tumbling_windows(
    readings: DataFrame, size: str = "10 seconds", time: Column | None = None, key: str = "id",
    slide: str | None = None,
) -> DataFrame:
    """Per key and epoch-aligned window ``[start, start + size)``: count, last-arrived ts, sum.

    ``time`` defaults to the event time ``ts`` (epoch seconds); pass the arrival
    time for windows of processing time.  With ``slide`` the windows overlap:
    one starts every ``slide`` and each row falls in ``size / slide`` of them.  Copies of an
    arrival are removed in the same exchange that groups the windows: the rows
    are hash-partitioned once by ``(key, window)``, then deduplicated and
    aggregated locally.
    """
    t = seconds_to_time("ts") if time is None else time
    rows = (
        readings.select(key, "seq", "ts", "vc", (F.window(t, size, slide) if slide else F.window(t, size)).alias("w"))
        .select(key, "seq", "ts", "vc", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
        .repartition(key, "window_start")
        .dropDuplicates([key, "window_start", "window_end", "seq", "ts", "vc"])
    )
    return rows.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("ts", "seq").alias("last_ts"),
        F.sum(F.col("vc").cast("bigint")).alias("sum_vc"),
    )


def global_window(readings: DataFrame, key: str = "id") -> DataFrame:
    """One window per key over all history: distinct arrivals, sum of ``vc``, last-arrived ts.

    Duplicates are removed per ``(key, seq)`` with map-side partial aggregation,
    then the per-key totals are partially aggregated before their shuffle.
    """
    arrivals = readings.groupBy(key, "seq").agg(F.first("ts").alias("ts"), F.first("vc").alias("vc"))
    return arrivals.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("vc").cast("bigint")).alias("sum_vc"),
        F.max_by("ts", "seq").alias("last_ts"),
    )


def count_tumbling(readings: DataFrame, size: int = 5, key: str = "id") -> DataFrame:
    """Per key, consecutive groups of ``size`` arrivals in ``seq`` order; incomplete groups never fire."""
    numbered = arrival_numbers(readings, [key])
    groups = numbered.withColumn("w", F.floor((F.col("k") - 1) / size))
    out = groups.groupBy(key, "w").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("vc").cast("bigint")).alias("sum_vc"),
    )
    return out.where(F.col("n") == size).select(key, "first_seq", "last_seq", "n", "sum_vc")


def count_sliding(readings: DataFrame, size: int = 5, slide: int = 2, key: str = "id") -> DataFrame:
    """Per key, at every ``slide``-th arrival, the last ``size`` arrivals (fewer at the start).

    Each arrival ``k`` is copied to the firings ``j`` it belongs to
    (``k <= j < k + size``, ``j`` a multiple of ``slide``), so every firing
    is an ordinary group ``(key, j)`` and a hot key spreads over many groups.
    """
    numbered = arrival_numbers(readings, [key])
    first_j = F.ceil(F.col("k") / slide) * slide
    last_j = F.col("k") + (size - 1)
    fired = numbered.withColumn(
        "j", F.explode(F.sequence(first_j.cast("bigint"), last_j.cast("bigint"), F.lit(slide).cast("bigint")))
    )
    out = fired.groupBy(key, "j").agg(
        F.max(F.when(F.col("k") == F.col("j"), F.col("seq"))).alias("last_seq"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("vc").cast("bigint")).alias("sum_vc"),
    )
    return out.where(F.col("last_seq").isNotNull()).select(key, "last_seq", "n", "sum_vc")


def sessions(
    rows: DataFrame,
    time: Column,
    gap: str = "10 seconds",
    key: str = "id",
    dedup_on: list[str] | None = None,
    value: str = "vc",
) -> DataFrame:
    """Per key, sessions of ``time``: a row joins the current session when it comes at most
    ``gap`` after the previous one.  Result: ``key, session_start, session_end, n, sum_vc``
    with ``session_end`` = last time + gap.

    Sessions are computed per ``(key, time chunk)`` and then stitched across chunk
    borders through a small per-chunk table, so a hot key is spread over many tasks.
    The per-chunk sessions, far fewer than the rows, are saved once
    (``keyflow.session.checkpointed``) because two later steps read them.
    """
    gap_s = _interval_seconds(gap)
    base = rows.select(key, time.alias("_t"), F.col(value).alias("_v"), *(dedup_on or []))
    base = base.withColumn("_ts", F.unix_micros("_t")).drop("_t")
    return _chunked_sessions(base, key, gap_s * 1_000_000, dedup_on or [])


SESSION_CHUNK_MICROS = 6 * 3600 * 1_000_000


def _chunked_sessions(base: DataFrame, key: str, gap_us: int, dedup_on: list[str]) -> DataFrame:
    kcol = F.struct(F.col(key)).alias("_k")
    rows = base.withColumn("_k", kcol).withColumn("_c", F.expr(f"_ts div {SESSION_CHUNK_MICROS}"))
    rows = rows.repartition("_k", "_c")
    if dedup_on:
        # Copies share key and time, so they meet in the same (key, chunk) partition.
        rows = rows.dropDuplicates(["_k", "_c", *dedup_on])
    w = Window.partitionBy("_k", "_c").orderBy("_ts")
    local = (
        rows.withColumn("_prev", F.lag("_ts").over(w))
        .withColumn("_new", F.when(F.col("_prev").isNull() | (F.col("_ts") - F.col("_prev") > gap_us), 1).otherwise(0))
        .withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    local_sessions = checkpointed(local.groupBy("_k", "_c", "_sid").agg(
        F.first(key).alias(key),
        F.min("_ts").alias("_start"),
        F.max("_ts").alias("_last"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("_v").cast("bigint")).alias("sum_vc"),
    ))
    chunks = local_sessions.groupBy("_k", "_c").agg(
        F.min("_start").alias("_first"),
        F.max("_last").alias("_end_last"),
        F.max("_sid").alias("_nsess"),
        F.max_by("_start", "_sid").alias("_last_start"),
    )
    wc = Window.partitionBy("_k").orderBy("_c")
    chunks = chunks.withColumn("_prev_last", F.lag("_end_last").over(wc)).withColumn(
        "_merges", F.col("_prev_last").isNotNull() & (F.col("_first") - F.col("_prev_last") <= gap_us)
    )
    # Start of the session holding each chunk's last row, where the chunk alone decides it.
    chunks = chunks.withColumn(
        "_tail", F.when(F.col("_nsess") > 1, F.col("_last_start")).when(~F.col("_merges"), F.col("_first"))
    )
    chunks = chunks.withColumn(
        "_head",
        F.when(~F.col("_merges"), F.col("_first")).otherwise(
            F.last("_tail", ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, -1))
        ),
    ).select("_k", "_c", "_head")
    stitched = local_sessions.join(chunks, ["_k", "_c"]).withColumn(
        "_sstart", F.when(F.col("_sid") == 1, F.col("_head")).otherwise(F.col("_start"))
    )
    out = stitched.groupBy("_k", "_sstart").agg(
        F.first(key).alias(key),
        F.max("_last").alias("_slast"),
        F.sum("n").alias("n"),
        F.sum("sum_vc").alias("sum_vc"),
    )
    return out.select(
        key,
        F.timestamp_micros("_sstart").alias("session_start"),
        F.timestamp_micros(F.col("_slast") + gap_us).alias("session_end"),
        F.col("n").cast("bigint").alias("n"),
        "sum_vc",
    )
