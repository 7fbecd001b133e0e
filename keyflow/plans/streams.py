"""Stream jobs over the stored feeds.

Each job reads its feed as a stream, keeps its state in a checkpoint under
``out`` (a new run folder by default), delivers its result with an
exactly-once sink, drains everything available and returns the delivered rows
read back.  Calling a job again with the same ``out`` resumes from the
checkpoint: it processes only new input and repeats no output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

import math
import time
from collections.abc import Callable

from keyflow.functions.text import tokens
from keyflow.operators import transforms as T
from keyflow.operators.event_time import window_report, window_stats, window_summary
from keyflow.session import run_dir
from keyflow.sources.generator import numbered_stream
from keyflow.sources.tables import SCHEMAS, read_table, stream_table
from keyflow.streaming import ordered as O
from keyflow.streaming.event_windows import LateAwareWindows
from keyflow.streaming.arrival_windows import ArrivalSessions, ArrivalWindows, with_clock
from keyflow.streaming.runner import drain, run
from keyflow.streaming.sinks import UpsertTable

READINGS_SCHEMA = "seq bigint, id string, ts bigint, vc int"


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or run_dir(spark, job)


def _files(stream: DataFrame, out: str, mode: str = "append"):
    return (
        stream.writeStream.format("parquet")
        .option("path", f"{out}/table")
        .option("checkpointLocation", f"{out}/checkpoint")
        .outputMode(mode)
    )


def _read(spark: SparkSession, out: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{out}/table")


def ordered_job(
    spark: SparkSession, data_dir: str, out: str, job: O.RunningJob, table: str = "sensor_readings", order: str = "seq",
    end_of_input: bool = True, disorder: int = O.DISORDER,
) -> O.OrderedArrivals:
    """Run ``job`` over a feed in the order of its numbers, however the feed is cut and mixed.

    The newest ``disorder`` arrivals are held back for older ones that may follow;
    with ``end_of_input`` they are released when the feed has drained.  Arrivals
    that come after their turn stand in the result's ``late`` rows.
    """
    arrivals = O.OrderedArrivals(f"{out}/arrivals", job, SCHEMAS[table], order, disorder)
    drain(stream_table(spark, data_dir, table).writeStream.foreachBatch(arrivals.process).option("checkpointLocation", f"{out}/checkpoint"))
    if end_of_input:
        arrivals.finish(spark)
    return arrivals


# Per-arrival running aggregates --------------------------------------------------------------


def running_sum_vc_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True, disorder: int = O.DISORDER
) -> DataFrame:
    """Per sensor, after each arrival on the stream: running total of ``vc`` and first ``ts``."""
    out = _out(spark, "running_sum_vc_stream", out)
    return ordered_job(spark, data_dir, out, O.running_sum(), end_of_input=end_of_input, disorder=disorder).results(spark)


def running_max_vc_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True, disorder: int = O.DISORDER
) -> DataFrame:
    """Per sensor, after each arrival on the stream: running maximum of ``vc`` and first ``ts``."""
    out = _out(spark, "running_max_vc_stream", out)
    return ordered_job(spark, data_dir, out, O.running_extreme(True), end_of_input=end_of_input, disorder=disorder).results(spark)


def running_min_vc_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True, disorder: int = O.DISORDER
) -> DataFrame:
    """Per sensor, after each arrival on the stream: running minimum of ``vc`` and first ``ts``."""
    out = _out(spark, "running_min_vc_stream", out)
    return ordered_job(spark, data_dir, out, O.running_extreme(False), end_of_input=end_of_input, disorder=disorder).results(spark)


def running_max_by_vc_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True, disorder: int = O.DISORDER
) -> DataFrame:
    """Per sensor, after each arrival on the stream: the reading with the greatest ``vc`` so far."""
    out = _out(spark, "running_max_by_vc_stream", out)
    return ordered_job(spark, data_dir, out, O.running_winner(True), end_of_input=end_of_input, disorder=disorder).results(spark)


def running_min_by_vc_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True, disorder: int = O.DISORDER
) -> DataFrame:
    """Per sensor, after each arrival on the stream: the reading with the smallest ``vc`` so far."""
    out = _out(spark, "running_min_by_vc_stream", out)
    return ordered_job(spark, data_dir, out, O.running_winner(False), end_of_input=end_of_input, disorder=disorder).results(spark)


def running_reduce_readings_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True, disorder: int = O.DISORDER
) -> DataFrame:
    """Per sensor, after each arrival on the stream: latest-arrived ``ts`` and summed ``vc``."""
    out = _out(spark, "running_reduce_readings_stream", out)
    return ordered_job(spark, data_dir, out, O.running_reduce(), end_of_input=end_of_input, disorder=disorder).results(spark)


def window_count_tumbling_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True, disorder: int = O.DISORDER
) -> DataFrame:
    """Per sensor on the stream, sums over consecutive groups of 5 arrivals."""
    out = _out(spark, "window_count_tumbling_stream", out)
    return ordered_job(spark, data_dir, out, O.count_tumbling(5), end_of_input=end_of_input, disorder=disorder).results(spark)


def window_count_sliding_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True, disorder: int = O.DISORDER
) -> DataFrame:
    """Per sensor on the stream, at every second arrival, the sum over the last 5 arrivals."""
    out = _out(spark, "window_count_sliding_stream", out)
    return ordered_job(spark, data_dir, out, O.count_sliding(5, 2), end_of_input=end_of_input, disorder=disorder).results(spark)


def running_word_count_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True, disorder: int = O.DISORDER
) -> DataFrame:
    """For every token as it arrives on the stream, the word's count so far."""
    out = _out(spark, "running_word_count_stream", out)
    return ordered_job(spark, data_dir, out, O.word_counts(), "text_lines", "line_id", end_of_input=end_of_input, disorder=disorder).results(spark)


# Upserted tables -----------------------------------------------------------------------------


def _upsert_job(out: str, changes: DataFrame, keys: list[str], mode: str = "update") -> UpsertTable:
    """Merge each batch's changed rows into an upsert table keyed by ``keys``."""
    table = UpsertTable(f"{out}/table", keys)

    def each(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)

    writer = changes.writeStream.foreachBatch(each).option("checkpointLocation", f"{out}/checkpoint")
    drain(writer.outputMode(mode))
    return table


def word_count_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Word totals kept as a table keyed by word; each batch writes only the words it changed."""
    out = _out(spark, "word_count_stream", out)
    words = stream_table(spark, data_dir, "text_lines").select(F.explode(tokens("value")).alias("word"))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _upsert_job(out, totals, ["word"]).read(spark).select("word", "n")


def sensor_totals_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Current totals per sensor over its distinct arrivals, merged into a table keyed by id after each batch."""
    out = _out(spark, "sensor_totals_upsert", out)
    arrivals = stream_table(spark, data_dir, "sensor_readings").dropDuplicates(["seq"])
    changes = arrivals.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("sum_vc"), F.min("vc").alias("min_vc"),
        F.max("vc").alias("max_vc"), F.max("seq").alias("last_seq"), F.max_by("ts", "seq").alias("last_ts"))
    table = _upsert_job(out, changes, ["id"])
    return table.read(spark).select("id", "n", "sum_vc", "min_vc", "max_vc", "last_seq", "last_ts")


def latest_reading_per_sensor(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Latest-arrived valid reading per sensor, upserted by id; invalid lines quarantined.

    One pass per micro-batch: invalid lines go to ``quarantine/_batch=<id>``
    and each sensor's latest valid reading of the batch is merged into the
    table, which resolves a sensor to its reading with the greatest ``seq``.
    """
    out = _out(spark, "latest_reading_per_sensor", out)
    parsed = T.parse_lines(stream_table(spark, data_dir, "reading_lines"))
    table = UpsertTable(f"{out}/table", ["id"], version="seq")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            T.invalid_lines(batch).write.mode("overwrite").parquet(f"{out}/quarantine/_batch={batch_id}")
            latest = T.valid_readings(batch).groupBy("id").agg(
                F.max_by(F.struct("seq", "arrived_at", "ts", "vc"), "seq").alias("r")
            ).select("id", "r.seq", "r.arrived_at", "r.ts", "r.vc")
            table.write_batch(latest, batch_id)
        finally:
            batch.unpersist()

    drain(parsed.writeStream.foreachBatch(each).option("checkpointLocation", f"{out}/checkpoint"))
    return table.read(spark).select("id", "seq", "arrived_at", "ts", "vc")


# Deduplication, delivery and joins -----------------------------------------------------------


def readings_replay_dedup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed readings with replayed rows (same ``seq``) removed, appended to a table.

    Arrivals may come in any order, so the state holds every ``seq`` seen; keep
    it in RocksDB.
    """
    out = _out(spark, "readings_replay_dedup", out)
    distinct = stream_table(spark, data_dir, "sensor_readings").dropDuplicates(["seq"])
    drain(_files(distinct, out))
    return _read(spark, out, READINGS_SCHEMA)


def resumable_delivery(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame | StreamingQuery:
    """Typed readings delivered to files with a commit log; a restart neither loses nor repeats rows.

    Without ``every`` a stored feed drains at once, and the committed rows are
    returned.  With it (for example ``"2 seconds"``) the query runs live, commits a
    batch at that interval and is returned; ``delivered_readings`` reads its rows.
    """
    out = _out(spark, "resumable_delivery", out)
    query = run(_files(stream_table(spark, data_dir, "sensor_readings"), out), every)
    return query if every else delivered_readings(spark, out)


def delivered_readings(spark: SparkSession, out: str) -> DataFrame:
    """The rows that ``resumable_delivery`` has committed to ``out`` so far."""
    return _read(spark, out, READINGS_SCHEMA)


JOIN_SCHEMA = "k bigint, l string, left_ts timestamp, r string, n int, right_ts timestamp"


def _join_sides(spark, data_dir):
    left = stream_table(spark, data_dir, "pair_left").where(F.col("k").isNotNull()).select(
        "k", "l", F.col("ts").alias("left_ts"))
    right = stream_table(spark, data_dir, "pair_right").where(F.col("k").isNotNull()).select(
        F.col("k").alias("rk"), "r", "n", F.col("ts").alias("right_ts"))
    return left, right


def keyed_inner_join_stream(spark: SparkSession, data_dir: str, out: str | None = None, spread: int = 3) -> DataFrame:
    """Many-to-many inner join of two streams on ``k``; each pair once, when its later row arrives.

    Both sides are kept whole as join state (RocksDB in production).  Every key has
    ``spread`` x ``spread`` cells: a left row goes to one row of them, a right row to one
    column, and they meet in one cell.  So a hot key's state and pairs lie in up to that many
    tasks, for ``spread`` copies of every row.  The cells stay the same over restarts, so ``spread`` must too.
    """
    out = _out(spark, "keyed_inner_join_stream", out)
    left, right = _join_sides(spark, data_dir)
    every = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    own = lambda side: F.pmod(F.xxhash64(*side.columns), F.lit(spread)).cast("int")
    left = left.select("*", own(left).alias("across"), every.alias("down"))
    right = right.select("*", own(right).alias("right_down"), every.alias("right_across"))
    cell = (F.col("k") == F.col("rk")) & (F.col("across") == F.col("right_across")) & (F.col("down") == F.col("right_down"))
    drain(_files(left.join(right, cell, "inner").select("k", "l", "left_ts", "r", "n", "right_ts"), out))
    return _read(spark, out, JOIN_SCHEMA)


def keyed_join_time_bounded(
    spark: SparkSession, data_dir: str, out: str | None = None, bound: str = "1 hour", delay: str = "10 minutes"
) -> DataFrame:
    """Stream join on ``k`` of rows at most ``bound`` apart; state older than the bound is dropped.

    Watermarks with ``delay`` of tolerated disorder on each side let Spark
    evict rows that can no longer find a partner.
    """
    out = _out(spark, "keyed_join_time_bounded", out)
    left, right = _join_sides(spark, data_dir)
    left = left.withWatermark("left_ts", delay)
    right = right.withWatermark("right_ts", delay)
    cond = (
        (F.col("k") == F.col("rk"))
        & (F.col("right_ts") >= F.col("left_ts") - F.expr(f"INTERVAL {bound}"))
        & (F.col("right_ts") <= F.col("left_ts") + F.expr(f"INTERVAL {bound}"))
    )
    joined = left.join(right, cond, "inner").select("k", "l", "left_ts", "r", "n", "right_ts")
    drain(_files(joined, out))
    return _read(spark, out, JOIN_SCHEMA)


# Windows of arrival time ---------------------------------------------------------------------


def arrival_job(
    spark: SparkSession, data_dir: str, windows: ArrivalWindows, out: str, end_of_input: bool = True, every: str | None = None,
) -> StreamingQuery | ArrivalWindows:
    """Report each window of the raw reading feed once, when it closes.

    A stored feed drains; with ``end_of_input`` it is complete, so windows still
    open are reported too, and the same ``out`` takes no more rows.  Without it
    a later run resumes from the checkpoint.  With ``every`` (``"1 second"``) the
    job runs live and is returned; a clock then closes windows in silence too.
    """
    if windows.finished(spark):
        raise ValueError(f"the input of {out} was declared complete; start a new output folder for more rows")
    rows = T.valid_readings(T.parse_lines(stream_table(spark, data_dir, "reading_lines"))).select("seq", "arrived_at", "id", "ts", "vc")
    writer = (with_clock(rows) if every else rows).writeStream.foreachBatch(windows.process).option("checkpointLocation", f"{out}/checkpoint")
    query = run(writer, every)
    if every:
        return query
    if end_of_input:
        windows.finish(spark)
    return windows


def _window_job(spark, data_dir, out, job, columns, aggregates, end_of_input, delay, slide=None) -> DataFrame:
    out = _out(spark, job, out)
    summarize = lambda rows: rows.groupBy("id", "window_start", "window_end").agg(*aggregates)
    windows = ArrivalWindows(f"{out}/windows", summarize, f"id string, window_start timestamp, window_end timestamp, {columns}", "10 seconds", slide, delay)
    return arrival_job(spark, data_dir, windows, out, end_of_input).results(spark)


def _sum_vc() -> Column:
    return F.sum(F.col("vc").cast("bigint"))


def window_reduce_arrival(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True, delay: str = "0 seconds",
) -> DataFrame:
    """Per sensor and 10 s window of arrival time: latest-arrived ``ts`` and summed ``vc``."""
    return _window_job(spark, data_dir, out, "window_reduce_arrival", "ts bigint, vc bigint",
                       [F.max_by("ts", "seq").alias("ts"), _sum_vc().alias("vc")], end_of_input, delay)


def window_aggregate_arrival(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True, delay: str = "0 seconds",
) -> DataFrame:
    """Per sensor and 10 s window of arrival time: the sum of ``vc`` delivered as text."""
    return _window_job(spark, data_dir, out, "window_aggregate_arrival", "sum_vc string",
                       [_sum_vc().cast("string").alias("sum_vc")], end_of_input, delay)


def window_sliding_arrival(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True, delay: str = "0 seconds",
) -> DataFrame:
    """Per sensor, count and sum over 10 s windows of arrival time starting every 2 s."""
    return _window_job(spark, data_dir, out, "window_sliding_arrival", "n bigint, sum_vc bigint",
                       [F.count("*").alias("n"), _sum_vc().alias("sum_vc")], end_of_input, delay, "2 seconds")


def window_session_arrival(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True, delay: str = "0 seconds",
) -> DataFrame:
    """Per sensor, sessions of arrival time split by more than 10 s of silence."""
    out = _out(spark, "window_session_arrival", out)
    summarize = lambda rows: rows.groupBy("id", F.col("window_start").alias("session_start"), F.col("window_end").alias("session_end")).agg(
        F.count("*").alias("n"), _sum_vc().alias("sum_vc"))
    sessions = ArrivalSessions(
        f"{out}/windows", summarize, "id string, session_start timestamp, session_end timestamp, n bigint, sum_vc bigint", "10 seconds", delay=delay)
    return arrival_job(spark, data_dir, sessions, out, end_of_input).results(spark)


BURST_SCHEMA = ("id string, burst_start timestamp, n bigint, first_vc int, last_vc int, peak_vc int, "
                "peak_ts bigint, max_rise bigint")


def burst_profile(readings: DataFrame) -> DataFrame:
    """How the level moved in each burst: its ends, its peak and the greatest rise between two readings."""
    return readings.groupBy("id", F.col("window_start").alias("burst_start")).agg(
        F.count("*").alias("n"), F.min_by("vc", "seq").alias("first_vc"), F.max_by("vc", "seq").alias("last_vc"), F.max("vc").alias("peak_vc"),
        F.max_by("ts", F.struct("vc", -F.col("seq"))).alias("peak_ts"), F.max(F.col("vc").cast("bigint") - F.col("previous.vc")).alias("max_rise"))


def sensor_burst_profiles_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True, every: str | None = None,
    silence: str = "10 seconds", delay: str = "0 seconds", profile: Callable[[DataFrame], DataFrame] = burst_profile, schema: str = BURST_SCHEMA,
) -> DataFrame | StreamingQuery:
    """When a sensor has been silent for 10 s, what ``profile`` makes of the burst of readings that has ended.

    ``profile`` gets the readings of ended bursts with ``window_start``, the burst's
    first arrival, and ``previous``, the reading before in the burst, and returns
    rows of ``schema``.  With ``every`` the job runs live, and silence alone ends a
    burst; ``burst_profiles`` reads what it has reported.
    """
    out = _out(spark, "sensor_burst_profiles_stream", out)
    done = arrival_job(spark, data_dir, ArrivalSessions(f"{out}/windows", profile, schema, silence, delay=delay), out, end_of_input, every)
    return done if every else done.results(spark)


def burst_profiles(spark: SparkSession, out: str, schema: str = BURST_SCHEMA) -> DataFrame:
    """The bursts that ``sensor_burst_profiles_stream`` has reported to ``out`` so far."""
    return ArrivalSessions(f"{out}/windows", burst_profile, schema).results(spark)


# Event-time windows with a shared lateness rule ------------------------------------------------


def _late_aware_job(
    spark, out, readings: DataFrame, size, delay, summarize, schema_out, end_of_input=True, quarantine=False
):
    """Run the late-aware window report; with ``end_of_input``, also report the windows still open.

    With ``quarantine``, ``readings`` are parsed lines: each batch writes its
    invalid lines to ``quarantine/_batch=<id>`` and reports on the valid ones,
    so the feed is read once for both.
    """
    windows = LateAwareWindows(f"{out}/windows", size, delay, summarize)
    handle = windows.process
    if quarantine:
        def handle(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                T.invalid_lines(batch).write.mode("overwrite").parquet(f"{out}/quarantine/_batch={batch_id}")
                windows.process(T.valid_readings(batch).select("seq", "id", "ts", "vc"), batch_id)
            finally:
                batch.unpersist()
    writer = readings.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/checkpoint")
    drain(writer)
    if end_of_input:
        windows.finish(spark)
    return windows.read(spark, schema_out)


def _valid_readings_stream(spark, data_dir):
    parsed = T.parse_lines(stream_table(spark, data_dir, "reading_lines"))
    return T.valid_readings(parsed).select("seq", "id", "ts", "vc")


REPORT_SCHEMA = ("id string, window_start timestamp, window_end timestamp, n bigint, "
                 "readings array<struct<seq:bigint,ts:bigint,vc:int>>")


def event_window_report_monotonic(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True
) -> DataFrame:
    """Every 10 s event-time window per sensor with all its readings, tolerating no disorder."""
    out = _out(spark, "event_window_report_monotonic", out)
    readings = _valid_readings_stream(spark, data_dir)
    report = _late_aware_job(spark, out, readings, "10 seconds", "0 seconds", window_report, REPORT_SCHEMA, end_of_input)
    return report.select("id", "window_start", "window_end", "n", "readings")


def event_window_report_bounded(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True
) -> DataFrame:
    """Every 10 s event-time window per sensor with all its readings, tolerating 3 s of disorder."""
    out = _out(spark, "event_window_report_bounded", out)
    readings = _valid_readings_stream(spark, data_dir)
    report = _late_aware_job(spark, out, readings, "10 seconds", "3 seconds", window_report, REPORT_SCHEMA, end_of_input)
    return report.select("id", "window_start", "window_end", "n", "readings")


def sensor_hourly_stats_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True
) -> DataFrame:
    """Hourly event-time statistics per sensor, 10 minutes of disorder tolerated, appended when closed."""
    out = _out(spark, "sensor_hourly_stats_stream", out)
    parsed = T.parse_lines(stream_table(spark, data_dir, "reading_lines"))
    schema = ("id string, window_start timestamp, window_end timestamp, n bigint, sum_vc bigint, "
              "min_vc int, max_vc int")
    report = _late_aware_job(
        spark, out, parsed, "1 hour", "600 seconds", window_stats, schema, end_of_input, quarantine=True
    )
    return report.select("id", "window_start", "window_end", "n", "sum_vc", "min_vc", "max_vc")


def _distinct_summary(kept: DataFrame) -> DataFrame:
    return window_summary(kept.dropDuplicates(["seq"]))


def window_tumbling_event_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, end_of_input: bool = True
) -> DataFrame:
    """Per sensor and 10 s event-time window on a stream with 3 s of tolerated disorder."""
    out = _out(spark, "window_tumbling_event_stream", out)
    readings = stream_table(spark, data_dir, "sensor_readings")
    schema = "id string, window_start timestamp, window_end timestamp, n bigint, last_ts bigint, sum_vc bigint"
    report = _late_aware_job(spark, out, readings, "10 seconds", "3 seconds", _distinct_summary, schema, end_of_input)
    return report.select("id", "window_start", "window_end", "n", "last_ts", "sum_vc")



# Generated sequences -------------------------------------------------------------------------


def sequence_numbers_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, rows_per_second: int | None = None
) -> DataFrame:
    """``Number:i`` records from a paced stream, one per row of the integer feed.

    The stream is endless and paced at ``rows_per_second`` (by default a
    quarter of the records per second, so a run takes about four seconds);
    the job stops it once it has delivered ``Number:0`` up to ``Number:{n-1}``
    for the ``n`` rows of ``numbers``.  Returns the delivered records.
    """
    out = _out(spark, "sequence_numbers_stream", out)
    count = read_table(spark, data_dir, "numbers").count()
    rate = rows_per_second or max(1, math.ceil(count / 4))
    records = numbered_stream(spark, rate).where(F.col("i") < count).select("value")
    query = _files(records, out).trigger(processingTime="500 milliseconds").start()
    deadline = time.time() + 60 + 3 * count / rate
    read_per_batch: dict[int, int] = {}
    try:
        while time.time() < deadline:
            if query.exception() is not None:
                raise RuntimeError(f"stream failed: {query.exception()}")
            for progress in query.recentProgress:
                read_per_batch[progress["batchId"]] = progress["numInputRows"]
            # The source emits i = 0, 1, 2, ... in order: once n rows are read, all of 0..n-1 are.
            if sum(read_per_batch.values()) >= count:
                break
            time.sleep(0.25)
        else:
            raise TimeoutError("the paced stream did not deliver every record in time")
        while query.status["isTriggerActive"] and time.time() < deadline:
            time.sleep(0.05)
    finally:
        query.stop()
    return _read(spark, out, "value string")
