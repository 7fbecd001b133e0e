"""Jobs over the reading feeds: parsing, routing, projections and late flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.parsing import with_parsed_reading
from keyflow.functions.rendering import render_reading
from keyflow.operators import transforms as T
from keyflow.operators.aggregates import arrival_gaps
from keyflow.operators.event_time import flag_late, late_share_by_delay
from keyflow.plans._io import report_counts, write_parquet
from keyflow.session import run_dir
from keyflow.sources.tables import read_table
from keyflow.sources.text import read_lines
from keyflow.streaming.sinks import UpsertTable


def parse_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw reading lines into typed readings, quarantining malformed lines.

    One pass writes one table partitioned by ``status``: ``valid`` rows carry
    ``seq, arrived_at, id, ts, vc``; ``invalid`` rows carry ``seq``, the line and
    the reason.  Counts per status are logged.  Returns the typed readings.
    """
    out = run_dir(spark, "parse_reading_lines")
    parsed = T.parse_lines(read_table(spark, data_dir, "reading_lines"))
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("invalid"))
    rows = parsed.select(
        "seq", "arrived_at", "id", "ts", "vc",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("line"), "reason", status.alias("status"),
    )
    write_parquet(rows, out, ["status"])
    written = spark.read.schema(rows.schema).parquet(out)
    report_counts(written, "status", "parse_reading_lines")
    return written.where(F.col("status") == "valid").select("seq", "arrived_at", "id", "ts", "vc")


def route_side_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse reading lines and route each reading to ``s1``, ``s2`` or ``main`` in one pass.

    Input is read once and written once, partitioned by route; invalid lines
    land in the ``quarantine`` route with their text and reason.  Returns the
    routed readings.
    """
    out = run_dir(spark, "route_side_outputs")
    parsed = T.parse_lines(read_table(spark, data_dir, "reading_lines"))
    routed = T.route(parsed)
    rows = routed.select(
        "seq", "id", "ts", "vc",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("line"), "reason",
        F.when(F.col("reason").isNotNull(), F.lit("quarantine")).otherwise(F.col("route")).alias("route"),
    )
    write_parquet(rows, out, ["route"])
    return spark.read.schema(rows.schema).parquet(out).where(F.col("route") != "quarantine").select("seq", "id", "ts", "vc", "route")


def map_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading mapped to its sensor id."""
    return T.sensor_ids(read_table(spark, data_dir, "sensor_readings"))


def filter_sensor_s1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of sensor ``s1`` only (exact match)."""
    return T.only_sensor(read_table(spark, data_dir, "sensor_readings"), "s1")


def flat_map_sensor_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero, one or two text values per reading depending on its sensor."""
    return T.sensor_fields(read_table(spark, data_dir, "sensor_readings"))


def labelled_lines_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render readings as ``label> WaterSensor(...)`` lines and deliver them as UTF-8 text files.

    Returns the delivered lines read back.
    """
    out = run_dir(spark, "labelled_lines_sink")
    readings = T.route(read_table(spark, data_dir, "sensor_readings"))
    lines = readings.select(render_reading(F.col("id"), F.col("ts"), F.col("vc"), F.col("route")).alias("line"))
    lines.write.mode("overwrite").text(out)
    return read_lines(spark, out).select(F.col("value").alias("line"))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each valid reading that a 10 s event-time window with a 3 s delay drops as late.

    Late readings are also delivered as their own output table.  Returns every
    valid reading with its flag.
    """
    out = run_dir(spark, "late_rows")
    valid = T.valid_readings(T.parse_lines(read_table(spark, data_dir, "reading_lines"), keep=["seq"]))
    flagged = flag_late(valid.select("seq", "id", "ts", "vc"), "10 seconds", "3 seconds")
    rows = flagged.select("seq", "id", "ts", "vc", "window_start", "late")
    write_parquet(rows, out, ["late"])
    written = spark.read.schema(rows.schema).parquet(out)
    return written.select("seq", "id", "ts", "window_start", F.col("late").cast("boolean").alias("late"))


def late_share_by_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many valid readings 10 s event-time windows would drop as late for delays of
    0 s, 3 s, 1 min and 10 min, to choose a watermark delay from the feed's own disorder."""
    valid = T.valid_readings(T.parse_lines(read_table(spark, data_dir, "reading_lines"), keep=["seq"]))
    return late_share_by_delay(valid.select("seq", "ts"), [0, 3, 60, 600], "10 seconds")


def sensor_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, silences of more than 10 minutes between consecutive valid readings, by arrival
    time, to spot sensors that stopped reporting and when they came back."""
    valid = T.valid_readings(T.parse_lines(read_table(spark, data_dir, "reading_lines"), keep=["seq", "arrived_at"]))
    return arrival_gaps(valid, 600, "id", "arrived_at")


def feed_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of arrival: lines received, how many were unusable and why, how many repeated
    an earlier line, and how many sensors reported."""
    lines = with_parsed_reading(read_table(spark, data_dir, "reading_lines"))
    seconds = F.unix_seconds("arrived_at")
    lines = lines.withColumn("hour_start", F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))))
    valid, reason = F.col("reason").isNull(), F.col("reason")
    hours = lines.groupBy("hour_start").agg(
        F.count("*").alias("lines"), F.count_if(valid).alias("valid"),
        F.count_if(reason == "fewer than three fields").alias("missing_field"),
        F.count_if(reason == "ts is not a bigint").alias("bad_ts"), F.count_if(reason == "vc is not an int").alias("bad_vc"),
        F.count_distinct(F.when(valid, F.col("id"))).alias("sensors"))
    # A valid line is either the first with its text or a repeat.
    firsts = lines.where(valid).groupBy("value").agg(F.min_by("hour_start", "seq").alias("hour_start")).groupBy(
        "hour_start").agg(F.count("*").alias("first"))
    repeated = (F.col("valid") - F.coalesce("first", F.lit(0))).alias("repeated")
    return hours.join(firsts, "hour_start", "left").select(
        "hour_start", "lines", "valid", "missing_field", "bad_ts", "bad_vc", repeated, "sensors")


def late_window_corrections(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """10 s event-time windows whose live result missed late readings (3 s delay), with both results.

    Writes the live results to the table ``out/windows`` and then replaces
    those of the affected windows; ``window_results`` reads the table.
    """
    out = out or run_dir(spark, "late_window_corrections")
    valid = T.valid_readings(T.parse_lines(read_table(spark, data_dir, "reading_lines"), keep=["seq"]))
    flagged = flag_late(valid.select("seq", "id", "ts", "vc"), "10 seconds", "3 seconds")
    level = F.col("vc").cast("bigint")
    both = flagged.groupBy("id", "window_start").agg(
        F.count_if(~F.col("late")).alias("live_n"), F.count("*").alias("full_n"),
        F.sum(F.when(~F.col("late"), level)).alias("live_sum"), F.sum(level).alias("full_sum"))
    write_parquet(both, f"{out}/compared")
    both = spark.read.schema(both.schema).parquet(f"{out}/compared")
    missed, table = both.where("live_n < full_n"), UpsertTable(f"{out}/windows", ["id", "window_start"])
    for batch, rows, kind in ((0, both.where("live_n > 0"), "live"), (1, missed, "full")):
        table.write_batch(rows.select("id", "window_start", F.col(f"{kind}_n").alias("n"), F.col(f"{kind}_sum").alias("sum_vc")), batch)
    return missed


def window_results(spark: SparkSession, out: str) -> DataFrame:
    """The table of window results that ``late_window_corrections`` wrote to ``out``: id, window_start, n, sum_vc."""
    return UpsertTable(f"{out}/windows", ["id", "window_start"]).read(spark)
