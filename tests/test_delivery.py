"""Sources and sinks by round trip: topics, text files, buckets, JDBC and generated sequences."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.plans import streams
from keyflow.sources.generator import numbered_records, numbered_stream
from keyflow.streaming.sinks import JdbcBatches, write_rolled_text
from tests.conftest import data_dir


def _parse(text):
    """Brute-force reading parser, written independently of the Spark one."""
    if text is None:
        return None
    fields = text.split(",")
    if len(fields) < 3:
        return None

    def number(s, lo, hi):
        body = s[1:] if s[:1] in "+-" else s
        if not body or any(c not in "0123456789" for c in body):
            return None
        v = int(s)
        return v if lo <= v <= hi else None

    ts = number(fields[1], -(2**63), 2**63 - 1)
    vc = number(fields[2], -(2**31), 2**31 - 1)
    return None if ts is None or vc is None else (fields[0], ts, vc)


def test_rolled_files_stay_small(spark, scratch_dir):
    lines = spark.range(30000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 97 == 0, F.repeat(F.lit("x"), 3000)).otherwise(F.concat(F.lit("line-"), F.col("id")))
        .alias("value"))
    out = os.path.join(scratch_dir, "rolled")
    write_rolled_text(lines, out, "seq", "value", 64 * 1024)
    sizes = [os.path.getsize(os.path.join(out, f)) for f in os.listdir(out) if f.endswith(".txt")]
    assert len(sizes) > 5 and max(sizes) <= 64 * 1024 + 3001
    back = spark.read.text(out)
    assert back.count() == 30000 and back.exceptAll(lines.select("value")).count() == 0


def test_jdbc_batches_leave_each_row_once(spark, monkeypatch):
    """A write that fails after its rows are staged, and one whose success got lost, are repeated without repeating rows."""
    table = JdbcBatches("jdbc:derby:memory:keyflow_test;create=true", "ws", "job", retries=2, column_types="id VARCHAR(64)")
    rows = spark.createDataFrame([(f"s{i % 3}", i, i) for i in range(250)], "id string, ts bigint, vc int")
    real, failures = JdbcBatches._execute, ["INSERT INTO ws", "DROP TABLE"]

    def execute(connection, sql):
        if failures and sql.startswith(failures[0]):
            failures.pop(0)
            raise OSError("made-up failure")
        real(connection, sql)

    monkeypatch.setattr(JdbcBatches, "_execute", staticmethod(execute))
    monkeypatch.setattr("time.sleep", lambda seconds: None)
    table.insert(rows, 0)
    assert not failures
    for name in (0, 1, 1):
        table.insert(rows.limit(7) if name else rows, name)
    assert table.read(spark).count() == 257


def test_numbered_records_bounded_and_paced(spark, scratch_dir):
    assert [r.value for r in numbered_records(spark, 10).orderBy("i").collect()] == [
        f"Number:{i}" for i in range(10)]
    q = (numbered_stream(spark, 50).writeStream.format("memory").queryName("numbers_paced")
         .option("checkpointLocation", os.path.join(scratch_dir, "cp")).start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("numbers_paced").count() < 20:
            time.sleep(0.5)
    finally:
        q.stop()
    values = [r.value for r in spark.table("numbers_paced").collect()]
    assert len(values) >= 20 and all(v.startswith("Number:") for v in values)
    assert sorted(int(v.split(":")[1]) for v in values)[:5] == [0, 1, 2, 3, 4]


def test_live_delivery_commits_on_its_trigger(spark, scratch_dir):
    """Started live, the job commits batches on its interval; stopped and restarted, it repeats nothing."""
    from keyflow.plans import streams

    out = os.path.join(scratch_dir, "live")
    streams.resumable_delivery(spark, data_dir("sf0.001"), out, every="2 seconds")
    deadline = time.time() + 60
    while time.time() < deadline and not os.path.exists(os.path.join(out, "table", "_spark_metadata", "0")):
        time.sleep(0.5)
    for query in spark.streams.active:
        query.stop()
    got = streams.resumable_delivery(spark, data_dir("sf0.001"), out)
    total = pq.read_metadata(os.path.join(data_dir("sf0.001"), "sensor_readings.parquet")).num_rows
    assert got.count() == total


def test_time_buckets_are_utc_in_any_session_zone(spark, scratch_dir):
    from keyflow.streaming.sinks import read_time_buckets, write_time_buckets

    rows = spark.createDataFrame([("a", 1772409600), ("b", 1772413199)], "value string, t long").select(
        "value", F.timestamp_seconds("t").alias("arrived_at"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        write_time_buckets(rows, os.path.join(scratch_dir, "b"), "arrived_at")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = sorted((r.value, r.bucket) for r in read_time_buckets(spark, os.path.join(scratch_dir, "b")).collect())
    assert got == [("a", "2026-03-02 00"), ("b", "2026-03-02 00")]


def test_upsert_table_resolves_by_batch_or_by_version(spark, scratch_dir):
    from keyflow.streaming.sinks import UpsertTable

    schema = "id string, seq bigint, v int"
    by_batch = UpsertTable(os.path.join(scratch_dir, "by_batch"), ["id"])
    by_seq = UpsertTable(os.path.join(scratch_dir, "by_seq"), ["id"], version="seq")
    for table in (by_batch, by_seq):
        table.write_batch(spark.createDataFrame([("a", 5, 1), (None, 1, 7)], schema), 0)
        table.write_batch(spark.createDataFrame([("a", 3, 2), ("b", 4, 3)], schema), 1)
        # A retried batch replaces its own folder.
        table.write_batch(spark.createDataFrame([("a", 3, 2), ("b", 4, 4)], schema), 1)
    got = {r.id: (r.seq, r.v) for r in by_batch.read(spark).collect()}
    assert got == {"a": (3, 2), "b": (4, 4), None: (1, 7)}
    got = {r.id: (r.seq, r.v) for r in by_seq.read(spark).collect()}
    assert got == {"a": (5, 1), "b": (4, 4), None: (1, 7)}


def _live_until(start, delivered, want):
    """Start a live job, stop it once ``delivered()`` reaches ``want`` rows, and return that number."""
    query, deadline = start(), time.time() + 60
    try:
        while time.time() < deadline:
            if query.lastProgress and not query.status["isTriggerActive"] and delivered() >= want:
                break
            time.sleep(0.2)
        assert query.exception() is None
    finally:
        query.stop()
    return delivered()
