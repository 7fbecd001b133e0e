"""Windows of arrival time: late rows, and bursts that end in silence on a live feed."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from keyflow.plans import streams


def send(spark, folder, name, rows):
    """A file of lines (seq, seconds from now, line) for the live feed."""
    os.makedirs(f"{folder}/reading_lines.parquet", exist_ok=True)
    now = dt.datetime.now(dt.timezone.utc)
    df = spark.createDataFrame([(n, now + dt.timedelta(seconds=s), line) for n, s, line in rows], "seq long, arrived_at timestamp, value string")
    df.toPandas().to_parquet(f"{folder}/.{name}", coerce_timestamps="us")
    os.rename(f"{folder}/.{name}", f"{folder}/reading_lines.parquet/{name}.parquet")


def wait_for(spark, out, bursts):
    end = time.time() + 90
    while time.time() < end:
        found = sorted((r.id, r.n, r.first_vc, r.last_vc, r.max_rise) for r in streams.burst_profiles(spark, out).collect())
        if len(found) >= bursts:
            return found
        time.sleep(1)
    raise TimeoutError(f"{found} after 90 s")


def test_silence_ends_a_burst_on_a_live_feed(spark, scratch_dir):
    """No further line comes; a restart in the middle of a burst neither loses nor repeats one."""
    out = f"{scratch_dir}/out"
    live = {"every": "1 second", "silence": "4 seconds", "delay": "60 seconds"}
    send(spark, scratch_dir, "one", [(1, -70, "a,1,5"), (2, -69, "a,2,9"), (3, -1, "b,3,1")])
    query = streams.sensor_burst_profiles_stream(spark, scratch_dir, out, **live)
    try:
        assert wait_for(spark, out, 1) == [("a", 2, 5, 9, 4)]
    finally:
        query.stop()
    send(spark, scratch_dir, "two", [(4, 0, "b,4,3")])
    query = streams.sensor_burst_profiles_stream(spark, scratch_dir, out, **live)
    try:
        assert wait_for(spark, out, 2)[0] == ("a", 2, 5, 9, 4)
        assert query.exception() is None
    finally:
        query.stop()
    assert streams.burst_profiles(spark, out).where("id = 'a'").count() == 1
