"""Feeds cut into files out of arrival order, empty feeds, and carriage returns in texts."""

import os
import time

import pyarrow.parquet as pq
import pytest

from keyflow.plans import numbers, readings, streams
from keyflow.plans.sql import STREAM_ORACLES
from keyflow.sources.tables import SCHEMAS
from tests.conftest import data_dir, duck, duck_rows, spark_rows


def cut_as_stored(table: str, folder: str, pieces: int = 4) -> None:
    rows = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet"))
    os.makedirs(f"{folder}/{table}.parquet")
    step = -(-rows.num_rows // pieces)
    for i in range(pieces):
        path = f"{folder}/{table}.parquet/part-{i}.parquet"
        pq.write_table(rows.slice(i * step, step), path)
        os.utime(path, (time.time() - 1000 + i,) * 2)


@pytest.mark.parametrize("job", ["readings_replay_dedup", "sensor_totals_upsert"])
def test_arrivals_out_of_order_all_count(spark, scratch_dir, job):
    cut_as_stored("sensor_readings", scratch_dir)
    assert spark_rows(getattr(streams, job)(spark, scratch_dir)) == duck_rows(duck(data_dir("odd")), STREAM_ORACLES[job])


def test_overlapping_files_count_within_the_delay(spark, scratch_dir):
    cut_as_stored("reading_lines", scratch_dir)
    got = streams.window_sliding_arrival(spark, scratch_dir, delay="10 days")
    assert spark_rows(got) == duck_rows(duck(data_dir("odd")), STREAM_ORACLES["window_sliding_arrival"])


def lines(spark, folder, rows, name):
    path = f"{folder}/reading_lines.parquet"
    os.makedirs(path, exist_ok=True)
    df = spark.createDataFrame(rows, "seq long, at long, value string").selectExpr("seq", "timestamp_seconds(at) arrived_at", "value")
    df.toPandas().to_parquet(f"{path}/{name}.parquet", coerce_timestamps="us")


def test_a_restart_exactly_at_the_gap_keeps_the_session(spark, scratch_dir):
    out = f"{scratch_dir}/out"
    lines(spark, scratch_dir, [(1, 0, "a,0,1"), (2, 10, "b,10,1")], "first")
    streams.window_session_arrival(spark, scratch_dir, out, end_of_input=False)
    lines(spark, scratch_dir, [(3, 10, "a,10,1")], "second")
    rows = streams.window_session_arrival(spark, scratch_dir, out).collect()
    assert sorted((r.id, r.n) for r in rows) == [("a", 2), ("b", 1)]
    with pytest.raises(ValueError, match="complete"):
        streams.window_session_arrival(spark, scratch_dir, out)


def test_jobs_on_empty_feeds(spark, scratch_dir):
    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{table}.parquet")
    for job in (numbers.split_even_odd, numbers.partition_global, readings.parse_reading_lines, readings.route_side_outputs,
                readings.late_rows, readings.labelled_lines_sink):
        assert job(spark, scratch_dir).count() == 0


def test_carriage_returns_do_not_end_lines(spark, scratch_dir):
    spark.createDataFrame([(1, "s1\r", 5, 6)], SCHEMAS["sensor_readings"]).write.parquet(f"{scratch_dir}/sensor_readings.parquet")
    assert readings.labelled_lines_sink(spark, scratch_dir).count() == 1


def test_task_resources_close_when_a_task_fails(spark, scratch_dir):
    from keyflow.operators.transforms import plus_one_with_task

    def setup(task):
        open(f"{scratch_dir}/open-{task}", "w").close()
        return task

    def teardown(task):
        open(f"{scratch_dir}/closed-{task}", "w").close()

    broken = spark.range(10).selectExpr("id seq", "if(id = 7, raise_error('broken row'), 1) value")
    with pytest.raises(Exception, match="broken row"):
        plus_one_with_task(broken.coalesce(1), setup, teardown).collect()
    time.sleep(1)
    names = os.listdir(scratch_dir)
    assert len([n for n in names if n.startswith("open")]) == len([n for n in names if n.startswith("closed")])
