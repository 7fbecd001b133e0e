"""Every batch job equals its DuckDB statement, on clean and on odd tables,
with the plain window plan and with the chunked plan for hot keys."""

from __future__ import annotations

import pytest

from keyflow.operators.scan import ROWS_PER_CHUNK_CONF
from keyflow.plans import levels, numbers, readings, running, streams, windows, words
from keyflow.plans.sql import ORACLES
from tests.conftest import data_dir, duck, duck_rows, spark_rows

JOBS = {
    "window_tumbling_event": windows.window_tumbling_event,
    "window_session_event": windows.window_session_event,
    "window_global": windows.window_global,
    "window_count_tumbling": windows.window_count_tumbling,
    "window_count_sliding": windows.window_count_sliding,
    "running_sum_vc": running.running_sum_vc,
    "running_max_vc": running.running_max_vc,
    "running_min_vc": running.running_min_vc,
    "running_max_by_vc": running.running_max_by_vc,
    "running_min_by_vc": running.running_min_by_vc,
    "running_reduce_readings": running.running_reduce_readings,
    "word_count": words.word_count,
    "tokenize_lines": words.tokenize_lines,
    "running_word_count": words.running_word_count,
    "parse_reading_lines": readings.parse_reading_lines,
    "route_side_outputs": readings.route_side_outputs,
    "map_sensor_ids": readings.map_sensor_ids,
    "filter_sensor_s1": readings.filter_sensor_s1,
    "flat_map_sensor_fields": readings.flat_map_sensor_fields,
    "labelled_lines_sink": readings.labelled_lines_sink,
    "late_rows": readings.late_rows,
    "split_even_odd": numbers.split_even_odd,
    "union_numbers": numbers.union_numbers,
    "connect_prefix": numbers.connect_prefix,
    "partition_broadcast": numbers.partition_broadcast,
    "partition_global": numbers.partition_global,
    "partition_custom": numbers.partition_custom,
    "keyed_inner_join": numbers.keyed_inner_join,
    "sensor_fault_runs": running.sensor_fault_runs,
    "late_share_by_delay": readings.late_share_by_delay_report,
    "sequence_numbers_stream": streams.sequence_numbers_stream,
    "sensor_gap_report": readings.sensor_gap_report,
    "feed_quality_hourly": readings.feed_quality_hourly,
    "late_window_corrections": readings.late_window_corrections,
    "keyed_latest_match": numbers.keyed_latest_match,
    "sensor_alarm_episodes": levels.sensor_alarm_episodes,
    "sensor_hourly_mean_level": levels.sensor_hourly_mean_level,
    "sensor_level_outliers": levels.sensor_level_outliers,
}

SCAN_JOBS = {
    "running_sum_vc", "running_max_vc", "running_min_vc", "running_max_by_vc", "running_min_by_vc",
    "running_reduce_readings", "running_word_count", "late_rows", "window_count_tumbling",
    "window_count_sliding", "window_session_event", "sensor_fault_runs", "late_share_by_delay",
    "sensor_gap_report", "late_window_corrections", "keyed_latest_match", "sensor_alarm_episodes",
    "sensor_hourly_mean_level", "sensor_level_outliers",
}


def test_every_oracle_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_oracle(spark, name, folder):
    sf = data_dir(folder)
    got = spark_rows(JOBS[name](spark, sf))
    want = duck_rows(duck(sf), ORACLES[name])
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", sorted(SCAN_JOBS))
def test_chunked_scan_equals_oracle(spark, name):
    """Tiny chunks force the cross-chunk carry on every key, the hot ones included."""
    sf = data_dir("odd")
    spark.conf.set(ROWS_PER_CHUNK_CONF, "300")
    try:
        got = spark_rows(JOBS[name](spark, sf))
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_CONF)
    assert got == duck_rows(duck(sf), ORACLES[name])
