"""Plan checks: column-only jobs stay in the JVM, windows over rows are partitioned,
filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import re

import pytest

from keyflow.operators.event_time import flag_late
from keyflow.operators.scan import ROWS_PER_CHUNK_CONF
from keyflow.operators.transforms import parse_lines, valid_readings
from keyflow.plans import numbers, readings, running, windows, words
from keyflow.sources.tables import read_table
from tests.conftest import data_dir

COLUMN_JOBS = {
    "window_tumbling_event": windows.window_tumbling_event,
    "window_session_event": windows.window_session_event,
    "window_global": windows.window_global,
    "window_count_tumbling": windows.window_count_tumbling,
    "window_count_sliding": windows.window_count_sliding,
    "running_sum_vc": running.running_sum_vc,
    "running_max_by_vc": running.running_max_by_vc,
    "running_word_count": words.running_word_count,
    "word_count": words.word_count,
    "late_rows": lambda spark, folder: flag_late(
        valid_readings(parse_lines(read_table(spark, folder, "reading_lines"), keep=["seq"])).select(
            "seq", "id", "ts", "vc"), "10 seconds", "3 seconds"),
    "filter_sensor_s1": readings.filter_sensor_s1,
    "keyed_inner_join": numbers.keyed_inner_join,
    "sensor_fault_runs": running.sensor_fault_runs,
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(COLUMN_JOBS))
def test_column_jobs_have_no_python_and_partitioned_windows(spark, name):
    spark.conf.set(ROWS_PER_CHUNK_CONF, "1000")
    try:
        plan = _plan(COLUMN_JOBS[name](spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_CONF)
    assert not any(node in plan for node in PYTHON_NODES)
    specs = re.findall(r"windowspecdefinition\(([^,]*)", plan)
    if name in {"running_sum_vc", "running_max_by_vc", "running_word_count", "late_rows", "window_session_event"}:
        assert specs
    for spec in specs:
        unpartitioned = re.search(r"\s(ASC|DESC)\b", spec)
        # Only the small table of one row per chunk may be ordered without a partition.
        assert not unpartitioned or spec.startswith("_scan_chunk"), spec


def test_filter_and_projection_reach_the_scan(spark):
    plan = _plan(readings.filter_sensor_s1(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,s1)]" in plan
    plan = _plan(readings.map_sensor_ids(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<seq:bigint,id:string>" in plan
    plan = _plan(words.word_count(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<value:string>" in plan and "partial_count" in plan


def test_map_with_task_context_is_arrow_batched(spark):
    plan = _plan(numbers.map_with_task_context(spark, data_dir("sf0.01")))
    assert "MapInPandas" in plan or "PythonMapInArrow" in plan
    assert "BatchEvalPython" not in plan
