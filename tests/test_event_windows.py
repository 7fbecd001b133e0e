"""Event-time windows fed batch by batch: what one batch leaves for the next."""

from __future__ import annotations

import glob
import os

import pytest

from keyflow.operators.event_time import window_summary
from keyflow.streaming.event_windows import LateAwareWindows

READINGS = "seq bigint, id string, ts bigint, vc int"
SUMMARY = "id string, window_start timestamp, window_end timestamp, n bigint, last_ts bigint, sum_vc bigint"


def _feed(spark, windows, batches):
    for number in batches:
        rows = [(number * 2 + i, "a", number * 10 + i, 1) for i in range(2)]
        windows.process(spark.createDataFrame(rows, READINGS), number)


def test_a_batch_carries_only_open_windows(spark, scratch_dir):
    windows = LateAwareWindows(scratch_dir, "10 seconds", "3 seconds", window_summary)
    _feed(spark, windows, range(8))
    # The window of the batch before stays open for 3 s, so each batch carries two windows.
    carried = [spark.read.parquet(f"{scratch_dir}/kept/_batch={n}").where("NOT closed").count() for n in range(8)]
    assert carried == [2] + [4] * 7
    windows.finish(spark)
    found = windows.read(spark, SUMMARY).select("n", "sum_vc").collect()
    assert [tuple(r) for r in found] == [(2, 2)] * 8


def test_unreadable_progress_fails_the_batch(spark, scratch_dir):
    windows = LateAwareWindows(scratch_dir, "10 seconds", "3 seconds", window_summary)
    _feed(spark, windows, [0])
    for path in glob.glob(os.path.join(scratch_dir, "progress", "_batch=0", "*.parquet")):
        with open(path, "wb") as file:
            file.write(b"deliberately broken for this test")
    with pytest.raises(Exception, match="(?i)parquet|checksum|read"):
        _feed(spark, windows, [1])


def test_no_batches_give_an_empty_report(spark, scratch_dir):
    windows = LateAwareWindows(os.path.join(scratch_dir, "none"), "10 seconds", "3 seconds", window_summary)
    windows.finish(spark)
    assert windows.read(spark, SUMMARY).count() == 0
