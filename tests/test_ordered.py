"""Stream jobs whose arrivals come in any order: results, late rows, histories, and the caller's own folds."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.plans import streams
from keyflow.plans.sql import STREAM_ORACLES
from keyflow.streaming import ordered as O
from tests.conftest import data_dir, duck, duck_rows, spark_rows
from tests.test_disorder import cut_as_stored

JOBS = ["running_sum_vc_stream", "running_max_vc_stream", "running_min_vc_stream", "running_max_by_vc_stream", "running_min_by_vc_stream",
        "running_reduce_readings_stream", "window_count_tumbling_stream", "window_count_sliding_stream", "running_word_count_stream"]


@pytest.mark.parametrize("name", JOBS)
def test_a_mixed_feed_gives_all_results(spark, scratch_dir, name):
    """Readings and lines in their stored, mixed order, with the jobs' own settings."""
    cut_as_stored("text_lines" if "word" in name else "sensor_readings", scratch_dir)
    assert spark_rows(getattr(streams, name)(spark, scratch_dir)) == duck_rows(duck(data_dir("odd")), STREAM_ORACLES[name])


def feed(folder, batches):
    """Readings (seq, id, ts, vc), one file per batch."""
    path = f"{folder}/sensor_readings.parquet"
    os.makedirs(path)
    for i, rows in enumerate(batches):
        seq, id, ts, vc = zip(*rows)
        pq.write_table(pa.table({"seq": pa.array(seq, pa.int64()), "id": pa.array(id, pa.string()), "ts": pa.array(ts, pa.int64()), "vc": pa.array(vc, pa.int32())}), f"{path}/{i}.parquet")
        os.utime(f"{path}/{i}.parquet", (time.time() - 1000 + i,) * 2)


def test_late_arrivals_stand_apart(spark, scratch_dir):
    """One arrival is held back, so 3 comes after its turn; copies of 1 and 9 are not late."""
    reading = lambda seq: (seq, "a", seq, 1)
    feed(scratch_dir, [[reading(n) for n in (2, 1, 5, 10)], [reading(n) for n in (9, 3, 7, 1)], [reading(n) for n in (9, 20)]])
    done = streams.ordered_job(spark, scratch_dir, f"{scratch_dir}/out", O.running_sum(), disorder=1)
    assert sorted((r.seq, r.sum_vc) for r in done.results(spark).collect()) == [(n, i) for i, n in enumerate([1, 2, 5, 7, 9, 10, 20], 1)]
    assert [r.seq for r in done.late(spark).collect()] == [3]


def test_every_reading_counts_or_is_late(spark, scratch_dir):
    cut_as_stored("sensor_readings", scratch_dir)
    done = streams.ordered_job(spark, scratch_dir, f"{scratch_dir}/out", O.running_sum(), disorder=500)
    counted, late = (df.select("seq") for df in (done.results(spark), done.late(spark)))
    every = spark.read.parquet(f"{data_dir('odd')}/sensor_readings.parquet").select("seq").distinct()
    assert late.count() > 0 and counted.intersect(late).count() == 0
    assert sorted(map(tuple, counted.unionByName(late).collect())) == sorted(map(tuple, every.collect()))


@pytest.mark.parametrize("cut", range(1, 12, 2))
def test_count_windows_survive_any_cut(spark, scratch_dir, cut):
    """Levels 1 to 12 of one sensor in two batches."""
    rows = [(n, None, n, n) for n in range(1, 13)]
    feed(scratch_dir, [rows[:cut], rows[cut:]])
    for name, want in (("tumbling", [15, 40]), ("sliding", [3, 10, 20, 30, 40, 50])):
        job = getattr(streams, f"window_count_{name}_stream")
        assert sorted(r.sum_vc for r in job(spark, scratch_dir, f"{scratch_dir}/{name}", disorder=0).collect()) == want


def test_the_callers_own_fold_runs_in_chunks(spark, scratch_dir):
    """The greatest rise from any earlier level, which is no sum: it needs the order and both ends of a stretch."""
    levels = [5, 3, 4, 9, 1, 8, 2, 2, 30, 1, 31]
    feed(scratch_dir, [[(n, "a", n, v) for n, v in enumerate(levels)][i:i + 4] for i in (0, 4, 8)])
    element = F.struct(F.col("vc").alias("low"), F.col("vc").alias("high"), F.lit(0).alias("rise"))

    def merge(a, b):
        return {"low": min(a["low"], b["low"]), "high": max(a["high"], b["high"]), "rise": max(a["rise"], b["rise"], b["high"] - a["low"])}

    spark.conf.set("keyflow.scan.rowsPerChunk", "2")
    try:
        job = O.running_folds(element, "struct<low: int, high: int, rise: int>", merge)
        rows = streams.ordered_job(spark, scratch_dir, f"{scratch_dir}/out", job, disorder=1).results(spark).collect()
    finally:
        spark.conf.unset("keyflow.scan.rowsPerChunk")
    want = [max([0, *(b - a for i, a in enumerate(levels[:n]) for b in levels[i:n])]) for n in range(1, len(levels) + 1)]
    assert [r.after.rise for r in sorted(rows, key=lambda r: r.seq)] == want
