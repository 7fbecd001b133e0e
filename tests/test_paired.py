"""Two feeds watched by one function: any cut and mix, restarts, late rows and silence."""

import os
import time
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyflow.plans import streams
from keyflow.plans.sql import STREAM_ORACLES

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
TIME = pa.timestamp("us", "UTC")


def add(folder, table, rows, part=0):
    """Made-up requests (k, minute) or answers, as one more file of the feed."""
    os.makedirs(f"{folder}/{table}.parquet", exist_ok=True)
    columns = {"k": pa.array([k for k, _ in rows], pa.int64()), "ts": pa.array([START + timedelta(minutes=m) for _, m in rows], TIME)}
    text = pa.array([f"{k}-{m}" for k, m in rows], pa.string())
    columns |= {"l": text} if table == "pair_left" else {"r": text, "n": pa.array([1] * len(rows), pa.int32())}
    path = f"{folder}/{table}.parquet/{part}.parquet"
    pq.write_table(pa.table(columns), path)
    os.utime(path, (time.time() - 1000 + part,) * 2)


def test_a_hot_key_is_joined_in_several_cells(spark, scratch_dir):
    add(scratch_dir, "pair_left", [(7, m % 40) for m in range(60)] + [(1, 1)])
    add(scratch_dir, "pair_right", [(7, m) for m in range(30)] + [(1, 1), (1, 1), (None, 2)])
    joined = streams.keyed_inner_join_stream(spark, scratch_dir, f"{scratch_dir}/out")
    assert joined.where("k = 7").count() == 1800 and joined.where("k = 1").count() == 2
    written = [f for f in os.listdir(f"{scratch_dir}/out/table") if f.endswith(".parquet")]
    assert sum(7 in pq.read_table(f"{scratch_dir}/out/table/{f}")["k"].to_pylist() for f in written) > 1
