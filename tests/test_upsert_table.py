"""Upserted tables: snapshots keep reads small, and a failed or repeated merge loses nothing."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from keyflow.streaming.sinks import UpsertTable


def changes(spark, batch):
    """Every batch changes key 0 and adds a key of its own."""
    return spark.createDataFrame([(0, batch), (batch + 1, batch)], "k int, v int").coalesce(1)


def test_a_read_touches_one_snapshot_and_a_few_changes(spark, scratch_dir):
    table = UpsertTable(f"{scratch_dir}/t", ["k"])
    for batch in range(23):
        table.write_batch(changes(spark, batch), batch)
    snapshot, later = table.folders(spark)
    assert snapshot.endswith("snapshots/19") and [f.rsplit("=")[-1] for f in later] == ["20", "21", "22"]
    assert spark.read.parquet(snapshot).count() == 21
    assert sorted(map(tuple, table.read(spark).collect())) == [(0, 22), *((b + 1, b) for b in range(23))]


def test_a_merge_that_fails_is_repeated(spark, scratch_dir, monkeypatch):
    table = UpsertTable(f"{scratch_dir}/t", ["k"], compact_every=2)
    for batch in range(3):
        table.write_batch(changes(spark, batch), batch)
    write = DataFrameWriter.parquet

    def fail_on_snapshots(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        if "snapshots" in path:
            os.unlink(f"{path}/_SUCCESS")  # as if the job had ended before the last file was committed
            raise OSError("lost")

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_on_snapshots)
    with pytest.raises(OSError, match="lost"):
        table.write_batch(changes(spark, 3), 3)
    monkeypatch.undo()
    want = [(0, 3), *((b + 1, b) for b in range(4))]
    assert sorted(map(tuple, table.read(spark).collect())) == want
    for _ in range(2):  # a retry, and another after the snapshot is complete
        table.write_batch(changes(spark, 3), 3)
        assert table.folders(spark)[0].endswith("snapshots/3")
        assert sorted(map(tuple, table.read(spark).collect())) == want


def test_the_greatest_version_wins_across_snapshots(spark, scratch_dir):
    table = UpsertTable(f"{scratch_dir}/t", ["k"], version="v", compact_every=2)
    for batch, v in enumerate([5, 9, 7]):
        table.write_batch(spark.createDataFrame([(None, v)], "k int, v int"), batch)
    assert [tuple(r) for r in table.read(spark).collect()] == [(None, 9)]
