"""The caller's own fold over keyed rows, and tables corrected in place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from keyflow.operators.fold import running_fold
from keyflow.plans.readings import late_window_corrections, window_results
from keyflow.plans.sql import _PARSED
from tests.conftest import data_dir, duck, duck_rows, spark_rows


def test_fold_of_other_columns_that_is_not_a_sum(spark):
    """Joining texts is associative but depends on the order, so a chunk in the wrong place would show."""
    rows = [(("a", None, "b")[i % 3], i * 7 % 50, f"<{i}>") for i in range(50)]
    df = spark.createDataFrame(rows + rows[:5], "device string, position int, note string")
    got = running_fold(
        df, ["device"], ["position"], F.struct(F.col("note").alias("text")),
        lambda a, b: {"text": a["text"] + b["text"]}, dedup=True, rows_per_chunk=6).collect()
    assert len(got) == 50
    for row in got:
        earlier = [n for d, p, n in sorted(rows, key=lambda r: r[1]) if d == row.device and p < row.position]
        assert (row.before and row.before.text) == (reduce(str.__add__, earlier) if earlier else None)
        assert row.after.text == "".join(earlier) + row.note
    assert running_fold(df.limit(0), ["device"], ["position"], F.struct("note"), lambda a, b: b).count() == 0


def test_corrected_windows_hold_every_reading(spark, scratch_dir):
    late_window_corrections(spark, data_dir("odd"), scratch_dir)
    want = f"""WITH {_PARSED} SELECT id, make_timestamp((ts - ((ts % 10) + 10) % 10) * 1000000), count(*), CAST(sum(vc) AS BIGINT)
               FROM valid GROUP BY 1, 2"""
    assert spark_rows(window_results(spark, scratch_dir)) == duck_rows(duck(data_dir("odd")), want)
