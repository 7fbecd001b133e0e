"""Operators on small inputs built here, with expected results worked out by hand.

Cases include ties, nulls, out-of-order event times, overflow and the
tokenizing and parsing edge cases.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyflow.functions.parsing import parse_int_text, parse_reading, with_parsed_reading
from keyflow.functions.text import tokens
from keyflow.operators import aggregates as A
from keyflow.operators import distribution as D
from keyflow.operators import transforms as T
from keyflow.operators import windows as W
from keyflow.operators.event_time import flag_late
from keyflow.operators.scan import ROWS_PER_CHUNK_CONF, order_cuts, with_chunk

READINGS = "seq bigint, id string, ts bigint, vc int"


def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


@pytest.fixture(params=["plain", "chunked"])
def scan_mode(spark, request):
    if request.param == "chunked":
        spark.conf.set(ROWS_PER_CHUNK_CONF, "2")
    yield request.param
    spark.conf.unset(ROWS_PER_CHUNK_CONF)


def test_tokens(spark):
    lines = ["a  b ", " a", "", "  ", "a\tb\t", "Hello World", None]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = [r[0] for r in df.select(tokens("value")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb\t"], ["Hello", "World"], []]


def test_word_count_and_running_word_count(spark, scan_mode):
    lines = spark.createDataFrame([(0, "Hello World"), (1, "Hello Java"), (2, "Hello Spark")],
                                  "line_id bigint, value string")
    counts = {r["word"]: r["n"] for r in A.word_count(lines).collect()}
    assert counts == {"Hello": 3, "World": 1, "Java": 1, "Spark": 1}
    running = A.running_word_count(lines).orderBy("line_id", "pos").collect()
    assert [(r.word, r.n) for r in running] == [
        ("Hello", 1), ("World", 1), ("Hello", 2), ("Java", 1), ("Hello", 3), ("Spark", 1)]


def test_parse_reading_lines(spark):
    # Malformed lines made up for the test: spaces, short lines, decimals, overflow, a carriage return.
    cases = {
        "s1,1,2": ("s1", 1, 2),
        "s1,+1,-2,extra": ("s1", 1, -2),
        ",1,2": ("", 1, 2),
        "s1, 1,2": None,
        "s1,1": None,
        "s1,1,1.5": None,
        "s1,1,2147483648": None,
        "s1,1,2\r": None,
        "s1,9223372036854775808,1": None,
        "s1,1,١": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "value string")
    got = {r.value: r.p for r in df.select("value", parse_reading("value").alias("p")).collect()}
    staged = {r.value: r for r in with_parsed_reading(df, "value").collect()}
    for line, want in cases.items():
        p, q = got[line], staged[line]
        assert (p.id, p.ts, p.vc, p.reason) == (q.id, q.ts, q.vc, q.reason), line
        if want is None:
            assert p.reason is not None and p.id is None, line
        else:
            assert (p.id, p.ts, p.vc) == want and p.reason is None, line
    assert got[None].reason == staged[None].reason == "null line"


def test_parse_int_text(spark):
    # Edge-case texts made up for the test.
    texts = ["+8", "-0", "00042", "", " 1", "1e3", "12.0", "0x1f", "1,000", "2147483647", "2147483648", None]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [r[0] for r in df.select(parse_int_text("value", "int")).collect()]
    assert got == [8, 0, 42, None, None, None, None, None, None, 2147483647, None, None]


FOUR = [(0, "s1", 1, 1), (1, "s1", 11, 11), (2, "s2", 2, 2), (3, "s3", 3, 3)]
TIES = [(0, "s1", 4, 5), (1, "s1", 8, 9), (2, "s1", 2, 9), (3, "s1", 7, 2), (4, "s1", 3, 2)]


def test_running_aggregates_on_four_readings(spark, scan_mode):
    df = readings(spark, FOUR)
    assert by_seq(A.running_sum(df), "ts", "sum_vc") == [(1, 1), (1, 12), (2, 2), (3, 3)]
    assert by_seq(A.running_extreme(df, True), "ts", "max_vc") == [(1, 1), (1, 11), (2, 2), (3, 3)]
    assert by_seq(A.running_winner(df, True), "max_ts", "max_vc") == [(1, 1), (11, 11), (2, 2), (3, 3)]
    assert by_seq(A.running_reduce(df), "ts", "sum_vc") == [(1, 1), (11, 12), (2, 2), (3, 3)]


def test_running_aggregates_with_ties_and_disorder(spark, scan_mode):
    df = readings(spark, TIES)
    assert by_seq(A.running_sum(df), "ts", "sum_vc") == [(4, 5), (4, 14), (4, 23), (4, 25), (4, 27)]
    assert by_seq(A.running_extreme(df, True), "ts", "max_vc") == [(4, 5), (4, 9), (4, 9), (4, 9), (4, 9)]
    assert by_seq(A.running_extreme(df, False), "ts", "min_vc") == [(4, 5), (4, 5), (4, 5), (4, 2), (4, 2)]
    assert by_seq(A.running_winner(df, True), "max_ts", "max_vc") == [(4, 5), (8, 9), (8, 9), (8, 9), (8, 9)]
    assert by_seq(A.running_winner(df, False), "min_ts", "min_vc") == [(4, 5), (4, 5), (4, 5), (7, 2), (7, 2)]
    assert by_seq(A.running_reduce(df), "ts", "sum_vc") == [(4, 5), (8, 14), (2, 23), (7, 25), (3, 27)]


def test_running_with_nulls_copies_and_overflow(spark, scan_mode):
    rows = [(0, None, 1, None), (1, None, 2, 2147483647), (1, None, 2, 2147483647), (2, None, 3, 1),
            (3, "S1", 5, None)]
    df = readings(spark, rows)
    assert by_seq(A.running_sum(df), "seq", "sum_vc") == [(0, None), (1, 2147483647), (2, 2147483648), (3, None)]
    assert by_seq(A.running_winner(df, False), "seq", "min_seq") == [(0, None), (1, 1), (2, 2), (3, None)]


def test_time_windows_and_global(spark):
    df = readings(spark, [(0, "s1", 4, 5), (1, "s1", 8, 9), (2, "s1", 2, 9), (3, "s1", 7, 2), (4, "s1", 3, 2),
                          (4, "s1", 3, 2), (5, "k", -1, 1), (6, "k", 0, 1), (7, "k", 10, None)])
    wins = W.tumbling_windows(df, "10 seconds").select(
        "id", F.unix_seconds("window_start").alias("start"), "n", "last_ts", "sum_vc").collect()
    assert sorted((r.id, r.start, r.n, r.last_ts, r.sum_vc) for r in wins) == [
        ("k", -10, 1, -1, 1), ("k", 0, 1, 0, 1), ("k", 10, 1, 10, None), ("s1", 0, 5, 3, 27)]
    g = {r.id: (r.n, r.sum_vc, r.last_ts) for r in W.global_window(df).collect()}
    assert g == {"s1": (5, 27, 3), "k": (3, 2, 10)}


def test_sessions_and_count_windows(spark, scan_mode):
    df = readings(spark, [(0, "k", 0, 1), (1, "k", 10, 1), (2, "k", 21, 1)])
    s = sorted((r.n, r.session_end.second - r.session_start.second) for r in
               W.sessions(df, W.seconds_to_time("ts"), "10 seconds", dedup_on=["seq"]).collect())
    assert s == [(1, 10), (2, 20)]
    twelve = readings(spark, [(i, "k", i, i + 1) for i in range(12)])
    assert sorted(r.sum_vc for r in W.count_tumbling(twelve, 5).collect()) == [15, 40]
    assert sorted(r.sum_vc for r in W.count_sliding(twelve, 5, 2).collect()) == [3, 10, 20, 30, 40, 50]
    assert sorted(r.n for r in W.count_sliding(twelve, 5, 2).collect()) == [2, 4, 5, 5, 5, 5]


@pytest.mark.parametrize("delay,dropped", [("0 seconds", [5, 6, 7]), ("3 seconds", [6, 7])])
def test_late_rows_table_rule(spark, scan_mode, delay, dropped):
    arrivals = [1, 12, 5, 13, 6, 7, 23]
    df = readings(spark, [(i, "s1", t, 1) for i, t in enumerate(arrivals)])
    late = sorted(r.ts for r in flag_late(df, "10 seconds", delay).where("late").collect())
    assert late == dropped


def test_late_rule_is_shared_by_all_keys(spark):
    df = readings(spark, [(0, "s2", 13, 1), (1, "s1", 5, 1)])
    late = {r.id: r.late for r in flag_late(df, "10 seconds", "3 seconds").collect()}
    assert late == {"s2": False, "s1": True}
    behind = readings(spark, [(i, "s1", t, 1) for i, t in enumerate([8, 9, 2, 10])])
    assert not any(r.late for r in flag_late(behind, "10 seconds", "0 seconds").collect())


def test_transforms(spark):
    df = readings(spark, FOUR)
    assert sorted(r.id for r in T.sensor_ids(df).where("seq != 1").collect()) == ["s1", "s2", "s3"]
    assert sorted(r.seq for r in T.only_sensor(df).collect()) == [0, 1]
    assert sorted(r.value for r in T.sensor_fields(df).collect()) == ["1", "11", "2", "2"]
    assert {r.seq: r.route for r in T.route(df).collect()} == {0: "s1", 1: "s1", 2: "s2", 3: "main"}
    nums = spark.createDataFrame([(i, v) for i, v in enumerate([-3, -2, 0, 1, 2, None])], "seq bigint, value int")
    split = sorted((r.branch, r.value) for r in T.split_even_odd(nums).collect())
    assert split == [("even", -2), ("even", 0), ("even", 2), ("odd", 1)]
    assert sorted(map(tuple, T.branch_of_parity(nums).select("branch", "value").collect())) == split


def test_map_with_task_context(spark, scratch_dir):
    nums = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 4, 5, 2147483647, None])],
                                 "seq bigint, value int").repartition(3)
    marks = os.path.join(scratch_dir, "marks")
    os.makedirs(marks)

    def setup(task):
        open(os.path.join(marks, f"setup-{task}"), "a").write("x")
        return task

    def teardown(task):
        open(os.path.join(marks, f"teardown-{task}"), "a").write("x")

    out = T.plus_one_with_task(nums, setup, teardown).collect()
    assert sorted((r.seq, r.value1) for r in out) == [
        (0, 2), (1, 3), (2, 4), (3, 5), (4, 6), (5, 2147483648), (6, None)]
    tasks = {r.task for r in out}
    for t in tasks:
        assert open(os.path.join(marks, f"setup-{t}")).read() == "x"
        assert open(os.path.join(marks, f"teardown-{t}")).read() == "x"


def test_distribution(spark):
    nums = spark.createDataFrame([(i, i) for i in range(4)], "seq bigint, value int")
    copies = D.to_every_partition(nums, 2).collect()
    assert sorted((r.part, r.value) for r in copies) == [(p, v) for p in range(2) for v in range(4)]
    texts = spark.createDataFrame([(i, str(v)) for i, v in enumerate([0, 1, 2, 3, -3, 4])] + [(9, "x")],
                                  "seq bigint, value string")
    placed, rejects = D.number_texts_by_value(texts, 2)
    assert {r.value: r.part for r in placed.collect()} == {"0": 0, "1": 1, "2": 0, "3": 1, "-3": 1, "4": 0}
    assert [r.text for r in rejects.collect()] == ["x"]
    many = spark.range(20000).select(F.col("id").alias("seq"), F.lit(1).alias("value")).repartition(5)
    sizes = [r["count"] for r in D.at_random(many, 4, ["seq"]).groupBy("part").count().collect()]
    assert len(sizes) == 4 and all(0.2 * 20000 <= s <= 0.3 * 20000 for s in sizes)
    sizes = [r["count"] for r in D.round_robin(many, 4).groupBy("part").count().collect()]
    assert max(sizes) - min(sizes) <= 5
    rescaled = D.rescale(many.withColumn("src", F.spark_partition_id()), 2)
    assert rescaled.groupBy("src").agg(F.countDistinct("part").alias("d")).where("d > 1").count() == 0
    assert "Exchange" not in rescaled._jdf.queryExecution().executedPlan().toString().split("Exchange RoundRobin")[-1]
    keyed = D.by_key(readings(spark, FOUR + [(9, None, 1, 1), (10, None, 2, 2)]), 8, "id")
    assert keyed.groupBy("id").agg(F.countDistinct("part").alias("d")).where("d > 1").count() == 0
    assert {r.part for r in D.to_first_partition(nums.repartition(3)).collect()} == {0}


def test_rows_in_order_and_sliding_windows(spark):
    from keyflow.sources.collection import from_rows

    df = from_rows(spark, [("k", 11, 1), ("k", 3, 2)], "id string, ts bigint, vc int")
    assert [(r.seq, r.ts) for r in df.orderBy("seq").collect()] == [(0, 11), (1, 3)]
    starts = W.tumbling_windows(df.where("seq = 0"), "10 seconds", slide="2 seconds").select(
        F.unix_seconds("window_start").alias("s")).collect()
    assert sorted(r.s for r in starts) == [2, 4, 6, 8, 10]


def test_outlying_order_values_do_not_collapse_the_chunks(spark):
    """One far-away seq must not put every other row into a single chunk."""
    df = spark.range(1000).select(F.col("id").alias("seq")).union(spark.createDataFrame([(10**15,)], "seq bigint"))
    spark.conf.set(ROWS_PER_CHUNK_CONF, "100")
    try:
        rows = df.select("seq", F.lit("k").alias("id"), F.lit(0).cast("bigint").alias("ts"),
                         F.lit(1).alias("vc"))
        got = {r.seq: r.sum_vc for r in A.running_sum(rows).collect()}
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_CONF)
    assert got[999] == 1000 and got[10**15] == 1001 and got[0] == 1


@pytest.mark.parametrize("target", [50, 700, 30_000])
def test_chunks_hold_about_their_target_whatever_the_gaps(spark, target):
    """Nine rows of ten share a thousandth of the range; no chunk may pass twice its target."""
    seq = F.when(F.col("id") % 10 == 0, F.col("id") * 1_000_000).otherwise(F.col("id"))
    df = spark.range(100_000).select(seq.alias("seq"))
    chunked = with_chunk(df, "seq", order_cuts(df, "seq", target))
    sizes = [r["count"] for r in chunked.groupBy(chunked.columns[-1]).count().collect()]
    assert sum(sizes) == 100_000 and max(sizes) <= 2 * target
