"""Properties of the running scan and the session stitching on random inputs:
any chunk size gives the brute-force answer, and the last running value of a key
equals its grouped total."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators import aggregates as A
from keyflow.operators import windows as W
from keyflow.operators.scan import ROWS_PER_CHUNK_CONF

ids = st.sampled_from(["s1", "s1", "s1", "s2", "S1", None])
vcs = st.one_of(st.none(), st.integers(-5, 5), st.sampled_from([2147483647, -2147483648]))
rows_strategy = st.lists(st.tuples(ids, st.integers(0, 40), vcs), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows, copies):
    data = [(i, k, ts, vc) for i, (k, ts, vc) in enumerate(rows)]
    data += [data[i % len(data)] for i in copies]
    return spark.createDataFrame(data, "seq bigint, id string, ts bigint, vc int"), data


def _brute_running(data):
    seen, out, state = set(), {}, {}
    for seq, k, ts, vc in sorted(set(data)):
        if seq in seen:
            continue
        seen.add(seq)
        s = state.setdefault(k, {"first": ts, "sum": None, "best": None})
        if vc is not None:
            s["sum"] = vc if s["sum"] is None else s["sum"] + vc
            if s["best"] is None or vc > s["best"][2]:
                s["best"] = (seq, ts, vc)
        out[seq] = (k, s["first"], s["sum"], s["best"])
    return out


@SETTINGS
@given(rows=rows_strategy, copies=st.lists(st.integers(0, 100), max_size=5), chunk=st.integers(1, 12))
def test_running_scan_equals_brute_force(spark, rows, copies, chunk):
    df, data = _frame(spark, rows, copies)
    want = _brute_running(data)
    spark.conf.set(ROWS_PER_CHUNK_CONF, str(chunk))
    try:
        sums = {r.seq: (r.id, r.ts, r.sum_vc) for r in A.running_sum(df).collect()}
        wins = {r.seq: r for r in A.running_winner(df, True).collect()}
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_CONF)
    assert sums == {s: (k, first, total) for s, (k, first, total, _) in want.items()}
    for seq, (_, _, _, best) in want.items():
        r = wins[seq]
        assert (r.max_seq, r.max_ts, r.max_vc) == (best if best else (None, None, None))


@SETTINGS
@given(rows=rows_strategy)
def test_last_running_value_equals_grouped_total(spark, rows):
    df, _ = _frame(spark, rows, [])
    spark.conf.set(ROWS_PER_CHUNK_CONF, "3")
    try:
        running = A.running_sum(df)
        last = running.groupBy("id").agg(F.max_by("sum_vc", "seq").alias("last"))
        total = df.groupBy("id").agg(F.sum(F.col("vc").cast("bigint")).alias("total"))
        diff = last.join(total, last.id.eqNullSafe(total.id)).where(~F.col("last").eqNullSafe(F.col("total")))
        assert diff.count() == 0
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_CONF)


def _brute_sessions(data, gap):
    out = []
    by_key = {}
    for seq, k, ts, vc in sorted(set(data)):
        by_key.setdefault(k, {})[seq] = (ts, vc)
    for k, arrivals in by_key.items():
        cur = None
        for ts, vc in sorted(arrivals.values(), key=lambda x: x[0]):
            if cur is not None and ts - cur["last"] <= gap:
                cur["last"], cur["n"] = ts, cur["n"] + 1
                cur["sum"] = cur["sum"] if vc is None else (vc if cur["sum"] is None else cur["sum"] + vc)
            else:
                cur = {"k": k, "start": ts, "last": ts, "n": 1, "sum": vc}
                out.append(cur)
    return sorted(((c["k"] or ""), c["start"], c["last"] + gap, c["n"], c["sum"]) for c in out)


@SETTINGS
@given(rows=st.lists(st.tuples(ids, st.integers(0, 200_000), vcs), min_size=1, max_size=40),
       copies=st.lists(st.integers(0, 100), max_size=3))
def test_sessions_stitched_across_chunks_equal_brute_force(spark, rows, copies):
    """Gaps up to 10,000 s over 200,000 s of time cross many 6-hour chunks."""
    df, data = _frame(spark, rows, copies)
    got = W.sessions(df, W.seconds_to_time("ts"), "10000 seconds", dedup_on=["seq"]).select(
        "id", F.unix_seconds("session_start").alias("s"), F.unix_seconds("session_end").alias("e"), "n", "sum_vc"
    ).collect()
    assert sorted(((r.id or ""), r.s, r.e, r.n, r.sum_vc) for r in got) == _brute_sessions(data, 10000)


def _python_tokens(line):
    """The tokenizing rule written directly in Python."""
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


def _python_int(text, lo=-(2**31), hi=2**31 - 1):
    body = text[1:] if text[:1] in ("+", "-") else text
    if not body or any(c not in "0123456789" for c in body):
        return None
    value = int(text)
    return value if lo <= value <= hi else None


@SETTINGS
@given(lines=st.lists(st.text(alphabet=[" ", "a", "B", "\t", " ", ",", "é", "語"], max_size=12), max_size=30))
def test_tokens_equal_the_rule(spark, lines):
    from keyflow.functions.text import tokens

    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, value string")
    got = {r.i: r.t for r in df.select("i", tokens("value").alias("t")).collect()}
    assert got == {i: _python_tokens(x) for i, x in enumerate(lines)}


@SETTINGS
@given(texts=st.lists(st.one_of(
    st.text(alphabet=["0", "1", "9", "+", "-", " ", ".", "e", "x", "٣", "\r"], max_size=6),
    st.integers(-(2**32), 2**32).map(str)), max_size=30))
def test_strict_int_parsing_equals_the_rule(spark, texts):
    from keyflow.functions.parsing import parse_int_text

    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, value string")
    got = {r.i: r.v for r in df.select("i", parse_int_text("value", "int").alias("v")).collect()}
    assert got == {i: _python_int(x) for i, x in enumerate(texts)}
