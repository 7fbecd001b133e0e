"""Word counts and per-arrival running aggregates over keyed readings.

A keyed running aggregate emits one row per arrival, carrying the aggregate of
the key's arrivals so far in arrival order (``seq``).  Exact copies of an
arrival (same ``seq``) count once.  All of them run on the hot-key-safe scan in
``keyflow.operators.scan``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import tokens, words
from keyflow.operators.scan import (
    RunningCount,
    RunningExtreme,
    RunningFirst,
    RunningLast,
    RunningSum,
    RunningWinner,
    running_aggregates,
)

READING_COLUMNS = ["seq", "id", "ts", "vc"]


def tokenize(lines: DataFrame, line_id: str = "line_id", value: str = "value") -> DataFrame:
    """One row per token: ``line_id, pos, token`` (see ``keyflow.functions.tokens``)."""
    return lines.select(
        F.col(line_id).alias("line_id"),
        F.posexplode(tokens(value)).alias("pos", "token"),
    ).select("line_id", F.col("pos").cast("int").alias("pos"), "token")


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Total occurrences of every token over all lines: ``word, n``.

    Counting is partially aggregated before the shuffle, so a very frequent
    word costs one row per map task, not one per occurrence.
    """
    found = lines.select(F.explode(tokens(value)).alias("word"))
    return found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_index(lines: DataFrame, n_files: int) -> DataFrame:
    """Per word and file of ``lines`` (``value, file_name``): ``n``, the ``files`` that have the word, and ``weight``.

    The weight, n x ln(n_files / files), is high for words that set a file apart and 0 for those in every file.
    """
    counts = lines.select("file_name", F.explode(words("value")).alias("word")).groupBy("word", "file_name").agg(
        F.count("*").alias("n"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    return counts.join(spread, "word").select(
        "word", "file_name", "n", "files", (F.col("n") * F.ln(F.lit(n_files) / F.col("files"))).alias("weight"))


def running_word_count(lines: DataFrame, line_id: str = "line_id", value: str = "value") -> DataFrame:
    """For every token occurrence in line and position order, the word's count so far."""
    toks = tokenize(lines, line_id, value).withColumnRenamed("token", "word")
    out = running_aggregates(
        toks, keys=["word"], order=["line_id", "pos"], aggs=[RunningCount("n")],
        keep=["line_id", "pos", "word"],
    )
    return out.select("line_id", "pos", "word", F.col("n").cast("bigint").alias("n"))


def _readings(df: DataFrame) -> DataFrame:
    return df.select(*READING_COLUMNS)


def running_sum(readings: DataFrame) -> DataFrame:
    """Per sensor and arrival: running bigint sum of ``vc`` and the sensor's first ``ts``."""
    out = running_aggregates(
        _readings(readings), ["id"], ["seq"],
        [RunningFirst("ts0", F.col("ts"), [F.col("seq")]), RunningSum("sum_vc", F.col("vc"))],
        keep=["seq", "id"], dedup=True,
    )
    return out.select("seq", "id", F.col("ts0").alias("ts"), "sum_vc")


def running_extreme(readings: DataFrame, largest: bool = True) -> DataFrame:
    """Per sensor and arrival: running max (or min) of ``vc`` and the sensor's first ``ts``."""
    name = "max_vc" if largest else "min_vc"
    out = running_aggregates(
        _readings(readings), ["id"], ["seq"],
        [RunningFirst("ts0", F.col("ts"), [F.col("seq")]), RunningExtreme(name, F.col("vc"), largest)],
        keep=["seq", "id"], dedup=True,
    )
    return out.select("seq", "id", F.col("ts0").alias("ts"), name)


def running_winner(readings: DataFrame, largest: bool = True) -> DataFrame:
    """Per sensor and arrival: the whole reading with the greatest (or smallest) ``vc`` so far.

    Ties go to the earliest arrival; readings with a null ``vc`` never win.
    """
    p = "max" if largest else "min"
    payload = F.struct(F.col("seq").alias("s"), F.col("ts").alias("t"), F.col("vc").alias("v"))
    out = running_aggregates(
        _readings(readings), ["id"], ["seq"],
        [RunningWinner("win", F.col("vc"), F.col("seq"), payload, largest)],
        keep=["seq", "id"], dedup=True,
    )
    return out.select(
        "seq", "id",
        F.col("win.s").alias(f"{p}_seq"), F.col("win.t").alias(f"{p}_ts"), F.col("win.v").alias(f"{p}_vc"),
    )


def running_reduce(readings: DataFrame) -> DataFrame:
    """Per sensor, the fold that keeps the latest-arrived ``ts`` and sums ``vc``, after every arrival."""
    out = running_aggregates(
        _readings(readings), ["id"], ["seq"], [RunningSum("sum_vc", F.col("vc"))],
        keep=["seq", "id", "ts"], dedup=True,
    )
    return out.select("seq", "id", "ts", "sum_vc")


def arrival_numbers(readings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct arrivals with ``k``, their 1-based position within the key in ``seq`` order."""
    keys = keys or ["id"]
    out = running_aggregates(
        _readings(readings), keys, ["seq"], [RunningCount("k")], dedup=True,
    )
    return out.withColumn("k", F.col("k").cast("bigint"))


def fault_runs(readings: DataFrame, fault: int = -1) -> DataFrame:
    """Per sensor, runs of consecutive fault readings (``vc == fault``) in arrival order.

    Gaps and islands on two running counts: within a run, the arrival number
    minus the number of faults so far is constant.  Result: ``id, first_seq,
    last_seq, n, first_ts, last_ts`` per run.
    """
    is_fault = F.coalesce(F.col("vc") == F.lit(fault), F.lit(False))
    counted = running_aggregates(
        _readings(readings).withColumn("_f", is_fault.cast("int")), ["id"], ["seq"],
        [RunningCount("k"), RunningSum("faults", F.col("_f"))],
        keep=["seq", "id", "ts", "_f"], dedup=True,
    )
    runs = counted.where(F.col("_f") == 1).withColumn("_run", F.col("k") - F.col("faults"))
    return runs.groupBy("id", "_run").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("n"),
        F.min_by("ts", "seq").alias("first_ts"),
        F.max_by("ts", "seq").alias("last_ts"),
    ).drop("_run")


def arrival_gaps(arrivals: DataFrame, threshold_s: int, key: str = "id", time: str = "arrived_at") -> DataFrame:
    """Per key, silences between consecutive arrivals (in ``seq`` order) longer than ``threshold_s``.

    The previous arrival's time comes from an exclusive running-last scan, so
    a hot key is split into chunks like every other running aggregate.
    Result: ``id, gap_start`` (previous arrival), ``gap_end`` (this arrival),
    ``gap_seconds``, ``seq`` of the arrival that ended the silence.
    """
    scanned = running_aggregates(
        arrivals.select("seq", key, time), [key], ["seq"],
        [RunningLast("_prev", F.col(time), [F.col("seq")])], inclusive=False,
    )
    gap = F.unix_micros(time) - F.unix_micros("_prev")
    return scanned.where(gap > F.lit(threshold_s * 1_000_000)).select(
        key, F.col("_prev").alias("gap_start"), F.col(time).alias("gap_end"),
        (gap / 1_000_000).cast("double").alias("gap_seconds"), "seq",
    )
