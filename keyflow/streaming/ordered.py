"""Running aggregates and count windows on a stream whose arrivals come in any order.

An arrival's result depends on all earlier ones of its key, so arrivals are put
in order first.  A buffer holds the newest ``disorder`` of them (by number, not by
when they came) and releases the others; then nothing older can follow.  An arrival that
comes later than that is not lost: it stands in ``late``, where copies of
released arrivals don't.

Released arrivals run through the same operators as a bounded table, which split
a hot key over many tasks.  What happened before is given to them as a few more
rows for each key, its *history*: for a running sum, one row with the sum so far.
Every micro-batch rewrites the history of all keys, so its cost grows with their number.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators import aggregates as A
from keyflow.operators import windows as W
from keyflow.operators.fold import Merge, running_fold
from keyflow.operators.scan import RunningSum, running_aggregates
from keyflow.streaming.steps import Steps

log = logging.getLogger("keyflow")

DISORDER = 1_000_000


@dataclass
class RunningJob:
    """What to compute from released arrivals.

    ``prepare`` turns arrivals into rows of ``history_schema``.  ``report`` takes
    such rows, the history first, and returns results.  ``history`` makes the next
    history from the last one, the rows of ``report`` and its new results.
    ``place`` is the number up to which a result is part of the history.
    """

    prepare: Callable[[DataFrame], DataFrame]
    report: Callable[[DataFrame], DataFrame]
    history: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    history_schema: str
    result_schema: str
    place: str = "seq"


def _latest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row of every key."""
    others = [c for c in rows.columns if c not in keys]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("last"))
    return last.select(*[F.col(c) if c in keys else F.col(f"last.{c}").alias(c) for c in rows.columns])


def _reading_job(report, result_schema: str, level: str, history_row: list[str], level_type: str = "bigint") -> RunningJob:
    """A job whose history is one reading per sensor, made from the columns ``history_row`` of its last result."""
    columns = ["seq", "id", "ts", "vc"]

    def history(old: DataFrame, given: DataFrame, results: DataFrame) -> DataFrame:
        last = _latest(results, ["id"], ["seq"]).select(*[F.col(c).alias(n) for c, n in zip([history_row[0], "id", *history_row[1:]], columns)])
        # A winner's own number is smaller than its arrival's, but never smaller than an earlier winner's.
        return _latest(old.unionByName(last.where("seq IS NOT NULL")), ["id"], ["seq"])

    return RunningJob(
        lambda rows: rows.select("seq", "id", "ts", F.col("vc").cast(level_type).alias("vc")), report, history,
        f"seq bigint, id string, ts bigint, vc {level_type}", f"seq bigint, id string, {result_schema}")


def running_sum() -> RunningJob:
    return _reading_job(A.running_sum, "ts bigint, sum_vc bigint", "sum_vc", ["seq", "ts", "sum_vc"])


def running_reduce() -> RunningJob:
    return _reading_job(A.running_reduce, "ts bigint, sum_vc bigint", "sum_vc", ["seq", "ts", "sum_vc"])


def running_extreme(largest: bool) -> RunningJob:
    name = "max_vc" if largest else "min_vc"
    return _reading_job(lambda rows: A.running_extreme(rows, largest), f"ts bigint, {name} int", name, ["seq", "ts", name], "int")


def running_winner(largest: bool) -> RunningJob:
    p = "max" if largest else "min"
    return _reading_job(
        lambda rows: A.running_winner(rows, largest), f"{p}_seq bigint, {p}_ts bigint, {p}_vc int", f"{p}_vc", [f"{p}_seq", f"{p}_ts", f"{p}_vc"], "int")


def running_folds(element: Column, element_schema: str, merge: Merge) -> RunningJob:
    """The caller's own fold after every arrival, as in ``keyflow.operators.fold``: ``seq, id, after``.

    A hot sensor's arrivals are folded in chunks by several tasks, then merged with the fold so far.
    """
    def report(rows: DataFrame) -> DataFrame:
        return running_fold(rows, ["id"], ["seq"], F.col("after_one"), merge).select("seq", "id", "after")

    def history(old: DataFrame, given: DataFrame, results: DataFrame) -> DataFrame:
        return _latest(old.unionByName(results.withColumnRenamed("after", "after_one")), ["id"], ["seq"])

    return RunningJob(lambda rows: rows.select("seq", "id", element.alias("after_one")), report, history,
                      f"seq bigint, id string, after_one {element_schema}", f"seq bigint, id string, after {element_schema}")


def _since_last_window(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Rows with ``fired``, the last row of their sensor's latest window (null: none yet)."""
    fired = results.groupBy(F.col("id").alias("fired_id")).agg(F.max("last_seq").alias("fired"))
    return rows.join(fired, F.col("id").eqNullSafe(F.col("fired_id")), "left").drop("fired_id")


_READING = "seq bigint, id string, ts bigint, vc int"


def count_tumbling(size: int = 5) -> RunningJob:
    """The history holds the arrivals of the window that is still filling."""
    def history(old: DataFrame, given: DataFrame, results: DataFrame) -> DataFrame:
        return _since_last_window(given, results).where("fired IS NULL OR seq > fired").drop("fired")

    return RunningJob(lambda rows: rows, lambda rows: W.count_tumbling(rows, size), history, _READING,
                      "id string, first_seq bigint, last_seq bigint, n bigint, sum_vc bigint", "last_seq")


def count_sliding(size: int = 5, slide: int = 2) -> RunningJob:
    """The history holds the arrivals after the last window and enough before it, a multiple of ``slide``."""
    before = -(-(size - 1) // slide) * slide

    def history(old: DataFrame, given: DataFrame, results: DataFrame) -> DataFrame:
        newest = Window.partitionBy("id").orderBy(F.desc("seq"))
        tail = given.withColumn("back", F.row_number().over(newest)).where(F.col("back") < before + slide)
        # A sensor without a new window has few new arrivals: its history still starts right after a multiple of slide.
        tail = _since_last_window(tail, results.unionByName(_fired(old, results)))
        later = F.count_if(F.coalesce(F.col("seq") > F.col("fired"), F.lit(True))).over(Window.partitionBy("id"))
        return tail.withColumn("later", later).where(F.col("back") <= before + F.col("later")).select("seq", "id", "ts", "vc")

    def _fired(old: DataFrame, results: DataFrame) -> DataFrame:
        """The last window of each sensor as its history tells: the newest row whose place is a multiple of ``slide``."""
        place = F.row_number().over(Window.partitionBy("id").orderBy("seq"))
        ends = old.withColumn("place", place).where(F.col("place") % slide == 0).groupBy("id").agg(F.max("seq").alias("last_seq"))
        return ends.select("id", "last_seq", F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias("sum_vc"))

    return RunningJob(lambda rows: rows, lambda rows: W.count_sliding(rows, size, slide), history, _READING,
                      "id string, last_seq bigint, n bigint, sum_vc bigint", "last_seq")


def word_counts() -> RunningJob:
    """For every token of lines (line_id, value), the word's count so far."""
    def prepare(lines: DataFrame) -> DataFrame:
        return A.tokenize(lines).select("line_id", "pos", F.col("token").alias("word"), F.lit(1).cast("bigint").alias("n"))

    def report(rows: DataFrame) -> DataFrame:
        counted = running_aggregates(rows, ["word"], ["line_id", "pos"], [RunningSum("so_far", F.col("n"))], keep=["line_id", "pos", "word"])
        return counted.withColumnRenamed("so_far", "n")

    def history(old: DataFrame, given: DataFrame, results: DataFrame) -> DataFrame:
        return _latest(old.unionByName(results), ["word"], ["line_id", "pos"])

    schema = "line_id bigint, pos int, word string, n bigint"
    return RunningJob(prepare, report, history, schema, schema, "line_id")


class OrderedArrivals:
    """Runs ``job`` over the micro-batches of a stream, by the column ``order``, a number that is never null."""

    def __init__(self, path: str, job: RunningJob, schema: str, order: str = "seq", disorder: int = DISORDER):
        self.steps, self.job, self.schema, self.order, self.disorder = Steps(path), job, schema, order, disorder

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._run(spark, batch, self.steps.before(spark, batch_id), self.steps.of_batch(batch_id), self.disorder)

    def finish(self, spark: SparkSession) -> None:
        """End of a bounded input: release all arrivals still held."""
        last = self.steps.newest(spark)
        if last and not last.endswith("-end"):
            self._run(spark, spark.createDataFrame([], self.schema), last, f"{last}-end", 0)

    def _run(self, spark: SparkSession, batch: DataFrame, before: str | None, step: str, disorder: int) -> None:
        steps, job, number = self.steps, self.job, F.col(self.order)
        if steps.complete(spark, step):
            return
        kept = lambda kind, schema: steps.read(spark, kind, schema, before) if before else spark.createDataFrame([], schema)
        released = (kept("progress", "released bigint").first() or [None])[0]
        batch = batch.persist()
        waiting = batch.unionByName(kept("held", self.schema)).dropDuplicates([self.order]).persist()
        try:
            if released is not None and batch.where(number <= released).count():
                self._keep_late(spark, batch.where(number <= released), released, step)
                waiting = waiting.where(number > released)
            limit, history = self._limit(waiting, disorder), kept("history", job.history_schema)
            steps.write(waiting.where(number > limit if limit is not None else F.lit(True)), "held", step)
            if limit is not None:
                now = waiting.where(number <= limit)
                steps.write(now.select(self.order), "released", step)
                given = history.unionByName(job.prepare(now))
                results = job.report(given)
                steps.write(results if released is None else results.where(F.col(job.place) > released), "result", step)
                history = job.history(history, given, steps.read(spark, "result", job.result_schema, step))
            steps.write(history, "history", step)
            steps.write(spark.createDataFrame([(released if limit is None else limit,)], "released bigint").coalesce(1), "progress", step)
        finally:
            batch.unpersist()
            waiting.unpersist()

    def _limit(self, waiting: DataFrame, disorder: int) -> int | None:
        """The number that has about ``disorder`` greater ones among the waiting arrivals; null if there are no more than that."""
        count, top = waiting.agg(F.count("*"), F.max(self.order)).first()
        if count <= disorder or not disorder:
            return top if count > disorder else None
        accuracy = min(1_000_000, max(10_000, 100 * count // disorder))
        return waiting.agg(F.percentile_approx(self.order, (count - disorder) / count, accuracy)).first()[0]

    def _keep_late(self, spark: SparkSession, rows: DataFrame, released: int, step: str) -> None:
        """Keep rows that come after their turn, but for copies of arrivals that had theirs."""
        column = f"{self.order} bigint"
        seen = self.steps.earlier(spark, "released", column, step).unionByName(self.steps.earlier(spark, "late", column, step))
        # Files hold ranges of numbers, so this filter skips most of them.
        first = rows.agg(F.min(self.order)).first()[0]
        seen = seen.where(F.col(self.order).between(first, released))
        self.steps.write(rows.dropDuplicates([self.order]).join(seen, self.order, "left_anti").select(*rows.columns), "late", step)
        count = self.steps.read(spark, "late", self.schema, step).count()
        if count:
            log.warning("%d arrivals came after their turn and don't count; they are in %s/late", count, self.steps.path)

    def results(self, spark: SparkSession) -> DataFrame:
        return self.steps.every(spark, "result", self.job.result_schema)

    def late(self, spark: SparkSession) -> DataFrame:
        """Arrivals that came too late to count."""
        return self.steps.every(spark, "late", self.schema)
