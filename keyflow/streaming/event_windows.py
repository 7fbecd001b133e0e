"""Event-time windows on a stream with a per-arrival lateness rule shared by all keys.

A reading is dropped as late when the greatest event time of all readings that
arrived before it (smaller ``seq``, any key) is at least its window end plus
the delay; a window closes once that greatest time reaches its end plus the
delay, and is reported then, once.  Spark's own watermark is updated only
between micro-batches, so it accepts some rows this rule drops; here each
micro-batch applies the rule row by row (``keyflow.operators.event_time``),
carrying the greatest event time from batch to batch.

Per micro-batch (``foreachBatch``) the job writes three folders keyed by the
batch id, each replaced when a batch is retried: the readings of windows that
were open when the batch began or opened in it, split by whether their window
has closed; the progress (greatest event time so far); and the report of the
closed windows.  The next batch reads only this batch's progress and open
readings, so its cost doesn't grow with the job's age.  ``finish`` reports the
windows still open at the end of a bounded input.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.event_time import flag_late
from keyflow.operators.windows import _interval_seconds
from keyflow.session import path_exists
from keyflow.streaming.sinks import BATCH

KEPT = "seq bigint, id string, ts bigint, vc int, window_start timestamp, window_end timestamp"


class LateAwareWindows:
    """Stateful event-time window report driven from ``foreachBatch``.

    ``summarize`` turns kept readings (with ``window_start``/``window_end``)
    into one row per key and window.
    """

    def __init__(self, path: str, size: str, delay: str, summarize: Callable[[DataFrame], DataFrame]):
        self.path = path.rstrip("/")
        self.delay_s = _interval_seconds(delay)
        self.size, self.delay = size, delay
        self.summarize = summarize

    def _folder(self, kind: str, batch: int | str) -> str:
        return f"{self.path}/{kind}/{BATCH}={batch}"

    def _progress(self, spark: SparkSession, batch_id: int) -> int | None:
        """Greatest event time up to the end of a batch, null before any."""
        return spark.read.schema("max_ts bigint").parquet(self._folder("progress", batch_id)).first()[0]

    def _open(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Readings of the windows still open at the end of a batch."""
        return spark.read.schema(f"{KEPT}, closed boolean").parquet(self._folder("kept", batch_id)).where("NOT closed").drop("closed")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take the readings of one batch; ids count up from 0."""
        spark = batch.sparkSession
        readings = batch.select("seq", "id", "ts", "vc").persist()
        try:
            prior = self._progress(spark, batch_id - 1) if batch_id else None
            times = [t for t in (prior, readings.agg(F.max("ts")).first()[0]) if t is not None]
            newest = max(times, default=None)
            # A reading without an event time belongs to no window.
            kept = flag_late(readings, self.size, self.delay, prior_max=prior).where("NOT late AND ts IS NOT NULL").drop("late")
            if batch_id:
                kept = kept.unionByName(self._open(spark, batch_id - 1))
            closed = F.coalesce(F.unix_seconds("window_end") + self.delay_s <= F.lit(newest).cast("bigint"), F.lit(False))
            kept.withColumn("closed", closed).write.mode("overwrite").partitionBy("closed").parquet(self._folder("kept", batch_id))
            if newest != prior:
                done = spark.read.schema(f"{KEPT}, closed boolean").parquet(self._folder("kept", batch_id)).where("closed").drop("closed")
                self.summarize(done).write.mode("overwrite").parquet(self._folder("report", batch_id))
            spark.createDataFrame([(newest,)], "max_ts bigint").coalesce(1).write.mode("overwrite").parquet(
                self._folder("progress", batch_id))
        finally:
            readings.unpersist()

    def finish(self, spark: SparkSession) -> None:
        """End of a bounded input: report every window that has not closed."""
        if path_exists(spark, f"{self.path}/progress"):
            last = spark.read.parquet(f"{self.path}/progress").agg(F.max(BATCH)).first()[0]
            self.summarize(self._open(spark, last)).write.mode("overwrite").parquet(self._folder("report", "final"))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All windows reported so far."""
        if not path_exists(spark, f"{self.path}/report"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.path}/report").drop(BATCH)
