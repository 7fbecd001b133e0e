"""What sensors' levels did over time: alarms, hourly means and outliers.

Readings have ``seq, id, ts, vc``; rows with equal ``seq`` are copies of one
arrival.  A null id is one sensor.  All steps split a busy sensor over many tasks.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.fold import running_fold
from keyflow.operators.scan import RunningLast, RunningSum, running_aggregates
from keyflow.session import checkpointed

# The merge function travels to the Python workers by value, so they need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _alarm_state(earlier: dict, later: dict) -> dict:
    """Whether a stretch of readings cleared an alarm, and the reading that raised the one still on."""
    if later["cleared"]:
        return later
    return {"cleared": earlier["cleared"], "since": later["since"] if earlier["since"] is None else earlier["since"]}


def alarm_episodes(readings: DataFrame, raise_at: int = 300, clear_at: int = 250) -> DataFrame:
    """Per sensor, alarms raised at ``raise_at`` or more and cleared at 0 to ``clear_at``, in arrival order.

    Levels in between, faults (negative) and nulls change nothing.  An alarm that
    is still on has a null end.
    """
    element = F.struct(
        F.coalesce(F.col("vc").between(0, clear_at), F.lit(False)).alias("cleared"),
        F.when(F.col("vc") >= raise_at, F.col("seq")).alias("since"),
    )
    folded = running_fold(readings.select("seq", "id", "ts", "vc"), ["id"], ["seq"], element, _alarm_state, dedup=True)
    alarm = F.coalesce("before.since", "after.since")
    ends = F.when(F.col("before.since").isNotNull() & F.col("after.since").isNull(), F.struct("seq", "ts"))
    rows = folded.select("seq", "id", "ts", "vc", alarm.alias("start_seq"), ends.alias("end")).where("start_seq IS NOT NULL")
    return rows.groupBy("id", "start_seq").agg(
        F.min_by("ts", "seq").alias("start_ts"), F.max("end").alias("end"), F.max("vc").alias("peak_vc"),
    ).select("id", "start_seq", "start_ts", F.col("end.seq").alias("end_seq"), F.col("end.ts").alias("end_ts"), "peak_vc")


def hourly_mean_level(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC hour: seconds with a known level, and the mean level weighted by time.

    A level holds from its ``ts`` to the sensor's next greater one; of readings with equal
    ``ts`` the last to arrive counts.  Faults (negative) and nulls are ignored.
    """
    levels = checkpointed(readings.where("vc >= 0").groupBy("id", "ts").agg(F.max_by("vc", "seq").alias("vc")))
    held = running_aggregates(
        levels, ["id"], ["ts"], [RunningLast("held", F.struct("ts", "vc"), [F.col("ts")])], keep=["id", "ts"], inclusive=False)
    spans = held.where("held IS NOT NULL").select(
        "id", F.col("held.ts").alias("since"), F.col("ts").alias("until"), F.col("held.vc").cast("bigint").alias("vc"))
    hour = F.lit(3600).cast("bigint")
    hours = spans.withColumn("hour", F.explode(F.sequence(F.col("since") - F.pmod("since", hour), F.col("until") - 1, hour)))
    parts = hours.withColumn("s", F.least("until", F.col("hour") + hour) - F.greatest("since", "hour"))
    return parts.groupBy("id", "hour").agg(
        F.sum("s").alias("seconds"), (F.sum(F.col("vc") * F.col("s")) / F.sum("s")).alias("mean_level"),
    ).select("id", F.timestamp_seconds("hour").alias("hour_start"), "seconds", "mean_level")


def level_outliers(readings: DataFrame, spread: int = 3) -> DataFrame:
    """Readings more than ``spread`` quartile distances outside their sensor's exact quartiles.

    The quartiles come from counts per level, summed in rising order, so a
    sensor's readings are never sorted in one place.
    """
    present = readings.where("vc IS NOT NULL").withColumn("key", F.struct("id"))
    counts = checkpointed(present.dropDuplicates(["seq"]).groupBy("key", "vc").agg(F.count("*").alias("n")))
    up_to = running_aggregates(counts, ["key"], ["vc"], [RunningSum("n_up_to", F.col("n"))], keep=["key", "vc"])
    ranked = up_to.join(counts.groupBy("key").agg(F.sum("n").alias("total")), "key")
    level = F.col("vc").cast("bigint")
    quartiles = ranked.groupBy("key").agg(
        F.min(F.when(F.col("n_up_to") * 4 >= F.col("total"), level)).alias("q1"),
        F.min(F.when(F.col("n_up_to") * 4 >= F.col("total") * 3, level)).alias("q3"))
    reach = (F.col("q3") - F.col("q1")) * spread
    bounds = quartiles.select("key", (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    outside = present.join(bounds, "key").where("vc < low OR vc > high")
    return outside.dropDuplicates(["seq"]).select("seq", "id", "ts", "vc", "low", "high")
