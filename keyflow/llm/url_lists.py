"""Judge crawled URLs by the lists that were in force when they were fetched.

A list is a log of dated entries: from its date on, a pattern is listed or no
longer listed.  Each entry holds until the next one for the same pattern, which
gives validity intervals.  A capture looks up every pattern that could cover its
URL and is judged by the intervals that hold its fetch time, so today's lists never
rewrite the past.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"(?i)^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)"
_PATH = r"(?i)^\s*[a-z][a-z0-9+.-]*://[^/?#]*/([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals (pattern, since, until) of the entries (pattern, listed, dated); ``until`` is null for open ones.

    Of entries for one pattern with the same date, a listing wins.  Entries with a
    null field are no entries.
    """
    following = Window.partitionBy("pattern").orderBy("dated", "listed")
    return (
        entries.select(F.regexp_replace(F.lower(F.trim("pattern")), "/+$", "").alias("pattern"), "listed", F.col("dated").cast("timestamp").alias("dated"))
        .where("pattern IS NOT NULL AND listed IS NOT NULL AND dated IS NOT NULL").distinct()
        .withColumn("until", F.lead("dated").over(following))
        .where("listed AND (until IS NULL OR until > dated)")
        .select("pattern", F.col("dated").alias("since"), "until"))


def covering_patterns(url: Column, depth: int) -> Column:
    """Every pattern that covers a URL: its host and the domains above it, each alone and with up to ``depth`` path parts."""
    labels = F.split(F.lower(F.regexp_extract(url, _HOST, 1)), r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.filter(F.split(F.lower(F.regexp_extract(url, _PATH, 1)), "/"), lambda p: p != "")
    paths = F.transform(F.sequence(F.lit(0), F.least(F.size(parts), F.lit(depth))), lambda n: F.concat_ws(
        "/", F.lit(""), F.slice(parts, 1, n)))
    return F.when(F.regexp_extract(url, _HOST, 1) != "", F.array_distinct(F.flatten(
        F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, F.when(p == "/", "").otherwise(p)))))))


def judge_urls(captures: DataFrame, entries: DataFrame, *, url: str = "url", fetched: str = "fetched_at", name: str = "listing") -> DataFrame:
    """All columns of every capture and the struct ``name``: ``listed``, and the ``pattern`` and its ``since``.

    A pattern is a host, which covers its subdomains too, or a host and the first
    parts of a path, such as ``example.com/ads``.  The longest one in force is
    reported.  A capture with a null or malformed URL or no fetch time is not listed.
    """
    intervals = validity_intervals(entries)
    depth = (intervals.agg(F.max(F.size(F.split("pattern", "/")))).first()[0] or 1) - 1
    # Each pair of URL and time is judged once, however often it was captured.
    asked = captures.select(F.col(f"`{url}`").alias("asked_url"), F.col(f"`{fetched}`").cast("timestamp").alias("asked_at")).dropna().distinct()
    found = (
        asked.withColumn("pattern", F.explode(covering_patterns(F.col("asked_url"), depth))).join(intervals, "pattern")
        .where("since <= asked_at AND (until IS NULL OR asked_at < until)")
        .groupBy("asked_url", "asked_at").agg(F.max(F.struct(F.length("pattern").alias("size"), "pattern", "since")).alias("best")))
    row = captures.select(F.struct(*[F.col(f"`{c}`") for c in captures.columns]).alias("row"))
    same = (F.col(f"row.`{url}`") == F.col("asked_url")) & (F.col(f"row.`{fetched}`").cast("timestamp") == F.col("asked_at"))
    return row.join(found, same, "left").select("row.*", F.struct(
        F.col("best").isNotNull().alias("listed"), F.col("best.pattern").alias("pattern"), F.col("best.since").alias("since")).alias(name))
