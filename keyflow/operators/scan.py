"""Running (prefix) aggregates per key, safe for hot keys.

A running aggregate emits one row per input row: the aggregate over the key's
rows up to and including that row, in a given order.  The direct plan,
``Window.partitionBy(key).orderBy(order)``, sends every row of a key to one
task, so one sensor holding a third of the data would hold a third of the job.

Here the order range is cut at its quantiles into chunks of about equal row
counts.  Rows are shuffled once by ``(key, chunk)``; each chunk computes its running values locally, a small
table of per-chunk partial aggregates gives each chunk the aggregate of all
earlier chunks of its key (an exclusive prefix), and a join on ``(key, chunk)``
adds that carry to every row.  The big side keeps its partitioning through the
window and the join.  Partials that copies of a row cannot change (extremes,
first and last values, winners) come from a map-side aggregate of the scan,
so only per-chunk summaries are shuffled for them; sums and counts over
deduplicated rows are taken after the same exchange as the window, which
adaptive execution may compute a second time rather than reuse.

Keys are compared through a struct, so a null key is one key of its own.
Aggregates must be associative: sums, counts, extremes, first and last
values, and arg-max/arg-min winners.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import int_conf

ROWS_PER_CHUNK_CONF = "keyflow.scan.rowsPerChunk"
DEFAULT_ROWS_PER_CHUNK = 2_000_000
QUANTILES = 1000

_KEY = "_scan_key"
_CHUNK = "_scan_chunk"
_VALUE = "_scan_value"


@dataclass
class RunningAgg:
    """One running aggregate; subclasses say how to run, summarise and carry it."""

    name: str

    def running(self, w: Window) -> dict[str, Column]:
        raise NotImplementedError

    def partial(self) -> dict[str, Column]:
        raise NotImplementedError

    def carry(self, wp: Window) -> dict[str, Column]:
        raise NotImplementedError

    def combine(self, cur: str, car: str) -> Column:
        """Final value from running columns named with prefix ``cur`` and carry ``car``."""
        raise NotImplementedError


def _c(prefix: str, name: str, part: str = "") -> Column:
    return F.col(f"{prefix}{name}{part}")


@dataclass
class RunningSum(RunningAgg):
    """Sum of non-null values so far, as bigint; null while all are null."""

    value: Column = field(default=None)

    def running(self, w):
        return {self.name: F.sum(self.value.cast("bigint")).over(w)}

    def partial(self):
        return {self.name: F.sum(self.value.cast("bigint"))}

    def carry(self, wp):
        return {self.name: F.sum(self.name).over(wp)}

    def combine(self, cur, car):
        a, b = _c(cur, self.name), _c(car, self.name)
        return F.when(b.isNull(), a).when(a.isNull(), b).otherwise(a + b)


@dataclass
class RunningCount(RunningAgg):
    """Number of rows so far."""

    def running(self, w):
        return {self.name: F.count(F.lit(1)).over(w)}

    def partial(self):
        return {self.name: F.count(F.lit(1))}

    def carry(self, wp):
        return {self.name: F.sum(self.name).over(wp)}

    def combine(self, cur, car):
        return F.coalesce(_c(car, self.name), F.lit(0)).cast("bigint") + _c(cur, self.name)


@dataclass
class RunningExtreme(RunningAgg):
    """Greatest (``largest=True``) or smallest non-null value so far."""

    value: Column = field(default=None)
    largest: bool = True

    def _agg(self, c):
        return F.max(c) if self.largest else F.min(c)

    def running(self, w):
        return {self.name: self._agg(self.value).over(w)}

    def partial(self):
        return {self.name: self._agg(self.value)}

    def carry(self, wp):
        return {self.name: self._agg(F.col(self.name)).over(wp)}

    def combine(self, cur, car):
        a, b = _c(cur, self.name), _c(car, self.name)
        return F.greatest(a, b) if self.largest else F.least(a, b)


@dataclass
class RunningFirst(RunningAgg):
    """Value of the key's first row in order (the row itself, even if the value is null)."""

    value: Column = field(default=None)
    order: list = field(default_factory=list)

    def running(self, w):
        return {self.name: F.first(F.struct(self.value.alias("v"))).over(w)}

    def partial(self):
        return {self.name: F.min_by(F.struct(self.value.alias("v")), F.struct(*self.order))}

    def carry(self, wp):
        return {self.name: F.first(F.col(self.name)).over(wp)}

    def combine(self, cur, car):
        return F.coalesce(_c(car, self.name), _c(cur, self.name)).getField("v")


@dataclass
class RunningLast(RunningAgg):
    """Value of the key's latest row in order so far (the row itself, even if the value is null).

    With an exclusive scan (``inclusive=False``) this is the previous row's value.
    """

    value: Column = field(default=None)
    order: list = field(default_factory=list)

    def running(self, w):
        return {self.name: F.last(F.struct(self.value.alias("v"))).over(w)}

    def partial(self):
        return {self.name: F.max_by(F.struct(self.value.alias("v")), F.struct(*self.order))}

    def carry(self, wp):
        return {self.name: F.last(F.col(self.name)).over(wp)}

    def combine(self, cur, car):
        return F.coalesce(_c(cur, self.name), _c(car, self.name)).getField("v")


@dataclass
class RunningWinner(RunningAgg):
    """The row (``payload`` struct) with the greatest or smallest ``value`` so far.

    Ties go to the earliest row by ``tiebreak`` (a unique, increasing column).
    Rows whose value is null never win; the result is null until one has a value.
    """

    value: Column = field(default=None)
    tiebreak: Column = field(default=None)
    payload: Column = field(default=None)
    largest: bool = True

    def _key(self) -> Column:
        tb = -self.tiebreak if self.largest else self.tiebreak
        return F.when(self.value.isNotNull(), F.struct(self.value.alias("v"), tb.alias("t")))

    def _pick(self, payload, key):
        return F.max_by(payload, key) if self.largest else F.min_by(payload, key)

    def _best(self, key):
        return F.max(key) if self.largest else F.min(key)

    def running(self, w):
        key = self._key()
        return {
            f"{self.name}_p": self._pick(self.payload, key).over(w),
            f"{self.name}_k": self._best(key).over(w),
        }

    def partial(self):
        key = self._key()
        return {f"{self.name}_p": self._pick(self.payload, key), f"{self.name}_k": self._best(key)}

    def carry(self, wp):
        p, k = F.col(f"{self.name}_p"), F.col(f"{self.name}_k")
        return {f"{self.name}_p": self._pick(p, k).over(wp), f"{self.name}_k": self._best(k).over(wp)}

    def combine(self, cur, car):
        ck, ak = _c(car, self.name, "_k"), _c(cur, self.name, "_k")
        better = ck > ak if self.largest else ck < ak
        take_carry = ck.isNotNull() & (ak.isNull() | better)
        return F.when(take_carry, _c(car, self.name, "_p")).otherwise(_c(cur, self.name, "_p"))


def _order_cols(order: list[str]) -> list[Column]:
    return [F.col(o) for o in order]


def order_cuts(df: DataFrame, order0: str, rows_per_chunk: int) -> list[float]:
    """Values of ``order0`` that cut the rows into chunks of about ``rows_per_chunk`` rows, two at least.

    The cuts are quantiles, so gaps and outlying values don't matter; only rows
    that share one value always stay together.  One aggregate over a single
    column finds up to ``QUANTILES`` chunks; more take a second one that cuts each
    of those again.
    """
    n, cuts = df.agg(F.count(F.lit(1)), _quantiles(order0, QUANTILES)).first()
    chunks = max(2, math.ceil(n / rows_per_chunk))
    if cuts and chunks <= QUANTILES // 4:
        cuts = [cuts[i * QUANTILES // chunks - 1] for i in range(1, chunks)]
    elif cuts and chunks > QUANTILES:
        finer = _quantiles(order0, math.ceil(chunks / QUANTILES))
        coarse = with_chunk(df.select(order0), order0, sorted({float(c) for c in cuts}))
        cuts += [row[0] for row in coarse.groupBy(_CHUNK).agg(finer.alias("cuts")).select(F.explode("cuts")).collect()]
    return sorted({float(c) for c in cuts or [0]})


def _quantiles(order0: str, parts: int) -> Column:
    return F.percentile_approx(order0, [i / parts for i in range(1, parts)] or [0.5], 10 * max(parts, 100))


def with_chunk(df: DataFrame, order0: str, cuts: list[float]) -> DataFrame:
    """``df`` with the number of each row's chunk, which rises with ``order0``; nulls come first."""
    value = F.coalesce(F.col(order0).cast("double"), F.lit(float("-inf")))
    edges = [float("-inf"), *cuts, float("inf")]
    chunked = Bucketizer(splits=edges, inputCol=_VALUE, outputCol=_CHUNK).transform(df.withColumn(_VALUE, value))
    # Whole numbers keep the partitioning: Spark rewrites fractions before it groups by them.
    return chunked.withColumn(_CHUNK, F.col(_CHUNK).cast("int")).drop(_VALUE)


def running_aggregates(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: list[RunningAgg],
    keep: list[str] | None = None,
    dedup: bool = False,
    rows_per_chunk: int | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per key, in ``order``, to every row of ``df``.

    ``order`` must be unique within a key; its first column must be an integer
    that splits the order into ranges (an arrival sequence, a line number).
    ``dedup=True`` first drops exact copies of rows.  ``inclusive=False`` makes
    each row see only the rows before it (an exclusive prefix).  Result columns are
    ``keep`` (default: all input columns) plus one column per aggregate.
    """
    keep = list(df.columns) if keep is None else keep
    if rows_per_chunk is None:
        rows_per_chunk = int_conf(df.sparkSession, ROWS_PER_CHUNK_CONF, DEFAULT_ROWS_PER_CHUNK)
    tagged, parts = with_chunk(df, order[0], order_cuts(df, order[0], rows_per_chunk)), [_CHUNK]
    if keys:
        tagged = tagged.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))
        parts = [_KEY, _CHUNK]
    rows = tagged.repartition(*parts)
    if dedup:
        rows = rows.dropDuplicates([*parts, *df.columns])
    w = (
        Window.partitionBy(*parts)
        .orderBy(*_order_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    cur, car = "_cur_", "_car_"
    running_cols = {}
    for agg in aggs:
        for name, expr in agg.running(w).items():
            running_cols[cur + name] = expr
    windowed = rows.select(*keep, *parts, *[e.alias(n) for n, e in running_cols.items()])

    partial_cols = {}
    for agg in aggs:
        partial_cols.update(agg.partial())
    # Copies of a row change sums and counts only; other partials are taken straight
    # from the scan, aggregated map-side, so only per-chunk summaries are shuffled.
    needs_distinct = dedup and any(isinstance(a, (RunningSum, RunningCount)) for a in aggs)
    source = rows if needs_distinct else tagged
    partials = source.groupBy(*parts).agg(*[e.alias(n) for n, e in partial_cols.items()])
    wp = (Window.partitionBy(_KEY) if keys else Window).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = {}
    for agg in aggs:
        carry_cols.update(agg.carry(wp))
    carried = partials.select(*parts, *[e.alias(car + n) for n, e in carry_cols.items()])
    joined = windowed.join(carried, parts, "left")
    return joined.select(*keep, *[agg.combine(cur, car).alias(agg.name) for agg in aggs])
