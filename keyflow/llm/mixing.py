"""Mix sources to target weights by entropy balancing.

Each source gets a number of words to deliver.  Among all ways to repeat or
leave out documents that deliver it, the one closest to taking every document
once (in relative entropy) gives document ``d`` the rate
``min(max_repeat, exp(tilt * words(d) / mean words))`` with one tilt per source.
The tilt solves a convex dual problem with one constraint per source, found by
Newton steps.  Documents of equal source and length share a rate, so a step
aggregates a table of (source, length, documents), not the documents.

Rates become whole copies by adding them up over the documents in order of
length and taking a copy at every whole number, so what a source delivers is off
by about one document for each ``PART_ROWS`` documents at most.

Everything here is built from DataFrame functions.  Sums of fractions are kept as
decimals, which makes reruns agree to the last copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.text_arrays import free_name
from keyflow.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
PART_ROWS = 10_000
NEWTON_STEPS = 60
TOLERANCE = 1e-6
BROADCAST_SOURCES = 10_000
_ONE = 1_000_000_000  # rates are added up as whole billionths


def _source_key(source: Column) -> Column:
    """A text that orders like the source by code point, with null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def source_targets(sources: DataFrame, weights: Sequence[float] | Mapping, share: float, max_repeat: float) -> DataFrame:
    """``sources`` (key, words, ...) with the ``target`` words of each.

    The targets share ``share`` times all words by weight.  A target stops at
    ``max_repeat`` times its source's words, and the others share what is left
    by weight, until none is above its limit.
    """
    if isinstance(weights, Mapping):
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("key") == _source_key(F.lit(source)), F.lit(float(value))).otherwise(weight)
    else:
        turn = (F.row_number().over(Window.orderBy("key")) - 1) % len(weights)
        weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int"))
    everything = Window.partitionBy()
    # Sources reach their limits in the order of limit per weight.
    before = Window.orderBy("full_at", "key").rowsBetween(Window.unboundedPreceding, -1)
    spare = share * F.sum("words").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", F.when(F.col("weight") > 0, max_repeat * F.col("words")).otherwise(F.lit(0.0)))
        .withColumn("full_at", F.when(F.col("weight") > 0, F.col("limit") / F.col("weight")).otherwise(F.lit(0.0)))
        .withColumn("level", F.when(open_weight > 0, spare / open_weight))
        .withColumn("level", F.min_by("level", F.when((F.col("weight") > 0) & (F.col("level") <= F.col("full_at")), F.col("full_at"))).over(everything))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .drop("weight", "limit", "full_at", "level"))


def solve_tilts(lengths: DataFrame, sources: DataFrame, max_repeat: float) -> DataFrame:
    """``sources`` with the ``tilt`` that makes each deliver its target; null where a source is taken whole.

    A step that leaves the interval known to hold the solution is replaced by
    the middle of that interval, so the search can't diverge.
    """
    ratio, unit = F.col("target") / F.col("words"), F.col("mean_words") / F.col("least_words")
    state = checkpointed(
        sources.withColumn("done", ~((F.col("words") > 0) & (F.col("target") < max_repeat * F.col("words")) & (F.col("target") > 0)))
        .withColumn("low", F.when(~F.col("done"), F.least(F.log(ratio), F.lit(0.0)) * unit))
        .withColumn("high", F.when(~F.col("done"), F.when(ratio > 1, F.log(F.lit(float(max_repeat)))).otherwise(F.lit(0.0)) * unit))
        .withColumn("tilt", F.when(~F.col("done"), F.lit(0.0))))
    power = F.col("tilt") * F.col("length") / F.col("mean_words")
    rate = F.least(F.lit(float(max_repeat)), F.exp(power))
    taken = F.col("documents") * F.col("length") * rate
    slope = F.when(F.exp(power) < max_repeat, taken * F.col("length") / F.col("mean_words")).otherwise(0.0)
    for _ in range(NEWTON_STEPS):
        sums = (lengths.join(state.where("NOT done").select("key", "tilt", "mean_words"), "key")
                .groupBy("key").agg(F.sum(taken.cast("decimal(38,6)")).cast("double").alias("taken"),
                                    F.sum(slope.cast("decimal(38,6)")).cast("double").alias("slope")))
        over = F.col("taken") - F.col("target")
        newton = F.col("tilt") - over / F.when(F.col("slope") > 0, F.col("slope"))
        state = checkpointed(
            state.join(sums, "key", "left")
            .withColumn("low", F.when(over < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(over > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("done", F.col("done") | (F.abs(over) <= TOLERANCE * F.col("target")))
            .withColumn("tilt", F.when(F.col("done"), F.col("tilt"))
                        .when((newton > F.col("low")) & (newton < F.col("high")), newton)
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .drop("taken", "slope"))
        if state.where("NOT done").isEmpty():
            break
    return state.drop("done", "low", "high")


def mix_sources(
    docs: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] | Mapping = (5, 2, 1),
    share: float = 1.5,
    max_repeat: int = 2,
    keep: list[str] | None = None,
    name: str = "mix",
) -> DataFrame:
    """Columns ``keep`` of every document and how often the mix takes it.

    The struct column ``name`` holds ``size`` (words of the document),
    ``source_size``, ``target`` (words that its source should deliver),
    ``copies`` (0 to ``max_repeat``) and ``taken`` (words taken, repeats counted).

    ``weights`` maps sources to weights (0 for those not named), or is a list
    dealt out to the sources in order of their code points, null last, again and
    again.  Null and empty texts have size 0.  Repeated rows are mixed one by one.
    """
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    measured = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{id}`").alias("id"), _source_key(F.col(f"`{source}`")).alias("key"),
        F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("bigint").alias("length"))
    lengths = checkpointed(measured.groupBy("key", "length").agg(F.count("*").alias("documents")))
    sources = lengths.groupBy("key").agg(
        F.sum(F.col("documents") * F.col("length")).alias("words"), F.sum("documents").alias("documents"),
        F.min(F.when(F.col("length") > 0, F.col("length"))).alias("least_words")
    ).withColumn("mean_words", F.col("words") / F.col("documents"))
    solved = solve_tilts(lengths, source_targets(sources, weights, share, max_repeat), max_repeat).withColumn(
        "parts", F.ceil(F.col("documents") / PART_ROWS)).drop("documents", "least_words")
    if solved.count() <= BROADCAST_SOURCES:
        solved = F.broadcast(solved)
    rate = (F.when(F.col("target") <= 0, F.lit(0.0)).when(F.col("tilt").isNull(), F.lit(float(max_repeat)))
            .otherwise(F.least(F.lit(float(max_repeat)), F.exp(F.col("tilt") * F.col("length") / F.col("mean_words")))))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    so_far = Window.partitionBy("key", "part").orderBy("length", "id").rowsBetween(Window.unboundedPreceding, 0)
    start = F.pmod(F.xxhash64("key", "part"), F.lit(_ONE))
    return (
        measured.join(solved, "key")
        .withColumns({"part": part, "rate": F.round(rate * _ONE).cast("bigint")})
        .withColumn("sum", F.sum("rate").over(so_far) + start)
        .withColumn("copies", F.expr(f"CAST(sum DIV {_ONE} - (sum - rate) DIV {_ONE} AS INT)"))
        .select("row.*", F.struct(
            F.col("length").alias("size"), F.col("words").alias("source_size"), "target", "copies",
            (F.col("copies") * F.col("length")).alias("taken")).alias(name)))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged."""
    name = free_name(docs, "mix")
    mixed = mix_sources(docs, keep=docs.columns, name=name, **options).where(F.col(f"{name}.copies") > 0)
    copy = free_name(docs, "copy")
    return mixed.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(f"{name}.copies")))).drop(name, copy)


def source_mix(spark, sf_dir: str) -> DataFrame:
    """How often the mix takes every document of the corpus."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep=["doc_id"]).select("doc_id", "mix.*")
