"""Find near-duplicate documents: sketches, banding and exact verification.

A document is the set of its distinct five-word shingles.  Documents are
linked when the Jaccard similarity of their sets reaches a threshold, and one
document of every linked group stays.

1. Equal sets are folded into one class, so a text copied a billion times costs
   one comparison less than a text copied twice.
2. Every class gets a similarity sketch: hashed shingles are thrown into bins
   round after round until each bin holds one, which fills all coordinates for
   sets of any size while the number of equal coordinates stays concentrated
   around the similarity.
3. Coordinates are grouped into bands; classes sharing a band meet in a bucket.
   With 25 bands of 4 coordinates, a pair at similarity 0.8 misses every
   bucket with a probability of 2 in a million, at 0.85 of 1 in 10**8.
4. Buckets never emit all their pairs.  The member that meets the most others
   leads its bucket and is compared with each other member on the full sets.
   The leader then leaves the bucket, because all its pairs are decided, and
   buckets whose members are connected by now are dropped.  ``LED_TURNS`` such turns
   settle small buckets and groups of copies of one original, whatever their size.
5. What is left are families of texts that are alike but not all linked.  They
   are compared in blocks of bounded size, each pair of blocks in a task of its
   own, so every link is found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text_arrays import SPACED_WORDS, chunks, free_name, mix, with_text_result, word_hashes
from keyflow.session import checkpointed

SHINGLE_WORDS = 5
BANDS = 25
BAND_SIZE = 4
BINS = BANDS * BAND_SIZE
LED_TURNS = 1
BLOCK_TEXTS = 512
PARTITION_ROWS = 200_000
_HASH_BITS = np.uint64(52)
_HASH_MASK = np.uint64((1 << 52) - 1)
_STEP = np.uint64(0xA24BAED4963EE407)


def shingle_sets(texts: pa.Array) -> np.ndarray:
    """The distinct shingles of up to 4,096 texts, sorted; the upper 12 bits number the text.

    A text with fewer words than a shingle has one shingle, its whole sequence.
    """
    words, bounds = word_hashes(texts, SPACED_WORDS)
    sizes = np.diff(bounds)
    values = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k in range(SHINGLE_WORDS if len(values) else 0):
        values = values * _STEP + words[k:len(words) - SHINGLE_WORDS + 1 + k]
    text = np.repeat(np.arange(len(sizes), dtype=np.uint64), np.maximum(sizes - SHINGLE_WORDS + 1, 0))
    starts = bounds[text.astype(np.int64)] + np.arange(len(text)) - np.searchsorted(text, text)
    values = values[starts]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        more = sizes[short] > k
        whole[more] = whole[more] * _STEP + words[bounds[short[more]] + k] + np.uint64(1)
    values = np.concatenate([values, whole])
    text = np.concatenate([text, short.astype(np.uint64)])
    return np.unique((text << _HASH_BITS) | (mix(values) >> np.uint64(12)))


def sketches(sets: np.ndarray, count: int) -> np.ndarray:
    """``BINS`` coordinates for each of ``count`` texts; texts without shingles keep the filler value."""
    filler = np.uint64(0xFFFFFFFFFFFFFFFF)
    bins = np.full(count * BINS, filler)
    text, shingle = (sets >> _HASH_BITS).astype(np.int64), sets & _HASH_MASK
    for turn in range(2 * BINS):
        if not len(text):
            break
        drawn = mix(shingle + np.uint64((turn + 1) * int(_STEP) % 2**64))
        # Random bins first; after BINS turns, turn i fills bin i - BINS for certain.
        where = (drawn % np.uint64(BINS)).astype(np.int64) if turn < BINS else turn - BINS
        np.minimum.at(bins, text * BINS + where, (np.uint64(turn) << np.uint64(56)) | (mix(drawn) >> np.uint64(8)))
        open_texts = (bins.reshape(count, BINS) == filler).any(axis=1)
        again = open_texts[text]
        text, shingle = text[again], shingle[again]
    return bins.reshape(count, BINS)


def describe(texts: pa.Array) -> dict[str, pa.Array]:
    """Set size, a 128-bit name of the set, and the band keys of each text."""
    sets, count = shingle_sets(texts), len(texts)
    sizes = _per_text(sets, count)
    names = []
    for salt in (1, 2):
        total = np.zeros(len(sets) + 1, np.uint64)
        np.cumsum(mix((sets & _HASH_MASK) + np.uint64(salt * int(_STEP) % 2**64)), out=total[1:])
        ends = np.cumsum(sizes)
        names.append((total[ends] - total[ends - sizes]).view(np.int64))
    grouped = sketches(sets, count).reshape(count, BANDS, BAND_SIZE)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (count, 1))
    for k in range(BAND_SIZE):
        keys = mix(keys * _STEP + grouped[:, :, k])
    offsets = np.arange(0, count * BANDS + 1, BANDS, dtype=np.int32)
    return {
        "n": pa.array(sizes, pa.int64()),
        "name_a": pa.array(names[0]),
        "name_b": pa.array(names[1]),
        "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64))),
    }


def _per_text(sets: np.ndarray, count: int) -> np.ndarray:
    return np.bincount((sets >> _HASH_BITS).astype(np.int64), minlength=count)


def _linked(percent: int):
    """Keep the rows (a, b, text_a, text_b) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text_a"):
                a, b = shingle_sets(part.column(2)), shingle_sets(part.column(3))
                both = np.sort(np.concatenate([a, b]))
                common = both[1:][both[1:] == both[:-1]]
                shared = _per_text(common, part.num_rows)
                union = _per_text(a, part.num_rows) + _per_text(b, part.num_rows) - shared
                yield part.select([0, 1]).filter(pa.array((100 * shared >= percent * union) & (shared > 0)))

    return run


def _links_of_block(percent: int):
    """Links (a, b) that connect what is similar among the texts (id, text) of one group."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, texts = table.column("id").to_numpy(), table.column("text").combine_chunks()
        sets = [shingle_sets(texts.slice(i, 1)) for i in range(len(ids))]  # each as text 0
        sizes = np.array([len(x) for x in sets])
        _, column, owners = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(ids)), sizes)
        several = owners[column] > 1
        column, row = (np.cumsum(owners > 1) - 1)[column[several]], row[several]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        shared = np.zeros((len(ids), len(ids)), np.float32)
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            part = slice(*np.searchsorted(column, [begin, begin + 4096]))
            has = np.zeros((len(ids), 4096), np.float32)
            has[row[part], column[part] - begin] = 1
            shared += has @ has.T
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        label = np.arange(len(ids))
        for i in range(len(ids)):
            near = np.unique(label[linked[i]])
            label[np.isin(label, near)] = near.min(initial=label[i])
        other = label != np.arange(len(ids))
        return pa.table({"a": ids[label[other]], "b": ids[other]})

    return run


def links_within_families(live: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links among the texts that still share a bucket, from comparing blocks of each family.

    A family is what shared buckets connect.  It is dealt out in blocks, and each
    pair of blocks is one group, so no task ever holds a whole large family.
    """
    family = connected(live.where("rep <> lead.rep").select(F.col("lead.rep").alias("a"), F.col("rep").alias("b")).distinct())
    blocks = family.groupBy("label").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = (family.join(blocks, "label")
             .select("label", F.col("node").alias("id"), own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .join(texts, "id")
             .select("label", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "text"))
    rep = texts.schema["id"].dataType.simpleString()
    return dealt.groupBy("label", "low", "high").applyInArrow(_links_of_block(percent), f"a {rep}, b {rep}")


def compact(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` saved, in as few partitions as its rows fill, and how many, so that later steps don't write thousands of tiny files."""
    saved = checkpointed(df)
    width = saved.count() // PARTITION_ROWS + 1
    return saved.coalesce(width), width


def thinned(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same nodes, with about one for each node.

    A node linked with several others keeps the link to the smallest, and the
    others are linked with that one.
    """
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    others = links.join(least, "b").where("a <> least").select(F.col("least").alias("a"), F.col("a").alias("b")).distinct()
    return least.select(F.col("least").alias("a"), "b").unionByName(others)


def connected(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of the links (a, b), as (node, label)."""
    links = thinned(links)
    edges, width = compact(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other"))).distinct())
    labels = edges.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("label"))
    labels = checkpointed(labels.coalesce(width)).coalesce(width)
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("label").alias("near")))
        step = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        step = step.join(jump, "label").select("node", "old", F.least("label", "further").alias("label"))
        step = checkpointed(step.coalesce(width)).coalesce(width)
        labels = step.select("node", "label")
        if step.where("label < old").isEmpty():
            return labels


def near_duplicate_groups(
    docs: DataFrame, *, id: str = "doc_id", text: str = "text", percent: int = 80, keep: Iterable[str] = ()
) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept``, beside its id and the columns ``keep``.

    ``component_id`` is the smallest id reachable over links with a similarity
    of ``percent`` hundredths or more, and ``kept`` marks the document that has
    it.  Null, empty and blank texts have no shingles and are linked with
    nothing.  Ids should be unique; rows that repeat an id and its text are
    reported once each with the same group.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), *keep)
    described = checkpointed(with_text_result(
        docs, "text", describe, "n bigint, name_a bigint, name_b bigint, bands array<bigint>", "set", ["id", *keep]
    ).select("id", *keep, "set.*"))
    name = ["name_a", "name_b", "n"]
    filled = described.where("n > 0 AND id IS NOT NULL")
    classes = checkpointed(filled.groupBy(*name).agg(F.min("id").alias("rep"), F.first("bands").alias("bands")))

    members = classes.select("rep", "n", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("m")).where("m > 1")
    live = checkpointed(members.join(crowded, "bucket"))
    met = live.groupBy("rep").agg(F.sum("m").alias("met"))
    texts = checkpointed(docs.select("id", "text").join(met.select(F.col("rep").alias("id")), "id").dropDuplicates(["id"]))
    live = live.drop("m").join(met, "rep").withColumn("label", F.col("rep"))

    links = labels = None
    for turn in range(LED_TURNS + 1):
        # A bucket is decided once its members are connected.
        open_buckets = (
            live.groupBy("bucket")
            .agg(F.min("label").alias("low"), F.max("label").alias("high"),
                 F.max(F.struct("met", (-F.col("rep")).alias("order"), "rep", "n", "label")).alias("lead"))
            .where("low < high").select("bucket", "lead"))
        live = live.join(open_buckets, "bucket")
        if turn < LED_TURNS:
            live = live.where("rep <> lead.rep")
        live, _ = compact(live)
        if live.isEmpty():
            break
        if turn < LED_TURNS:
            pairs = (
                live.where("label <> lead.label")
                .where(100 * F.least("n", "lead.n") >= percent * F.greatest("n", "lead.n"))
                .select(F.col("lead.rep").alias("a"), F.col("rep").alias("b")).distinct())
            found = (
                pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .select("a", "b", "text_a", "text_b").mapInArrow(_linked(percent), pairs.schema))
        else:
            found = links_within_families(live, texts, percent)
        found, _ = compact(found)
        live = live.drop("lead")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            labels = connected(links)
            live = (live.drop("label").join(labels.withColumnRenamed("node", "rep"), "rep", "left")
                    .withColumn("label", F.coalesce("label", "rep")))

    grouped = classes.select(*name, "rep")
    if labels is not None:
        grouped = grouped.join(labels.withColumnRenamed("node", "rep"), "rep", "left")
        grouped = grouped.select(*name, F.coalesce("label", "rep").alias("rep"))
    return (
        described.drop("bands").join(grouped, name, "left")
        .select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("rep", "id").alias("component_id"), *keep)
        .withColumn("kept", F.col(id).eqNullSafe(F.col("component_id"))))


def keep_one_of_each_group(docs: DataFrame, *, id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """The documents without those that nearly repeat another; the one with the smallest id of each group stays.

    Rows are told apart by a number of their own, so ids may be missing or shared:
    a repeated row is one more copy, and texts that share an id are judged each.
    """
    row = free_name(docs, "row")
    docs = checkpointed(docs.withColumn(row, F.monotonically_increasing_id()))
    numbered = docs.select(F.col(row).alias("row"), F.col(text).alias("text"), F.col(id).alias("own"))
    found = checkpointed(near_duplicate_groups(numbered, id="row", percent=percent, keep=["own"]))
    # Groups go by their smallest row number; where another row has the smallest id, the two change places.
    swapped = (
        found.groupBy("component_id").agg(F.min(F.struct(F.col("own").isNull().alias("none"), "own", "row")).alias("first"))
        .where("first.row <> component_id").select("first.row", "component_id"))
    dropped = (
        found.where("NOT kept").select("row").join(swapped.select("row"), "row", "left_anti")
        .unionByName(swapped.select(F.col("component_id").alias("row"))))
    return docs.join(dropped.withColumnRenamed("row", row), row, "left_anti").drop(row)


def near_duplicates(spark, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that every document of the corpus belongs to."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), percent=85)
