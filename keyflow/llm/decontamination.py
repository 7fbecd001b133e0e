"""Find and remove documents that repeat benchmark text word for word.

Documents are taken in shards of some megabytes.  Each shard gets a suffix
array over its words, and every suffix of the benchmark is looked up in it by
binary search, which gives all places where the benchmark's next words stand
in the shard.  Suffixes holding a word that no benchmark item has cannot match
and are left out of the array, so it stays far smaller than the shard.

The benchmark is held in memory by the tasks.  It is cut into blocks of at
most ``BLOCK_CHARS`` characters; a larger benchmark takes one pass over the
documents for each block, and every pass adds to what the ones before found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text_arrays import PLAIN_WORDS, free_name, with_text_result, word_hashes
from keyflow.session import checkpointed

WINDOW = 13
BLOCK_CHARS = 64_000_000
_FIELDS = ("n_words bigint, n_hit bigint, longest bigint, longest_at bigint, "
           "items array<string>, spans array<bigint>")


class BenchmarkSuffixes:
    """The windows of benchmark items, grouped by length, sorted for lookups.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window, an item without words has none.
    """

    def __init__(self, ids: list[str], texts: list[str | None], window: int = WINDOW):
        self.ids = np.array(ids, dtype=object)
        hashes, bounds = word_hashes(pa.array(texts, pa.string()), PLAIN_WORDS)
        sizes = np.diff(bounds)
        self.groups = []
        for length in np.unique(np.minimum(sizes[sizes > 0], window)):
            items = np.flatnonzero(np.minimum(sizes, window) == length)
            count = sizes[items] - length + 1
            owner = np.repeat(items, count)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            keys = suffix_keys(hashes, bounds[owner] + offset, int(length))
            order = np.argsort(keys, kind="stable")
            keys, first = np.unique(keys[order], return_index=True)
            known = np.zeros(1 << 20, bool)
            for i in items:
                known[hashes[bounds[i]:bounds[i + 1]] >> np.uint64(44)] = True
            self.groups.append((int(length), keys, np.append(first, len(owner)), owner[order], known))


def suffix_keys(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The next ``length`` words from each start as byte strings that sort like the words."""
    words = hashes[starts[:, None] + np.arange(length)].astype(">u8")
    return np.ascontiguousarray(words).view(f"S{8 * length}").reshape(-1)


def overlaps(texts: pa.Array, suffixes: BenchmarkSuffixes, earlier: list | None = None) -> dict[str, pa.Array]:
    """Hit words, longest hit run and matched items of each text of one shard."""
    hashes, bounds = word_hashes(texts, PLAIN_WORDS)
    total, size = len(hashes), len(texts)
    steps = np.zeros(total + 1, np.int64)
    found: list[np.ndarray] = []
    for length, windows, first, owner, known in suffixes.groups:
        if total < length:
            continue
        run = np.zeros(total + 1, np.int64)
        np.cumsum(known[hashes >> np.uint64(44)], out=run[1:])
        starts = np.flatnonzero(run[length:] - run[:-length] == length)
        doc = np.searchsorted(bounds, starts, side="right") - 1
        inside = starts + length <= bounds[doc + 1]
        starts, doc = starts[inside], doc[inside]
        if not len(starts):
            continue
        keys = suffix_keys(hashes, starts, length)
        order = np.argsort(keys)
        keys = keys[order]
        low, high = np.searchsorted(keys, windows, "left"), np.searchsorted(keys, windows, "right")
        places = high - low
        window = np.repeat(np.arange(len(windows)), places)
        at = order[np.arange(len(window)) - np.repeat(np.cumsum(places) - places, places) + np.repeat(low, places)]
        np.add.at(steps, starts[at], 1)
        np.add.at(steps, starts[at] + length, -1)
        pair = np.unique(doc[at] * len(windows) + window)
        pair_doc, window = pair // len(windows), pair % len(windows)
        owners = first[window + 1] - first[window]
        item = owner[np.arange(owners.sum()) - np.repeat(np.cumsum(owners) - owners, owners) + np.repeat(first[window], owners)]
        found.append(np.repeat(pair_doc, owners) * len(suffixes.ids) + item)
    hit = np.cumsum(steps[:-1]) > 0
    matched = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    matched_doc = matched // max(len(suffixes.ids), 1)
    items: list[list[str]] = [[] for _ in range(size)]
    for d, i in zip(matched_doc.tolist(), (matched % max(len(suffixes.ids), 1)).tolist(), strict=True):
        items[d].append(suffixes.ids[i])
    spans: list[list[int]] = [[] for _ in range(size)]
    touched = set(matched_doc.tolist())
    if earlier is not None:
        for d, before in enumerate(earlier):
            if before and before["spans"]:
                touched.add(d)
                items[d] += before["items"]
                for a, b in zip(before["spans"][::2], before["spans"][1::2], strict=True):
                    hit[bounds[d] + a:bounds[d] + b] = True
    n_hit, longest, longest_at = np.zeros(size, np.int64), np.zeros(size, np.int64), [None] * size
    for d in touched:
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[bounds[d]:bounds[d + 1]], [0]))))
        spans[d] = edges.tolist()
        lengths = edges[1::2] - edges[::2]
        n_hit[d], longest[d] = lengths.sum(), lengths.max()
        longest_at[d] = int(edges[::2][lengths.argmax()])
    return {
        "n_words": pa.array(np.diff(bounds), pa.int64()),
        "n_hit": pa.array(n_hit),
        "longest": pa.array(longest),
        "longest_at": pa.array(longest_at, pa.int64()),
        "items": pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
        "spans": pa.array(spans, pa.list_(pa.int64())),
    }


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    keep: list[str] | None = None,
    name: str = "overlap",
) -> DataFrame:
    """Columns ``keep`` of every document and what it shares with the benchmark.

    The struct column ``name`` holds ``n_words``; ``n_hit``, the words that lie
    in any occurrence of a benchmark window; ``longest`` and ``longest_at``,
    the longest run of such words and its first word (from 0, null without
    one); ``items``, the ids of items with occurring windows as sorted strings;
    and ``spans``, the hit runs as start, end, start, end, ...

    A null or empty text has no words.  Repeated rows are each reported.
    Without benchmark items, or if none has a word, nothing is hit.
    """
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    state, result = docs, None
    for number in range(blocks):
        part = items.where(block == number).collect()
        shared = docs.sparkSession.sparkContext.broadcast(
            BenchmarkSuffixes([r["id"] for r in part], [r["text"] for r in part], window))
        last = number == blocks - 1
        columns = keep if last else [*keep, *([] if text in keep else [text])]
        state = _one_pass(state, text, shared, columns, name, result)
        result = name
        if not last:
            state = checkpointed(state)
    return state


def _one_pass(docs: DataFrame, text: str, shared, keep: list[str], name: str, earlier: str | None) -> DataFrame:
    if earlier is None:
        return with_text_result(docs, text, lambda t: overlaps(t, shared.value), _FIELDS, name, keep)
    # The text and what earlier blocks found travel together as one struct.
    both = free_name(docs, "both")
    inner = docs.select(*[f"`{c}`" for c in keep], F.col(f"`{text}`").alias(both), F.col(earlier).alias(f"{both}_found"))
    schema = docs.select(*[f"`{c}`" for c in keep], earlier).withColumnRenamed(earlier, name).schema

    def run(batches):
        from keyflow.llm.text_arrays import chunks

        for batch in batches:
            for part in chunks(batch, both):
                at = part.schema.get_field_index(both)
                found = overlaps(part.column(at), shared.value, part.column(at + 1).to_pylist())
                struct = pa.StructArray.from_arrays(list(found.values()), names=list(found))
                yield pa.RecordBatch.from_arrays([*part.columns[:at], struct], names=[*keep, name])

    return inner.mapInArrow(run, schema)


def is_contaminated(n_hit, n_words):
    """True if at least one word in twenty is hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents of which fewer than one word in twenty repeats benchmark text.

    Rows and columns of the others stay as they are, null and empty texts too.
    """
    name = free_name(docs, "overlap")
    found = find_overlaps(docs, benchmark, keep=docs.columns, name=name, **options)
    return found.where(~is_contaminated(F.col(f"{name}.n_hit"), F.col(f"{name}.n_words"))).drop(name)


def benchmark_overlap(spark, sf_dir: str) -> DataFrame:
    """Every document of the corpus with the benchmark items it repeats."""
    found = find_overlaps(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
        keep=["doc_id"],
    )
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit",
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("overlap.n_hit"), F.col("overlap.n_words")).alias("contaminated"),
        "overlap.longest", "overlap.longest_at",
    )
