"""Score texts with a byte model: context-tree weighting over binary decisions.

A byte is eight binary decisions, and every decision is predicted after the last
0, 1, ... ``DEPTH`` bytes.  Each such context holds a Krichevsky-Trofimov estimate
from the training texts.  A context's estimate is mixed with those of its longer
contexts by how well each describes the training texts, which weighs all depths
without choosing one.  The result is the code length of a text, reported as its
log10 probability.  A context that training never saw takes the estimate of the
longest one it did see.

Texts are lower-cased (A-Z) and end with a zero byte.  The probability of a byte
depends only on the ``DEPTH`` + 1 bytes it ends, so the model is a table of such
byte runs, computed once for each run that any text holds.

Texts are scored in blocks of some megabytes.  A block asks for the counts of its
words, for the plain word score, and gets just those.  The table of byte runs grows
far more slowly than the corpus: with up to ``SHARED_RUNS`` entries every task gets
all of it, and beyond that a block asks for its runs as it does for its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text_arrays import SLICE_BYTES, SPACED_WORDS, chunks, text_buffer, word_hashes
from keyflow.session import run_dir

DEPTH = 5
BLOCK_BYTES = 16 << 20
SHARED_RUNS = 8_000_000
HELD_KEYS = 2_000_000
RUN_GROUPS = 512
END_OF_TEXT = -1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def byte_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every byte and the end of each text, the run that it ends, and the number of the text.

    A run is a whole number: the bytes before, the latest in the highest place,
    then the byte itself.  Before a text stand zero bytes.  Comes in slices of
    ``SLICE_BYTES``, also within a long text, because runs take many times the
    memory of the text.
    """
    data, offsets = text_buffer(texts)
    count = len(texts)
    # Zero bytes after each text end it and keep the next one's contexts apart.
    ends = offsets[1:] + DEPTH * np.arange(1, count + 1)
    inside = np.ones(len(data) + DEPTH * (count + 1), bool)
    inside[:DEPTH] = False
    inside[(ends[:, None] + np.arange(DEPTH)).ravel()] = False
    padded = np.zeros(len(inside), np.uint8)
    padded[inside] = _LOWER[data]
    inside[ends] = True
    for begin in range(DEPTH, len(padded), SLICE_BYTES):
        part = padded[begin - DEPTH:begin + SLICE_BYTES].astype(np.int64)
        runs = part[DEPTH:].copy()
        for k in range(1, DEPTH + 1):
            runs |= part[DEPTH - k:len(part) - k] << (8 * (DEPTH + 1 - k))
        at = np.flatnonzero(inside[begin:begin + SLICE_BYTES])
        border = np.searchsorted(at + begin, ends, side="right")
        yield runs[at], np.repeat(np.arange(count), np.diff(border, prepend=0))


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys below -1 for the words of the texts, and where each text's words begin."""
    hashes, bounds = word_hashes(texts, SPACED_WORDS)
    return -2 - (hashes >> np.uint64(2)).astype(np.int64), bounds


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts (keys, counts) and their summed counts."""
    place, distinct = pd.factorize(np.concatenate([keys for keys, _ in parts]))
    return distinct, np.bincount(place, np.concatenate([counts for _, counts in parts]), len(distinct)).astype(np.int64)


def _keys_of_blocks(*kinds: str):
    """Keys (block, key) of (block, learn, text) and ``n``, their places in training texts.

    Of "words" and "runs" per block, and "all runs" under block -1.  A task holds
    about ``HELD_KEYS`` keys at most; a key may come several times.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        held = 0

        def add(block: int, keys: np.ndarray, counts: np.ndarray) -> int:
            parts = gathered.setdefault(block, [])
            parts.append(_summed([(keys, counts)]))
            before = sum(len(k) for k, _ in parts[:-1])
            if len(parts) >= 8:
                parts[:] = [_summed(parts)]
            return sum(len(k) for k, _ in parts) - before

        def flushed() -> Iterator[pa.RecordBatch]:
            for block in list(gathered):
                keys, counts = _summed(gathered.pop(block))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), block)), pa.array(keys), pa.array(counts)], names=["block", "key", "n"])

        for batch in batches:
            for part in chunks(batch, "text", 4 * SLICE_BYTES):
                blocks, learn = part.column(0).to_numpy(), part.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
                for kind in kinds:
                    if kind == "words":
                        keys, bounds = word_keys(part.column(2))
                        slices = [(keys, np.repeat(np.arange(len(blocks)), np.diff(bounds))), (np.full(len(blocks), END_OF_TEXT), np.arange(len(blocks)))]
                    else:
                        slices = byte_runs(part.column(2))
                    for keys, text in slices:
                        block = blocks[text] if kind != "all runs" else np.full(len(text), -1)
                        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)] if len(block) else []
                        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                            held += add(int(block[low]), keys[low:high], learn[text[low:high]])
                if held > HELD_KEYS:
                    yield from flushed()
                    held = 0
        yield from flushed()

    return run


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0 by Stirling's series."""
    shift = np.ones_like(x)
    for k in range(6):
        shift = shift * (x + k)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - np.log(shift)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a Krichevsky-Trofimov estimator gives to all decisions of a context."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


class ContextTree:
    """All contexts of two to ``DEPTH`` bytes among some runs, one node per context and decision.

    The runs must hold all that share their latest two bytes.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        symbol = runs & 255
        steps = np.arange(8)
        self.bit = (symbol[:, None] >> (7 - steps)) & 1
        self.latest = runs >> (8 * DEPTH)
        self.decision = (1 << steps) | (symbol[:, None] >> (8 - steps))
        self.levels = []
        for depth in range(2, DEPTH + 1):
            nodes, place = np.unique(((runs >> (8 * (DEPTH + 1 - depth))) << 8)[:, None] | self.decision, return_inverse=True)
            place = place.reshape(self.bit.shape)
            totals = [np.bincount(place.ravel(), (counts[:, None] * (self.bit == b)).ravel(), len(nodes)) for b in (0, 1)]
            self.levels.append([nodes, place, totals, None, None])
        deeper = None
        for level in reversed(self.levels):
            nodes, _, totals, _, _ = level
            own = _estimate(*totals)
            weighted = own
            if deeper is not None:
                parent = np.searchsorted(nodes, ((deeper[0] >> 16) << 8) | (deeper[0] & 255))
                weighted = np.logaddexp(own, np.bincount(parent, deeper[3], len(nodes))) + np.log(0.5)
            level[3], level[4] = weighted, np.exp(own + np.log(0.5) - weighted) if deeper is not None else np.ones(len(nodes))
            deeper = level

    def probabilities(self, root: tuple[np.ndarray, np.ndarray], latest: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Log10 probability of the last byte of each run after the bytes before it.

        ``root`` and ``latest`` hold the totals of zeros and ones and the weight of
        stopping for the contexts of no byte and of one byte (256 times the byte plus decision).
        """
        levels = [(self.decision, *root), ((self.latest << 8)[:, None] | self.decision, *latest),
                  *((place, totals, stop) for _, place, totals, _, stop in self.levels)]
        mixed, seen = None, None
        for place, totals, stop in reversed(levels):
            zeros, ones = totals[0][place], totals[1][place]
            own = (np.where(self.bit, ones, zeros) + 0.5) / (zeros + ones + 1)
            mixed = own if mixed is None else np.where(seen, stop[place] * own + (1 - stop[place]) * mixed, own)
            seen = zeros + ones > 0
        return np.log10(mixed).sum(axis=1)


def _short_context_parts(table: pa.Table) -> pa.Table:
    """What contexts of two bytes add to those of their latest byte, for each decision."""
    runs, counts = table.column("key").to_numpy(), table.column("n").to_numpy()
    nodes, _, totals, weighted, _ = ContextTree(runs, counts).levels[0]
    place, node = pd.factorize((nodes >> 16) << 8 | (nodes & 255))
    return pa.table({"node": node, **{name: np.bincount(place, x, len(node)) for name, x in (("zeros", totals[0]), ("ones", totals[1]), ("weighted", weighted))}})


def run_probabilities(runs: DataFrame) -> DataFrame:
    """Log10 probability (key, value) of the last byte of every run (key, n)."""
    # Runs with the same latest two bytes meet in one group; a single byte such as the space would hold a seventh of all.
    groups = runs.groupBy(F.pmod(F.xxhash64(F.shiftright("key", 8 * (DEPTH - 1))), F.lit(RUN_GROUPS)))
    parts = (groups.applyInArrow(_short_context_parts, "node bigint, zeros double, ones double, weighted double")
             .groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("weighted")).toPandas().to_numpy(float))  # at most 65,536 rows
    nodes = parts[:, 0].astype(np.int64)
    latest, latest_stop = np.zeros((2, 1 << 16)), np.ones(1 << 16)
    latest[:, nodes] = parts[:, 1:3].T
    own = _estimate(parts[:, 1], parts[:, 2])
    weighted = np.logaddexp(own, parts[:, 3]) + np.log(0.5)
    latest_stop[nodes] = np.exp(own + np.log(0.5) - weighted)
    root = latest.reshape(2, 256, 256).sum(axis=1)
    own = _estimate(*root)
    root_stop = np.where(root.sum(axis=0) > 0, np.exp(own - np.logaddexp(own, np.bincount(nodes & 255, weighted, 256))), 1)

    def predict(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        return pa.table({"key": keys, "value": ContextTree(keys, table.column("n").to_numpy()).probabilities((root, root_stop), (latest, latest_stop))})

    return groups.applyInArrow(predict, "key bigint, value double")


def _score_block(train_tokens: int, distinct: int, shared):
    def run(docs: pa.Table, entries: pa.Table) -> pa.Table:
        # Two tasks may have asked for the same entry of a block.
        held, first = np.unique(entries.column("key").to_numpy(), return_index=True)
        values = entries.column("value").to_numpy()[first]

        def look_up(wanted: np.ndarray) -> np.ndarray:
            if shared is not None and len(wanted) and wanted[0] >= 0:
                return shared.value[1][np.searchsorted(shared.value[0], wanted)]
            return values[np.searchsorted(held, wanted)]

        end = look_up(np.array([END_OF_TEXT]))[0]
        smoothed = np.log10(train_tokens + distinct + 1)
        results = []
        for batch in docs.combine_chunks().to_batches():
            for part in chunks(batch, "text", 4 * SLICE_BYTES):
                texts = part.column(part.schema.get_field_index("text"))
                score = np.zeros(len(texts))
                for keys, text in byte_runs(texts):
                    place, found = pd.factorize(keys)
                    score += np.bincount(text, look_up(found)[place], len(texts))
                keys, bounds = word_keys(texts)
                place, found = pd.factorize(keys)
                value = look_up(found)
                base, known = (np.append(0.0, np.cumsum(x[place])) for x in (np.log10(value + 1), (value > 0).astype(float)))
                tokens = np.diff(bounds) + 1
                results.append(pa.table({
                    "id": part.column(part.schema.get_field_index("id")),
                    "n_tokens": tokens, "n_known": np.diff(known[bounds]).round().astype(np.int64) + int(end > 0),
                    "base_score": np.diff(base[bounds]) + np.log10(end + 1) - tokens * smoothed, "score": score,
                    "n_bytes": np.diff(text_buffer(texts)[1])}))
        return pa.concat_tables(results)

    return run


def score_texts(docs: DataFrame, learn_from: Column, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every text by a model of the texts where ``learn_from`` is true.

    Returns the id, ``n_tokens`` (words and the end of the text), ``n_known``
    (those that training texts have), ``train_tokens``, ``base_score`` (log10
    probability of the tokens by add-one counts), ``score`` (log10 probability of
    the text by the context tree) and ``bits_per_byte`` (its code length).

    Null texts are empty; an empty text is just its end.  Repeated rows are each
    scored.  Without training texts every byte costs eight bits.
    """
    docs = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    per_block = max(1, rows * BLOCK_BYTES // max(size or 0, 1))
    # Neighbouring ids share a block: they are mostly stored together, so a task asks for few blocks.
    near = F.floor(F.expr("try_cast(id AS bigint)") / min(per_block, 1 << 16))
    docs = docs.withColumn("block", F.coalesce(near, F.pmod(F.xxhash64("id", "text"), F.lit(rows // per_block + 1))))
    parts, asked_schema = docs.select("block", "learn", "text"), "block bigint, key bigint, n bigint"
    folder = run_dir(docs.sparkSession, "text-scores")
    parts.mapInArrow(_keys_of_blocks("words", "all runs"), asked_schema).write.parquet(f"{folder}/asked")
    asked = docs.sparkSession.read.parquet(f"{folder}/asked")
    asked.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = docs.sparkSession.read.parquet(f"{folder}/counts")
    train_tokens, distinct = counts.where("key < 0 AND n > 0").agg(F.sum("n"), F.count("*")).first()
    train_tokens = train_tokens or 0
    runs = run_probabilities(counts.where("key >= 0"))
    asked = asked.where("key < 0").select("block", "key")
    values = counts.where("key < 0").select("key", F.col("n").cast("double").alias("value"))
    shared = None
    if counts.where("key >= 0").count() <= SHARED_RUNS:
        table = runs.orderBy("key").toArrow()
        shared = docs.sparkSession.sparkContext.broadcast((table.column("key").to_numpy(), table.column("value").to_numpy()))
    else:
        asked = asked.unionByName(parts.mapInArrow(_keys_of_blocks("runs"), asked_schema).select("block", "key"))
        values = values.unionByName(runs)
    entries = asked.join(values, "key").select("block", "key", "value")
    kind = docs.schema["id"].dataType.simpleString()
    scored = docs.select("block", "id", "text").groupBy("block").cogroup(entries.groupBy("block")).applyInArrow(
        _score_block(train_tokens, distinct, shared),
        f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double, n_bytes bigint")
    return scored.select(
        F.col("id").alias(id), "n_tokens", "n_known", F.lit(train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
        (-F.col("score") * float(np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def text_probabilities(spark, sf_dir: str) -> DataFrame:
    """Log10 probabilities of all texts of the corpus; one fold of seven is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
