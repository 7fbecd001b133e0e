"""Score documents for quality from word vectors and a small neural network.

Word vectors come from random indexing: every word slot has a fixed sparse
vector of -1, 0 and 1, and its context vector is the sum of those of the words
around it, over the whole corpus.  The sums are whole numbers, so they don't
depend on the order in which Spark adds them.  Words are hashed to
``SLOTS`` slots, which bounds the table of vectors whatever the vocabulary.
Words keep their case, a run of symbols is a word too, and a word said twice in a row
is followed by a ditto mark instead of itself; so shouting, stray symbols and
stuttering have contexts of their own.

A document is the mean vector of its words.  A network with one hidden layer
learns labels from these; one temperature, fitted on labelled rows that the
network has not seen, makes its outputs usable as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text_arrays import NOT_ALPHANUMERIC, WHITE_SPACE, chunks, free_name, text_buffer, with_text_result, word_spans

SLOTS = 1 << 15
DIMENSIONS = 32
REACH = 2
HIDDEN = 16
TRAINING_ROWS = 20_000
REJECT_BELOW = 0.3
_BLOCK_WORDS = 1 << 16
_DITTO = 0  # the slot of a repeated word


def _codes() -> tuple[np.ndarray, np.ndarray]:
    """A random code per byte, upper and lower case apart: one table for words, one for runs of symbols."""
    codes = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
    between, white = np.zeros(256, bool), np.zeros(256, bool)
    between[np.frombuffer(NOT_ALPHANUMERIC, np.uint8)] = True
    between[ord("A"):ord("Z") + 1] = False
    white[np.frombuffer(WHITE_SPACE, np.uint8)] = True
    return np.where(between, 0, codes).astype(np.uint64), np.where(between & ~white, codes, 0).astype(np.uint64)


_WORDS, _SYMBOLS = _codes()


def index_vectors() -> np.ndarray:
    """The fixed random vector of each slot: a third of its entries is -1 or 1."""
    return np.random.default_rng(5).choice(np.array([-1, 0, 0, 0, 0, 1], np.float32), (SLOTS, DIMENSIONS))


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every word and run of symbols in reading order, and where each text's begin."""
    data, offsets = text_buffer(texts)
    words, symbols = word_spans(data, offsets, _WORDS), word_spans(data, offsets, _SYMBOLS)
    order = np.argsort(np.concatenate([words[1], symbols[1]]), kind="stable")
    hashes = np.concatenate([words[0], symbols[0]])[order]
    bounds = words[3] + symbols[3]
    again = np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)]
    again[bounds[:-1][bounds[:-1] < len(hashes)]] = False
    return np.where(again, _DITTO, hashes >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int32), bounds


def _context_sums(text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = index_vectors(), np.zeros((SLOTS, DIMENSIONS))
        for batch in batches:
            for part in chunks(batch, text_column):
                slots, bounds = word_slots(part.column(0))
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                for begin in range(0, len(slots), _BLOCK_WORDS):
                    low, high = max(begin - REACH, 0), min(begin + _BLOCK_WORDS + REACH, len(slots))
                    near, own = vectors[slots[low:high]], text[low:high]
                    around = np.zeros_like(near)
                    for k in range(1, REACH + 1):
                        same = (own[k:] == own[:-k])[:, None]
                        around[k:] += near[:-k] * same
                        around[:-k] += near[k:] * same
                    inner = slice(begin - low, begin - low + min(_BLOCK_WORDS, len(slots) - begin))
                    at = slots[low:high][inner]
                    order = np.argsort(at, kind="stable")
                    seen, first = np.unique(at[order], return_index=True)
                    sums[seen] += np.add.reduceat(around[inner][order], first)
        used = np.flatnonzero(sums.any(axis=1))
        columns = [pa.array(used), *(pa.array(sums[used, k].astype(np.int64)) for k in range(DIMENSIONS))]
        yield pa.RecordBatch.from_arrays(columns, names=["slot", *(f"d{k}" for k in range(DIMENSIONS))])

    return run


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """A vector of length 1 for each word slot, from every word of every document."""
    names = [f"d{k}" for k in range(DIMENSIONS)]
    sums = (docs.select(f"`{text}`").mapInArrow(_context_sums(text), ", ".join(["slot bigint", *(f"{n} bigint" for n in names)]))
            .groupBy("slot").agg(*(F.sum(n).alias(n) for n in names)))
    found = sums.toPandas().to_numpy(np.float64)  # at most SLOTS rows
    vectors = np.zeros((SLOTS, DIMENSIONS))
    if len(found):
        rows = found[:, 1:] / np.maximum(np.linalg.norm(found[:, 1:], axis=1, keepdims=True), 1)
        vectors[found[:, 0].astype(np.int64)] = rows - rows.mean(axis=0)
    return vectors.astype(np.float32)


def document_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text, all 0 without words."""
    slots, bounds = word_slots(texts)
    result = np.zeros((len(texts), DIMENSIONS), np.float32)
    for i in np.flatnonzero(np.diff(bounds)):
        total = np.zeros(DIMENSIONS)
        for begin in range(bounds[i], bounds[i + 1], _BLOCK_WORDS):
            total += vectors[slots[begin:min(begin + _BLOCK_WORDS, bounds[i + 1])]].sum(axis=0)
        result[i] = total / (bounds[i + 1] - bounds[i])
    return result


@dataclass
class Network:
    """Two layers over standardised inputs; ``predict`` gives calibrated probabilities."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        inputs = np.clip((inputs - self.centre) / self.spread, -8, 8)
        layer = np.tanh(inputs @ self.hidden[:-1] + self.hidden[-1])
        return layer @ self.output[:-1] + self.output[-1]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -30, 30)))


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def train_network(inputs: np.ndarray, labels: np.ndarray, steps: int = 400) -> Network:
    """Fit by Adam on four rows of five, and the temperature on the fifth.

    Without both labels present, every score is the share of label 1 among the
    rows, counted with one more row of each label.
    """
    width = inputs.shape[1]
    rng = np.random.default_rng(11)
    net = Network(np.zeros(width), np.ones(width), rng.normal(0, width ** -0.5, (width + 1, HIDDEN)), np.zeros(HIDDEN + 1))
    prior = (labels.sum() + 1) / (len(labels) + 2)
    net.output[-1] = np.log(prior / (1 - prior))
    if len(np.unique(labels)) < 2:
        return net
    held = np.arange(len(labels)) % 5 == 4
    x, y = inputs[~held].astype(np.float64), labels[~held]
    net.centre, net.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = np.clip((x - net.centre) / net.spread, -8, 8)
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = [net.hidden, net.output]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        layer = np.hstack([np.tanh(x @ net.hidden), np.ones((len(x), 1))])
        error = (1 / (1 + np.exp(-np.clip(layer @ net.output, -30, 30))) - y) / len(y)
        back = np.outer(error, net.output[:-1]) * (1 - layer[:, :-1] ** 2)
        for k, slope in enumerate((x.T @ back + 1e-4 * net.hidden, layer.T @ error + 1e-4 * net.output)):
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.999 * squares[k] + 0.001 * slope ** 2
            weights[k] -= 0.02 * (means[k] / (1 - 0.9 ** step)) / (np.sqrt(squares[k] / (1 - 0.999 ** step)) + 1e-8)
    if held.any():
        logits = net.logits(inputs[held])
        net.temperature = float(min(np.geomspace(0.5, 8, 60), key=lambda t: _loss(logits / t, labels[held])))
    return net


def bucket(id: Column, count: int) -> Column:
    """A stable fold from 0 to ``count`` - 1 for an id, by the CRC-32 of its text."""
    return F.crc32(id.cast("string").cast("binary")) % count


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    corpus: DataFrame | None = None,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    keep: list[str] | None = None,
    name: str = "quality_score",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Columns ``keep`` of every document and the probability ``name`` that its label is 1.

    Word vectors come from ``docs``.  The network learns from at most
    ``training_rows`` labelled rows, spread evenly by a hash of the id, whose
    fold of five (``bucket``) is not 0; their texts are taken from ``corpus``
    (``docs`` if not given).  Null and empty texts count as texts without words.
    Rows with a null label or id teach nothing.
    """
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    vectors = word_vectors(docs, text)
    taught = (
        labels.select(F.col(id).alias("taught_id"), F.col(label).cast("int").alias("taught_label"))
        .where("taught_id IS NOT NULL AND taught_label IN (0, 1)").where(bucket(F.col("taught_id"), 5) != 0)
        .orderBy(F.xxhash64("taught_id"), "taught_id").limit(training_rows))
    source = (docs if corpus is None else corpus).select(F.col(id).alias("taught_id"), F.col(text).alias("text"))
    rows = source.join(F.broadcast(taught), "taught_id")  # at most training_rows rows
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def describe(texts: pa.Array) -> dict[str, pa.Array]:
        found = document_vectors(texts, shared.value)
        offsets = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
        return {"v": pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.reshape(-1)))}

    sample = with_text_result(rows, "text", describe, "v array<float>", "found", ["taught_id", "taught_label"]).select(
        "taught_id", "taught_label", "found.v").toPandas().sort_values(["taught_id", "taught_label"])
    inputs = np.stack(sample["v"].to_list()) if len(sample) else np.zeros((0, DIMENSIONS))
    network = train_network(inputs, sample["taught_label"].to_numpy(np.float64))

    def score(texts: pa.Array) -> dict[str, pa.Array]:
        return {"p": pa.array(network.predict(document_vectors(texts, shared.value)))}

    found = free_name(docs, "found")
    return with_text_result(docs, text, score, "p double", found, keep).select(
        *[f"`{c}`" for c in keep], F.col(f"{found}.p").alias(name))


def keep_good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents whose quality score is at least ``REJECT_BELOW``."""
    name = free_name(docs, "quality_score")
    return score_quality(docs, labels, keep=docs.columns, name=name, **options).where(F.col(name) >= REJECT_BELOW).drop(name)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """The quality score of every document of the corpus."""
    scored = score_quality(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"),
        keep=["doc_id"], name="score")
    return scored.select(
        "doc_id", (bucket(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))
