"""Pack documents into training sequences of a fixed number of tokens, with next to no padding.

Every document becomes token ids and an end id.  Whole windows are cut from its
front; what is left, its tail, shares a sequence with other tails.

Which tails go together is a question about their lengths alone, and a window has
few different ones.  So one small table holds how many tails have each length.
Combinations of two or three lengths that fill a window exactly are enumerated,
and non-negative least squares finds how often each should be used to use up the
table.  The numbers are rounded, more full windows are taken greedily from what
remains, and the rest is laid end to end and cut where a window ends, so that only
the very last sequence can need padding.

The plan then says where the k-th tail of each length goes.  Tails are numbered in
the tasks that make them, and counts per task turn these into numbers over all
tasks, so no length, however common, has to pass through one task.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.text_arrays import SLICE_BYTES, byte_codes, chunks, joined_ranges, range_hashes, text_buffer
from keyflow.session import run_dir

WINDOW = 1024
SOLVER_STEPS = 400
# How byte-level vocabularies of this kind split a text before any tokens are merged.
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES, _STOPS = np.isin(np.arange(256), list(b" \n")), np.isin(np.arange(256), list(b",.;:!?"))
_BYTES = byte_codes(b"")
_BYTES[ord("A"):ord("Z") + 1] ^= np.uint64(0x5DEECE66D)  # capitals differ from small letters here


def word_borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a text can be cut without changing its tokens, for byte-level vocabularies.

    They are its start, white space that follows a visible character, and
    punctuation that follows a letter.
    """
    border = np.zeros(len(data), bool)
    visible = (data > 0x20) & (data < 0x7F)
    visible[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)  # Latin letters with accents
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    border[1:] = _SPACES[data[1:]] & visible[:-1] | _STOPS[data[1:]] & letter[:-1]
    starts = offsets[:-1]
    border[starts[starts < offsets[1:]]] = True
    return np.flatnonzero(border)


def read_vocabulary(file: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 and id on each line) with their ids."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}


class WordTokens:
    """Token ids of distinct words, each tokenized once; forgets them all when there are too many."""

    def __init__(self, vocabulary: dict[bytes, int], end_id: int, most: int = 250_000):
        # Without special tokens, the name of a control token in a text is plain text.
        self.encoding = tiktoken.Encoding("words", pat_str=TOKEN_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.end_id, self.most = end_id, most
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def look_up(self, hashes: np.ndarray, word: Callable[[int], bytes]) -> np.ndarray:
        """Place of each word in ``sizes``, the numbers of ids, which stand one after the other in ``ids``."""
        if len(self.places) > self.most:
            self.forget()
        keys, sizes, ids = hashes.tolist(), array("q"), array("i")
        for i, key in enumerate(keys):
            if key not in self.places:
                self.places[key] = len(self.places)
                found = self.encoding.encode_ordinary(word(i).decode("utf-8", "replace"))
                sizes.append(len(found))
                ids.extend(found)
        self.sizes, self.ids = np.append(self.sizes, np.array(sizes, np.int64)), np.append(self.ids, np.array(ids, np.int32))
        return np.fromiter(map(self.places.__getitem__, keys), np.int64, len(keys))


def token_ids(known: WordTokens, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by the end id, and where each text's ids begin.

    Works through about ``SLICE_BYTES`` of text at a time, also inside a very long text.
    """
    data, offsets = text_buffer(texts)
    starts = word_borders(data, offsets)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    tokens, found, at = np.zeros(len(starts) + 1, np.int64), [np.zeros(0, np.int32)], 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, side="right")))
        begin, first_byte, last_byte = starts[at], starts[at:to], ends[at:to]
        word, distinct = pd.factorize(range_hashes(_BYTES[data[begin:last_byte[-1]]], first_byte - begin, last_byte - begin))
        first = np.zeros(len(distinct), np.int64)
        first[word[::-1]] = np.arange(len(word))[::-1]
        place = known.look_up(distinct, lambda i: data[first_byte[first[i]]:last_byte[first[i]]].tobytes())[word]
        tokens[at + 1:to + 1] = known.sizes[place]
        found.append(known.ids[joined_ranges((np.cumsum(known.sizes) - known.sizes)[place], known.sizes[place])])
        at = to
    bounds = np.cumsum(tokens)[np.searchsorted(starts, offsets)]
    return np.insert(np.concatenate(found), bounds[1:], known.end_id), bounds + np.arange(len(bounds))


def _cut_into_windows(vocabulary: dict[bytes, int], end_id: int, window: int):
    """Documents (id, text) as pieces of at most ``window`` ids, numbered in their task among those of the same size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordTokens(vocabulary, end_id)
        task, seen = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for batch in batches:
            for part in chunks(batch, "text", 2 * SLICE_BYTES):
                ids, bounds = token_ids(known, part.column(1))
                lengths = np.diff(bounds)
                pieces = -(-lengths // window)
                doc = np.repeat(np.arange(len(lengths)), pieces)
                start = joined_ranges(np.zeros(len(pieces), np.int64), pieces) * window
                size = np.minimum(window, lengths[doc] - start)
                order = np.argsort(size, kind="stable")
                counts = np.bincount(size, minlength=window + 1)
                place = np.empty(len(size), np.int64)
                place[order] = joined_ranges(seen, counts)
                seen += counts
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), pa.array(start), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(ids)),
                     pa.array(lengths[doc]), pa.array(np.full(len(doc), task)), pa.array(size), pa.array(place)],
                    names=["id", "start", "ids", "doc_tokens", "task", "size", "place"])

    return run


def combinations(window: int) -> np.ndarray:
    """All pairs and triples of lengths that add up to ``window``, one a row; a pair has a 0."""
    first, second = np.triu_indices(window)  # first <= second
    third = window - first - second
    return np.stack([first, second, third], axis=1)[(third >= second) & (second > 0)]


def least_squares_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = SOLVER_STEPS) -> np.ndarray:
    """How often (x >= 0) to use each pattern so that the lengths used come as near to ``counts`` as possible.

    Minimises ``|A x - counts|`` by projected gradient steps with momentum; column
    p of A counts the lengths of pattern p.
    """
    size = len(counts)

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(lengths, x, size) for lengths in patterns.T)
        total[0] = 0
        return total

    most = used(np.ones(len(patterns))).max() * patterns.shape[1]  # bounds the square of A's norm
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        miss = counts - used(ahead)
        miss[0] = 0
        better = np.maximum(0, ahead + miss[patterns].sum(axis=1) / most)
        quicker = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        x, ahead, pace = better, better + (pace - 1) / quicker * (better - x), quicker
    return x


@dataclass
class Plan:
    """Where the k-th tail of each length goes: runs of full windows first, then the common rest."""

    window: int
    runs: np.ndarray  # rows (length, first number, first sequence, offset), by length and number
    planned: np.ndarray  # per length, how many tails the runs hold
    rest_start: np.ndarray  # per length, where its other tails start when the rest is laid end to end
    rest_sequence: int

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of tails; one of the rest may run over the end of its sequence into the next."""
        rest = self.rest_start[length] + (number - self.planned[length]) * length
        sequence, offset = self.rest_sequence + rest // self.window, rest % self.window
        whole = number < self.planned[length]
        if whole.any():
            far = int(self.planned.max()) + 1
            run = self.runs[np.searchsorted(self.runs[:, 0] * far + self.runs[:, 1], length[whole] * far + number[whole], side="right") - 1]
            sequence[whole], offset[whole] = run[:, 2] + number[whole] - run[:, 1], run[:, 3]
        return sequence, offset


def plan_windows(counts: np.ndarray, window: int = WINDOW) -> Plan:
    """Fill windows from tails, ``counts[n]`` of length n (below ``window``)."""
    patterns = combinations(window)
    wanted = least_squares_repeats(patterns, counts.astype(float))
    left, planned, runs, sequence = counts.astype(np.int64).copy(), np.zeros(window, np.int64), [], 0
    repeats = np.floor(wanted).astype(np.int64)
    # The rounded numbers first, then whatever else still fills a window, the most wanted first.
    for order, most in ((np.flatnonzero(repeats), repeats), (np.argsort(repeats - wanted, kind="stable"), None)):
        for p, lengths in zip(order.tolist(), patterns[order].tolist(), strict=True):
            lengths = [n for n in lengths if n]
            times = min(int(left[n]) // lengths.count(n) for n in lengths)
            times = times if most is None else min(times, int(most[p]))
            if times:
                offset = 0
                for n in lengths:
                    runs.append((n, planned[n], sequence, offset))
                    planned[n] += times
                    left[n] -= times
                    offset += n
                sequence += times
    used = left * np.arange(window)
    runs = np.array(runs, np.int64).reshape(-1, 4)
    return Plan(window, runs[np.lexsort((runs[:, 1], runs[:, 0]))], planned, np.cumsum(used) - used, sequence)


def _place_tails(plan: Plan):
    """Tails (id, start, ids, doc_tokens, size, number) as pieces with their sequence and offset; few are cut in two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = batch.column("size").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = plan.places(size, number)
            row = np.arange(len(size))
            over = np.maximum(0, offset + size - plan.window)
            cut = over > 0
            ids = batch.column("ids").combine_chunks() if isinstance(batch.column("ids"), pa.ChunkedArray) else batch.column("ids")
            row = np.append(row, row[cut])
            order = np.argsort(row, kind="stable")
            row = row[order]
            skipped = np.append(np.zeros(len(size), np.int64), (size - over)[cut])[order]
            length = np.append(size - over, over[cut])[order]
            ends = np.append(0, np.cumsum(length))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(batch.column("start").to_numpy()[row] + skipped),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.flatten()), batch.column("doc_tokens").take(pa.array(row)),
                 pa.array(np.append(sequence, sequence[cut] + 1)[order]), pa.array(np.where(skipped > 0, 0, offset[row]))],
                names=["id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, rank_file: str, *, id: str = "doc_id", text: str = "text", window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Pieces of documents and their places in sequences of ``window`` tokens.

    Returns one row per piece: the id, ``start`` (ids of its document before it),
    ``ids`` (its token ids), ``doc_tokens`` (ids of the whole document with the
    end id), ``sequence_id`` and ``offset`` (its place there).  All sequences but
    the last are full.  Ids of sequences are not consecutive.

    A null text is empty and gives just the end id.  Repeated rows, null and
    repeated ids are packed like any others.  No documents give no pieces.
    ``rank_file`` holds a byte-level vocabulary; it is read here, not where the tasks run.
    """
    spark = docs.sparkSession
    kind = docs.schema[id].dataType.simpleString()
    columns = f"id {kind}, start bigint, ids array<int>, doc_tokens bigint"
    path = f"{run_dir(spark, 'packing')}/pieces"
    (docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
     .mapInArrow(_cut_into_windows(read_vocabulary(rank_file), end_id, window), f"{columns}, task bigint, size bigint, place bigint")
     .write.parquet(path))
    pieces = spark.read.parquet(path)
    tails = pieces.where(F.col("size") < window)
    per_task = tails.groupBy("task", "size").agg(F.count("*").alias("n"))
    counts = np.zeros(window, np.int64)
    for row in per_task.groupBy("size").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["size"]] = row["n"]
    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("task", "size", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    placed = (tails.join(first, ["task", "size"])
              .select("id", "start", "ids", "doc_tokens", "size", (F.col("first") + F.col("place")).alias("number"))
              .mapInArrow(_place_tails(plan_windows(counts, window)), f"{columns}, sequence_id bigint, offset bigint"))
    # Whole windows have odd numbers, made of task and place; shared ones get even numbers.
    full = pieces.where(F.col("size") == window).select(
        "id", "start", "ids", "doc_tokens", (F.shiftleft("task", 34) + F.col("place") * 2 + 1).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    shared = placed.withColumn("sequence_id", F.col("sequence_id") * 2)
    return full.unionByName(shared).withColumnRenamed("id", id)


def _checksums() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, bounds = ids.flatten().to_numpy(), np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
            data = memoryview(np.ascontiguousarray(values, "<u4").tobytes())
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            others = [c for c in batch.schema.names if c != "ids"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())], names=[*others, "length", "ids_crc32"])

    return run


def packed_documents(spark: SparkSession, sf_dir: str, rank_file: str | None = None) -> DataFrame:
    """Where every token of the corpus stands in training sequences of 1,024 tokens, with a checksum of each piece."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), rank_file)
    kind = packed.schema["doc_id"].dataType.simpleString()
    return packed.mapInArrow(
        _checksums(), f"doc_id {kind}, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, length bigint, ids_crc32 bigint"
    ).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
