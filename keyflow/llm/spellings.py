"""Group spelling variants of words: words that differ by one letter, added, left out or replaced.

A word gets a mark at its end, and all its rotations are listed (permuterm).  Leave
out the letter that stands last in a rotation, and words that differ only in that
letter have the same rotation; so has the word in which the letter is missing.  When
all rotations are sorted, near words stand side by side in groups that hold at most
one word for each letter of the alphabet, however many words there are.  The groups
are scanned for counts and best members, so no pair of words is ever written out.

Rotations are kept as 128-bit fingerprints, which a word's letters give in one pass:
a word of a million letters costs a million small rows, not a million long ones.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.text_arrays import joined_ranges, mix, powers_of_base
from keyflow.session import checkpointed, run_dir

SHORTEST = 5
LEAST = 3
SLIP_EVERY = 97
HELD_WORDS = 400_000
ROTATED_LETTERS = 1 << 20
_WORD = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")  # A-Z, a-z and U+00C0 to U+00FF in UTF-8
_GAP = re.compile(rb"[\x00-@\[-`{-\x7f]")
_SLICE = 1 << 20
WHOLE, FIRST_OF_RUN, REPEATED = 0, 1, 2


def words_of(text: bytes) -> Iterator[Counter]:
    """Counts of the lower-cased words of a text, slice by slice, so that a long text takes little memory."""
    text, at = text.lower(), 0  # bytes: only A-Z change
    while at < len(text):
        gap = _GAP.search(text, at + _SLICE)
        end = gap.start() if gap else len(text)
        yield Counter(_WORD.findall(text, at, end))
        at = end


def _count_words(slip_every: int, shortest: int):
    """Words of (id, text) and their counts; in some documents a word has lost a letter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}

        def counted() -> pa.RecordBatch:
            words = [(word, n) for word, n in ((w.decode(), n) for w, n in counts.items()) if len(word) >= shortest]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())], names=["word", "n"])

        for batch in batches:
            for id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                before = zlib.crc32(f"{id}:".encode())
                for found in words_of(text.as_buffer().to_pybytes() if text.is_valid else b""):
                    for word, n in found.items():
                        slip = zlib.crc32(word, before)
                        if slip % slip_every == 0:
                            letters = word.decode()
                            lost = slip % len(letters)
                            word = (letters[:lost] + letters[lost + 1:]).encode()
                        counts[word] = counts.get(word, 0) + n
                    if len(counts) > HELD_WORDS:
                        yield counted()
        yield counted()

    return run


def rotations(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rotations of all words: two fingerprints, the word's number, and what was left out.

    ``WHOLE`` rotations keep every letter.  The others lack one, which is the first
    of equal letters in a row (``FIRST_OF_RUN``) or a later one (``REPEATED``).
    """
    sizes = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum(sizes) - sizes
    up, down = powers_of_base(len(letters) + 1)
    # Rotation i of a word starts with its letter i; without that letter it starts with the next one.
    turns = np.append(sizes + 1, sizes)
    word = np.repeat(np.tile(np.arange(len(words)), 2), turns)
    at = joined_ranges(np.zeros(len(turns), np.int64), turns) + starts[word]
    lacks = np.arange(len(word)) >= (sizes + 1).sum()
    begin, end = starts[word], (starts + sizes)[word]
    tail = end - at - lacks
    prints = []
    for seed in (0x51ED27, 0xA24BAED4963EE407):
        total = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(mix((letters.astype(np.uint64) + np.uint64(1)) * np.uint64(seed)) * up[:len(letters)], out=total[1:])
        after = (total[end] - total[at + lacks]) * down[at + lacks]
        front = (total[at] - total[begin]) * down[begin]
        prints.append(mix(after + up[tail] * np.uint64(seed | 1) + up[tail + 1] * front).view(np.int64))
    again = np.zeros(len(word), bool)
    inner = lacks & (at > begin)
    again[inner] = letters[at[inner]] == letters[at[inner] - 1]
    return *prints, word, np.where(lacks, np.where(again, REPEATED, FIRST_OF_RUN), WHOLE)


def _rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rotations of (place, word), some million letters at a time."""
    for batch in batches:
        words, places = batch.column(1).to_pylist(), batch.column(0).to_numpy()
        part = np.cumsum([len(w) for w in words]) // ROTATED_LETTERS
        for k in np.unique(part):
            mine = np.flatnonzero(part == k)
            one, two, word, lacks = rotations(words[mine[0]:mine[-1] + 1])
            yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), pa.array(places[mine][word]), pa.array(lacks)], names=["one", "two", "place", "lacks"])


def near_words(words: DataFrame) -> DataFrame:
    """For every word of (place, word) with near words: how many (``n_near``), and the smallest place of its groups (``best``)."""
    turned = words.select("place", "word").mapInArrow(_rotate, "one bigint, two bigint, place bigint, lacks bigint")
    group = Window.partitionBy("one", "two")
    whole, first = F.col("lacks") == WHOLE, F.col("lacks") == FIRST_OF_RUN
    # Letters left out of equal rotations were replaced.  A word without the letter pairs up
    # with the first of equal letters only, so that every near pair meets exactly once.
    replaced, shorter, longer = (F.count_if(c).over(group) for c in (~whole, whole, first))
    smallest = lambda condition: F.min(F.when(condition, F.col("place"))).over(group)
    near = F.when(whole, longer).when(first, replaced - 1 + shorter).otherwise(replaced - 1)
    best = F.when(whole, smallest(first)).when(first, F.min("place").over(group)).otherwise(smallest(~whole))
    return (turned.select("place", near.alias("near"), best.alias("best")).where(F.col("near") > 0)
            .groupBy("place").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def group_spellings(counts: DataFrame) -> DataFrame:
    """Each of the distinct words (word, n) with its usual form.

    The form is the near word with the largest n, ties to the first in code-point
    order, if it has at least twice the word's own n; else null.  ``root`` is where
    following forms ends.  Also returns ``n_near`` and the form's n (``form_n``).
    """
    spark = counts.sparkSession
    path = f"{run_dir(spark, 'spellings')}/words"
    # Places follow the order of preference: a smaller place is the better form.
    counts.select("word", "n").orderBy(F.desc("n"), "word").withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    words = spark.read.parquet(path)
    near = near_words(words).where("best IS NOT NULL")
    form = words.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    linked = words.join(near, "place", "left").join(form, "best", "left")
    usual = F.col("form_n") >= 2 * F.col("n")
    linked = checkpointed(linked.select(
        "place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *(F.when(usual & (F.col("best") != F.col("place")), F.col(c)).alias(c) for c in ("best", "form", "form_n"))))
    roots = linked.where("best IS NOT NULL").select("place", F.col("best").alias("root"))
    # n doubles with every form, which bounds the steps to a root; each turn doubles the steps taken.
    steps = math.log2(max(2, words.agg(F.max("n")).first()[0] or 0))
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("place").alias("root"), F.col("root").alias("further"))
        roots = checkpointed(roots.join(further, "root", "left").select("place", F.coalesce("further", "root").alias("root")))
    named = roots.join(words.select(F.col("place").alias("root"), F.col("word").alias("root_word")), "root").drop("root")
    return linked.join(named, "place", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame, *, id: str = "doc_id", text: str = "text", slip_every: int = SLIP_EVERY,
                       shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """Spelling variants among the words of documents with ``shortest`` letters and ``least`` places or more.

    So that there are variants to find, one (document, word) pair in ``slip_every``
    loses a letter first, chosen by a checksum of both.

    Null and empty texts have no words; repeated rows count each time; a null id
    reads "None" in the checksum.  No documents give no words.
    """
    counts = (docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text")).mapInArrow(_count_words(slip_every, shortest), "word string, n bigint")
              .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return group_spellings(counts)


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every common word of the corpus with its usual spelling."""
    return document_spellings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
