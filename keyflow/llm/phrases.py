"""Mine phrases whose words belong together, by sorting the suffixes of all texts.

Every word starts a suffix, and a phrase's count is the number of suffixes that it
begins.  Only four words of a suffix matter, so a suffix is four word codes.

First all words are counted.  Words that are too rare for any phrase end suffixes
early, which a filter of fixed size tells every task.  The suffixes are then routed
by their leading words: a key keeps the order of the first bits of their codes, and
quantiles of the keys cut it into parts of even size, so a frequent word, or pair of
words, is spread over many parts.  In each part a three-way quicksort by one word
after the other (multikey quicksort) moves pointers to suffixes.  The sizes of its
equal partitions are the counts, and partitions below the least count are given up
at once.  A phrase that may go on in a neighbouring part is always reported, and
its counts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.text_arrays import byte_codes, chunks, mix, text_buffer, word_spans
from keyflow.session import run_dir

LONGEST = 4
LEAST = 30
PART_SUFFIXES = 1_000_000
CHUNK_BYTES = 4 << 20
FILTER_WORDS = 1 << 20  # 64 bits each
RANK_PARTS = 64
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_CODES = byte_codes(b" \t" + _PIECE_ENDS)
_ENDS_PIECE = np.isin(np.arange(256), list(_PIECE_ENDS))
# Bits of each word's code in the routing key: 63 in all.
_KEY_BITS = (19, 16, 14, 14)


def coded_words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code, piece, first byte and end of every word of (lang, text), the texts' bytes, and each text's first word.

    Equal words have different codes in different languages.  Codes lie in 1 to 2**63 - 1.
    """
    data, offsets = text_buffer(part.column(1))
    hashes, starts, ends, bounds = word_spans(data, offsets, _CODES)
    own, langs = part.column(0).dictionary_encode(), []
    for lang in own.dictionary.to_pylist():
        langs.append(int(pd.util.hash_array(np.array([lang], object))[0]))
    salt = np.array(langs, np.uint64)[own.indices.to_numpy()]
    text = np.repeat(np.arange(len(salt)), np.diff(bounds))
    codes = (mix(hashes ^ mix(salt)[text]) >> np.uint64(1)).astype(np.int64) | 1
    piece = np.searchsorted(np.flatnonzero(_ENDS_PIECE[data]), starts) + text
    return codes, piece, starts, ends, data, bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of (lang, text) with their code and count."""
    for batch in batches:
        for part in chunks(batch, "text", CHUNK_BYTES):
            codes, _, starts, ends, data, bounds = coded_words(part)
            place, distinct = pd.factorize(codes)
            first = np.zeros(len(distinct), np.int64)
            first[place[::-1]] = np.arange(len(place))[::-1]
            text = np.searchsorted(bounds, first, side="right") - 1
            words = [data[a:b].tobytes().lower().decode("utf-8", "replace") for a, b in zip(starts[first], ends[first], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(text)), pa.array(distinct), pa.array(words, pa.string()), pa.array(np.bincount(place, minlength=len(distinct)))],
                names=["lang", "code", "word", "n"])


def routing_keys(words: np.ndarray) -> np.ndarray:
    """The first bits of a suffix's words, the leading word's highest."""
    key = np.zeros(words.shape[1], np.int64)
    for codes, bits in zip(words, _KEY_BITS, strict=True):
        key = key << bits | codes >> (63 - bits)
    return key


def _suffixes(part: pa.RecordBatch, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes of two to four frequent words, a column each, 0 after their end; and how often each occurs."""
    codes, piece, *_ = coded_words(part)
    bit = codes >> 1 & (FILTER_WORDS * 64 - 1)
    codes[(frequent[bit >> 6] >> (bit & 63) & 1) == 0] = 0
    words = np.zeros((LONGEST, len(codes)), np.int64)
    words[0] = codes
    for k in range(1, LONGEST):
        words[k, :-k] = np.where((piece[k:] == piece[:-k]) & (words[k - 1, :-k] != 0), codes[k:], 0)
    words = words[:, words[1] != 0]
    whole = np.zeros(words.shape[1], np.uint64)
    for row in words:
        whole = mix(whole * np.uint64(31) + row.astype(np.uint64))
    _, first, counts = np.unique(whole, return_index=True, return_counts=True)
    return words[:, first], counts


def _sampled_keys(frequent, every: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", CHUNK_BYTES):
                keys = routing_keys(_suffixes(part, frequent.value)[0])
                yield pa.RecordBatch.from_arrays([pa.array(keys[every // 2::every])], names=["key"])

    return run


def _route(frequent, cuts: np.ndarray):
    """Suffixes of (lang, text) as one row per part of the order, sorted by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", CHUNK_BYTES):
                words, counts = _suffixes(part, frequent.value)
                keys = routing_keys(words)
                order = np.argsort(keys)
                words, counts = words[:, order], counts[order]
                bounds = np.concatenate([[0], np.searchsorted(keys[order], cuts), [len(keys)]])
                filled = np.flatnonzero(np.diff(bounds))
                blobs = [words[:, bounds[i]:bounds[i + 1]].tobytes() for i in filled]
                sizes = [counts[bounds[i]:bounds[i + 1]].astype(np.int32).tobytes() for i in filled]
                yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(blobs, pa.binary()), pa.array(sizes, pa.binary())], names=["part", "words", "counts"])

    return run


def equal_partitions(words: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey three-way quicksort of the columns of ``words``: a pointer, a length and a count for each phrase.

    All partitions of a round are split at once, each around the word in its
    middle: smaller ones and greater ones are split again by the same word, equal
    ones go on with the next.  Partitions with a count below ``least`` are given up.
    """
    pointers = np.arange(words.shape[1], dtype=np.int32)
    starts, depth = np.array([0] if len(pointers) else [], np.int64), np.zeros(min(1, len(pointers)), np.int64)
    found = []
    while len(starts):
        sizes = np.diff(np.append(starts, len(pointers)))
        own = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)
        word = words[depth[own], pointers]
        pivot = word[starts + sizes // 2]
        pivots = pivot[own]
        side = own * 3 + (word >= pivots) + (word > pivots)
        del own, word, pivots
        order = np.argsort(side, kind="stable")
        pointers, side = pointers[order], side[order]
        totals = np.bincount(side, counts[pointers], 3 * len(starts)).astype(np.int64)
        equal = np.arange(len(totals)) % 3 == 1
        equal_depth = np.repeat(depth, 3) + equal
        begins = np.searchsorted(side, np.arange(len(totals)))
        kept = totals >= least
        kept[equal] &= pivot != 0  # suffixes that have ended
        phrase = kept & equal & (equal_depth >= 2)
        found.append((pointers[begins[phrase]], equal_depth[phrase], totals[phrase]))
        kept &= equal_depth < len(words)
        stays = kept[side]
        pointers, side = pointers[stays], side[stays]
        places = np.flatnonzero(kept)
        starts, depth = np.searchsorted(side, places), equal_depth[places]
        filled = np.diff(np.append(starts, len(pointers))) > 0
        starts, depth = starts[filled], depth[filled]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _count_part(cuts: np.ndarray, least: int):
    """Phrases of one part with their count, which may be partial where a cut runs through the phrase."""
    shifts = np.append(0, np.cumsum(_KEY_BITS[::-1]))[::-1][1:]

    def run(rows: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({"words": pa.array([], pa.list_(pa.int64())), "n": pa.array([], pa.int64())})
        part = rows.column("part")[0].as_py()
        words = np.concatenate([np.frombuffer(x.as_buffer(), np.int64).reshape(LONGEST, -1) for x in rows.column("words")], axis=1)
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in rows.column("counts")])
        del rows
        keys, ends = routing_keys(words), cuts[max(part - 1, 0):part + 1]
        shared = np.isin(keys >> shifts[1], ends >> shifts[1])  # two leading words in common with a cut
        results = []
        for some, lowest in ((~shared, least), (shared, 1)):
            mine = np.flatnonzero(some)
            pointer, length, total = equal_partitions(words[:, mine], counts[mine], lowest)
            pointer = mine[pointer]
            shift = shifts[length - 1]
            open_ended = (keys[pointer, None] >> shift[:, None] == ends[None] >> shift[:, None]).any(axis=1)
            results.append([x[open_ended | (total >= least)] for x in (pointer, length, total)])
        pointer, length, total = (np.concatenate(x) for x in zip(*results, strict=True))
        inside = np.arange(LONGEST) < length[:, None]
        bounds = pa.array(np.append(0, np.cumsum(length)), pa.int32())
        return pa.table({"words": pa.ListArray.from_arrays(bounds, pa.array(words[:, pointer].T[inside])), "n": pa.array(total, pa.int64())})

    return run


def _frequent_filter(words: DataFrame, least: int) -> np.ndarray:
    """Bits of the codes of frequent words; other words rarely share one.  At most ``FILTER_WORDS`` rows reach the driver."""
    bit = F.shiftright("code", 1).bitwiseAND(FILTER_WORDS * 64 - 1)
    rows = (words.where(F.col("n") >= least).select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, CAST(shiftright(code, 1) & 63 AS INT))").alias("bits"))
            .groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas())
    bits = np.zeros(FILTER_WORDS, np.int64)
    bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits


def count_phrases(texts: DataFrame, words: DataFrame, least: int = LEAST) -> DataFrame:
    """Phrases (words, n) of two to four words that occur at least ``least`` times in (lang, text).

    ``words`` (code, n) holds the count of every word.
    """
    spark = texts.sparkSession
    total = words.agg(F.sum("n")).first()[0] or 0
    frequent = spark.sparkContext.broadcast(_frequent_filter(words, least))
    parts = -(-total // PART_SUFFIXES)
    cuts = np.zeros(0, np.int64)
    if parts > 1:
        # One key in a thousand suffixes of a part, which only makes the parts even.
        sample = texts.mapInArrow(_sampled_keys(frequent, max(1, PART_SUFFIXES // 1000)), "key bigint")
        quantiles = sample.agg(F.percentile_approx("key", [i / parts for i in range(1, parts)], 10_000)).first()[0]
        cuts = np.unique(np.array(quantiles or [], np.int64))
    routed = texts.mapInArrow(_route(frequent, cuts), "part bigint, words binary, counts binary")
    found = routed.groupBy("part").applyInArrow(_count_part(cuts, least), "words array<bigint>, n bigint")
    return found.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases (words, n) with ``a``, ``l``, ``r`` and ``score`` of their weakest cut, without those that a longer one explains.

    Cut into two parts that occur l and r times, a phrase scores 2,000,000 a / (l + r):
    a million where its parts never occur without each other.
    """
    known = phrases.unionByName(words.select(F.array("code").alias("words"), "n"))
    size = F.size("words")
    cuts = (phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .select("words", "a", "cut", F.slice("words", F.lit(1), F.col("cut")).alias("left"), F.slice("words", F.col("cut") + 1, size).alias("right")))
    cuts = (cuts.join(known.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
            .join(known.select(F.col("words").alias("right"), F.col("n").alias("r")), "right"))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("words", "a").agg(weakest).select("words", "a", "weakest.l", "weakest.r", "weakest.score")
    # A phrase of 3 or 4 words holds phrases of 2 or 3 words, from each of its first places.
    inner = phrases.where(size > 2).select(
        F.col("n").alias("longer"), "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = inner.select("longer", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("at"))
    inner = inner.groupBy(F.expr("slice(words, at, length)").alias("words")).agg(F.max("longer").alias("longer"))
    return scored.join(inner, "words", "left").where(F.expr("longer IS NULL OR longer < 0.8BD * a")).drop("longer")


def mine_phrases(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then alphabet.

    Returns ``lang`` (null: "und"), ``rank`` from 1, ``phrase``, ``a`` (its count),
    ``l`` and ``r`` (counts of its two parts), ``n`` (all words of the language)
    and ``score``.

    Null and empty texts have no words, and repeated rows count each time.  Codes
    have 63 bits; two words of a language that share one would be counted as one.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    (texts.mapInArrow(_count_words, "lang string, code bigint, word string, n bigint")
     .groupBy("lang", "code", "word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    count_phrases(texts, words, least).write.parquet(f"{folder}/phrases")
    scored = score_phrases(spark.read.parquet(f"{folder}/phrases"), words.where(F.col("n") >= least).select("code", "n"))
    spelled = (scored.select("*", F.posexplode("words").alias("at", "code")).join(words.select("code", "lang", "word"), "code")
               .groupBy("words", "a", "l", "r", "score", "lang")
               .agg(F.array_join(F.expr("transform(sort_array(collect_list(struct(at, word))), x -> x.word)"), " ").alias("phrase")))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share first, so that no task ranks all phrases of a language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    spelled = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("rank") <= top)
    spelled = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return spelled.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def language_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of the corpus."""
    return mine_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumn("rank", F.col("rank").cast("bigint"))
