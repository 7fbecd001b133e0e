"""Find licence texts and notices with a positional index of rare words.

Templates are short licence passages.  Their words are indexed by position, and
the index is entered only through each template's rarest words, rare by their
document frequency in the scanned corpus.  Every place of such a word proposes
where the template would begin; the other words are then compared at their
relative positions, and a key phrase must stand there word for word.  Its rarest
word is always among those looked up, so no passage that would pass is missed.

The scan is one expression per document on Spark's array functions: no Python
runs on the executors and nothing is shuffled but the document frequencies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ENTRY_WORDS = 3
LEAST_SHARE = 0.8

# Phrases that name a licence, by the label they give.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Licence passages: label, key phrase, passage, in lower case without punctuation.
PASSAGES = [
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("gpl", "gnu general public license", "under the terms of the gnu general public license"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    ("cc-by", "licensed under cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "licensed under cc by nc 4 0"),
    ("isc", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def document_frequencies(docs: DataFrame, text: str, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of the vocabulary stands; the result is as small as the vocabulary."""
    present = F.array_intersect(words_of(F.col(f"`{text}`")), F.array(*map(F.lit, vocabulary)))
    found = dict(docs.select(F.explode(present).alias("word")).groupBy("word").count().collect())
    return {w: found.get(w, 0) for w in vocabulary}


def _places(entries: Column, passage: list[str], rare: list[str]) -> Column:
    """Where the passage may begin, proposed by the places of its rare words."""
    proposals = [
        F.transform(F.filter(entries, lambda e: e["word"] == word), lambda e: e["at"] - k)
        for k, word in enumerate(passage) if word in rare]
    return F.array_distinct(F.filter(F.flatten(F.array(*proposals)), lambda s: s > -len(passage)))


def _stands(words: Column, start: Column, phrase: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.coalesce(F.get(words, start + k) == w, F.lit(False)) for k, w in enumerate(phrase)])


def _share(words: Column, start: Column, passage: list[str]) -> Column:
    equal = [F.when(F.get(words, start + k) == w, 1).otherwise(0) for k, w in enumerate(passage)]
    return reduce(lambda a, b: a + b, equal) / len(passage)


def scan_licenses(
    docs: DataFrame, *, text: str = "text", keep: list[str] | None = None, name: str = "licenses", templates: list[tuple[str, str, str]] = PASSAGES,
) -> DataFrame:
    """Columns ``keep`` of every document and the licences its text names or holds.

    The struct column ``name`` has ``n_words``; ``phrases`` (label, start and
    words of every place where a phrase of ``PHRASES`` stands, from word 0);
    ``passages`` (label, start and share of words found, for passages of
    ``templates`` whose key phrase stands in place and of which at least
    ``LEAST_SHARE`` of the words do); and ``score``, the best share found, 1 for
    a phrase, 0 for none.  Null and empty texts have no words and no licences.
    """
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    named, held = [phrase.split() for phrase in PHRASES], [(key.split(), passage.split()) for _, key, passage in templates]
    counts = document_frequencies(docs, text, sorted({w for t in [*named, *(passage for _, passage in held)] for w in t}))
    rarest = lambda words, n: sorted(set(words), key=lambda w: (counts[w], w))[:n]
    named_by = [rarest(phrase, 1) for phrase in named]
    held_by = [sorted({*rarest(passage, ENTRY_WORDS), *rarest(key, 1)}) for key, passage in held]
    looked_up = sorted({w for words in [*named_by, *held_by] for w in words})

    words, entries = F.col("words"), F.col("entries")
    at = F.transform(words, lambda w, i: F.when(w.isin(looked_up), i))
    phrases, passages = [], []
    for phrase, rare, label in zip(named, named_by, PHRASES.values()):
        found = F.filter(_places(entries, phrase, rare), lambda s: _stands(words, s, phrase))
        phrases.append(F.transform(found, lambda s: F.struct(
            F.lit(label).alias("label"), s.cast("bigint").alias("start"), F.lit(len(phrase)).alias("words"))))
    for (key, passage), rare, (label, _, _) in zip(held, held_by, templates):
        offset = next(k for k in range(len(passage)) if passage[k:k + len(key)] == key)
        found = F.filter(_places(entries, passage, rare), lambda s: _stands(words, s + offset, key))
        scored = F.transform(found, lambda s: F.struct(
            F.lit(label).alias("label"), s.cast("bigint").alias("start"), _share(words, s, passage).alias("share")))
        passages.append(F.filter(scored, lambda p: p["share"] >= LEAST_SHARE))
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    return (
        docs.select(row, words_of(F.col(f"`{text}`")).alias("words"))
        .withColumn("at", F.filter(at, lambda i: i.isNotNull()))
        .select("row", "words", F.transform("at", lambda i: F.struct(i.alias("at"), F.get(words, i).alias("word"))).alias("entries"))
        .select("row", F.size("words").cast("bigint").alias("n_words"),
                F.flatten(F.array(*phrases)).alias("phrases"), F.flatten(F.array(*passages)).alias("passages"))
        .select("row.*", F.struct(
            "n_words", "phrases", "passages",
            F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("passages.share"), F.lit(0.0))).alias("score")).alias(name)))


def license_scan(spark, sf_dir: str) -> DataFrame:
    """The licences named or held by every document of the corpus."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep=["doc_id"])
    joined = lambda *labels: F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")
    base, own = F.col("licenses.phrases.label"), F.col("licenses.passages.label")
    return found.select(
        "doc_id", "licenses.n_words", F.size("licenses.phrases").cast("bigint").alias("n_base"),
        F.array_min("licenses.phrases.start").alias("first_word"), F.array_max("licenses.phrases.start").alias("last_word"),
        joined(base).alias("base_labels"), joined(base, own).alias("labels"), "licenses.score")
