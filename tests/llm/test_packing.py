import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from keyflow.llm import packing as P

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "a\n b\n  c \t d", "it's  'S we'll!", "naïve café à la  carte", "x  y  z 　w", "中文 字 😀 👍🏽", "end \x1c \x00 x",
    "<|endoftext|> is plain <|endoftext|>", "A a A a", "é è", "\n\n \n", "9 99 999 9999", "word" * 3000]


def test_word_by_word_ids_equal_those_of_whole_texts(tokenizer):
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choice("ab AB  \n\t.,'sé9 中") for _ in range(rng.randrange(80))) for _ in range(500)]
    known = P.WordTokens(P.read_vocabulary(FILE), 0, most=400)
    for some in (texts, texts[:40], texts[::-1]):
        ids, bounds = P.token_ids(known, pa.array(some))
        for i, text in enumerate(some):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], text


def check(rows, docs, tokenizer, window):
    """Pieces restore every document, sequences have no gaps; returns the padding."""
    texts = defaultdict(list)
    for i, text in docs:
        texts[i].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(r.ids)))
    assert set(found) == set(texts)
    for i, pieces in found.items():
        if len(texts[i]) == 1:
            assert [x for _, ids, _ in sorted(pieces) for x in ids] == texts[i][0]
            assert {n for *_, n in pieces} == {len(texts[i][0])}
        assert sum(len(ids) for _, ids, _ in pieces) == sum(map(len, texts[i]))
    padding = 0
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at and length > 0
            at += length
        assert at <= window
        padding += window - at
    return padding


@pytest.mark.parametrize("window", [16, 64])
def test_pieces_restore_the_documents_without_gaps(spark, tokenizer, window):
    rng = random.Random(window)
    docs = list(enumerate([*ODD_TEXTS, *(" ".join(rng.choices(["one", "of", "banana", "Zug"], k=rng.randrange(90))) for _ in range(400))]))
    docs += [(3, "again"), (3, "again"), (None, "no id"), *((10_000 + i, None) for i in range(300))]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).selectExpr("doc_id", "text", "1 AS ids", "'x' AS task")
    rows = P.pack_documents(df, FILE, window=window).collect()
    assert check(rows, docs, tokenizer, window) < window
    assert P.pack_documents(df.limit(0), FILE).count() == 0


def test_few_tails_are_cut():
    rng = np.random.default_rng(1)
    counts = np.bincount(np.minimum(rng.gamma(2, 200, 2_000_000).astype(int) % 1023 + 1, 1023), minlength=1024)
    plan = P.plan_windows(counts)
    length = np.repeat(np.arange(1024), counts)
    number = np.concatenate([np.arange(n) for n in counts])
    sequence, offset = plan.places(length, number)
    over = np.maximum(0, offset + length - 1024)
    filled = np.bincount(np.append(sequence, sequence + 1), np.append(length - over, over))[:sequence.max() + 1 + (over > 0)[-1]]
    assert (filled[:-1] == 1024).all()
    assert (over > 0).mean() < 0.001


def test_repeats_solve_the_least_squares_problem():
    patterns = P.combinations(12)
    times = np.random.default_rng(2).integers(0, 50, len(patterns)).astype(float)
    counts = sum(np.bincount(lengths, times, 12) for lengths in patterns.T)
    counts[0] = 0
    x = P.least_squares_repeats(patterns, counts, 3000)
    again = sum(np.bincount(lengths, x, 12) for lengths in patterns.T)
    assert (x >= 0).all() and np.abs(again - counts)[1:].max() < 0.1


def test_checksums_are_those_of_the_ids(spark, tokenizer, scratch_dir):
    docs = [(1, "some words"), (2, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r.doc_id: r for r in P.packed_documents(spark, scratch_dir).collect()}
    for i, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert rows[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (rows[i].start, rows[i].length, rows[i].doc_tokens) == (0, len(ids), len(ids))
