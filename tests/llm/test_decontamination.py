import random
import re

import pyarrow as pa
import pytest

from keyflow.llm import decontamination as D
from keyflow.llm import text_arrays as T

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_force(text, items, window=13):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item, item_text in items:
        other = WORD.findall(lower(item_text))
        n = min(window, len(other))
        for j in range(len(other) - n + 1 if n else 0):
            for p in range(len(words) - n + 1):
                if words[p:p + n] == other[j:j + n]:
                    hit.update(range(p, p + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def random_cases(seed=7):
    rng = random.Random(seed)
    def words(n):
        return " ".join(rng.choice(["a", "B", "cé", "d1", "the"]) + rng.choice(["", ",", "\n"]) for _ in range(n))

    items = [(i, words(rng.choice([0, 1, 3, 12, 13, 20, 40]))) for i in range(12)] + [(50, None), (51, "?!"), (52, "solo")]
    docs = []
    for i in range(60):
        text = words(rng.choice([0, 1, 5, 30, 200]))
        if i % 3 == 0:
            text += " " + (rng.choice(items)[1] or "").upper() + " " + words(4)
        docs.append((i, text))
    return [*docs, (60, None), (60, None), (61, ""), (62, "Solo solo")], items


def test_words_of_arrow_texts_match_the_pattern():
    texts = ["Ab, c-d é9\tK", "", None, "x" * 3, "ßK", "a b", "b", " a"]
    hashes, bounds = T.word_hashes(pa.array(texts), T.PLAIN_WORDS)
    known = {}
    for i, text in enumerate(texts):
        words = WORD.findall(lower(text))
        assert bounds[i + 1] - bounds[i] == len(words)
        for word, value in zip(words, hashes[bounds[i]:bounds[i + 1]].tolist(), strict=True):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


def test_long_texts_are_cut_between_words():
    text = " ".join(f"w{i}" for i in range(400_000)) + " " + "y" * 3_000_000 + " end"
    hashes, bounds = T.word_hashes(pa.array(["end", text]), T.SPACED_WORDS)
    assert bounds.tolist() == [0, 1, 400_003]
    assert hashes[0] == hashes[-1]
    assert len(set(hashes.tolist())) == 400_002


@pytest.mark.parametrize("block_chars", [64_000_000, 300])
def test_overlaps_equal_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(D, "BLOCK_CHARS", block_chars)
    docs, items = random_cases()
    found = D.find_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).select("doc_id", "overlap.*").collect()
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found)
    assert got == sorted((i, *brute_force(t, items)) for i, t in docs)
    for r in found:
        runs = list(zip(r.spans[::2], r.spans[1::2], strict=True))
        assert sum(b - a for a, b in runs) == r.n_hit
        assert r.longest == max([b - a for a, b in runs], default=0)


def test_removal_keeps_clean_rows_and_all_columns(spark):
    passage = " ".join(f"q{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(1, passage, "x"), (2, "clean", "y"), (3, None, None), (2, "clean", "y"),
         (4, passage + " z" * 571, "hit in fewer than one word in twenty")],
        "doc_id long, text string, overlap string")
    items = spark.createDataFrame([(9, passage)], "item_id long, text string")
    kept = D.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 2, 3, 4]
    assert D.remove_contaminated(docs, items.limit(0)).count() == 5
    assert D.remove_contaminated(docs.limit(0), items).count() == 0
