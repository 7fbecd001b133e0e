import random

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm import near_duplicates as N


def shingles(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = lowered.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs, percent=85):
    sets = {i: shingles(t) for i, t in docs}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return sorted((i, len(sets[i]), root(i), i == root(i)) for i in ids)


@pytest.mark.parametrize(("turns", "block", "percent"), [(3, 512, 85), (0, 4, 85), (1, 7, 85), (1, 7, 80)])
def test_groups_equal_brute_force(spark, monkeypatch, turns, block, percent):
    monkeypatch.setattr(N, "LED_TURNS", turns)
    monkeypatch.setattr(N, "BLOCK_TEXTS", block)
    rng = random.Random(3)
    docs, i = [], 0
    for _ in range(12):
        base = [f"{rng.choice('abcdef')}{rng.randrange(40)}" for _ in range(rng.choice([3, 8, 60, 150]))]
        for _ in range(rng.randrange(1, 25)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = "edited" + str(rng.randrange(99))
            docs.append((i, rng.choice([" ", "\n"]).join(copy)))
            i += 1
    docs += [(i, None), (i + 1, ""), (i + 2, " \t"), (i + 3, "One two"), (i + 4, "one  TWO"), (i + 5, "two one"), (i + 6, None)]
    rng.shuffle(docs)
    found = N.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"), percent=percent)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(docs, percent)


def test_kept_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(
        [(5, "a b c d e f", 1), (2, "a b c d e f", 2), (7, None, 3), (8, None, 4)], "doc_id long, text string, dropped int")
    kept = N.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 8]
    assert N.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_rows_are_told_apart_without_ids(spark):
    one, two, three = "a b c d e f", "g h i j k l", "m n o p q r"
    docs = [(3, one), (3, one), (4, one), (None, two), (None, two), (5, three), (5, "s t u v w x"), (1, three), (None, three), (6, None), (6, None)]
    kept = N.keep_one_of_each_group(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, one), (None, two), (1, three), (5, "s t u v w x"), (6, None), (6, None)], key=str)


def test_one_document_stays_from_a_similarity_of_four_fifths(spark):
    words = [f"w{i}" for i in range(94)]
    docs = [(1, " ".join(words)), (2, " ".join([*words[:84], *(f"v{i}" for i in range(10))])), (3, " ".join([*words[:83], *(f"u{i}" for i in range(11))]))]
    assert [len(shingles(docs[0][1]) & shingles(t)) / len(shingles(docs[0][1]) | shingles(t)) for _, t in docs[1:]] == [0.8, 79 / 101]
    kept = N.keep_one_of_each_group(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_equal_coordinates_follow_the_similarity():
    """Sets of any size fill every coordinate, and the share of equal ones is near the similarity."""
    words = [f"w{i}" for i in range(4000)]
    texts = [" ".join(words[:3000]), " ".join(words[600:3600]), "w1 w2", "w1 w2 w3 w4 w5 w6"]
    bins = N.sketches(N.shingle_sets(pa.array(texts)), len(texts))
    assert (bins != np.uint64(2**64 - 1)).all()
    assert abs((bins[0] == bins[1]).mean() - 2 / 3) < 0.2
