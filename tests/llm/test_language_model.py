import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm import language_model as L


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def context_tree(train, text, depth=L.DEPTH):
    """Context-tree weighting node by node, from its definition."""
    counts = defaultdict(lambda: [0, 0])

    def decisions(t):
        data = bytes(depth) + lower(t).encode() + b"\0"
        for i in range(depth, len(data)):
            for j in range(8):
                yield data[i - depth:i], (1 << j) | (data[i] >> (8 - j)), (data[i] >> (7 - j)) & 1

    for t in train:
        for before, decision, bit in decisions(t):
            for d in range(depth + 1):
                counts[before[depth - d:], decision][bit] += 1
    longer = defaultdict(list)
    for context, decision in counts:
        if context:
            longer[context[1:], decision].append((context, decision))

    def estimate(node):
        a, b = counts[node]
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    memory = {}

    def weighted(node):
        if node not in memory:
            own = estimate(node)
            memory[node] = own if len(node[0]) == depth else np.logaddexp(own, sum(map(weighted, longer[node]))) + math.log(.5)
        return memory[node]

    total = 0.0
    for before, decision, bit in decisions(text):
        p = None
        for d in range(depth, -1, -1):
            node = (before[depth - d:], decision)
            if node not in counts and d:
                continue
            a, b = counts.get(node, (0, 0))
            own = ((b if bit else a) + .5) / (a + b + 1)
            stop = 1 if p is None else math.exp(estimate(node) + math.log(.5) - weighted(node))
            p = stop * own + (1 - stop) * (p or 0)
        total += math.log10(p)
    return total


TEXTS = ["The cat sat on the mat.", "the dog sat on the log", "A cat", "", None, "zebra\nÉ x", "the cat sat on the log " * 3, "the cat sat"]


@pytest.mark.parametrize(("shared", "held"), [(8_000_000, 2_000_000), (0, 2_000_000), (0, 20)])
def test_scores_equal_the_definition(spark, monkeypatch, shared, held):
    """Also with counts that leave a task early."""
    monkeypatch.setattr(L, "SHARED_RUNS", shared)
    monkeypatch.setattr(L, "HELD_KEYS", held)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "the end"), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = L.score_texts(docs, L.F.col("doc_id") < 5).collect()
    train = [t for i, t in rows if i is not None and i < 5]
    tokens = [w for t in train for w in [*re.findall("[^\x20\x09-\x0d]+", lower(t)), None]]
    counts, n = Counter(tokens), len(tokens)
    want = []
    for i, t in rows:
        words = [*re.findall("[^\x20\x09-\x0d]+", lower(t)), None]
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in words)
        want.append((str(i), len(words), sum(counts[w] > 0 for w in words), n, pytest.approx(base), pytest.approx(context_tree(train, t))))
    got = [(str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found]
    assert sorted(got) == sorted(want, key=lambda r: (r[0], r[1]))


def test_probabilities_of_the_next_byte_add_up_to_one():
    runs = np.concatenate([runs for runs, _ in L.byte_runs(pa.array(TEXTS))])
    keys, counts = np.unique(runs, return_counts=True)
    for context in (keys[3] >> 8, keys[-1] >> 8, keys[5] >> 8 ^ 1):
        every = np.unique(np.append(keys, (context << 8) + np.arange(256)))
        n = np.zeros(len(every), np.int64)
        n[np.searchsorted(every, keys)] = counts
        chances = 10 ** L.ContextTree(every, n).probabilities((np.ones((2, 256)), np.full(256, 0.5)), (np.ones((2, 1 << 16)), np.full(1 << 16, 0.5)))
        assert chances[every >> 8 == context].sum() == pytest.approx(1)


def test_empty_tables_and_no_training(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    assert L.score_texts(docs.limit(0), L.F.lit(True)).count() == 0
    assert L.score_texts(docs, L.F.lit(False)).first().bits_per_byte == pytest.approx(8)


def test_runs_do_not_depend_on_the_slices(monkeypatch):
    def runs():
        return [np.concatenate(x).tolist() for x in zip(*L.byte_runs(pa.array(TEXTS)), strict=True)]

    whole = runs()
    assert np.bincount(whole[1]).tolist() == [len((t or "").encode()) + 1 for t in TEXTS]
    monkeypatch.setattr(L, "SLICE_BYTES", 7)
    assert runs() == whole
