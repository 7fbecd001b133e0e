import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyflow.llm import phrases as P


def brute_force(docs, least, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        explained = set()
        for longer, a in candidates.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    if 100 * a >= 80 * f[longer[i:i + size]]:
                        explained.add(longer[i:i + size])
        scored = []
        for p, a in candidates.items():
            if p not in explained:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def corpus(size):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "The", "the", "中", "x" * 300]
    fixed = ["New york city hall", "of of of of of of", "ad hoc", "a b a b a b a b"]
    docs = [(None, None), ("en", ""), ("en", " \t.,"), ("", "one two. one two"), ("und", "New York city hall")]
    for _ in range(size):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else words[min(int(rng.expovariate(0.1)), 65)] for _ in range(rng.randrange(60))]
        docs.append((rng.choice(["en", "en", "de", None]), "".join(p + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for p in parts)))
    return docs


@pytest.mark.parametrize(("part", "top"), [(2_000_000, 2000), (700, 40), (60, 2000)])
def test_phrases_equal_brute_force(spark, monkeypatch, part, top):
    """With many small parts, common phrases run over the cuts between them."""
    monkeypatch.setattr(P, "PART_SUFFIXES", part)
    docs = corpus(500)
    df = spark.createDataFrame(docs, "lang string, text string").selectExpr("text", "lang", "1 AS n", "'x' AS word").repartition(4)
    found = sorted(tuple(r) for r in P.mine_phrases(df, least=12, top=top).collect())
    assert found == brute_force(docs, 12, top)
    assert P.mine_phrases(df.limit(0)).count() == 0


def test_equal_partitions_are_the_phrases():
    rng = np.random.default_rng(4)
    words = rng.geometric(0.4, (4, 5000)).astype(np.int64) - 1
    for k in range(1, 4):
        words[k, words[k - 1] == 0] = 0
    counts = rng.integers(1, 5, 5000)
    pointer, length, total = P.equal_partitions(words, counts, 20)
    expected = Counter()
    for column, n in zip(words.T.tolist(), counts.tolist()):
        for size in range(2, 5):
            if column[size - 1]:
                expected[tuple(column[:size])] += n
    assert len(pointer) == sum(n >= 20 for n in expected.values())
    assert {tuple(words[:n, p].tolist()): t for p, n, t in zip(pointer, length, total.tolist())} == {p: n for p, n in expected.items() if n >= 20}
