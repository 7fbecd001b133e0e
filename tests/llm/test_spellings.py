import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from keyflow.llm import spellings as S


def brute_force(docs, every=97, least=3):
    counts = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{i}:{word}".encode())
            if h % every == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= least}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]

    forms, found = {}, {w: [v for v in words if near(w, v)] for w in words}
    for w, others in found.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * words[w] else None
    rows = []
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, len(found[w]), words.get(forms[w])))
    return sorted(rows)


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(S, "HELD_WORDS", 50)
    rng = random.Random(6)
    stems = ["aaaaaa", "aabbaa", "banana", "Colour", "naïveté", "öööööö", "letters", "ÀÉÎÕü", "x×÷xyz"]
    docs = [(0, None), (1, ""), (2, "a b c"), (3, "日本語 letters日本letters")]
    for i in range(4, 900):
        words = []
        for _ in range(rng.randrange(1, 25)):
            w = list(rng.choice(stems[:1 + min(8, int(rng.expovariate(0.4)))]))
            for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
                at = rng.randrange(len(w))
                w[at:at + rng.choice([0, 1])] = rng.choice(["", "a", "b", "é", "L"])
                w = w or ["a"]
            words.append("".join(w))
        docs.append((i, rng.choice([" ", "\n", ", ", "1"]).join(words)))
    docs += docs[50:60]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("text", "doc_id", "1 AS n", "2 AS word")
    for every in (97, 3):
        found = sorted((tuple(r) for r in S.document_spellings(df, slip_every=every).collect()), key=lambda r: r[0])
        assert found == brute_force(docs, every)
    assert S.document_spellings(df.limit(0)).count() == 0


def test_forms_are_followed_to_their_root(spark):
    """Each word is near the next, which occurs twice as often."""
    chain = ["a" * (20 - k) + "b" * k for k in range(20)]
    counts = spark.createDataFrame([(w, 3 << k) for k, w in enumerate(chain)], "word string, n long")
    rows = {r.word: r for r in S.group_spellings(counts).collect()}
    assert {r.root for r in rows.values()} == {chain[-1]}
    assert [rows[w].form for w in chain] == [*chain[1:], None]


def test_long_words_take_one_small_row_per_letter():
    one, two, word, lacks = S.rotations(["ab" * 50_000, "short"])
    assert len(one) == 2 * (100_000 + 5) + 2 and len(set(zip(one.tolist(), two.tolist()))) == len(one)


def test_rotations_do_not_depend_on_the_parts(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"place": list(range(0, 400, 2)), "word": [f"wörd{i}" * (i % 5 + 1) for i in range(200)]})
    whole = pa.Table.from_batches(S._rotate([batch])).to_pandas()
    monkeypatch.setattr(S, "ROTATED_LETTERS", 64)
    parts = pa.Table.from_batches(S._rotate([batch])).to_pandas()
    order = list(whole.columns)
    assert parts.sort_values(order).to_numpy().tolist() == whole.sort_values(order).to_numpy().tolist()


def test_slices_of_a_long_text_cut_no_word(monkeypatch):
    text = "Één twee drie, vier".encode() * 50
    whole = sum(S.words_of(text), Counter())
    monkeypatch.setattr(S, "_SLICE", 7)
    assert sum(S.words_of(text), Counter()) == whole
