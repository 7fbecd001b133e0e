import math
import random

import pytest

from keyflow.llm import mixing as M


def fill_by_rounds(sizes, weights, share=1.5, cap=2):
    """Share by weight; cap what is above its limit and share its excess again."""
    left, capped = share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in sizes if s not in capped]
        total = sum(weights[s] for s in open_)
        level = left / total if total else 0
        above = [s for s in open_ if level * weights[s] > cap * sizes[s]]
        if not above:
            return {**capped, **{s: level * weights[s] for s in open_}}
        for s in above:
            capped[s] = cap * sizes[s]
            left -= capped[s]


UNEVEN = {"a": 900, "b": 60, "B": 300, "é": 20, None: 120, "z": 1}
EVEN = {"a": 200, "b": 200, "c": 200, "d": 200}


def corpus(seed, counts=UNEVEN):
    rng = random.Random(seed)
    rows = [(i, " ".join(["w"] * int(rng.lognormvariate(3, 1))), s)
            for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    return rows + [(9000, None, "a"), (9001, "", "b"), (9002, " \n", "void"), (9002, " \n", "void")]


@pytest.mark.parametrize("counts", [UNEVEN, EVEN, {"a": 40, "b": 20}])
def test_targets_and_taken_words(spark, counts):
    rows = corpus(1, counts)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {}
    for r in M.mix_sources(docs).collect():
        found.setdefault(r.source, []).append(r)
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in found}
    order = sorted(s for s in sizes if s is not None) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets = fill_by_rounds(sizes, weights)
    longest = max(len((t or "").split()) for _, t, _ in rows)
    assert sum(len(x) for x in found.values()) == len(rows)
    for source, group in found.items():
        assert {r.mix.source_size for r in group} == {sizes[source]}
        assert all(math.isclose(r.mix.target, targets[source], rel_tol=1e-9) for r in group)
        assert all(0 <= r.mix.copies <= 2 and r.mix.taken == r.mix.copies * r.mix.size for r in group)
        assert abs(sum(r.mix.taken for r in group) - targets[source]) <= longest + 1


def test_reruns_agree_and_copies_are_real_rows(spark):
    docs = spark.createDataFrame(corpus(2), "doc_id long, text string, source string")
    first, again = M.take_mix(docs), M.take_mix(docs.repartition(7))
    assert first.columns == docs.columns
    key = lambda r: (r.doc_id, r.text or "")
    assert sorted(map(key, first.collect())) == sorted(map(key, again.collect()))


def test_named_weights_and_empty_tables(spark):
    docs = spark.createDataFrame(corpus(3), "doc_id long, text string, source string")
    taken = {r.source: r.n for r in M.mix_sources(docs, weights={"a": 1, None: 1}, share=0.2)
             .groupBy("source").agg(M.F.sum("mix.taken").alias("n")).collect()}
    assert taken["b"] == taken["B"] == 0
    assert taken["a"] == pytest.approx(taken[None], rel=0.1)
    assert M.mix_sources(docs.limit(0)).count() == 0
    assert all(r.mix.copies == 0 for r in M.mix_sources(docs.where("source = 'void'")).collect())
