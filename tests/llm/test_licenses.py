import random
import re

from keyflow.llm import licenses as L

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def brute_force(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    found = [(i, label) for phrase, label in L.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_equal_brute_force(spark, scratch_dir):
    rng = random.Random(5)
    pool = ["MIT", "license", "License,", "apache", "general", "public", "mit-license", "K", "é", "a1"]
    docs = [(i, " ".join(rng.choice(pool) for _ in range(rng.randrange(40)))) for i in range(200)]
    docs += [(300, None), (300, None), (301, ""), (302, "mit license" * 2), (303, "x " * 50_000 + "MIT license")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = L.license_scan(spark, scratch_dir).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows), key=str)
    assert got == sorted(((i, *brute_force(t)) for i, t in docs), key=str)
    assert all(0 <= r.score <= 1 for r in rows)


def test_passages_need_their_key_phrase(spark):
    docs = spark.createDataFrame([
        (1, "Licensed under CC BY-NC 4.0.", "x"),
        (2, "Permission is hereby granted, free of charge, to any human obtaining a copy of this software", "x"),
        (3, "Permission was hereby granted, free of charge, to any person obtaining a copy of this software", "x"),
        (4, "hereby software license", "x")], "id long, text string, licenses string")
    found = {r.id: ([p.label for p in r.found.passages], r.found.score) for r in L.scan_licenses(docs, name="found").collect()}
    assert found[1] == (["cc-by-nc"], 1.0)
    assert found[2][0] == ["mit"] and 0.8 <= found[2][1] < 1
    assert found[3] == ([], 0.0) and found[4] == ([], 0.0)
    assert L.scan_licenses(docs.limit(0), name="found").count() == 0


def test_passages_equal_brute_force(spark):
    """Passages with some words replaced, other words rare or common; also templates of the caller's own."""
    rng = random.Random(7)
    own = [("own", "may be shared", "this work may be shared with everyone who asks for it"), *L.PASSAGES]
    docs = []
    for i in range(300):
        label, key, passage = rng.choice(own)
        words = passage.split()
        for k in rng.sample(range(len(words)), rng.randrange(5)):
            words[k] = rng.choice(["software", "thing", "person"])
        docs.append((i, " ".join(["so"] * rng.randrange(3) + words + rng.choice([[], words]))))
    docs.append((300, "permission is hereby granted free of charge to any x y a z of this software"))

    def found(text):
        words = text.split()
        for label, key, passage in own:
            key, passage = key.split(), passage.split()
            offset = next(k for k in range(len(passage)) if passage[k:k + len(key)] == key)
            for start in range(-offset, len(words)):
                at = lambda k: words[start + k] if 0 <= start + k < len(words) else None
                share = sum(at(k) == w for k, w in enumerate(passage)) / len(passage)
                if all(at(offset + k) == w for k, w in enumerate(key)) and share >= L.LEAST_SHARE:
                    yield label, start

    rows = L.scan_licenses(spark.createDataFrame(docs, "id long, text string"), templates=own).collect()
    got = {r.id: sorted((p.label, p.start) for p in r.licenses.passages) for r in rows}
    assert got == {i: sorted(found(text)) for i, text in docs} and got[300] == [("mit", 0)]
