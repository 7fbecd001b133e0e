import pytest

import corpus_pipeline as P


@pytest.fixture()
def folder(spark, scratch_dir):
    # Made-up documents: good prose, shouting that the labels reject, copies and benchmark text.
    prose = lambda i: " ".join(f"word{(i * 7 + k * k) % 97} of" for k in range(40)) + f" number{i}."
    docs = [(i, prose(i), "a" if i % 3 else "b") for i in range(60)]
    docs += [(100 + i, prose(i).upper().replace(" ", "!! "), "a") for i in range(60)]
    docs += [(200 + i, prose(5), "b") for i in range(10)] + [(300, "Q1 q2 q3 q4 q5 q6 q7 q8 q9 q10 q11 q12 q13 q14", "a")]
    docs += [(400, None, None), (401, "", "a")]
    spark.createDataFrame([(*d, d[0]) for d in docs], "doc_id long, text string, source string, quality int").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in range(160) if i < 60 or i >= 100], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, docs[-3][1])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_each_stage_takes_effect(spark, folder):
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in P.STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        seen.append(sorted(r.doc_id for r in docs.collect()))
    good, single, clean, mixed = seen
    assert not [i for i in good if 100 <= i < 160] and set(range(60)) <= set(good)
    assert not [i for i in single if 200 <= i < 210] and set(range(60)) <= set(single)
    assert set(single) - set(clean) <= {300}
    assert set(mixed) <= set(clean) and len(mixed) > len(clean)


def test_the_run_ends_in_the_mix(spark, folder):
    assert P.run(spark, folder).count() > 0
