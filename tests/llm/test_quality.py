import os

import numpy as np
import pyarrow as pa

from keyflow.llm import quality as Q
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = Q.document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame(
        [(1, None, 0.1), (1, None, 0.1), (2, "", 0.2), (3, "?!", 0.3), (None, "a A a", 0.4), (5, "x" * 100_000, 0.5)],
        "doc_id long, text string, quality_score double")
    labels = spark.createDataFrame([(1, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    assert {r.p for r in Q.score_quality(docs, labels, name="p").collect()} == {0.5}
    kept = Q.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 6
    assert Q.score_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_document_vectors_do_not_see_their_neighbours():
    vectors = Q.index_vectors()
    texts = ["Same words here", "SHOUT!! SHOUT!!", "", "Same words here"]
    together = Q.document_vectors(pa.array(texts), vectors)
    alone = np.concatenate([Q.document_vectors(pa.array([t]), vectors) for t in texts])
    assert np.allclose(together, alone)


def test_temperature_tempers_overconfident_scores():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(2000, 4))
    labels = (inputs[:, 0] + rng.normal(size=2000) > 0).astype(float)
    scores = Q.train_network(inputs, labels).predict(inputs)
    sure = scores > 0.8
    assert abs(labels[sure].mean() - scores[sure].mean()) < 0.08
