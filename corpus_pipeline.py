"""From raw documents to a training mix, in stages that each work on what the one before kept.

``STAGES`` names the stages in order.  Each takes the session, the documents so
far and the folder of tables, and returns documents.  ``run`` writes every
stage's documents as Parquet below ``spark.checkpoint.dir`` and reads them for
the next, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm.decontamination import remove_contaminated
from keyflow.llm.mixing import take_mix
from keyflow.llm.near_duplicates import keep_one_of_each_group
from keyflow.llm.quality import keep_good_documents
from keyflow.session import run_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, taught by the folder's labels, doesn't reject."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark text."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents repeated or left out until each source meets its target."""
    return take_mix(docs)


STAGES = [
    ("quality classifier", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the folder's documents."""
    docs, out = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
