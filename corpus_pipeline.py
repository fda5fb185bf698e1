"""Prepare a corpus for training: drop junk and copies, cut repeated passages, hide personal data, pack.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the
last return the columns of ``documents``. ``run`` writes each stage's result
under the session's shared folder and reads it again, so a lost executor never
costs more than the stage it was working on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.llm.jobs import read_documents, vocabulary_path
from portlens.llm.packing import pack_documents
from portlens.llm.passages import remove_shared_passages
from portlens.llm.quality import judge_quality
from portlens.llm.similarity import similar_documents
from portlens.llm.surrogates import replace_private_data
from portlens.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs).where("quality.kept").drop("quality")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 % of their 5-word runs, directly or through others, the one with the smallest id."""
    groups = similar_documents(docs, percent=80, run=5)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one holds."""
    return remove_shared_passages(docs)


def hide_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    hidden = replace_private_data(docs, os.environ.get("SURROGATE_KEY", "").encode()).drop("replaced")
    return hidden.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents with their tokens and places in sequences of 1024."""
    return pack_documents(docs, vocabulary_path(), keep_tokens=True)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("personal data", hide_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs, work = read_documents(spark, folder), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
