"""Corpus jobs over the delivered ``documents`` table, each ``job(spark, folder) -> DataFrame``.

The operators in this package have interfaces of their own; a job applies one
to the whole table with production settings and names the columns of its report.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.llm.bpe import codec, read_vocabulary
from portlens.llm.fingerprints import compare_neighbours
from portlens.llm.language_model import score_documents
from portlens.llm.long_repeats import remove_long_repeats
from portlens.llm.packing import pack_documents
from portlens.llm.passages import shared_passages
from portlens.llm.quality import judge_quality
from portlens.llm.sharding import shard_documents
from portlens.llm.similarity import similar_documents
from portlens.llm.surrogates import replace_private_data
from portlens.llm.word_arrays import small_batches

VOCABULARY_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 1024 tokens."""
    return pack_documents(read_documents(spark, folder), vocabulary_path())


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their 3-word runs."""
    return similar_documents(read_documents(spark, folder), percent=90, run=3)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal size in bytes; documents with equal texts stay together."""
    shards = shard_documents(read_documents(spark, folder), 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of every document's token ids and of the text they decode to."""
    description = read_vocabulary(vocabulary_path())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in small_batches(batches):
            ids, bounds = codec(description).encode(batch.column(1))
            texts = codec(description).decode(ids, bounds)
            ids = ids.astype("<u4")
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(bounds)),
                pa.array([sha(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string()),
                pa.array([sha(t.encode()) for t in texts], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return read_documents(spark, folder).select("doc_id", "text").mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    return judge_quality(read_documents(spark, folder)).select("doc_id", "quality.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too."""
    return shared_passages(read_documents(spark, folder))


def long_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 400 bytes that occur again go, and a checksum of the rest."""
    cleaned = remove_long_repeats(read_documents(spark, folder))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every text; one document in five is held out of the model, by a checksum of its id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return score_documents(read_documents(spark, folder), training=checksum % 5 != 1)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of the text with its last third replaced, and how alike they are."""
    return compare_neighbours(read_documents(spark, folder))


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every text with surrogates for personal data, and what was replaced.

    The key comes from the environment variable ``SURROGATE_KEY``. Without one
    the surrogates are consistent but can be traced back by anyone.
    """
    key = os.environ.get("SURROGATE_KEY", "").encode()
    return replace_private_data(read_documents(spark, folder), key).select("doc_id", "text", "replaced")
