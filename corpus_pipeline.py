"""Prepare a document corpus for training: five stages from raw texts to token ids.

1. ``quality``: documents that the quality classifier rejects go.
2. ``exact_copies``: one document of each group of equal texts stays.
3. ``similar_documents``: one document of each group linked by similar shingle sets stays.
4. ``source_mix``: documents follow in the order of a mix of all sources to target
   weights, repeated or left out as the weights ask.
5. ``token_ids``: byte-level BPE turns each text into token ids.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before
it kept.  All but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from etoile.llm import exact_dedup, ngram_join, pu_quality, queries, source_mix, word_shuffle_bpe
from etoile.session import work_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on the folder's labels, accepts."""
    return pu_quality.keep_good(docs, queries.quality_model(spark, docs, folder))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return ngram_join.drop_similar(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the order of the source mix, repeated as it asks."""
    return source_mix.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded text."""
    return word_shuffle_bpe.encode_documents(docs, queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"), keep_ids=True)


STAGES = [
    ("quality", quality),
    ("exact_copies", exact_copies),
    ("similar_documents", similar_documents),
    ("source_mix", source_mixture),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    root = work_dir(spark, "corpus", uuid.uuid4().hex)
    docs = queries.documents(spark, folder)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
