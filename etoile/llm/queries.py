"""Corpus jobs over the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etoile.llm import (
    cross_parsing,
    exact_dedup,
    license_scan,
    max_score,
    ngram_join,
    pu_quality,
    source_mix,
    suffix_tree_lm,
    token_files,
    whitening,
    word_shuffle_bpe,
)
from etoile.session import work_dir


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the group of equal texts that it belongs to."""
    return exact_dedup.text_groups(documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents and the bytes that they decode to, as digests."""
    return word_shuffle_bpe.encode_and_decode(documents(spark, folder), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return source_mix.mixed_words(documents(spark, folder))


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as bit-packed token blocks and index them from those blocks."""
    path = work_dir(spark, "tokens", uuid.uuid4().hex)
    token_files.write_token_table(documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json"), vocabulary=50_257)
    return token_files.read_document_index(spark, path)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in documents."""
    return license_scan.find_notices(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = max_score.integer_weights(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return max_score.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents with similar sets of five-word shingles."""
    return ngram_join.similar_components(documents(spark, folder))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> pu_quality.Classifier | None:
    """A quality classifier fitted on four of five folds, with good labels as trusted texts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    learned = suffix_tree_lm.fold(5) != 0
    return pu_quality.fit(docs.filter(learned), labels.filter(learned & (F.col("quality") == 1)))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a fifth of them is held out from learning."""
    docs = documents(spark, folder)
    scored = pu_quality.score(docs, quality_model(spark, docs, folder))
    return scored.select("doc_id", (suffix_tree_lm.fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out from learning."""
    docs = documents(spark, folder)
    held_out = suffix_tree_lm.fold(7) == 2
    return suffix_tree_lm.score(docs, *suffix_tree_lm.fit(docs.filter(~held_out))).withColumn("held_out", held_out)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = documents(spark, folder)
    held_out = suffix_tree_lm.fold(4) == 2
    predicted = cross_parsing.predict(docs, cross_parsing.fit(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    whitened = whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))
