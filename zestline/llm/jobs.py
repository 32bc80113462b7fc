"""Corpus jobs: each takes the session and a folder of ``<name>.parquet`` tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zestline.llm import (bpe_codec, chat_snapshots, chunk_prints, language, licenses, near_duplicates, neighbours, packing,
                          resampling, search, token_counts, toxicity, whitening)
from zestline.llm.vocabulary import tokenizer_file


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training: one fold in ``folds`` by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _held_out(4, 2)
    model = language.train_language_model(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk fingerprints of every document, compared with an edit of it and with its neighbour."""
    return chunk_prints.compare_with_edits(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the held-out third's labels."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _held_out(3, 1)
    model = toxicity.train_toxicity_model(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text they decode to."""
    return bpe_codec.encode_and_decode(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The maximal logged conversations, rendered for training."""
    return chat_snapshots.render_conversations(_table(spark, tables_dir, "conversations"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best BM25 matches among all documents for every document whose id is divisible by 100."""
    docs = _table(spark, tables_dir, "documents")
    return search.search(docs, docs.where("doc_id % 100 = 0"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents state."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first 32 principal components, whitened."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark's texts."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
