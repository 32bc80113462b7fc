"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (session, documents, tables folder) and returns the documents it
keeps, with all their columns; the last returns the packed pieces. ``run``
writes every stage's result as Parquet to the session's shared folder and reads
it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zestline.llm import language, near_duplicates, packing, toxicity
from zestline.llm.vocabulary import tokenizer_file
from zestline.session import new_run_dir

# Below this share of words in one language a text counts as noise or as a jumble of languages.
LEAST_LANGUAGE_SHARE = 0.35


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model fitted to the labels calls toxic."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    model = toxicity.train_toxicity_model(docs, labels)
    return toxicity.without_toxic(docs, model)


def drop_unidentified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: no letters, or no language that holds a fair share of the words."""
    return language.with_clear_language(docs, language.train_language_model(docs), LEAST_LANGUAGE_SHARE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group.

    Rows that repeat an id and its text stay once; rows that repeat an id with
    another text are judged each by its own text. A row without an id is a
    document of its own that comes after all documents with one.
    """
    late = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)  # above any real id, equal for equal texts
    # The row travels as one column, so no column of the table can clash with the keys.
    keyed = docs.select(F.coalesce("doc_id", late).alias("own_id"), F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    found = near_duplicates.near_duplicates(keyed.select("own_id", "row.text"), "own_id")
    copies = found.where("not kept").select(F.col("doc_id").alias("own_id"), "text_key").distinct()
    key = ["own_id", "text_key"]
    return keyed.join(copies, key, "left_anti").dropDuplicates(key).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
