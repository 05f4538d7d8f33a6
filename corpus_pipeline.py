"""Turns raw documents into packed training windows: drops poor text, exact and near
copies and repeated passages, then tokenizes and packs what is left.

Each stage is a function of (session, documents, folder of the tables). All but the last
return the columns of the documents they get. Every stage's result is written before the next one reads
it, so a lost executor costs at most a stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm import exact, near, packing, quality, repeats
from tickstats.llm.columns import shared_folder
from tickstats.llm.queries import table, tokenizer


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.learn_quality(docs, table(spark, folder, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each text once, white space aside."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 200 bytes that an earlier document or place has."""
    return repeats.drop_later_copies(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token windows of equal length; see `pack_documents` for the columns."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed windows of the documents table, after all stages."""
    written, docs = shared_folder(spark, "corpus"), table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
