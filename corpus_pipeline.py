"""Cleaning a corpus of documents and encoding it for training.

Each stage works on all that the one before it kept, and its result is written
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import contamination, language, lines, near_duplicates, pieces, tables


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that the network knows; it rejects texts without letters and long ones it can't place."""
    return language.recognised(docs, language.train_network(docs.where(~language.held_out())))


def rare_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    index = lines.LineIndex(spark, tables.new_folder(spark, "lines")).add(docs)
    return index.kept(docs, with_counts=False).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no notable part of a benchmark."""
    found = contamination.contamination(docs, tables.read(spark, source_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of every document that is left."""
    return pieces.encode_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", rare_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", uncontaminated),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = tables.read(spark, source_dir, "documents")
    folder = tables.new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
