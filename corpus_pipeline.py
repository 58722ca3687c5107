"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it kept, and its decisions take
effect.  All stages but the last return documents with all their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from laborlens.config import read_table
from laborlens.llm import decontamination, exact_dedup, ngram_join, packing, quality, queries
from laborlens.llm.storage import keep_rows, saved


def keep_good_writing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a typical good one doesn't beat clearly."""
    found = saved(docs.select("doc_id", quality.features("text").alias("features")), "text_features")
    model = queries.learn_quality(spark, found, data_dir)
    return docs.filter(model.score(quality.features("text")) >= 0.5)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The longest original of each group of texts that differ in blanks at most."""
    return keep_rows(docs, exact_dedup.find_exact_copies(docs).filter("kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group connected by sharing four fifths of their runs of five words."""
    return keep_rows(docs, ngram_join.near_copies(docs, shingle_words=5, percent=80).filter("kept"))


def keep_without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, decontamination.without_answers(read_table(spark, data_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All remaining documents in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality", keep_good_writing),
    ("exact copies", keep_one_of_equal_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", keep_without_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
