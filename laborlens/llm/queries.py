"""The operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.config import read_table
from laborlens.llm import decontamination, exact_dedup, filter_audit, licenses, packing, simhash, suffix_dedup, tokens, url_rules
from laborlens.llm.storage import saved

SITE_RULES = (
    url_rules.Rule.site("org/", "allow"),
    url_rules.Rule.site("example.org/es/", "block"),
    url_rules.Rule.site("example.org/en/1", "block"),
    url_rules.Rule.site("com/fr/", "allow"),
    url_rules.Rule.site("com/de/", "block"),
)


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents and tokens fit at any context limit."""
    docs = read_table(spark, data_dir, "documents")
    return tokens.context_limits(tokens.length_histogram(docs, tokenizer_file()))


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    return exact_dedup.find_exact_copies(read_table(spark, data_dir, "documents")).drop("row_hash")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages their urls allow."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_rules.judge_urls(pages, (*SITE_RULES, *url_rules.DEFAULT_PATTERNS))
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    items = decontamination.without_answers(read_table(spark, data_dir, "benchmark"))
    return decontamination.leaked_items(read_table(spark, data_dir, "documents"), items)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that stand earlier."""
    return suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept_bytes")


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove in every order, by language."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def group_similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by fingerprints that differ in two bits at most."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3)
