"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept. Its result is written as Parquet to the
session's shared folder and read back, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stuntlens.llm.jobs import label_weights
from stuntlens.llm.minhash_dedup import drop_near_duplicates
from stuntlens.llm.mixing import mixed_documents
from stuntlens.llm.packing import pack_documents
from stuntlens.llm.pseudonyms import pseudonymize
from stuntlens.llm.quality_rules import keep_good_documents
from stuntlens.llm.stored import stored
from stuntlens.llm.tokenize import tokenizer_path
from stuntlens.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail the quality rules go."""
    return keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data in the texts gives way to pseudonyms."""
    return pseudonymize(docs).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are repeated or left out until each source has its share."""
    return mixed_documents(docs, label_weights(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents become pieces of training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
