"""Corpus jobs: functions of (spark, base_dir), where base_dir holds the tables documents, pages,
embeddings and labels as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stuntlens.llm.byte_pairs import decode_ids, encode_texts
from stuntlens.llm.chunk_dedup import remove_shared_passages
from stuntlens.llm.fill_in_middle import fill_in_middle, original_text
from stuntlens.llm.language_id import identify_languages, is_held_out, language_prototypes
from stuntlens.llm.merkle import digest_of, folded, merkle_proofs
from stuntlens.llm.minhash_dedup import NearDuplicates, near_duplicate_classes
from stuntlens.llm.mixing import mix_sources
from stuntlens.llm.packing import pack_documents
from stuntlens.llm.pseudonyms import pseudonymize
from stuntlens.llm.quality_rules import judge_documents
from stuntlens.llm.token_shards import read_token_shards, write_token_shards
from stuntlens.llm.tokenize import tokenizer_path
from stuntlens.llm.vector_dedup import linked_vectors
from stuntlens.llm.warc_zstd import page_id_of, read_archives, write_archives
from stuntlens.sources.tables import read_table
from stuntlens.work import fresh_dir


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and list each page's record."""
    folder = fresh_dir(spark, "web-archives")
    write_archives(read_table(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        page_id_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id_of("refers_to_id").alias("refers_to"))


def index_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token shards, read these back, and give each document's place and
    a checksum of its ids."""
    folder = fresh_dir(spark, "token-shards")
    write_token_shards(read_table(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json"), folder)
    return read_token_shards(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def label_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, weight): documents labelled good are four times as likely to be drawn first as
    those labelled bad; those without a label lie between."""
    labels = read_table(spark, base_dir, "labels").where("quality IS NOT NULL")
    return labels.select("doc_id", F.when(F.col("quality") == 1, 2.0).otherwise(0.5).alias("weight"))


def mix_to_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mix = mix_sources(read_table(spark, base_dir, "documents"), label_weights(spark, base_dir))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def predict_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, from prototypes learnt on those not held out."""
    docs = read_table(spark, base_dir, "documents")
    prototypes = language_prototypes(docs.where(~is_held_out("doc_id")))
    return identify_languages(docs, prototypes).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")


def link_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes of all embedding vectors."""
    return linked_vectors(read_table(spark, base_dir, "embeddings"), least_cosine=0.98)


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality figures and verdict of every document."""
    return judge_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "boilerplate_chars")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents, on shingles of 3 words at 85 % similarity."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents"), NearDuplicates(words=3, percent=85))


def pack_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, each with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def pseudonymize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonymize(read_table(spark, base_dir, "documents"))


def strip_shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones have."""
    return remove_shared_passages(read_table(spark, base_dir, "documents"))


def fill_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents rearranged for filling in the middle, as checksums of the new text and of the one
    restored from it."""
    return fill_in_middle(read_table(spark, base_dir, "documents")).select(
        "doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original_text("text", "form"), 256).alias("restored_sha256"))


def byte_pair_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ids of all documents by byte-pair ranks, as a checksum, and one of the bytes they decode to."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    ids = encode_texts(read_table(spark, base_dir, "documents"), ranks)
    return decode_ids(ids, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"))


CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def check_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's proof in the Merkle tree of all, tried on the document or, for a fifth of them,
    on a copy whose capitals were lowered: these fail where there were any."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    copy = F.when(altered, F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text"))
    siblings = F.flatten(F.transform("proof", lambda step: F.array(step["left"], step["right"])))
    return merkle_proofs(read_table(spark, base_dir, "documents"), copy).select(
        "doc_id", "leaf", "subroot", "root", digest_of(F.array_join(siblings, "")).alias("proof_sha256"),
        folded("presented_leaf", "proof").alias("folded_root")).withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
