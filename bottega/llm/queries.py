"""The corpus operators applied to the tables of a data folder, with the settings a production run uses.

Each function takes (spark, data_dir) and returns one row per input row or result; the folder of tokenizer files is
named by the environment variable TOKENIZER_DIR unless it is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bottega.llm import (byte_bpe, decontamination, fill_in_middle, lattice_lm, line_templates, sentencepieces, simhash,
                         token_counts, toxicity, vector_codes, vector_search)
from bottega.sources.tables import read_table

TOXIC_FROM = 0.3
TOKEN_LIMIT = 1024


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether an id falls into one of ``folds`` equal parts; rows without an id never do."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Learnt from three quarters of the labels; the rest is held out to measure it."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return toxicity.fit(documents, labels.filter(~in_fold(F.col("doc_id"), 4, 2)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the nearest examples as evidence."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.score_texts(documents, toxicity_model(spark, data_dir)).select(
        "doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def document_probabilities(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probability of every document under the lattice and the add-one word model, a seventh held out."""
    held_out = in_fold(F.col("doc_id"), 7, 2)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("training"))
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return lattice_lm.score_documents(documents, ranks).withColumn("training", ~F.col("training")).withColumnRenamed(
        "training", "held_out")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template occurs in an earlier one."""
    return line_templates.drop_recurring_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as counts and digests."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    encoded = byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode_tokens(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    documents, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.find_benchmark_words(documents, benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, among all vectors, of every fiftieth one."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                     tokenizer_file("byte_bpe_50k.json", tokenizer_dir), TOKEN_LIMIT)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document prepared for learning to fill in its middle, as digests of the output and the restored text."""
    pieces = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return fill_in_middle.digest_and_restore(pieces).withColumnRenamed("kept", "doc_id")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as sixteen codes, with its squared error, that of its label, and a digest of the codebooks."""
    codebooks, coded = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    return vector_codes.with_group_error(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded by a sentencepiece model and decoded again, as counts and digests."""
    model = sentencepieces.read_model(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    encoded = sentencepieces.encode_texts(read_table(spark, data_dir, "documents"), model)
    return sentencepieces.decode_tokens(encoded, model).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
