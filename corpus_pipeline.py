"""Prepare the documents of a data folder for training: filter, deduplicate, decontaminate and encode them.

Each stage takes (spark, docs, data_dir) and returns a table that is written before the next stage reads it, so a
lost executor costs at most one stage.  All but the last return the columns of ``docs``; the line stage adds the whole
text of each document it shortened, for the search for near copies, which takes it out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bottega.llm import byte_bpe, decontamination, line_templates, queries, simhash, toxicity
from bottega.llm.batches import stored, whole_rows
from bottega.sources.tables import read_table

# The text of a shortened document before its recurring lines were dropped, NULL for all others.
WHOLE_TEXT = "text_with_recurring_lines"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    scored = toxicity.score_texts(whole_rows(docs), queries.toxicity_model(spark, data_dir), "row")
    return scored.filter(F.col("score") < queries.TOXIC_FROM).select("row.*")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines whose template occurs in an earlier one; ``n_chars`` follows the text."""
    cleaned = line_templates.drop_recurring_lines(docs, WHOLE_TEXT)
    changed = F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(*docs.columns, WHOLE_TEXT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Whole texts are compared first: an edited copy has lost the lines it shares, and what is left of it resembles
    nothing.  What is left is compared next: without their recurring lines, other documents turn out to be copies.
    """
    if WHOLE_TEXT in docs.columns:
        docs = stored(simhash.drop_near_duplicates(docs, whole_text=WHOLE_TEXT), "pipeline_whole_texts")
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = decontamination.find_benchmark_words(whole_rows(docs), read_table(spark, data_dir, "benchmark"), "row")
    return found.filter("n_hit = 0").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``token_ids`` and whether decoding them gives the text back (``exact``)."""
    ranks = byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("doc_id", F.xxhash64(text).alias("text_key")).alias("row"), "text")
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(rows, ranks, "row"), ranks)
    return decoded.select("row.doc_id", "n_tokens", "token_ids",
                          (F.xxhash64(F.col("decoded").cast("string")) == F.col("row.text_key")).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_templates", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
