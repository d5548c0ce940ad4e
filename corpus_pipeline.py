"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. Its result is
materialized as Parquet and read back, so no stage is recomputed. The stages share one driver, so
each starts by releasing the driver memory that earlier stages have freed.

Every stage processes texts of any length without truncation, and returns empty output for empty
input. All stages except the last pass extra columns through, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.llm.jaccard import drop_near_duplicates
from shopweave.llm.jobs import (
    MIX_BUDGET,
    default_tokenizer_path,
    read_table,
    plan_standard_mix,
    bootstrap_secret_model,
)
from shopweave.llm.mixing import compute_document_sizes, mix_documents
from shopweave.llm.packing import pack_documents
from shopweave.llm.quality_model import drop_low_quality, train_quality_model
from shopweave.llm.secret_scan import redact_secrets
from shopweave.session import release_driver_memory
from shopweave.sources.scratch import release, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null text is
    scored as an empty string, and the threshold is inclusive. Without usable labels, all rows
    are kept.
    """
    release_driver_memory(spark)
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Among rows that share an id, one row with the maximum text value is kept. Rows with null or
    blank text, or with a null id, are never treated as near duplicates.
    """
    release_driver_memory(spark)
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the text and recompute ``n_chars``.

    All rows are kept, including duplicates. Null text stays null and has a null length.
    """
    release_driver_memory(spark)
    redacted_df = redact_secrets(docs, bootstrap_secret_model(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the standard mix.

    A document sampled twice yields two identical rows. A null source is treated as its own source,
    and null text counts as zero words. Within a source, rows with the same id (including null) are
    sampled the same number of times.
    """
    release_driver_memory(spark)
    return mix_documents(
        docs, plan_standard_mix(compute_document_sizes(docs)), MIX_BUDGET
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 token ids.

    All rows are packed, including duplicates and rows with a null id. Null or empty text yields
    only the end-of-text token.
    """
    release_driver_memory(spark)
    return pack_documents(docs, default_tokenizer_path())


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as materialize:
            result_df = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = result_df
    return docs
