"""Jobs that run the corpus operators on a directory of Parquet tables with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``pages`` (page_id, url, html). Each job reads only the tables it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.llm.fingerprints import fingerprint_documents, to_hex
from shopweave.llm.html_text import extract_text
from shopweave.llm.infilling import fill_in_middle, restore_text
from shopweave.llm.jaccard import jaccard_join
from shopweave.llm.language import identify_languages, learn_profiles
from shopweave.llm.language_model import score_texts, train_language_model
from shopweave.llm.manifest import build_manifest, verify_documents
from shopweave.llm.mixing import (
    assign_round_robin_weights,
    compute_document_sizes,
    plan_mix,
    with_repeats,
)
from shopweave.llm.packing import pack_documents, explode_pieces
from shopweave.llm.passages import MatchConfig, remove_passages
from shopweave.llm.quality_model import score_quality, train_quality_model
from shopweave.llm.quality_rules import apply_quality_rules, compute_language_norms
from shopweave.llm.secret_examples import generate_synthetic_findings
from shopweave.llm.secret_scan import (
    SecretModel,
    build_dictionary,
    scan_secrets,
    train_secret_model,
)
from shopweave.sources.scratch import scratch_scope

# Standard mix: round-robin source weights of 5, 2 and 1, a 150% corpus budget, at most two epochs.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path to the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plan_standard_mix(sizes: DataFrame, budget: float = MIX_BUDGET) -> DataFrame:
    """Build the standard mix plan for the given document sizes."""
    with scratch_scope() as keep_result:
        return keep_result(
            plan_mix(
                sizes,
                assign_round_robin_weights(sizes, MIX_WEIGHTS),
                [budget],
                MIX_EPOCHS,
            )
        )


def bootstrap_secret_model(docs: DataFrame) -> SecretModel:
    """A secret model for a corpus that has no labelled findings of its own."""
    dictionary = build_dictionary(docs)
    with scratch_scope():
        return train_secret_model(
            generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
        )


def deduplicate_passages(
    spark: SparkSession, source: str, min_words: int = 50, min_identity: float = 0.8
) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return remove_passages(docs, MatchConfig(min_words, min_identity)).select(
        "doc_id", "n_words", "removed_words", "times_copied", "passages", "text"
    )


def mix_sources(
    spark: SparkSession, source: str, budget: float = MIX_BUDGET
) -> DataFrame:
    """Compute how many words each document contributes to the standard mix."""
    sizes = compute_document_sizes(read_table(spark, source, "documents"))
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return with_repeats(sizes, plan_standard_mix(sizes, budget), budget).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def near_duplicate_classes(
    spark: SparkSession, source: str, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count its links."""
    return jaccard_join(
        read_table(spark, source, "documents"), threshold, shingle_words
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the visible text from each web page."""
    return extract_text(read_table(spark, source, "pages")).select(
        "page_id", "url", "text"
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    docs = fingerprint_documents(read_table(spark, source, "documents"))
    return docs.select("doc_id", to_hex(F.col("fingerprint")).alias("fingerprint"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, source, "documents").withColumn("held_out", _in_fold(2, 4))
    profiles = learn_profiles(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), profiles).drop(
        "text"
    )


def secret_findings(
    spark: SparkSession, source: str, threshold: float = 0.5
) -> DataFrame:
    """Detect credentials in each document and return their locations and the redacted text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text", "source")
    return scan_secrets(docs, bootstrap_secret_model(docs), threshold).drop(
        "text", "source"
    )


def quality_scores(
    spark: SparkSession, source: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(0, 5)
    model = train_quality_model(
        docs, read_table(spark, source, "labels").where(~held_out)
    )
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return score_quality(texts, model, threshold).drop("text")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Check each document against count-based quality rules and the corpus's language norms."""
    docs = read_table(spark, source, "documents")
    return apply_quality_rules(
        docs.select("doc_id", "text"), compute_language_norms(docs)
    ).drop("text")


def packed_pieces(
    spark: SparkSession,
    source: str,
    tokenizer_file: str | None = None,
    length: int = 1024,
) -> DataFrame:
    """Pack documents into token sequences and return each piece's position and checksum."""
    docs = read_table(spark, source, "documents")
    sequences = pack_documents(docs, tokenizer_file or default_tokenizer_path(), length)
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(
    spark: SparkSession, source: str, order: int = 3
) -> DataFrame:
    """Score each document with an n-gram model, holding out 20% of the documents from training."""
    docs = read_table(spark, source, "documents").withColumn("held_out", _in_fold(1, 5))
    model = train_language_model(docs.where("NOT held_out"), order)
    return score_texts(docs, model, ["doc_id", "held_out"])


def infilling_examples(spark: SparkSession, source: str, seed: int = 1) -> DataFrame:
    """Build fill-in-the-middle training examples by moving most documents' middle to the end."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return fill_in_middle(docs, seed=seed).drop("text")


def infilling_checksums(spark: SparkSession, source: str, seed: int = 1) -> DataFrame:
    """Return the infilling examples with checksums of each output and its restored text."""
    output = F.col("output")
    checksums = {
        "output_sha256": F.sha2(output, 256),
        "restored_sha256": F.sha2(restore_text(output, F.col("form")), 256),
    }
    return infilling_examples(spark, source, seed).withColumns(checksums).drop("output")


def dataset_manifest(spark: SparkSession, source: str, fanout: int = 3) -> DataFrame:
    """Build a manifest with one Merkle root and an inclusion proof for each document."""
    return build_manifest(read_table(spark, source, "documents"), fanout)


def verify_dataset(spark: SparkSession, source: str, manifest: str) -> DataFrame:
    """Check which documents in a saved manifest are still present and unchanged in the corpus."""
    results = verify_documents(
        read_table(spark, source, "documents"), spark.read.parquet(manifest)
    )
    return results.select("doc_id", "source", "root", "folded_root", "verified")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
