"""Document fingerprints using a homomorphic multiset hash (Bellare and Micciancio, 1997).

Each paragraph is hashed to a vector of 128 lanes, and a fingerprint is the sum of these vectors
modulo ``2 ** 32``. It therefore depends on paragraph counts but not on their order, and can be
updated incrementally by adding or subtracting a paragraph's vector, without rehashing the text.

The first 32 lanes are uniformly random and distinguish multisets. The others are 1 or -1, so their
sum is also a random projection of the multiset, which ``likeness`` uses to estimate similarity.
The hash protects against accidental collisions, not adversarial ones.

A paragraph is a line stripped of surrounding ASCII whitespace. Blank lines are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import shake_128
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.llm.frames import make_text_udf
from shopweave.llm.words import to_list_array

IDENTITY_LANES = 32
SKETCH_LANES = 96
LANES = IDENTITY_LANES + SKETCH_LANES

_PARAGRAPH_BATCH_SIZE = 8192


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of each row's full text, as an array of 128 integers.

    Null, empty and blank texts get an all-zero fingerprint. Rows are processed independently, so
    duplicate rows are kept and get equal fingerprints, and empty input gives empty output.
    """
    return docs.withColumn(output_col, fingerprint(F.col(text_col)))


def fingerprint(text: Column) -> Column:
    """Return the sum of the hash vectors of a text's paragraphs."""
    return make_text_udf(_sum_paragraph_hashes, pa.list_(pa.int32()))(text)


def insert_paragraphs(current: Column, text: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of ``text`` at any position."""
    return F.zip_with(
        current, fingerprint(text), lambda a, b: _wrap_to_int32(a.cast("bigint") + b)
    )


def delete_paragraphs(current: Column, text: Column) -> Column:
    """Return the fingerprint after deleting the paragraphs of ``text`` from the document."""
    return F.zip_with(
        current, fingerprint(text), lambda a, b: _wrap_to_int32(a.cast("bigint") - b)
    )


def combine_fingerprints(
    df: DataFrame, keys: Sequence[str] = (), fingerprint_col: str = "fingerprint"
) -> DataFrame:
    """Aggregate fingerprints by key, for example per source or over a whole corpus.

    The result does not depend on how the paragraphs are ordered or split into documents.
    """
    lane_sums = (
        F.sum(F.col(fingerprint_col)[lane].cast("decimal(10)")) % (1 << 32)
        for lane in range(LANES)
    )
    combined = F.transform(
        F.array(*lane_sums),
        lambda lane: _wrap_to_int32(F.zeroifnull(lane).cast("bigint")),
    )
    return df.groupBy(*keys).agg(combined.alias(fingerprint_col))


def likeness(first: Column, second: Column) -> Column:
    """Estimate the cosine similarity, from 0 to 1, of two documents' paragraph counts.

    The result is exactly 1 for equal fingerprints and 0 if only one text is blank. Otherwise the
    standard error is about 0.1. Paragraphs are hashed whole, so two single-paragraph texts are
    either equal or unrelated, however small the edit between them.
    """

    def dot_product(left: Column, right: Column) -> Column:
        sketches = (
            F.slice(vector, IDENTITY_LANES + 1, SKETCH_LANES)
            for vector in (left, right)
        )
        products = F.zip_with(*sketches, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    cosine = F.try_divide(
        dot_product(first, second),
        F.sqrt(dot_product(first, first) * dot_product(second, second)),
    )
    return F.least(F.greatest(cosine, (first == second).cast("double")), F.lit(1.0))


def to_hex(fingerprint_col: Column) -> Column:
    """Encode a fingerprint as 1,024 lowercase hexadecimal digits."""
    hex_lanes = F.transform(
        fingerprint_col, lambda lane: F.right(F.hex(lane + F.lit(1 << 40)), F.lit(8))
    )
    return F.lower(F.array_join(hex_lanes, ""))


def _wrap_to_int32(value: Column) -> Column:
    return F.shiftright(F.shiftleft(value, 32), 32).cast("int")


def _sum_paragraph_hashes(texts: pa.Array) -> pa.Array:
    digest_size = 4 * IDENTITY_LANES + SKETCH_LANES // 8
    paragraph_hashes = (
        (row_index, shake_128(paragraph).digest(digest_size))
        for row_index, text in enumerate(
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        for line in text.split(b"\n")
        if (paragraph := line.strip())
    )
    sums = np.zeros((len(texts), LANES), np.int32)
    while batch := list(islice(paragraph_hashes, _PARAGRAPH_BATCH_SIZE)):
        row_indices, digests = zip(*batch)
        digest_bytes = np.frombuffer(b"".join(digests), np.uint8).reshape(
            -1, digest_size
        )
        signs = (
            2
            * np.unpackbits(digest_bytes[:, 4 * IDENTITY_LANES :], axis=1).astype(
                np.int32
            )
            - 1
        )
        vectors = np.hstack([digest_bytes.view("<i4")[:, :IDENTITY_LANES], signs])
        unique_rows, row_starts = np.unique(row_indices, return_index=True)
        sums[unique_rows] += np.add.reduceat(vectors, row_starts, dtype=np.int32)
    return to_list_array(sums.ravel(), np.full(len(texts), LANES))
