"""A quality classifier that learns from document labels which passages matter.

A document is a bag of passages. Each passage is described by the shares of its kinds of characters,
word lengths and hashed words, and by how much it repeats. ``attention`` encodes and weighs them.
"""

from __future__ import annotations

import pickle
import string
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm.attention import Weights, attend, fit
from shopweave.llm.frames import annotate, id_and_text, map_batches, text_function
from shopweave.llm.words import Words, bounds_of, lists_of, ranges, return_free_memory
from shopweave.sources.scratch import scratch_scope, stage

PASSAGE_WORDS = 64

# Kinds of bytes. Every punctuation mark is a kind of its own; all bytes not listed are one more.
_BYTE_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(128, 256)),
    *(mark.encode() for mark in string.punctuation),
)
_KIND_OF_BYTE = np.array(
    [
        [*(byte in kind for kind in _BYTE_KINDS), True].index(True)
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
_FEATURES = len(_BYTE_KINDS) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + 4

_BAGS = pa.schema(
    {
        "doc_id": pa.int64(),
        "label": pa.float64(),
        "features": pa.list_(pa.float32()),
        "size": pa.int32(),
    }
)
_MODEL = pa.schema({"weights": pa.binary()})
_SCORES = pa.schema(
    {
        "score": pa.float64(),
        "predicted": pa.int32(),
        "n_passages": pa.int64(),
        "top_passage": pa.int64(),
        "top_attention": pa.float64(),
    }
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_passages: int = 100_000,
    seed: int = 0,
) -> Weights:
    """Learn from ``labels``, which has ``doc_id`` and a ``quality`` of 0 or 1.

    The model is fitted on a sample of the labelled documents, chosen by a hash of their ids: at
    most ``max_documents`` whole documents with at most ``max_passages`` passages together. A task
    does the fitting, so the driver receives the weights alone.

    Null labels and labels without a document are ignored. Several labels of one id count as their
    mean, and of several texts the greatest counts. Without any label, every score is 0.5.
    """
    texts = id_and_text(docs)
    order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    chosen = (
        labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.avg("quality").alias("label"))
        .dropna()
        .join(texts, "doc_id", "left_semi")
        .orderBy(*order)
        .limit(max_documents)
    )
    with scratch_scope():
        bags = stage(
            texts.join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .withColumn(
                "features", text_function(_bags, pa.list_(pa.float32()))(F.col("text"))
            )
            .select("doc_id", "label", "features", F.size("features").alias("size"))
        )
        room, left_out = max_passages * _FEATURES, []
        for doc_id, size in (
            bags.select("doc_id", "size").orderBy(*order).take(max_documents)
        ):
            if size <= room:
                room -= size
            else:
                left_out.append(doc_id)
        sample = bags.where(~F.col("doc_id").isin(left_out)).coalesce(1)
        models = map_batches(sample, _model, _MODEL, seed).collect()
    return pickle.loads(models[0].weights) if models else _fitted([], seed)


def score_quality(
    docs: DataFrame, model: Weights, threshold: float = 0.3, into: str = "score"
) -> DataFrame:
    """Score every passage of each row's ``text``. ``into`` names the column of the score.

    Adds ``score`` (from 0 to 1), ``predicted`` (1 from ``threshold`` up), ``n_passages``, and the
    number from 0 and the weight of the passage that counts most: ``top_passage``, the first in a
    tie, and ``top_attention``. A null or blank text is scored as one empty passage. Rows do not
    affect one another, so repeated rows stay, and an empty table stays empty.
    """
    return annotate(
        docs, partial(_score, model, threshold), _SCORES, F.col("text"), score=into
    )


def drop_low_quality(
    docs: DataFrame, model: Weights, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows, unchanged, that ``score_quality`` scores at ``threshold`` or higher."""
    score = text_function(
        lambda texts: pa.array(attend(model, *passage_features(texts)).scores),
        pa.float64(),
    )
    return docs.where(score(F.col("text")) >= threshold)


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and the number of passages of each text.

    A text is divided evenly into passages of at most ``PASSAGE_WORDS`` words.
    """
    words = Words(texts)
    hashes = words.hashes()
    counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    total, owners = int(counts.sum()), words.owners
    places = ranges(0, words.counts)
    passages = (
        bounds_of(counts)[owners] + places * counts[owners] // words.counts[owners]
    )
    sizes = np.bincount(passages, minlength=total)

    def shares(rows: np.ndarray, bins: np.ndarray, width: int) -> np.ndarray:
        found = np.bincount(rows * width + bins, minlength=total * width).reshape(
            total, width
        )
        return (found / np.maximum(found.sum(axis=1, keepdims=True), 1)).astype(
            np.float32
        )

    # A word brings the one blank before it along, which tells lines from running text.
    lengths = words.ends - words.starts
    counted = ~words.blank
    counted[words.starts - 1] = True
    kinds = _KIND_OF_BYTE[words.data[counted]]
    spellings = np.sort(passages << 32 | (hashes >> 32).view(np.int64))
    features = [
        shares(np.repeat(passages, lengths + 1), kinds, len(_BYTE_KINDS) + 1),
        shares(passages, np.minimum(lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS),
        shares(passages, (hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS),
        shares(passages, np.diff(spellings, prepend=-1) == 0, 2)[:, 1:],
        shares(passages, (hashes == np.roll(hashes, 1)) & (places > 0), 2)[:, 1:],
        shares(passages, words.in_repeated_window(hashes, 3), 2)[:, 1:],
        (sizes / PASSAGE_WORDS).astype(np.float32)[:, None],
    ]
    return np.sqrt(np.hstack(features)), counts


def _bags(texts: pa.Array) -> pa.Array:
    features, counts = passage_features(texts)
    return lists_of(features.ravel(), counts * _FEATURES)


def _fitted(bags: Iterable[pa.RecordBatch], seed: int) -> Weights:
    sample = pa.Table.from_batches(
        (batch.cast(_BAGS) for batch in bags), _BAGS
    ).sort_by("doc_id")
    instances = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, _FEATURES)
    return fit(
        instances,
        sample["size"].to_numpy() // _FEATURES,
        sample["label"].to_numpy(),
        seed,
    )


def _model(bags: Iterator[pa.RecordBatch], seed: int) -> Iterator[list[dict]]:
    model = _fitted(bags, seed)
    return_free_memory()
    yield [{"weights": pickle.dumps(model)}]


def _score(model: Weights, threshold: float, texts: pa.Array) -> dict:
    features, counts = passage_features(texts)
    found = attend(model, features, counts)
    firsts = bounds_of(counts)[:-1]
    top = np.lexsort((-found.attention, np.repeat(firsts, counts)))[firsts]
    return {
        "score": found.scores,
        "predicted": (found.scores >= threshold).astype(np.int32),
        "n_passages": counts,
        "top_passage": top - firsts,
        "top_attention": found.attention[top],
    }
