"""Pack documents into training sequences with bounded-space best fit (Csirik and Johnson, 2001).

Each partition keeps a bounded number of windows (bins) open. Each piece is placed in the window
with the tightest fit. If none has room, a new window is opened, closing the fullest one if the limit
is reached. Only the windows still open at the end of a partition are shuffled: they are grouped
across partitions and repacked using best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import accumulate, count, islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm.frames import select_id_and_text, map_batches
from shopweave.llm.tokens import TextEncoder
from shopweave.llm.words import iter_chunks
from shopweave.sources.scratch import stage

ID_BYTES = 4

_PARTITIONS_PER_MERGE = 32
_ENCODED_BYTES = 4 << 20
_SEQUENCES_PER_BATCH = 1000

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "merge": pa.int64(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES


class OpenWindows:
    """A pool of at most ``limit`` partially filled sequences, sorted by remaining capacity."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.windows: list[tuple[int, int, list[Piece]]] = []
        self.ages = count()

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Place pieces by best fit and yield windows as they close. Ties go to the oldest window."""
        for piece in pieces:
            best_fit_index = bisect_left(self.windows, (piece.length,))
            if best_fit_index < len(self.windows):
                remaining, creation_order, contents = self.windows.pop(best_fit_index)
            else:
                if len(self.windows) == self.limit:
                    yield self.windows.pop(0)[2]
                remaining = self.capacity
                creation_order = next(self.ages)
                contents = []
            contents.append(piece)
            if piece.length == remaining:
                yield contents
            else:
                insort(
                    self.windows, (remaining - piece.length, creation_order, contents)
                )

    def leftovers(self) -> list[list[Piece]]:
        """Return the windows that are still open."""
        return [contents for _, _, contents in self.windows]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 1024,
    end_id: int = 0,
    open_windows: int = 256,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the tokens into sequences of ``length``.

    Returns one row per sequence: a unique ``sequence_id``, its unpadded token ``ids`` as
    little-endian unsigned 32-bit integers, ``n_tokens``, the required ``padding`` (0 if ``n_tokens``
    is a power of two, otherwise ``length - n_tokens``), and its ``pieces``. Only documents longer
    than ``length`` are split, into full sequences plus one piece for the remainder.

    Null or empty text produces only the end id. All rows are packed, including duplicates and rows
    with a null ``doc_id``. Other columns are ignored, and empty input produces no sequences. Which
    pieces share a sequence depends on the input partitioning and order.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("length and open_windows must be positive")
    tokenizer_definition = Path(tokenizer_file).read_text("utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )
    pack_args = tokenizer, length, end_id, open_windows
    packed = stage(
        map_batches(
            select_id_and_text(docs), _pack_partition, _SEQUENCES_SCHEMA, *pack_args
        )
    )
    merged = (
        packed.where(F.isnotnull("merge"))
        .groupBy("merge")
        .applyInArrow(
            lambda open_sequences: _merge_open_windows(open_sequences, length),
            packed.schema,
        )
    )
    n_tokens = (F.octet_length("ids") / ID_BYTES).cast("bigint")
    padding = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(length - n_tokens)
    return (
        packed.where(F.isnull("merge"))
        .union(merged)
        .select(
            "sequence_id",
            "ids",
            n_tokens.alias("n_tokens"),
            padding.alias("padding"),
            "pieces",
        )
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its document and sequence offsets and its token ``ids``."""
    piece_ids = F.substring(
        "ids", ID_BYTES * F.col("offset") + 1, ID_BYTES * F.col("length")
    )
    return sequences.select("sequence_id", F.inline("pieces"), "ids").withColumn(
        "ids", piece_ids
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    length: int,
    end_id: int,
    limit: int,
) -> Iterator[list[dict]]:
    # Workers reuse broadcast values across tasks, so storing the encoder there keeps its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = TextEncoder(tokenizer.value["definition"])
    encoder = tokenizer.value["encoder"]
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")

    def iter_pieces() -> Iterator[Piece]:
        for chunk in iter_chunks(batches, _ENCODED_BYTES):
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
            ):
                token_bytes = ids.astype("<u4").tobytes() + end_id_bytes
                doc_tokens = len(ids) + 1
                for start in range(0, doc_tokens, length):
                    yield Piece(
                        doc_id,
                        start,
                        doc_tokens,
                        _slice_token_ids(token_bytes, start, length),
                    )

    partition_id = TaskContext.get().partitionId()
    sequence_ids = count(partition_id << 32)
    windows = OpenWindows(length, limit)
    closed_rows = (
        _build_sequence_row(next(sequence_ids), contents)
        for contents in windows.pack(iter_pieces())
    )
    while rows := list(islice(closed_rows, _SEQUENCES_PER_BATCH)):
        yield rows
    merge_key = {"merge": partition_id // _PARTITIONS_PER_MERGE}
    yield [
        _build_sequence_row(next(sequence_ids), contents) | merge_key
        for contents in windows.leftovers()
    ]


def _merge_open_windows(open_sequences: pa.Table, length: int) -> pa.Table:
    """Repack open windows, reusing their sequence ids, unless that would produce more sequences."""
    rows = open_sequences.sort_by("sequence_id").to_pylist()
    pieces = [
        Piece(
            doc_id,
            start,
            doc_tokens,
            _slice_token_ids(row["ids"], offset, piece_length),
        )
        for row in rows
        for doc_id, start, piece_length, doc_tokens, offset in map(
            dict.values, row["pieces"]
        )
    ]
    windows = OpenWindows(length, len(pieces))
    merged = [
        *windows.pack(sorted(pieces, key=lambda piece: -piece.length)),
        *windows.leftovers(),
    ]
    if len(merged) <= len(rows):
        rows = [
            _build_sequence_row(row["sequence_id"], contents)
            for row, contents in zip(rows, merged)
        ]
    return pa.Table.from_pylist(rows, _SEQUENCES_SCHEMA)


def _slice_token_ids(token_bytes: bytes, start: int, length: int) -> bytes:
    return token_bytes[ID_BYTES * start : ID_BYTES * (start + length)]


def _build_sequence_row(sequence_id: int, pieces: list[Piece]) -> dict:
    offsets = accumulate((piece.length for piece in pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "ids": b"".join(piece.ids for piece in pieces),
        "pieces": [
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets)
        ],
    }
