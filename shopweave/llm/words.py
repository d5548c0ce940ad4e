"""Vectorized tokenization and hashing of text batches within a Spark task.

A word is a run of characters other than the space and the ASCII controls from tab to carriage
return. Words and n-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are processed in chunks of about this size to bound task memory. Each row also counts as a
# fixed number of overhead bytes, which bounds the number of rows per chunk.
CHUNK_BYTES = 1 << 20
ROW_BYTES = 256

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of about ``chunk_bytes`` bytes each. A single text is never split."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(ROW_BYTES)
    )
    split_points = np.flatnonzero(np.diff(ends // chunk_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches with a ``text`` column into chunks of about ``chunk_bytes`` bytes."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice]
        release_unused_memory()


def release_unused_memory() -> None:
    """Return unused memory to the OS so that a reused worker does not retain its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, treating null as empty and replacing invalid bytes."""
    values = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") for value in values]


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to mix the bits of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists with the lengths in ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def pack_arrays(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Like ``to_list_array``, but pack each list as binary to avoid per-element work in Spark."""
    buffers = counts_to_offsets(counts) * values.itemsize, values.tobytes()
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(counts), [None, *map(pa.py_buffer, buffers)]
    )
    return packed.cast(pa.binary())


def unpack_arrays(
    packed: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and counts passed to ``pack_arrays``. Nulls are treated as empty."""
    packed = packed.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = packed.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(packed) + 1, 8 * packed.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and one occurrence of each."""
    order = np.argsort(values)
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = np.diff(values[order]) == 0
    is_duplicate, is_representative = np.zeros((2, len(values)), bool)
    is_duplicate[order[equals_previous[1:] | equals_previous[:-1]]] = True
    is_representative[order[equals_previous[1:] & ~equals_previous[:-1]]] = True
    return is_duplicate, is_representative


def build_range_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` that is true within any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` has
    ``counts[t]`` words starting at word ``firsts[t]``; its bytes follow a space at ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        empty, space = pa.array([b"", b" "], pa.large_binary())
        binary = texts.cast(pa.large_binary()).fill_null(empty)
        _, offsets, data = pc.binary_join_element_wise(empty, binary, space).buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.data = np.full(self.offsets[-1] + 8, ord(" "), np.uint8)
        self.data[:-8] = np.frombuffer(data, np.uint8, self.offsets[-1])
        self.blank = (self.data == ord(" ")) | (self.data - np.uint8(ord("\t")) <= 4)

        boundaries = np.flatnonzero(self.blank[1:] != self.blank[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        word_offsets = np.searchsorted(self.starts, self.offsets)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as a binary array."""
        buffers = counts_to_offsets(self.ends - self.starts), self.data[~self.blank]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        heads = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix_hash(heads + lengths.view(np.uint64) * np.uint64(_HASH_BASE))

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        tails = mix_hash(
            blocks[self.starts[word_idx] + offsets] & masks
        ) + offsets.view(np.uint64)
        hashes[long_words] += np.add.reduceat(
            mix_hash(tails), counts_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of each n-gram of ``width`` words within a single text."""
        return concat_ranges(self.firsts, np.maximum(self.counts - width + 1, 0))

    def in_repeated_window(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words in any n-gram of ``width`` words repeated within its text."""
        starts = self.windows(width)
        keys = SpanHasher(hashes).hashes(starts, width) + self.owners[starts].view(
            np.uint64
        )
        starts = starts[repeats(keys)[0]]
        return build_range_mask(starts, starts + width, len(self))


class SpanHasher:
    """Polynomial hashing of word spans, in constant time per span using prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        powers = np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64))
        self.sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
        )
        self.inverses = np.cumprod(
            np.full(len(self.sums), _HASH_BASE_INVERSE, np.uint64)
        )

    def hashes(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Hash the spans of ``widths`` words that begin at ``starts``."""
        return mix_hash(
            (self.sums[starts + widths] - self.sums[starts]) * self.inverses[starts]
        )
