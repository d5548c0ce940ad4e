"""A log-frequency Bloom filter (Talbot and Osborne, 2007) for use within a single task.

Each count is quantised to a *level*, its bit length. A key at level j is inserted as the j events
(key, 1) to (key, j), and is looked up by probing those events in order until one is missing. Levels
are therefore never underestimated, and each level of overestimation requires another false positive.

The filter is blocked (Putze et al., 2007): all bits of an event fall in one 64-bit word, so each
probe is a single memory read.
"""

from __future__ import annotations

import numpy as np

from shopweave.llm.words import mix_hash

# These settings give a false positive rate of about 2% when the filter is at capacity.
BITS_PER_EVENT = 10
NUM_HASHES = 5

NUM_LEVELS = 64

# Midpoint of the range of counts at each level.
_EXPECTED_COUNTS = np.concatenate([[0], 1.5 * 2.0 ** np.arange(NUM_LEVELS - 1) - 0.5])
_SALTS = mix_hash(np.arange(1, NUM_LEVELS + 1, dtype=np.uint64))
_HASH_BIT_MASKS = 1 << (mix_hash(np.arange(4096 * NUM_HASHES, dtype=np.uint64)) >> 58)
_BIT_PATTERNS = np.bitwise_or.reduce(_HASH_BIT_MASKS.reshape(NUM_HASHES, -1))


def quantise(counts: np.ndarray) -> np.ndarray:
    """Map each count to its level: 0 for 0, 1 for 1, 2 for 2-3, 3 for 4-7, and so on."""
    return np.frexp(counts)[1].astype(np.uint8)


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the estimated count for each level."""
    return _EXPECTED_COUNTS[levels]


def filter_size_in_words(events: int) -> int:
    """Return the filter size, in 64-bit words, needed to hold the given number of events."""
    return events * BITS_PER_EVENT // 64 + 8


def build_filter(keys: np.ndarray, levels: np.ndarray, size: int) -> np.ndarray:
    """Build a filter of ``size`` words from unsigned 64-bit keys and their levels."""
    words = np.zeros(size, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_hash_events(keys, level, size))
    return words


def probe_levels(segments: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up the level of each key in the filter at ``segments[key % len(segments)]``."""
    num_segments, size = segments.shape
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    segment_offsets = (keys % num_segments).view(np.int64) * size
    for level in range(1, NUM_LEVELS):
        word_indices, masks = _hash_events(keys, level, size)
        hits = np.flatnonzero(
            segments.take(segment_offsets + word_indices) & masks == masks
        )
        if not len(hits):
            break
        active_indices = active_indices[hits]
        keys = keys[hits]
        segment_offsets = segment_offsets[hits]
        levels[active_indices] = level
    return levels


def _hash_events(
    keys: np.ndarray, level: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each (key, level) event."""
    hashes = mix_hash(keys + _SALTS[level])
    word_indices = (hashes >> 32) * np.uint64(size) >> 32
    return word_indices.view(np.int64), _BIT_PATTERNS.take(
        hashes.view(np.int64) & len(_BIT_PATTERNS) - 1
    )
