"""Collinear chaining and alignment of exact matches between two word sequences."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from shopweave.llm.words import counts_to_offsets

# Penalty for each word a chain skips in either text. A matched word scores 1.
GAP_PENALTY = 0.1

# Floating-point tolerance for passages exactly at the minimum identity.
_EPSILON = 1e-9

# Number of index bits in each source's bigram hash table.
_SLOT_BITS = 13

# A batch of text excerpts: their concatenated 32-bit word hashes and the length of each excerpt.
Excerpts = tuple[np.ndarray, np.ndarray]


class Match(NamedTuple):
    """Exact match of ``length`` words at ``start`` in a text and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length

    def gap_after(self, previous: Match) -> int:
        """Return the edit count between ``previous`` and this match, if no words between match."""
        start, source_start, length = previous
        return max(self.start - start, self.source_start - source_start) - length


class MaxFenwickTree:
    """Fenwick tree for prefix-maximum queries over ``(score, item)`` pairs in O(log n) time."""

    def __init__(self, size: int):
        self.nodes = [(float("-inf"), -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self.nodes):
            self.nodes[index] = max(self.nodes[index], entry)
            index += index & -index

    def best(self, prefix_length: int) -> tuple[float, int]:
        max_entry = self.nodes[0]
        while prefix_length:
            max_entry = max(max_entry, self.nodes[prefix_length])
            prefix_length &= prefix_length - 1
        return max_entry


def find_collinear_chains(
    matches: Sequence[Match], max_gap: int
) -> Iterator[list[Match]]:
    """Group matches into chains that advance in both texts, yielding the highest-scoring first.

    The gap cost is linear, so it separates into one term for each of two adjacent matches. A sweep
    over the text can therefore index finished matches in a Fenwick tree by source end position and
    find the best predecessor in one query. Chains are split at gaps longer than ``max_gap`` words.
    """
    matches = sorted(matches)
    if len(matches) == 1:
        yield matches
        return
    source_ends = sorted({match.source_end for match in matches})
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    tree = MaxFenwickTree(len(source_ends))
    scores, predecessors = [], []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            index = pending.pop()
            finished = matches[index]
            adjusted_score = scores[index] + GAP_PENALTY * (
                finished.end + finished.source_end
            )
            tree.offer(
                bisect_left(source_ends, finished.source_end), (adjusted_score, index)
            )
        adjusted_score, index = tree.best(bisect_right(source_ends, match.source_start))
        gain = adjusted_score - GAP_PENALTY * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda index: (-scores[index], index)):
        chain = []
        while index in unused and (
            not chain or chain[-1].gap_after(matches[index]) <= max_gap
        ):
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def min_intact_ngrams(ngram_size: int, min_words: int, min_identity: float) -> int:
    """Return the minimum number of n-grams left intact by the edits in a qualifying passage.

    Each edit breaks at most ``ngram_size`` n-grams. A passage of twice the minimum length has a
    half whose identity is at least that of the whole, so longer passages need not be checked.
    """
    lengths = range(min_words, 2 * min_words)
    intact_counts = (
        length + 1 - ngram_size * (int(length * (1 - min_identity) + _EPSILON) + 1)
        for length in lengths
    )
    return max(min(intact_counts), 0)


def count_shared_bigrams(words: list[int], source: list[int]) -> int:
    """Count the bigrams of a text that occur anywhere in its source."""
    return sum(map(set(pairwise(source)).__contains__, pairwise(words)))


def shared_bigrams_upper_bound(texts: Excerpts, sources: Excerpts) -> np.ndarray:
    """Return an upper bound on ``count_shared_bigrams`` for each text/source pair in a batch."""

    def hash_to_slots(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        hashes = (words * np.uint32(0x9E3779B1) + np.roll(words, -1)) >> (
            32 - _SLOT_BITS
        )
        return np.repeat(np.arange(len(sizes)) << _SLOT_BITS, sizes) + hashes

    num_texts = len(texts[1])
    text_slots = hash_to_slots(*texts)
    in_source = np.zeros(num_texts << _SLOT_BITS, bool)
    in_source[hash_to_slots(*sources)] = True
    return np.bincount(
        text_slots[in_source[text_slots]] >> _SLOT_BITS, minlength=num_texts
    )


def align_chain(
    words: list[int],
    source: list[int],
    chain: list[Match],
    min_words: int,
    min_identity: float,
    seed_length: int,
) -> Iterator[tuple[Match, Match, float]]:
    """Yield ``(first match, last match, identity)`` for each aligned passage along a chain.

    Identity is ``matched words / (matched words + edits)``. Every match of at least ``min_words``
    words is contained in some passage.
    """
    passages = []
    for segment in _extract_passages(
        _build_alignment(words, source, chain), min_words, min_identity, seed_length
    ):
        num_matched = sum(match.length for match in segment)
        num_edits = sum(map(Match.gap_after, segment[1:], segment))
        passages.append(
            (segment[0], segment[-1], num_matched / (num_matched + num_edits))
        )
    yield from passages
    for match in chain:
        if match.length >= min_words and not any(
            first.start <= match.start and match.end <= last.end
            for first, last, _ in passages
        ):
            yield match, match, 1.0


def align_words(words: list[int], source: list[int]) -> list[tuple[int, int]]:
    """Return the index pairs of matching words in a minimum edit distance alignment.

    Each row of the distance matrix is stored as two bit vectors marking its positive and negative
    deltas (Myers, 1999).
    """
    position_masks: dict[int, int] = {}
    for position, word in enumerate(source):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(source)) - 1
    rows = [(full_mask, 0)]
    for word in words:
        row_pos, row_neg = rows[-1]
        match_or_neg = position_masks.get(word, 0) | row_neg
        diag_zero = ((match_or_neg & row_pos) + row_pos) ^ row_pos | match_or_neg
        col_pos = (row_neg | ~(diag_zero | row_pos)) << 1 | 1
        col_neg = (diag_zero & row_pos) << 1
        rows.append(
            (
                (col_neg | ~(diag_zero | col_pos)) & full_mask,
                diag_zero & col_pos & full_mask,
            )
        )

    def get_distance(row: int, column: int) -> int:
        (row_pos, row_neg), prefix_mask = rows[row], (1 << column) - 1
        return (
            row
            + (row_pos & prefix_mask).bit_count()
            - (row_neg & prefix_mask).bit_count()
        )

    pairs, row, column = [], len(words), len(source)
    num_edits = get_distance(row, column)
    while row and column:
        if words[row - 1] == source[column - 1]:
            row, column = row - 1, column - 1
            pairs.append((row, column))
            continue
        num_edits -= 1
        if get_distance(row - 1, column - 1) == num_edits:
            row, column = row - 1, column - 1
        elif get_distance(row - 1, column) == num_edits:
            row -= 1
        else:
            column -= 1
    return pairs[::-1]


def extend_matches(
    texts: Excerpts,
    sources: Excerpts,
    pair_indices: np.ndarray,
    matches: np.ndarray,
    max_extension: int,
) -> np.ndarray:
    """Extend each row of ``matches`` by up to ``max_extension`` matching words on each side.

    ``pair_indices`` gives the text/source pair that each match belongs to.
    """
    (words, sizes), (source, source_sizes) = texts, sources
    start, source_start, length = matches.T
    text_offsets = counts_to_offsets(sizes)[pair_indices] + start
    source_offsets = counts_to_offsets(source_sizes)[pair_indices] + source_start

    def count_matching_words(
        offset: np.ndarray | int, step: int, limits: np.ndarray
    ) -> np.ndarray:
        text_pos = text_offsets + offset
        source_pos = source_offsets + offset
        run_lengths = np.zeros_like(limits)
        active = np.arange(len(limits))
        for distance in range(max_extension):
            active = active[limits[active] > distance]
            shift = step * distance
            active = active[
                words[text_pos[active] + shift] == source[source_pos[active] + shift]
            ]
            run_lengths[active] += 1
        return run_lengths

    right_limits = (
        np.minimum(
            sizes[pair_indices] - start, source_sizes[pair_indices] - source_start
        )
        - length
    )
    left_extension = count_matching_words(-1, -1, np.minimum(start, source_start))
    right_extension = count_matching_words(length, 1, right_limits)
    return np.column_stack(
        [
            start - left_extension,
            source_start - left_extension,
            left_extension + length + right_extension,
        ]
    )


def _build_alignment(
    words: list[int], source: list[int], chain: list[Match]
) -> list[Match]:
    """Return the chain's matches plus the matching words before, between and after them."""

    def align_gap(
        start: int, source_start: int, end: int, source_end: int
    ) -> list[Match]:
        pairs = align_words(words[start:end], source[source_start:source_end])
        return [
            Match(start + text_pos, source_start + source_pos, 1)
            for text_pos, source_pos in pairs
        ]

    flank_length = min(chain[0].start, chain[0].source_start)
    end, source_end = (
        chain[0].start - flank_length,
        chain[0].source_start - flank_length,
    )
    alignment = []
    for start, source_start, length in chain:
        overlap = max(end - start, source_end - source_start, 0)
        if overlap < length:
            trimmed = Match(start + overlap, source_start + overlap, length - overlap)
            alignment += [
                *align_gap(end, source_end, trimmed.start, trimmed.source_start),
                trimmed,
            ]
            end, source_end = trimmed.end, trimmed.source_end
    flank_length = min(len(words) - end, len(source) - source_end)
    return alignment + align_gap(
        end, source_end, end + flank_length, source_end + flank_length
    )


def _extract_passages(
    alignment: list[Match], min_words: int, min_identity: float, seed_length: int
) -> Iterator[list[Match]]:
    """Yield the best-scoring alignment segments that meet the length and identity thresholds.

    Clustered edits can split a passage into segments that are too short. Any such segment with at
    least ``seed_length`` matched words is expanded to the best-scoring passage containing it. Each
    passage is then extended at both ends, as far as at least half of the added words match and its
    identity stays at or above ``min_identity``.
    """
    start_scores, end_scores, net_matches = [], [], []
    for index, match in enumerate(alignment):
        num_edits = match.gap_after(alignment[index - 1])
        net_matches.append(match.length + (net_matches[-1] - num_edits if index else 0))
        start_scores.append(end_scores[-1] - min_identity * num_edits if index else 0)
        end_scores.append(start_scores[-1] + (1 - min_identity) * match.length)
    ends = [match.end for match in alignment]
    starts = [match.start for match in alignment]
    indices = range(len(alignment))
    prefix_argmin = list(
        accumulate(
            indices, lambda best, index: min(best, index, key=start_scores.__getitem__)
        )
    )
    suffix_argmax = accumulate(
        indices[::-1], lambda best, index: max(best, index, key=end_scores.__getitem__)
    )
    suffix_argmax = list(suffix_argmax)[::-1]

    last_covered = -1
    for first, last in _maximal_scoring_segments(alignment, min_identity):
        if last <= last_covered:
            continue
        if ends[last] - starts[first] < min_words:
            if sum(match.length for match in alignment[first : last + 1]) < seed_length:
                continue
            cutoff = bisect_right(starts, ends[last] - min_words)
            candidates = []
            for left in [
                *prefix_argmin[max(cutoff - 1, 0) : cutoff],
                *range(cutoff, first + 1),
            ]:
                right = max(last, bisect_left(ends, starts[left] + min_words))
                if right < len(alignment):
                    candidates.append(
                        (
                            end_scores[suffix_argmax[right]] - start_scores[left],
                            left,
                            suffix_argmax[right],
                        )
                    )
            score, first, last = max(candidates, default=(-1, 0, 0))
            if score < -_EPSILON:
                continue
        right_candidates = (
            right
            for right in indices[last:]
            if end_scores[right] - start_scores[first] >= -_EPSILON
        )
        last_covered = last = max(
            right_candidates, key=lambda right: (net_matches[right], right)
        )
        left_candidates = (
            left
            for left in indices[: first + 1]
            if end_scores[last] - start_scores[left] >= -_EPSILON
        )
        first = min(
            left_candidates, key=lambda left: net_matches[left] - alignment[left].length
        )
        yield alignment[first : last + 1]


def _maximal_scoring_segments(
    alignment: list[Match], min_identity: float
) -> list[tuple[int, int]]:
    """Find all maximal-scoring segments (Ruzzo and Tompa, 1999); ``min_identity`` scores zero."""
    segments: list[tuple[float, float, int, int]] = []
    end_score = 0.0
    for last, match in enumerate(alignment):
        start_score = (
            end_score - min_identity * match.gap_after(alignment[last - 1])
            if last
            else 0.0
        )
        first, end_score = last, start_score + (1 - min_identity) * match.length
        for index in reversed(range(len(segments))):
            prev_start_score, prev_end_score, prev_first, _ = segments[index]
            if prev_start_score < start_score:
                if prev_end_score >= end_score:
                    break
                start_score, first = prev_start_score, prev_first
                del segments[index:]
        segments.append((start_score, end_score, first, last))
    return [(first, last) for _, _, first, last in segments]
