"""Turning many texts into token ids inside a task, with a ``tokenizers`` definition."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from shopweave.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    decode_texts,
    to_list_array,
    concat_ranges,
)

# The words whose ids are remembered; the later half of them is forgotten when there are more.
_REMEMBERED_WORDS = 1_000_000
_WORD_BATCH_SIZE = 4096


class TextEncoder:
    """Gives the ids of ``tokenizer.encode(text, add_special_tokens=False)``, never truncated.

    No token of a byte-level BPE runs from a word into the white space after it. For such a
    tokenizer, each distinct word is therefore encoded once, with the white space before it.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenize = partial(tokenizer.encode, add_special_tokens=False)
        splitter = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        self.by_words = (
            tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and not any(
                token.rstrip or any(map(str.isspace, token.content)) for token in added
            )
        )
        self.known = pa.array([], pa.large_binary())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none for null."""
        if not self.by_words:
            return [
                np.array(self.tokenize(text).ids, np.uint32)
                for text in decode_texts(texts)
            ]
        spellings, bounds = _split_after_words(texts)
        spellings = spellings.dictionary_encode()
        ids = self._look_up(spellings.dictionary)
        words = spellings.indices.to_numpy()
        offsets = ids.offsets.to_numpy()
        lengths = np.diff(offsets)[words]
        flat = ids.values.to_numpy()[concat_ranges(offsets[words], lengths)]
        ends = counts_to_offsets(lengths)
        return [
            flat[start:end]
            for start, end in zip(ends[bounds[:-1] + 1], ends[bounds[1:]])
        ]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self.known) > _REMEMBERED_WORDS:
            kept = _REMEMBERED_WORDS // 2
            self.known, self.known_ids = self.known[:kept], self.known_ids[:kept]
        asked = pc.index_in(self.known, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[asked[asked >= 0]] = np.flatnonzero(asked >= 0)
        new = words.filter(places < 0)
        places[places < 0] = len(self.known) + np.arange(len(new))
        parts = (
            new[start:][:_WORD_BATCH_SIZE]
            for start in range(0, len(new), _WORD_BATCH_SIZE)
        )
        self.known_ids = pa.concat_arrays(
            [self.known_ids, *map(self._encode_words, parts)]
        )
        self.known = pa.concat_arrays([self.known, new])
        return self.known_ids.take(places)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        found = self.tokenize(decode_texts(words), is_pretokenized=True)
        counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        return to_list_array(np.array(found.ids, np.uint32), counts)


def _split_after_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of the texts, and where each text's begin. Its first piece is only a separator."""
    words = TokenizedTexts(texts)
    # A word whose last character could be white space beyond ASCII stays joined to the next one.
    lead = words.data[words.ends - 3]
    unsafe = (words.data[words.ends - 2] == 0xC2) | ((lead >= 0xE1) & (lead <= 0xE3))
    is_cut = np.zeros(len(words.data), bool)
    is_cut[
        np.concatenate([words.ends[~unsafe], words.offsets, words.offsets[:-1] + 1])
    ] = True
    cuts = np.flatnonzero(is_cut)
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(words.data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)
    return pieces, np.searchsorted(cuts, words.offsets)
