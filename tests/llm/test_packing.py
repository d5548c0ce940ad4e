from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopweave.llm import tokens
from shopweave.llm.jobs import default_tokenizer_path, packed_pieces
from shopweave.llm.packing import OpenWindows, Piece, pack_documents, explode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 200)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = tokens.TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000 .!7é漢🌿'",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    rng = random.Random(11)
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(50)
        ] + [None]
        actual = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in actual] == expected


def test_packing_uses_best_fit_and_closes_fullest_window():
    windows = OpenWindows(capacity=10, limit=2)
    closed_windows = windows.pack(
        Piece(1, 0, size, bytes(4 * size)) for size in (5, 7, 2, 6, 5, 1)
    )
    assert [[piece.length for piece in window] for window in closed_windows] == [
        [7, 2],
        [5, 5],
    ]
    assert [[piece.length for piece in window] for window in windows.leftovers()] == [
        [6, 1]
    ]


@pytest.mark.parametrize("limit", [1, 3, 8])
def test_packing_matches_brute_force_best_fit(limit):
    def remaining_capacity(window):
        return 20 - sum(piece.length for piece in window)

    sizes = random.Random(limit).choices(range(1, 21), k=500)
    pieces = [
        Piece(doc_id, 0, size, bytes(4 * size)) for doc_id, size in enumerate(sizes)
    ]
    expected_open, expected_closed = [], []
    for piece in pieces:
        candidates = [
            window
            for window in expected_open
            if remaining_capacity(window) >= piece.length
        ]
        if not candidates:
            if len(expected_open) == limit:
                expected_closed.append(min(expected_open, key=remaining_capacity))
                expected_open.remove(expected_closed[-1])
            expected_open.append([])
        best_fit = min(candidates or expected_open[-1:], key=remaining_capacity)
        best_fit.append(piece)
        if not remaining_capacity(best_fit):
            expected_closed.append(best_fit)
            expected_open.remove(best_fit)
    windows = OpenWindows(capacity=20, limit=limit)
    assert list(windows.pack(pieces)) == expected_closed
    assert sorted(windows.leftovers()) == sorted(expected_open)


def test_packed_pieces_include_token_id_checksum(spark, tmp_path):
    rows = [(1, generate_prose(random.Random(13), 60)), (2, None), (3, "🌿")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 32]))
            for start in range(0, len(ids), 32)
        ]
    result = packed_pieces(spark, str(tmp_path), length=32).select(
        "doc_id", "start", "ids_crc32"
    )
    assert sorted(map(tuple, result.collect())) == expected


def test_packs_every_token_exactly_once_with_low_padding(spark):
    rng = random.Random(12)
    texts = [generate_prose(rng, rng.randint(1, 150)) for _ in range(400)] + [
        generate_prose(rng, 20_000)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "ids")
    packed = pack_documents(docs, default_tokenizer_path(), length=128, open_windows=16)

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 128):
            expected[doc_id, start, len(ids), *ids[start : start + 128]] += 1
    assert expected == Counter(
        (
            piece.doc_id,
            piece.start,
            piece.doc_tokens,
            *np.frombuffer(piece.ids, "<u4").tolist(),
        )
        for piece in explode_pieces(packed).collect()
    )

    sequences = packed.collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        end_offsets = np.cumsum([piece.length for piece in row.pieces]).tolist()
        assert [piece.offset for piece in row.pieces] == [0, *end_offsets[:-1]]
        assert row.n_tokens == end_offsets[-1] <= 128
        assert row.n_tokens + row.padding in (1, 2, 4, 8, 16, 32, 64, 128)
    assert sum(row.padding for row in sequences) < 0.02 * 128 * len(sequences)


def test_merges_partially_filled_windows_across_partitions(spark):
    docs = documents(
        spark, [(doc_id, "a few words") for doc_id in range(12)], partitions=6
    )
    assert [
        len(row.pieces)
        for row in pack_documents(docs, default_tokenizer_path()).collect()
    ] == [12]


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(documents(spark, []), default_tokenizer_path()).collect() == []
    )
