"""Test sequence packing: placement matches brute force, and token IDs round-trip losslessly."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopspan.llm import packing
from shopspan.llm.packing import Piece, SumOfSquaresPacker, pack, pack_documents
from shopspan.llm.queries import sequence_packing
from shopspan.llm.tokens import Encoder, TokenizerFile, default_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_sample_column


def _encode_texts(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


def _sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return np.array(list(lengths.values()))


def _make_piece(doc_id, length):
    return Piece(doc_id, length, 0, np.arange(length))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_distinct_words_matches_reference_tokenizer(name):
    path = Path(default_tokenizer_path()).with_name(name)
    parts = [*" \n\t\r\x0b\x1c\x85\xa0  　'.<é한🍜1\0", " ", "s", "ab", "<|endoftext|>"]
    rng = random.Random(0)
    encoder = Encoder(TokenizerFile.read(path))
    tokenizer = Tokenizer.from_file(str(path))
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1_500)]
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert list(map(list, encoder.encode(pa.array(texts)))) == [
            encoding.ids for encoding in expected
        ]
    assert [len(ids) for ids in encoder.encode(pa.array(["", ""]))] == [0, 0]


def test_flushes_only_fullest_window_at_open_window_limit(monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN_WINDOWS", 3)
    lengths = [60, 80, 70, 65, 55, 99, 98, 97]
    windows = list(
        pack((_make_piece(*args) for args in enumerate(lengths)), 100, min_cut=5)
    )
    assert [(piece.doc_id, len(piece.ids)) for piece in windows[0]] == [
        (1, 80),
        (3, 20),
    ]
    packed_tokens = sorted(
        (piece.doc_id, i) for window in windows for piece in window for i in piece.ids
    )
    assert packed_tokens == [
        (doc_id, i) for doc_id, length in enumerate(lengths) for i in range(length)
    ]


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(12)

    def compute_cost(level, size):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for doc_id in range(1_000):
        size = rng.choice([2, 3, 5, 7, 7, 8, 12])
        levels = [
            level for level in range(13 - size) if level == 0 or packer.counts[level]
        ]
        assert packer.best_level(size) == min(
            levels, key=lambda x: (compute_cost(x, size), -x)
        )
        packer.add(_make_piece(doc_id, size))


def test_short_documents_stay_intact_when_splitting_is_disabled():
    rng = random.Random(0)
    pieces = [_make_piece(doc_id, rng.randint(1, 40)) for doc_id in range(3_000)]
    windows = list(pack(pieces, 64, min_cut=65))
    assert sum(map(len, windows)) == len(pieces)
    assert len(windows) * 64 < 1.02 * sum(piece.doc_tokens for piece in pieces)


def test_documents_too_long_to_share_a_window_are_split_and_streamed():
    windows = pack((_make_piece(doc_id, 40) for doc_id in range(10**9)), 64, min_cut=1)
    assert all(sum(len(piece.ids) for piece in next(windows)) == 64 for _ in range(100))


def test_pieces_reassemble_into_original_token_ids(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 127,
        *(prose(n, n * 3) for n in range(60)),
    ]
    pieces = pack_documents(
        documents(spark, texts), sequence_tokens=64, min_cut_tokens=4
    ).collect()
    assert _sequence_lengths(pieces).max() == 64
    rebuilt = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (4 * piece.start, 4 * piece.length) == (
            len(rebuilt[piece.doc_id]),
            len(piece.ids),
        )
        rebuilt[piece.doc_id] += piece.ids
    assert rebuilt == {
        doc_id: ids.tobytes() for doc_id, ids in enumerate(_encode_texts(texts))
    }


def test_duplicate_rows_and_null_ids_are_all_packed(spark):
    pieces = pack_documents(
        documents(spark, ["a", "a", "a"], [4, 4, None]).coalesce(1)
    ).collect()
    assert [(piece.doc_id, piece.offset) for piece in pieces] == [
        (None, 0),
        (4, 2),
        (4, 4),
    ]


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_query_has_correct_checksums_and_low_padding(spark, data_dir):
    pieces = sequence_packing(spark, data_dir).collect()
    token_ids = _encode_texts(read_sample_column(data_dir, "documents", "text"))
    lengths = _sequence_lengths(pieces)
    assert lengths.sum() == sum(map(len, token_ids))
    assert 0.98 * 2048 < lengths.mean() <= lengths.max() == 2048
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
