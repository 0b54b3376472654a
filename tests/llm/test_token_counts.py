"""Test chunked token counts against the tokenizers' full-text counts. All texts are synthetic."""

import logging
import os
import random
import re
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, pre_tokenizers

from shopspan.llm.queries import token_counts
from shopspan.llm.token_counters import (
    PLAIN_CHARACTERS,
    CounterFile,
    WordEndBpeTokenCounter,
)
from shopspan.llm.token_counts import (
    ChunkingConfig,
    ChunkOverlap,
    count_tokens,
    stable_boundaries,
    widen_failed_overlaps,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_sample_column
from tests.support import assert_same_rows

WORD_BPE_FILE = "word_bpe_49k.json"
TOKENIZER_FILES = [WORD_BPE_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
# Fragments whose tokenization depends on context or changes when they are split.
EDGE_CASE_FRAGMENTS = [
    *(" ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "　", "\x00", "▁"),
    *(
        "'",
        "'s",
        "'LL",
        "'re",
        "l",
        "s",
        "!",
        "...",
        "7",
        "2024",
        "½",
        "the",
        "Unbelievable",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "</w>", "<s>"),
    *("e", "́", "̣̇", "İ", "ΟΔΟΣ", "ß", "ᄒ", "ᅡ", "ᆫ", "中文。", "🍜", "≠"),
]


def _tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _load_reference_counter(name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=_tokenizer_path(name))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_edge_case_text(seed, n_fragments):
    rng = random.Random(seed)
    fragments = rng.sample(
        EDGE_CASE_FRAGMENTS, rng.randint(2, len(EDGE_CASE_FRAGMENTS))
    )
    return "".join(
        rng.choices(fragments + [" "] * (seed % 2 * len(fragments) // 2), k=n_fragments)
    )


def _expected_counts(name, ids, texts):
    count = _load_reference_counter(name)
    return [
        (i, len((text or "").encode()), count(text or ""))
        for i, text in zip(ids, texts)
    ]


def test_plain_word_fast_path_matches_reference_counts():
    counter = CounterFile.read(_tokenizer_path(WORD_BPE_FILE)).open()
    plain_chars = re.findall(f"[{PLAIN_CHARACTERS}]", "".join(map(chr, range(0x500))))
    texts = [f"{c} a{c}b {c}'S !{c}? 1{c}{c}" for c in plain_chars]
    texts += [_make_edge_case_text(seed, 30) for seed in range(2_000)]
    assert isinstance(counter, WordEndBpeTokenCounter)
    assert counter.count(pa.array(texts)).tolist() == list(
        map(_load_reference_counter(WORD_BPE_FILE), texts)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_merging_chunks_at_any_shared_boundary_matches_full_text_count(name):
    counter = CounterFile.read(_tokenizer_path(name)).open()
    chunking = ChunkingConfig(200, 50)
    n_merged = 0
    for text in (_make_edge_case_text(seed, 150) for seed in range(1_500)):
        chunks = [
            text[start : start + chunking.size] for start in chunking.starts(len(text))
        ]
        overlap_counts = []
        for left, right in pairwise(chunks):
            tail = stable_boundaries(counter, left, chunking.overlap, at_end=True)
            head = stable_boundaries(counter, right, chunking.overlap, at_end=False)
            overlap_counts.append(
                {tail[boundary] + head[boundary] for boundary in tail.keys() & head}
            )
        if overlap_counts and all(overlap_counts):
            n_merged += 1
            total = counter.count(pa.array(chunks)).sum() - sum(
                count for (count,) in overlap_counts
            )
            assert total == _load_reference_counter(name)(text), text
    assert n_merged > 300


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_large_and_duplicate_documents(spark, name):
    long_text = prose(0, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(_make_edge_case_text(seed, 900) for seed in range(20)),
        *[long_text] * 3,
        long_text[1:],
    ]
    ids = [*range(len(texts) - 4), None, 99, 99, 99]
    counts = count_tokens(
        documents(spark, texts, ids), _tokenizer_path(name), 1_000, overlap_chars=80
    )
    assert_same_rows(counts, _expected_counts(name, ids, texts))


def test_overlaps_widen_only_for_documents_that_need_it(spark, no_broadcast, caplog):
    texts = [
        prose(1, 3_000),
        "中文的句子。" * 3_000,
        f"{prose(2, 900)} {'x' * 600} " * 3,
    ]
    with caplog.at_level(logging.INFO, "shopspan"):
        counts = count_tokens(
            documents(spark, texts), chunk_chars=400, overlap_chars=100
        )
    assert caplog.messages[0] == "1 documents need overlaps of 800 characters"
    assert_same_rows(counts, _expected_counts(WORD_BPE_FILE, range(3), texts))


def test_widened_overlap_replaces_adjacent_overlaps_and_stays_within_text():
    validity_by_overlap = {
        overlap: overlap.start != 180 for overlap in ChunkingConfig(100, 10).seams(600)
    }
    assert list(widen_failed_overlaps(validity_by_overlap, 80, 600)) == [
        (90, 100),
        (180, 260),
        (450, 460),
        (540, 550),
    ]
    assert list(widen_failed_overlaps(validity_by_overlap, 420, 600)) == [
        ChunkOverlap(90, 100)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_retokenizes_only_text_around_long_word(spark, caplog, name):
    text = f"{prose(3, 30_000)} {'x' * 1_500} {prose(4, 30_000)}"
    ids, texts = [1, 1, None], [text] * 3
    with caplog.at_level(logging.INFO, "shopspan"):
        counts = count_tokens(
            documents(spark, texts, ids),
            _tokenizer_path(name),
            1_000,
            overlap_chars=100,
        )
    assert_same_rows(counts, _expected_counts(name, ids, texts))
    retokenized_chars = sum(
        int(message.split()[0]) for message in caplog.messages if "again" in message
    )
    assert 0 < retokenized_chars < len(text) / 4


def test_revalidates_overlap_between_equally_misaligned_chunks(spark, tmp_path):
    # Digits are split into groups of three, so all chunks misaligned by one digit agree with each other.
    tokenizer = Tokenizer.from_file(_tokenizer_path("byte_bpe_50k.json"))
    path = tmp_path / "threes.json"
    digit_splitter = pre_tokenizers.Split(Regex(r"\d{1,3}"), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [digit_splitter, tokenizer.pre_tokenizer]
    )
    tokenizer.save(str(path))
    digits = "".join(random.Random(0).choices("0123456789", k=30_000))
    texts = [f"{prefix}{digits} {prose(5, 2_000)}" for prefix in ("", "a", "ab")]
    counts = count_tokens(
        documents(spark, texts), str(path), chunk_chars=360, overlap_chars=60
    )
    expected = (len(tokenizer.encode(text, add_special_tokens=False)) for text in texts)
    assert_same_rows(counts.select("doc_id", "n_tokens"), enumerate(expected))


def test_accepts_empty_table_and_rejects_invalid_settings(spark):
    docs = documents(spark, [])
    assert count_tokens(docs).isEmpty()
    with pytest.raises(ValueError):
        count_tokens(docs, chunk_chars=100, overlap_chars=50)
    with pytest.raises(ValueError):
        count_tokens(docs, "ranks.tiktoken")


def test_query_matches_reference_on_sample_documents(spark, data_dir):
    columns = (
        read_sample_column(data_dir, "documents", name) for name in ("doc_id", "text")
    )
    expected = [
        (*row, row[2] > 2_048) for row in _expected_counts(WORD_BPE_FILE, *columns)
    ]
    assert_same_rows(token_counts(spark, data_dir), expected)
