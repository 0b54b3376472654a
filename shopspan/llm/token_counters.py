"""Count tokens and find word offsets with ``tokenizers`` and ``sentencepiece``.

A *word* is a span of text that the tokenizer encodes independently of the surrounding text.
"""

import json
import os
import re
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Normalization and pre-tokenization of a word-end BPE: apply NFC, collapse whitespace, lowercase,
# split into contractions, letter runs, single digits and symbol runs, then encode at byte level.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# A byte-level vocabulary remaps non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {
    byte: code_point for code_point, byte in enumerate(_NON_PRINTABLE_BYTES, 256)
}

# ASCII, Latin and Cyrillic characters unchanged by NFC and lowercased identically by every library.
PLAIN_CHARACTERS = "!-~À-įı-ſЀ-џ"
_WHITESPACE_RE = re.compile(r"[ \t-\r]")
_METASPACE = "▁"


class Word(NamedTuple):
    """A word's start and end offsets, in code points, and its token ids."""

    start: int
    end: int
    ids: tuple[int, ...]


def _group_tokens_into_words(
    ids: list[int], offsets: list[tuple[int, int]], word_ids: list, base_offset: int
) -> list[Word]:
    runs = (list(run) for _, run in groupby(range(len(ids)), word_ids.__getitem__))
    return [
        Word(
            offsets[run[0]][0] + base_offset,
            offsets[run[-1]][1] + base_offset,
            tuple(ids[i] for i in run),
        )
        for run in runs
    ]


def _sum_counts_per_list(lists: pa.Array, count_fn) -> np.ndarray:
    """Sum ``count_fn`` over each list of strings, evaluating each distinct string only once."""
    elements = lists.flatten().dictionary_encode()
    counts = count_fn(elements.dictionary)[elements.indices.to_numpy()]
    parent_indices = pc.list_parent_indices(lists).to_numpy()
    return np.bincount(parent_indices, counts, len(lists)).astype(np.int64)


class HuggingFaceTokenCounter:
    """Token counter for any ``tokenizers`` tokenizer. Its pre-tokenizer defines the words."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        # Splitting inside a special token turns up to this many characters into ordinary text.
        self.margin = max((len(token.content) for token in added_tokens), default=0)

    def count(self, texts: pa.Array) -> np.ndarray:
        encode = self._tokenizer.encode
        counts = [
            len(encode(text, add_special_tokens=False)) for text in texts.to_pylist()
        ]
        return np.array(counts, np.int64)

    def words(self, text: str, start: int, end: int) -> list[Word]:
        """Return consecutive words of ``text``, including all that overlap ``start`` to ``end``."""
        return self._words_of(text, 0)

    def _words_of(self, text: str, base_offset: int) -> list[Word]:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return _group_tokens_into_words(
            encoded.ids, encoded.offsets, encoded.word_ids, base_offset
        )


class WordEndBpeTokenCounter(HuggingFaceTokenCounter):
    """Token counter for a word-end BPE, which encodes whitespace-delimited segments independently.

    The tokenizer drops whitespace, so each distinct segment is counted once. Segments of plain
    characters are passed directly to the tokenizer's model.
    """

    @staticmethod
    def suits(spec: dict) -> bool:
        steps = [
            *(spec["normalizer"] or {}).get("normalizers", ()),
            *(spec["pre_tokenizer"] or {}).get("pretokenizers", ()),
        ]
        has_unsupported_token = any(
            token["normalized"] or _WHITESPACE_RE.search(token["content"])
            for token in spec["added_tokens"]
        )
        return steps == _WORD_END_NORMALIZERS and not has_unsupported_token

    def count(self, texts: pa.Array) -> np.ndarray:
        return _sum_counts_per_list(
            pc.ascii_split_whitespace(texts), self._count_stretches
        )

    def _count_stretches(self, segments: pa.Array) -> np.ndarray:
        is_plain = pc.match_substring_regex(segments, f"^[{PLAIN_CHARACTERS}]*$")
        for token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain = pc.and_not(is_plain, pc.match_substring(segments, token.content))
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        lowercased = pc.utf8_lower(segments.filter(is_plain))
        words = pc.split_pattern(
            pc.replace_substring_regex(lowercased, _WORD_PATTERN, r"\0 "), " "
        )
        counts = np.empty(len(segments), np.int64)
        counts[is_plain] = _sum_counts_per_list(words, self._count_words)
        counts[~is_plain] = super().count(segments.filter(~is_plain))
        return counts

    def _count_words(self, words: pa.Array) -> np.ndarray:
        byte_level_words = (
            (
                word
                if word.isascii()
                else word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            for word in words.to_numpy(zero_copy_only=False)
        )
        tokens = map(self._tokenizer.model.tokenize, byte_level_words)
        return np.fromiter(map(len, tokens), np.int64, len(words))

    def words(self, text: str, start: int, end: int) -> list[Word]:
        start = max(text.rfind(" ", 0, start), 0)
        next_whitespace = _WHITESPACE_RE.search(text, end)
        return self._words_of(
            text[start : next_whitespace.start() if next_whitespace else None], start
        )


class SentencePieceTokenCounter:
    """Token counter for a ``sentencepiece`` model. Words start at spaces, unless any piece spans one."""

    margin = 0

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self._has_words = not any(
            _METASPACE in piece.lstrip(_METASPACE) for piece in pieces
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [len(self._model.encode(text)) for text in texts.to_pylist()], np.int64
        )

    def words(self, text: str, start: int, end: int) -> list[Word]:
        encoded = self._model.encode(text, out_type="offset_mapping")
        pieces = encoded["pieces"]
        is_word_start = [
            self._has_words
            and piece.startswith(_METASPACE)
            and not previous.endswith(_METASPACE)
            for previous, piece in zip(["", *pieces], pieces)
        ]
        return _group_tokens_into_words(
            encoded["ids"], encoded["offsets"], np.cumsum(is_word_start).tolist(), 0
        )


TokenCounter = HuggingFaceTokenCounter | SentencePieceTokenCounter


@dataclass(frozen=True)
class CounterFile:
    """A tokenizer file, read once on the driver and sent to the tasks."""

    kind: type[TokenCounter]
    content: bytes

    @classmethod
    def read(cls, path: str | Path | None = None) -> "CounterFile":
        """Read a ``.json`` or ``.model`` file, defaulting to the word-end BPE in TOKENIZER_DIR."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise FileNotFoundError(
                "pass a tokenizer file, or set TOKENIZER_DIR to their folder"
            )
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"a tokenizer file ends in .json or .model: {path}")
        content = path.read_bytes()
        if path.suffix == ".model":
            return cls(SentencePieceTokenCounter, content)
        is_word_end_bpe = WordEndBpeTokenCounter.suits(json.loads(content))
        return cls(
            WordEndBpeTokenCounter if is_word_end_bpe else HuggingFaceTokenCounter,
            content,
        )

    def open(self) -> TokenCounter:
        return self.kind(self.content)
