"""Batch-encode texts to token ids using a ``tokenizers`` tokenizer file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from shopspan.llm.batches import list_array, sizes_to_offsets, get_text_buffers

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in its vocabulary.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Bytes that never start a whitespace character in UTF-8.
_IS_WORD_START_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
# A space or newline, then a Latin, Greek or Cyrillic word. All regex engines agree on these characters.
_PLAIN_WORD_PATTERN = r"^[ \n][!-~À-ԯ][\x00-ԯ]*$"


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file, using the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            "pass a tokenizer file, or set TOKENIZER_DIR to a folder of them"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _extract_bpe_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else return None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or not pre_tokenizer.get("use_regex", True)
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in added_tokens
        )
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
        enumerate(non_printable, 256)
    )
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    vocab = model["vocab"]
    if not vocab.keys() >= set(tokens) or merged_tokens != sorted(
        merged_tokens, key=vocab.get
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition, read once on the driver and sent to the tasks."""

    definition: str
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        definition = Path(path).read_text(encoding="utf-8")
        return cls(definition, _extract_bpe_ranks(json.loads(definition)))


class Encoder:
    """Produces the same ids as the tokenizer without special tokens, several times faster.

    A plain byte-level BPE never merges across the space or newline before a word, so texts are split
    there and each distinct segment is encoded once. Plain words are encoded by ``tiktoken`` with the
    same merges. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, file: TokenizerFile):
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = _IS_WORD_START_BYTE & bool(file.ranks)
        self._starts_word[[token.encode()[0] for token in self._added]] = False
        self._merges = None
        if file.ranks:
            self._merges = tiktoken.Encoding(
                "merges",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=file.ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(file.ranks.values()) + 1, np.int32)
            self._token_bytes[list(file.ranks.values())] = list(map(len, file.ranks))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text as a uint32 array."""
        data, text_offsets = get_text_buffers(texts)
        separator_offsets = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[separator_offsets] = self._starts_word[data[separator_offsets + 1]]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_string(), len(segment_offsets) - 1, buffers
        )

        segments = segments.dictionary_encode()
        ids = self._ids_of(segments.dictionary).take(segments.indices)
        ends = ids.offsets.to_numpy()[
            np.searchsorted(segment_offsets, text_offsets[1:-1])
        ]
        return np.split(ids.flatten().to_numpy(), ends)

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        if self._merges is None:
            return self._tokenized(segments)
        is_plain = pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN)
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(segments, token))
        non_plain = segments.filter(pc.invert(is_plain))
        plain = segments.filter(is_plain)
        inverse_order = pc.subtract(pc.rank(is_plain, tiebreaker="first"), 1)
        return pa.concat_arrays([self._tokenized(non_plain), self._merged(plain)]).take(
            inverse_order
        )

    def _tokenized(self, segments: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return pa.array(
            [encode(s, add_special_tokens=False).ids for s in segments.to_pylist()],
            _TOKEN_IDS_TYPE,
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        """Encode the words as one text and split the ids by byte offset, as no merge spans two words."""
        data, offsets = get_text_buffers(words)
        ids = np.array(self._merges.encode_ordinary(str(data, "utf-8")), np.uint32)
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        return list_array(ids, np.diff(np.searchsorted(token_offsets, offsets)))
