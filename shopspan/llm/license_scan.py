"""Detect license notices using conditional compression.

A block of text that contains a template compresses better when the template is the compression
dictionary. Around each possible license mention, a block of roughly each template's size is
compressed with that template, and the templates are ranked by bytes saved. The first template
confirmed by a word-level diff is reported; templates that save no bytes are never compared.
Scanning requires no shuffle.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopspan.llm.batches import iter_chunks
from shopspan.llm.license_templates import TEMPLATES, Template
from shopspan.llm.tables import select_id_and_text, limit_arrow_batch_size

MIN_SIMILARITY = 0.75

_COMPRESSION_LEVEL = 6
# Upper bound on the length of a full license text, even when formatted as an indented comment.
_FULL_TEXT_CHARS = 50_000
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_WORD_ALIASES = {"licence": "license", "licenced": "licensed", "v": "version"}
_NEGATIONS = {"not", "never", "nor"}
_NEGATION_CHARS = 30
_NEGATION_PATTERN = re.compile(
    r"(?i)(?:\b(?:not|never|nor|no\s+longer)|n['’]t)\s+(?:been\s+|be\s+)?\Z"
)
# One term of an SPDX expression: a license id, an optional exception, and the next operator.
_SPDX_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?"
_SPDX_TERM = re.compile(
    rf"[:( \t]+({_SPDX_ID})(?: +WITH +{_SPDX_ID})?(\)* +(?:AND|OR)\b)?"
)
# Zstandard does not look for matches in the last bytes of a block or dictionary, and leaves a block
# uncompressed unless it shrinks by several bytes. Trailing padding works around both behaviors.
_BLOCK_END = b"\0" * 32
_DICTIONARY_END = b"\1" * 8
_NOTICES_SCHEMA = """
    doc_id long, notices array<struct<license: string, start: long, end: long, saved_bytes: long,
    similarity: double, missing: array<string>, added: array<string>>>"""


class Notice(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]


def _normalize_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return _WORD_ALIASES.get(word, word)


def _tokenize(text: str) -> list[str]:
    return [_normalize_word(word) for word in _WORD.findall(text)]


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _find_occurrences(phrase: list[str], words: list[str]) -> list[int]:
    starts = (i for i, word in enumerate(words) if word == phrase[0])
    return [start for start in starts if words[start : start + len(phrase)] == phrase]


def _phrases(template: Template) -> list[list[str]]:
    phrases = [
        _tokenize(phrase) for phrase in re.findall(r"\[([^]]*)]", template.wording)
    ]
    if not phrases or not all(phrases):
        raise ValueError(
            f"a wording of {template.license} has no phrase in square brackets"
        )
    return phrases


def _cue_pattern(templates: Sequence[Template]) -> str:
    """Build a regex that matches the start of each template's first phrase, including spelling
    variants. The pattern is valid in both Python and RE2."""

    def build_word_pattern(word: str) -> str:
        variants = [
            variant for variant, canonical in _WORD_ALIASES.items() if canonical == word
        ]
        return f"(?:{'|'.join(map(re.escape, [word, *variants]))})"

    cues = {
        r"(?:\.0)?[\W_]*".join(map(build_word_pattern, _phrases(template)[0][:2]))
        for template in templates
    }
    return f"(?i){'|'.join(sorted(cues))}"


class _TemplateMatcher:
    """Matches one template using its compression dictionary and a word-level diff."""

    def __init__(self, template: Template):
        self.words = _tokenize(template.wording)
        self._license = template.license
        self._phrases = _phrases(template)
        phrase_offset = _find_occurrences(self._phrases[0], self.words)[0]
        margin = 2 + len(self.words) // 4
        self.before, self.after = (
            phrase_offset + margin,
            len(self.words) - phrase_offset + margin,
        )
        closing_pattern = r"[\W_]+".join(
            map(re.escape, _WORD.findall(template.closing))
        )
        self._closing = (
            re.compile(closing_pattern, re.IGNORECASE) if closing_pattern else None
        )
        content = _encode_words(self.words) + _DICTIONARY_END
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self.size = len(content)
        self.compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary
        ).compress

    def block(self, anchor: int) -> slice:
        """Return the word range to search for a notice whose first phrase starts at ``anchor``."""
        return slice(max(anchor - self.before, 0), anchor + self.after)

    def compared(
        self, tokens: list[re.Match], anchor: int, saved_bytes: int
    ) -> Notice | None:
        """Diff the template against its block and return a candidate notice, or None if a required
        phrase is missing or the notice is negated."""
        block = self.block(anchor)
        tokens, anchor = tokens[block], anchor - block.start
        words = [_normalize_word(token[0]) for token in tokens]
        text = tokens[0].string
        if anchor not in _find_occurrences(self._phrases[0], words):
            return None
        matches = SequenceMatcher(
            None, self.words, words, autojunk=False
        ).get_matching_blocks()
        alignment = {
            match.a + i: match.b + i for match in matches for i in range(match.size)
        }
        start = min(alignment.values())
        end = max(alignment.values()) + 1
        missing = [word for i, word in enumerate(self.words) if i not in alignment]
        added = [
            words[i] for i in sorted(set(range(start, end)) - set(alignment.values()))
        ]
        candidate_starts = (
            token.start()
            for token in tokens[max(start - min(alignment), 0) : start + 1]
        )
        is_negated = any(
            _NEGATION_PATTERN.search(text, max(pos - _NEGATION_CHARS, 0), pos)
            for pos in candidate_starts
        )
        has_phrases = all(
            _find_occurrences(phrase, words[start:end]) for phrase in self._phrases
        )
        if is_negated or _NEGATIONS & set(added) or not has_phrases:
            return None
        similarity = 2 * len(alignment) / (len(self.words) + end - start)
        span = tokens[start].start(), tokens[end - 1].end()
        return Notice(self._license, *span, saved_bytes, similarity, missing, added)

    def completed(self, notice: Notice, text: str) -> Iterator[Notice]:
        """Yield a confirmed notice, extended to the end of the full license text if present.
        For an SPDX tag, yield one notice per license id instead."""
        if self._license is not None:
            limit = notice.end + _FULL_TEXT_CHARS
            closing_match = self._closing and self._closing.search(
                text, notice.end, limit
            )
            yield notice._replace(end=closing_match.end()) if closing_match else notice
            return
        position = notice.end
        while position and (term := _SPDX_TERM.match(text, position)):
            yield notice._replace(license=term[1], start=term.start(1), end=term.end(1))
            position = term[2] and term.end()


class LicenseScanner:
    """Finds license notices in one text at a time."""

    def __init__(self, templates: Sequence[Template], min_similarity: float):
        self.cue = re.compile(_cue_pattern(templates))
        self.matchers = [_TemplateMatcher(template) for template in templates]
        self._min_similarity = min_similarity
        self._compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compress
        self._reach_chars = 2 * max(matcher.size for matcher in self.matchers)

    def notices(self, text: str) -> list[Notice]:
        notices: list[Notice] = []
        for cue in self.cue.finditer(text):
            prev_end = notices[-1].end if notices else 0
            if cue.start() >= prev_end:
                window = (
                    max(cue.start() - self._reach_chars, prev_end),
                    cue.end() + self._reach_chars,
                )
                tokens = list(_WORD.finditer(text, *window))
                notices += self._at(
                    tokens, bisect_left(tokens, cue.start(), key=re.Match.start)
                )
        return notices

    def ranking(
        self, tokens: list[re.Match], anchor: int
    ) -> list[tuple[int, _TemplateMatcher]]:
        """Rank templates by bytes saved around ``anchor``, omitting those that save none."""
        words = [_normalize_word(token[0]) for token in tokens]
        savings = []
        for matcher in self.matchers:
            block = _encode_words(words[matcher.block(anchor)]) + _BLOCK_END
            savings.append(
                (len(self._compress(block)) - len(matcher.compress(block)), matcher)
            )
        return sorted(
            (pair for pair in savings if pair[0] > 0), key=lambda pair: -pair[0]
        )

    def _at(self, tokens: list[re.Match], anchor: int) -> list[Notice]:
        for saved_bytes, matcher in self.ranking(tokens, anchor):
            notice = matcher.compared(tokens, anchor, saved_bytes)
            if notice and notice.similarity >= self._min_similarity:
                return list(matcher.completed(notice, tokens[0].string))
        return []


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return doc_id and the license ``notices``, in text order, for each row of ``docs``.

    Each notice holds the license, start and end offsets in code points, the bytes saved by the
    template, the word-level similarity, and the words ``missing`` from or ``added`` to the
    template. Matching ignores case, punctuation and line breaks. Notices never overlap; ties in
    bytes saved go to the first template. Each id in an SPDX tag is reported verbatim as a separate
    notice.

    Texts are never truncated. Null or empty texts have no notices. Duplicate rows and rows with a
    null or duplicate id are processed independently. Empty input returns no rows. Other columns
    are ignored.
    """
    if not templates:
        raise ValueError("there must be at least one template")
    schema = StructType.fromDDL(_NOTICES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    cue_pattern = _cue_pattern(templates)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates, min_similarity)
        for chunk in iter_chunks(batches):
            has_cue = pc.match_substring_regex(chunk["text"], cue_pattern)
            texts = (
                pc.if_else(has_cue, chunk["text"], "")
                .cast(pa.large_binary())
                .to_pylist()
            )
            notices = [scanner.notices(text.decode(errors="replace")) for text in texts]
            yield pa.record_batch([chunk["doc_id"], notices], schema=arrow_schema)

    return select_id_and_text(limit_arrow_batch_size(docs)).mapInArrow(
        scan_batches, schema
    )
