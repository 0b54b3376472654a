"""Build a Boolean trigram query satisfied by every text that matches a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
printable ASCII. Unsupported syntax is treated as matching anything, so a query can produce false
positives but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Stop tracking exact strings once a subpattern matches more than this many.
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class AllOf:
    parts: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple["Query", ...]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(())

# Analysis result for a subpattern: either the exact set of strings it matches, or a query.
_MatchInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for a Java regex, or ``MATCH_ALL`` if no trigram is required."""
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(query for query in queries if query != MATCH_ALL))
    return parts[0] if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(queries))
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts[0] if len(parts) == 1 else AnyOf(parts)


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    exact_strings, required = {""}, []
    for kind, value in nodes:
        match_info = _analyze_node(kind, value)
        if not isinstance(match_info, set):
            required += [_as_query(exact_strings), match_info]
            exact_strings = {""}
        elif len(exact_strings) * len(match_info) <= _MAX_EXACT_STRINGS:
            exact_strings = {
                left + right for left in exact_strings for right in match_info
            }
        else:
            required.append(_as_query(exact_strings))
            exact_strings = match_info
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyze_node(kind: object, value) -> _MatchInfo:
    match kind:
        case syntax.LITERAL if " " <= chr(value) <= "~":
            return {chr(value).lower()}
        case syntax.IN:
            if (syntax.LITERAL, ord("[")) in value:
                raise re.error("Java reads a bracket within a class as a nested class")
            return _analyze_alternation([_analyze_node(*member) for member in value])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, subpattern = value
            match_info = _analyze_sequence(subpattern)
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([match_info, {""}])
            return _as_query(match_info) if min_repeats else MATCH_ALL
    return MATCH_ALL
