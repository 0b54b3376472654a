"""Detect credentials in text with a trigram inverted index, using only Spark SQL expressions.

Each rule's pattern is compiled to a Boolean trigram query. The query is evaluated against the
posting lists, and the pattern runs only on the resulting candidate documents. A rule without a
required trigram runs on every document.

A posting list is stored as one bitmask per block of 64 ids, so even a trigram that occurs in every
document is distributed across all tasks, and intersecting lists is a bitwise AND.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspan.llm.columns import prefix_sums
from shopspan.llm.tables import select_id_and_text
from shopspan.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_of,
)
from shopspan.operators.lookup import join_lookup


@dataclass(frozen=True)
class Rule:
    """A rule that detects secrets as the leftmost non-overlapping matches of a Java regex.

    A match whose ``group`` has fewer than ``min_length`` characters is dropped. The pattern must
    not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Rules for published key and token formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def _block_id() -> Column:
    return F.expr("shiftright(coalesce(doc_id, 0L), 6)").alias("block")


def _bit() -> Column:
    return F.expr("shiftleft(1L, int(coalesce(doc_id, 0L) & 63))")


def trigram_postings(docs: DataFrame) -> DataFrame:
    """Build the inverted index: trigram, block and a ``members`` bitmask of matching documents.

    A filter on ``trigram`` is pushed down below the shuffle, so a single scan builds only the
    posting lists that its rules need. Save the full index to reuse it with other rules.
    """
    lowercased_df = select_id_and_text(docs).select(
        "doc_id", F.lower("text").cast("binary").alias("bytes")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    trigram = F.substring("bytes", F.col("start"), 3).cast("string").alias("trigram")
    return (
        lowercased_df.select("*", F.explode(starts).alias("start"))
        .groupBy(trigram, _block_id())
        .agg(F.bit_or(_bit()).alias("members"))
    )


def _candidate_mask(query: Query) -> Column:
    """Aggregate one block's postings into a bitmask of the documents that satisfy ``query``."""
    if isinstance(query, str):
        return F.bit_or(
            F.when(F.col("trigram") == query, F.col("members")).otherwise(0)
        )
    masks = map(_candidate_mask, query.parts)
    if isinstance(query, AllOf):
        return reduce(lambda acc, mask: acc.bitwiseAND(mask), masks)
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def find_candidate_blocks(postings: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return blocks containing a candidate, with a ``candidates`` array of per-query bitmasks."""
    query_trigrams = sorted(set().union(*map(trigrams_of, queries)))
    return (
        postings.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(F.array(*map(_candidate_mask, queries)).alias("candidates"))
        .filter(F.exists("candidates", lambda mask: mask != 0))
    )


def _match_rule(rule: Rule, rule_index: int, is_candidate: Column) -> Column:
    """Return a rule's matches in ``text`` and the substrings between them, or null if no match."""
    pattern = F.lit(rule.pattern)
    matches = F.struct(
        F.lit(rule_index).alias("rule"),
        F.lit(rule.min_length).alias("min_length"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("values"),
        F.split("text", rule.pattern, -1).alias("gaps"),
    )
    return F.when(is_candidate & F.col("text").rlike(rule.pattern), matches)


def _compute_spans(found: Column) -> Column:
    """Compute the spans of matches that meet the rule's minimum length.

    Spark does not return match offsets, so they are derived from the match and gap lengths.
    """

    def build_span(end: Column, i: Column) -> Column:
        start = end - F.length(found["whole"][i])
        span = F.struct(
            start.alias("start"), found["rule"].alias("rule"), end.alias("end")
        )
        return F.when(F.length(found["values"][i]) >= found["min_length"], span)

    segment_lengths = F.transform(
        found["whole"], lambda text, i: F.length(found["gaps"][i]) + F.length(text)
    )
    return F.array_compact(F.transform(prefix_sums(segment_lengths), build_span))


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, postings: DataFrame | None = None
) -> DataFrame:
    """Return doc_id and ``secrets``, an array of (kind, start, end), for each row.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are ordered by start,
    then by rule; spans from different rules may overlap. Pass ``postings`` to reuse a saved
    ``trigram_postings(docs)`` index.

    Texts are never truncated; null or empty texts have no secrets. Duplicate rows and rows with a
    null or duplicate id are processed independently. Empty input returns no rows. Other columns
    are ignored.
    """
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule, query in queries.items() if query != MATCH_ALL]
    df = select_id_and_text(docs).select("*", _block_id())
    if indexed_rules:
        postings = trigram_postings(docs) if postings is None else postings
        candidates = find_candidate_blocks(
            postings, [queries[rule] for rule in indexed_rules]
        )
        df = join_lookup(df, candidates, ["block"])

    def is_candidate(rule: Rule) -> Column:
        if rule not in indexed_rules:
            return F.lit(True)
        mask = F.coalesce(F.col("candidates")[indexed_rules.index(rule)], F.lit(0))
        return mask.bitwiseAND(_bit()) != 0

    def label_span(span: Column) -> Column:
        kind = F.lit([rule.kind for rule in rules])[span["rule"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    matches = F.array(
        *(_match_rule(rule, i, is_candidate(rule)) for i, rule in enumerate(rules))
    )
    spans = F.flatten(F.transform(F.array_compact(matches), _compute_spans))
    return df.select(
        "doc_id", F.transform(F.sort_array(spans), label_span).alias("secrets")
    )
