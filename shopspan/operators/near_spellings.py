"""Fuzzy matching at edit distance 1, using symmetric deletion instead of pairwise comparison.

Two distinct strings are one substitution apart if and only if deleting the same position from both
makes them equal, and one insertion apart if deleting a character from the longer gives the shorter.
Each string is indexed by these deletion variants, so that every matching pair shares exactly one
join key. The reference side is aggregated per variant before the join, so a road name with many
similar spellings costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.operators.lookup import join_lookup

# Sentinel ``_place`` values for matches where the reference or the query, respectively, is longer.
_KNOWN_IS_LONGER, _ASKED_IS_LONGER = -1, -2


def _with_variants(
    df: DataFrame, text: str, longer_tag: int, shorter_tag: int
) -> DataFrame:
    """Explode each string to one row per distinct ``_place`` and ``_variant`` (a 128-bit hash)."""
    deletion_hash = f"unhex(md5(overlay(`{text}` PLACING '' FROM _at FOR 1)))"
    # Deleting any character in a run of repeats gives the same string, so count only the first.
    is_run_start = (
        f"_at = 1 OR substr(`{text}`, _at, 1) != substr(`{text}`, _at - 1, 1)"
    )
    positions = f"""CASE WHEN _at = 0 THEN array({shorter_tag})
        WHEN {is_run_start} THEN array(_at, {longer_tag}) ELSE array(_at) END"""
    return (
        df.selectExpr("*", f"explode(sequence(0, length(`{text}`))) AS _at")
        .selectExpr(
            "*", f"if(_at = 0, unhex(md5(`{text}`)), {deletion_hash}) AS _variant"
        )
        .selectExpr("* EXCEPT (_at)", f"explode({positions}) AS _place")
    )


def _filter_by_similar_length(
    df: DataFrame, other_df: DataFrame, text: str, by: Sequence[str]
) -> DataFrame:
    """Keep rows whose text length is within 1 of an ``other_df`` row with the same ``by`` keys."""
    length = f"length(`{text}`)"
    allowed_lengths = other_df.selectExpr(
        *by, f"explode(sequence({length} - 1, {length} + 1)) AS _size"
    ).distinct()
    return join_lookup(
        df.withColumn("_size", F.expr(length)), allowed_lengths, [*by, "_size"], "semi"
    )


def match_within_one_edit(
    queries: DataFrame, reference: DataFrame, text: str, by: Sequence[str]
) -> DataFrame:
    """Return each query's number of ``candidates``, and its ``match`` if there is exactly one.

    A candidate is a reference string with the same blocking keys ``by`` that differs from the query
    by one inserted, deleted or substituted code point. Queries without candidates are omitted.

    Both inputs must be unique on ``by`` and ``text``, and must not overlap on those columns. Both
    are read more than once. Variants carry only a string's hash, never the string itself.
    """
    text_hash = F.expr(f"unhex(md5(`{text}`))")
    filtered_reference = _filter_by_similar_length(
        reference, queries, text, by
    ).withColumn("_known", text_hash)
    variant_counts = (
        _with_variants(filtered_reference, text, _KNOWN_IS_LONGER, _ASKED_IS_LONGER)
        .groupBy(*by, "_place", "_variant")
        .agg(F.count("*").alias("candidates"), F.min("_known").alias("_known"))
    )
    probes = _filter_by_similar_length(queries, reference, text, by).withColumn(
        "_asked", text_hash
    )
    probes = _with_variants(probes, text, _ASKED_IS_LONGER, _KNOWN_IS_LONGER).drop(text)
    matches = (
        join_lookup(probes, variant_counts, [*by, "_place", "_variant"], "inner")
        .groupBy(*by, "_asked")
        .agg(F.sum("candidates").alias("candidates"), F.min("_known").alias("_known"))
    )
    spellings = reference.select(
        *by, text_hash.alias("_known"), F.col(text).alias("match")
    )
    return (
        join_lookup(matches, spellings, [*by, "_known"], "inner")
        .join(queries.withColumn("_asked", text_hash).hint("merge"), [*by, "_asked"])
        .select(
            *by, text, "candidates", F.expr("if(candidates = 1, match, NULL) AS match")
        )
    )
